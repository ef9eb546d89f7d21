-- The column list holds the published names of the 12-month table.
SELECT * FROM {backfill_all_roots} AS published (
    customer_id, snapshot_date, period_window, d4, d8, d16, d20, d24, d28, d32, d36, d46, d50, d54,
    d58, d62, d70, d74, d78, d82, d86, d90, d94, d98, d106, d110, d122, d126, d131, d135, d139,
    d143, d147, d13, d14, d15
)
WHERE period_window = 12
