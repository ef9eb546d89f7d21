-- The column list holds the published names of the 6-month table.
SELECT * FROM {backfill_all_roots} AS published (
    customer_id, snapshot_date, period_window, d2, d6, d18, d22, d26, d30, d34, d38, d44, d48, d52,
    d56, d60, d68, d72, d76, d80, d84, d88, d92, d96, d104, d108, d120, d124, d129, d133, d137,
    d141, d145, d163, d164, d165
)
WHERE period_window = 6
