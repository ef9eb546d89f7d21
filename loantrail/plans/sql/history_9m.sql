-- The column list holds the published names of the 9-month table.
SELECT * FROM {backfill_all_roots} AS published (
    customer_id, snapshot_date, period_window, d3, d7, d17, d21, d25, d29, d33, d37, d45, d49, d53,
    d57, d61, d69, d73, d77, d81, d85, d89, d93, d97, d105, d109, d121, d125, d130, d134, d138,
    d142, d146, d166, d167, d168
)
WHERE period_window = 9
