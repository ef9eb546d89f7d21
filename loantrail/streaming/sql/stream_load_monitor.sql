WITH firsts AS (
    SELECT * EXCLUDE (loaded_at), min(loaded_at)::DATE AS first_load
    FROM loan_snapshots
    GROUP BY ALL
),
days AS (
    SELECT snapshot_date, loaded_at::DATE AS load_date, count(*) AS rows_loaded
    FROM loan_snapshots
    GROUP BY ALL
)
SELECT snapshot_date, load_date, rows_loaded,
       count(*) FILTER (first_load = load_date) AS new_rows,
       rows_loaded - count(*) FILTER (first_load = load_date) AS repeated_rows,
       count(*) FILTER (first_load <= load_date) / count(*) AS completeness
FROM days
JOIN firsts USING (snapshot_date)
GROUP BY snapshot_date, load_date, rows_loaded
