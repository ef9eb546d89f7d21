WITH contracts AS (
    SELECT instr_nbr, last_day(min(instr_disburse_date)) AS vintage_date,
           min(snapshot_date) FILTER (days > 90) AS first_bad
    FROM {rows_with_days}
    GROUP BY ALL
),
ages AS (
    SELECT vintage_date, snapshot_date, count(DISTINCT instr_nbr) AS present
    FROM {rows_with_days}
    JOIN contracts USING (instr_nbr)
    WHERE snapshot_date >= vintage_date
    GROUP BY ALL
)
SELECT vintage_date, date_diff('month', vintage_date, snapshot_date)::INT AS months_on_book,
       count(*) AS vintage_contracts, present AS active_contracts,
       count(*) FILTER (first_bad <= snapshot_date) AS ever_bad,
       count(*) FILTER (first_bad <= snapshot_date) / count(*) AS ever_bad_rate
FROM ages
JOIN contracts USING (vintage_date)
GROUP BY ALL
