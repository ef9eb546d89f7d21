WITH ranked AS (
    SELECT snapshot_date, balance AS owed,
           count(*) OVER book AS n, sum(balance) OVER book AS total,
           row_number() OVER by_size AS place, sum(balance) OVER by_size AS down_to_here
    FROM {customer_standing}
    WHERE balance > 0
    WINDOW book AS (PARTITION BY snapshot_date),
           by_size AS (PARTITION BY snapshot_date ORDER BY balance DESC, customer_id)
)
SELECT snapshot_date, n AS customers, total::DECIMAL(28, 2) AS balance,
       sum((owed / total) ** 2) AS hhi,
       sum(owed / total) FILTER (place <= ceil(n / 100)) AS top_percent_share,
       sum((down_to_here - place * owed) / total / n) AS gini
FROM ranked
GROUP BY ALL
