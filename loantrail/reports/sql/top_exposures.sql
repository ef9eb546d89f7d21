SELECT snapshot_date, (row_number() OVER by_size)::INT AS rank_no, customer_id, contracts, balance,
       balance / sum(balance) OVER book AS share,
       sum(balance) OVER by_size / sum(balance) OVER book AS cumulative_share
FROM {customer_standing}
WHERE balance > 0
WINDOW book AS (PARTITION BY snapshot_date),
       by_size AS (PARTITION BY snapshot_date ORDER BY balance DESC, customer_id)
QUALIFY rank_no <= 20
