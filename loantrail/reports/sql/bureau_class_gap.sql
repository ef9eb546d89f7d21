SELECT snapshot_date,
       count(*) AS customers,
       count(*) FILTER (bureau_class IS NOT NULL AND own_class IS NOT NULL) AS compared,
       count(*) FILTER (bureau_class > own_class) AS bureau_worse,
       count(*) FILTER (bureau_class < own_class) AS bureau_better,
       count(*) FILTER (bureau_class > 2 AND own_class <= 2) AS bad_by_bureau_only,
       sum(if(bureau_class > 2 AND own_class <= 2, balance, 0))::DECIMAL(28, 2)
           AS bad_by_bureau_balance
FROM {customer_standing}
GROUP BY ALL
