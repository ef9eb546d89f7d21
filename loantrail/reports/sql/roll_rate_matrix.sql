SELECT snapshot_date, from_bucket, to_bucket,
       count(*) AS customers,
       sum(balance)::DECIMAL(28, 2) AS balance,
       count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, from_bucket) AS share
FROM {bucket_moves}
GROUP BY snapshot_date, from_bucket, to_bucket
