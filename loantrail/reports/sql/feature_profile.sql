SELECT snapshot_date, feature, count(*) AS customers,
       count(*) FILTER (feature_value IS NULL) AS null_values,
       min(feature_value) AS min_value, max(feature_value) AS max_value,
       avg(feature_value) AS mean_value, stddev_samp(feature_value) AS stddev_value
FROM {feature_values}
GROUP BY ALL
