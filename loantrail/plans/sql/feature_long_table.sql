SELECT * FROM {feature_values} WHERE snapshot_date = DATE '2024-02-29'
