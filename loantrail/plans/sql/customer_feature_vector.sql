SELECT * FROM {feature_vectors} WHERE snapshot_date = DATE '2024-02-29'
