SELECT * FROM {history_3m} WHERE snapshot_date = DATE '2024-02-29'
