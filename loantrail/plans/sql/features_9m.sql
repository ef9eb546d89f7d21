SELECT * FROM {history_9m} WHERE snapshot_date = DATE '2024-02-29'
