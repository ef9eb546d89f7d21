SELECT * FROM {history_12m} WHERE snapshot_date = DATE '2024-02-29'
