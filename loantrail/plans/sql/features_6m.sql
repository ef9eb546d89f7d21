SELECT * FROM {history_6m} WHERE snapshot_date = DATE '2024-02-29'
