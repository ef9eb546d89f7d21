"""Models trained on the features. Spark scans the data; only weights return to the driver."""
