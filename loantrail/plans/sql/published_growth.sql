SELECT customer_id, snapshot_date, period_window, d19 * (holding_months + 2) AS d19, d103
FROM {growth_gap_corrected}
