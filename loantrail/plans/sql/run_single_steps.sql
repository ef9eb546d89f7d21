WITH per_horizon AS (
    SELECT horizon, s.*
    FROM (VALUES (3), (6), (9), (12)) AS h (horizon), LATERAL (VALUES
        (1, 'WINDOW', horizon, NULL),
        (2, 'WINDOW_LAG', horizon, 1),
        (3, 'WINDOW_LAG', 1, horizon),
        (4, 'SUMMARY', horizon, NULL),
        (5, 'GROWTH', horizon, NULL),
        (6, 'FEATURES_' || horizon || 'M', horizon, NULL),
        (7, 'CLEANUP', NULL, NULL)
    ) AS s (place, step_name, period_window, lag)
    WHERE place != 3 OR horizon <= 6
),
calls AS (
    SELECT (row_number() OVER (ORDER BY horizon, place))::INT AS call_no, *
    FROM (FROM per_horizon UNION ALL SELECT 0, 0, 'MONTHLY', NULL, NULL)
),
stored AS (
    SELECT 'MONTHLY' AS step_name, NULL::INT AS period_window, NULL::INT AS lag
    FROM {monthly_features}
    UNION ALL SELECT 'WINDOW', period_window, NULL FROM {time_window}
    UNION ALL SELECT 'WINDOW_LAG', period_window, lag FROM {time_window_lag}
    UNION ALL SELECT 'SUMMARY', period_window, NULL FROM {trailing_summary}
    UNION ALL SELECT 'GROWTH', period_window, NULL FROM {growth_gap}
    UNION ALL SELECT 'FEATURES_' || period_window || 'M', period_window, NULL
    FROM {main_all_horizons}
),
counts AS (SELECT step_name, period_window, lag, count(*) AS n FROM stored GROUP BY ALL)
SELECT call_no, step_mark, c.step_name,
       if(c.step_name = 'CLEANUP', NULL, DATE '2024-02-29') AS root_date, c.period_window, c.lag,
       if(step_mark = 'END', coalesce(n, 0), NULL) AS row_count
FROM (SELECT *, unnest(['BEGIN', 'END']) AS step_mark FROM calls) c
LEFT JOIN counts s
  ON s.step_name = c.step_name
 AND s.period_window IS NOT DISTINCT FROM c.period_window
 AND s.lag IS NOT DISTINCT FROM c.lag
