WITH vals AS (
    SELECT customer_id, feature, feature[2:]::INT AS number, feature_value AS v
    FROM {feature_long_table}
    WHERE period_window > 1
),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           if(b.v IS NULL, NULL, a.v) AS x, if(a.v IS NULL, NULL, b.v) AS y
    FROM vals a
    JOIN vals b ON b.customer_id = a.customer_id AND a.number < b.number
)
SELECT feature_a, feature_b, count(x) AS customers,
       if(max(x) - min(x) >= 1e-8 AND max(y) - min(y) >= 1e-8, corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY ALL
