WITH vals AS (
    SELECT snapshot_date, feature, round(feature_value, 6) AS v
    FROM {year_values}
    WHERE snapshot_date >= DATE '2022-07-31'
),
sorted AS (
    SELECT feature, list(v ORDER BY v) FILTER (v IS NOT NULL) AS ascending
    FROM vals
    WHERE snapshot_date = DATE '2022-07-31'
    GROUP BY ALL
),
deciles AS (
    SELECT feature,
           list_distinct([ascending[ceil(k * len(ascending) / 10)::INT] FOR k IN range(1, 10)])
               AS cuts
    FROM sorted
),
banded AS (
    SELECT snapshot_date, feature, if(v IS NULL, -1, len([c FOR c IN cuts IF c < v])) AS band
    FROM vals JOIN deciles USING (feature)
),
shares AS (
    SELECT snapshot_date, feature, b, greatest(avg((band = b)::INT), 0.0001) AS share
    FROM banded, range(-1, 10) AS bands (b)
    GROUP BY ALL
)
SELECT q.snapshot_date, feature, sum((q.share - p.share) * ln(q.share / p.share)) AS psi
FROM shares p
JOIN shares q USING (feature, b)
WHERE p.snapshot_date = DATE '2022-07-31' AND q.snapshot_date > p.snapshot_date
GROUP BY ALL
