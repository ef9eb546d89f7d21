WITH sorted AS (
    SELECT feature, list(v ORDER BY v) FILTER (v IS NOT NULL) AS ascending,
           nullif(sum(defaulted), 0) AS all_bad, nullif(sum(1 - defaulted), 0) AS all_good
    FROM {labelled_values}
    GROUP BY ALL
),
deciles AS (
    SELECT feature, all_bad, all_good,
           list_distinct([ascending[ceil(k * len(ascending) / 10)::INT] FOR k IN range(1, 10)])
               AS cuts
    FROM sorted
),
bands AS (
    SELECT feature, if(v IS NULL, -1, len([c FOR c IN cuts IF c < v]))::INT AS band,
           count(*) AS reviews, sum(defaulted)::BIGINT AS defaults,
           (sum(1 - defaulted) + 0.5) / max(all_good) AS g,
           (sum(defaulted) + 0.5) / max(all_bad) AS b
    FROM {labelled_values}
    JOIN deciles USING (feature)
    GROUP BY 1, 2
)
SELECT feature, band, reviews, defaults, defaults / reviews AS default_rate, ln(g / b) AS woe,
       sum((g - b) * ln(g / b)) OVER (PARTITION BY feature) AS information_value
FROM bands
