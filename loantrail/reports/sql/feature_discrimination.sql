-- The area under the curve comes from the defaults' rank sum, with ties at their middle rank.
WITH ranked AS (
    SELECT feature, defaulted,
           (rank() OVER up_to + count(*) OVER up_to) / 2 AS middle_rank,
           sum(defaulted) OVER up_to AS bad_so_far, sum(1 - defaulted) OVER up_to AS good_so_far,
           nullif(sum(defaulted) OVER whole, 0) AS bad,
           nullif(sum(1 - defaulted) OVER whole, 0) AS good
    FROM {labelled_values}
    WHERE v IS NOT NULL
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY v)
)
SELECT feature, count(defaulted) AS reviews, count(*) FILTER (defaulted = 1) AS defaults,
       (sum(middle_rank * defaulted) - max(bad * (bad + 1) / 2)) / max(bad * good) AS auc,
       max(abs(bad_so_far / bad - good_so_far / good)) AS ks
FROM (SELECT DISTINCT feature FROM {year_values})
LEFT JOIN ranked USING (feature)
GROUP BY ALL
