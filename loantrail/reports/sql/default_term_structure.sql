-- Pushes the distribution over states forward, one move at a time.
WITH RECURSIVE moves AS (SELECT * FROM {bucket_moves} JOIN {customer_codes} USING (customer_id)),
chances AS (
    SELECT segment, from_bucket, to_bucket,
           count(*) / sum(count(*)) OVER (PARTITION BY segment, from_bucket) AS chance
    FROM moves
    WHERE from_bucket < 5
    GROUP BY segment, from_bucket, to_bucket
),
states AS (
    SELECT segment, start::INT AS start, 0 AS months_ahead, start::INT AS state, 1::DOUBLE AS mass
    FROM (SELECT DISTINCT segment FROM moves), range(5) AS r (start)
    UNION ALL
    SELECT s.segment, s.start, s.months_ahead + 1, coalesce(c.to_bucket, s.state),
           sum(s.mass * coalesce(c.chance, 1))
    FROM states s
    LEFT JOIN chances c ON c.segment = s.segment AND c.from_bucket = s.state
    WHERE s.months_ahead < 36
    GROUP BY ALL
)
SELECT segment, start AS from_bucket, months_ahead,
       sum(if(state = 5, mass, 0)) AS default_probability,
       sum(if(state = -1, mass, 0)) AS exit_probability
FROM states
WHERE months_ahead > 0
GROUP BY ALL
