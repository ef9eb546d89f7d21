WITH merged AS MATERIALIZED (SELECT * FROM {merge_corrections}),
paired AS (
    SELECT customer_id, snapshot_date, feature,
           CASE WHEN o.feature IS NULL THEN 'added'
                WHEN n.feature IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind,
           o.feature_value AS old_value, n.feature_value AS new_value
    FROM {monthly_values} o
    FULL JOIN {monthly_values on merged} n USING (customer_id, snapshot_date, feature)
)
SELECT * FROM paired
WHERE change_kind = 'changed' AND old_value IS DISTINCT FROM new_value
  AND (
      feature IN ('d9', 'd11', 'd12', 'ltv_ratio', 'd127', 'd149', 'd150', 'd156', 'd159')
      AND abs(old_value - new_value) <= 1e-6 * greatest(abs(old_value), abs(new_value))
  ) IS NOT TRUE
UNION
SELECT customer_id, snapshot_date, 'row', change_kind, NULL, NULL
FROM paired
WHERE change_kind != 'changed'
