WITH different AS (
    SELECT DISTINCT country, vs_value, creation_date, batch_id, action FROM value_changes
    WHERE country IS NOT NULL AND vs_value IS NOT NULL AND action IN ('I', 'D') AND status IS DISTINCT FROM 'E'
)
SELECT country, vs_value, action = 'I' AS enabled, count(*) OVER (PARTITION BY country, vs_value) AS changes,
    batch_id AS last_batch_id, creation_date AS changed_at
FROM different
QUALIFY row_number() OVER (
    PARTITION BY country, vs_value ORDER BY creation_date DESC NULLS LAST, batch_id DESC NULLS LAST, action DESC) = 1
