WITH expected AS (
    SELECT country, concat(vin, '-', license) AS vs_value FROM vehicle_master
    WHERE country IS NOT NULL AND status_code IS DISTINCT FROM 'D' AND record_status IS DISTINCT FROM 'X'
), value_set AS {{value_set_apply}},
actual AS (SELECT country, vs_value FROM value_set WHERE enabled),
drift AS (
    SELECT *, 'I' AS action FROM (FROM expected EXCEPT FROM actual)
    UNION ALL
    SELECT *, 'D' FROM (FROM actual EXCEPT FROM expected)
)
SELECT country, vs_value, action, enabled IS FALSE AS was_disabled
FROM drift LEFT JOIN value_set USING (country, vs_value)
