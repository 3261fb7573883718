SELECT run_id, vin, country, count(*) AS row_count, count(*) FILTER (license = '99') AS placeholder_rows,
    count(*) FILTER (status_code = 'D') AS removal_rows, count(DISTINCT license) AS licenses
FROM vehicle_master
GROUP BY ALL
HAVING count(*) > 1
