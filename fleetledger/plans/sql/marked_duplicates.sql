-- The table `vehicles` with `dropped`, for the runs in `cleaned_runs`. The enclosing statement defines both.
SELECT *, coalesce(
    vin IS NOT NULL AND country IS NOT NULL
    AND run_id IN (SELECT run_id FROM cleaned_runs WHERE file_name[18:19] = '01')
    AND (license = '99' OR status_code = 'D')
    AND count(*) OVER (PARTITION BY run_id, vin, country) > 1
    AND row_number() OVER (
        PARTITION BY run_id, vin, country
        ORDER BY CASE WHEN license = '99' THEN 1 WHEN status_code = 'D' THEN 2 END, unit, license, status_code) = 1,
    false) AS dropped
FROM vehicles
