WITH vehicles AS {{vehicle_load}},
cleaned_runs AS (SELECT DISTINCT run_id, file_name FROM {{loaded_records}}),
changes AS (FROM {{vehicle_value_changes}} WHERE batch_id IN (SELECT run_id FROM cleaned_runs)),
facts AS (
    SELECT country, dropped, NOT dropped AND (data_retention_flag = 'Y' OR (
        unit IN (SELECT unit FROM retention_list) AND license IN (SELECT license FROM retention_list))) AS retained
    FROM {{marked_duplicates}}
    UNION ALL BY NAME
    FROM {{numbered_changes}}
)
SELECT country, count(*) FILTER (NOT dropped) AS master_rows, count(*) FILTER (dropped) AS duplicates_dropped,
    count(*) FILTER (retained) AS retained_rows,
    count(*) FILTER (action = 'I') AS add_values, count(*) FILTER (action = 'D') AS remove_values,
    count(DISTINCT (batch_id, action, batch_no)) FILTER (batch_no IS NOT NULL) AS batches
FROM facts
GROUP BY country
