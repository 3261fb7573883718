SELECT run_id, file_name, count(*) AS records, if(count(bad_field) = 0, 'loaded', 'failed') AS outcome,
    'Bad date in ' || count(bad_field) || ' record(s), first in record '
        || min(record_id) FILTER (bad_field IS NOT NULL) AS error_text,
    string_agg(DISTINCT o.country, ',' ORDER BY o.country) FILTER (lookup_rows <> 1) AS unmapped_countries
FROM {{feed_records}} JOIN {{vehicle_org_lookup}} o USING (record_id)
WHERE listed
GROUP BY run_id, file_name
