WITH sightings AS (
    SELECT country, license, vin, creation_date AS seen_at FROM vehicle_master
    UNION ALL
    SELECT country, license, vin, received_at FROM {{feed_records}}
), spans AS (
    SELECT country, license, vin, min(seen_at) AS first_seen, max(seen_at) AS last_seen
    FROM sightings WHERE license <> '99' GROUP BY ALL
)
SELECT country, license, a.vin AS vin_a, b.vin AS vin_b,
    greatest(a.first_seen, b.first_seen) AS overlap_from, least(a.last_seen, b.last_seen) AS overlap_to
FROM spans a JOIN spans b USING (country, license)
WHERE a.vin < b.vin AND a.first_seen <= b.last_seen AND b.first_seen <= a.last_seen
