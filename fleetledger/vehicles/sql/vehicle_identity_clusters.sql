WITH RECURSIVE seen AS (
    SELECT vin, country, unit, license FROM vehicle_master WHERE vin IS NOT NULL
    UNION
    SELECT vin, country, unit, license FROM {{feed_records}} WHERE vin IS NOT NULL
), links AS (
    SELECT a.vin, b.vin AS other FROM seen a JOIN seen b USING (country, unit)
    UNION
    SELECT a.vin, b.vin FROM seen a JOIN seen b USING (country, license) WHERE license <> '99'
), reach(vin, other) AS (
    SELECT vin, vin FROM seen
    UNION
    SELECT reach.vin, links.other FROM reach JOIN links ON links.vin = reach.other
)
SELECT vin, min(other) AS cluster_vin, count(DISTINCT other) AS cluster_size FROM reach GROUP BY vin
