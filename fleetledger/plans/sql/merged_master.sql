-- The master after the table `accepted`, which the enclosing statement defines, has replaced its vehicles.
SELECT * FROM vehicle_master m
WHERE record_status IS DISTINCT FROM 'X' AND NOT EXISTS (FROM accepted a WHERE a.vin = m.vin AND a.country = m.country)
UNION ALL BY NAME
SELECT a.*, o.org_id, invoked_by AS created_by FROM accepted a JOIN {{vehicle_org_lookup}} o USING (record_id)
WHERE NOT EXISTS (
    FROM accepted later
    WHERE later.vin = a.vin AND later.country = a.country
        AND (later.received_at, later.run_id) > (a.received_at, a.run_id))
