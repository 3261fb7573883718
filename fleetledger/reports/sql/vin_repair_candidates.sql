-- One edit leaves either the first or the last eight characters alone.
WITH known AS (
    SELECT DISTINCT vin AS candidate_vin FROM vehicle_master WHERE regexp_full_match(vin, '[A-Z0-9]{17}')
), mistyped AS (
    SELECT invoice_id, upper(regexp_replace(vin, '[^A-Za-z0-9]', '', 'g')) AS clean_vin
    FROM invoice_headers WHERE vin IS NOT NULL AND vin NOT IN (FROM known)
), pairs AS (
    FROM mistyped JOIN known ON left(clean_vin, 8) = left(candidate_vin, 8)
    UNION
    FROM mistyped JOIN known ON right(clean_vin, 8) = right(candidate_vin, 8)
)
SELECT invoice_id, candidate_vin, clean_vin, levenshtein(clean_vin, candidate_vin)::INTEGER AS distance
FROM pairs
WHERE distance <= 1
