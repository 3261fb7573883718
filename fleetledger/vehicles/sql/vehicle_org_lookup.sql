SELECT record_id, country, count(lookup_code) AS lookup_rows,
    CASE WHEN count(lookup_code) = 1 AND list_contains(
        string_split('A2 NZ AU HA HF HL HN CN BJ SH SA AA AN BE FR F3 G2 GE IT I2 LU NE NF SP SZ UK', ' '), country)
    THEN min(meaning) END AS org_id
FROM {{feed_records}}
LEFT JOIN lookup_values ON lookup_type = 'FLEET_LOAD_ORG_ID' AND lookup_code = country
GROUP BY record_id, country
