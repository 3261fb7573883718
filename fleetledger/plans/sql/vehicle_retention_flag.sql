SELECT run_id, vin, country, unit, license,
    if(unit IN (SELECT unit FROM retention_list) AND license IN (SELECT license FROM retention_list),
       'Y', data_retention_flag) AS data_retention_flag,
    EXISTS (FROM retention_list r WHERE r.unit = m.unit AND r.license = m.license) AS listed_as_pair
FROM vehicle_master m
