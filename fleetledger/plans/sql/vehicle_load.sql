WITH accepted AS {{loaded_records}}
SELECT * FROM {{master_after_records}}
