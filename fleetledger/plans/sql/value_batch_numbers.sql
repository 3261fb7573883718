WITH changes AS (FROM value_changes)
SELECT * FROM {{numbered_changes}}
