WITH rules AS (SELECT true AS reopens, false AS uses_greatest), wanted AS (FROM invoice_headers)
SELECT * FROM {{state_after_extract}}
