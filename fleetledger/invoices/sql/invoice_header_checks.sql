SELECT invoice_id, coalesce(dealer_invoice_amt < 0, false) AS is_credit,
    coalesce(length(vin) <> 17 OR regexp_matches(vin, '[^A-Za-z0-9 ]'), false) AS bad_vin,
    CASE WHEN is_credit THEN 'Credit notes set to Manual status in current instance of program'
         WHEN bad_vin THEN concat('Invoice number ', invoice_number, '--VIN is not in correct format ') END AS error_desc
FROM invoice_headers
