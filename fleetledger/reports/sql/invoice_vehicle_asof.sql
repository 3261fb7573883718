SELECT invoice_id, record_id, received_at, country, license, status_code, license <> plate_number AS plate_differs
FROM invoice_headers h LEFT JOIN {{feed_records}} r ON r.vin = h.vin AND r.received_at <= h.creation_date
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY received_at DESC, r.run_id DESC, record_id DESC) = 1
