WITH marked AS (
    SELECT *, creation_date > lag(creation_date) OVER (PARTITION BY invoice_number, region ORDER BY creation_date)
        + INTERVAL 30 MINUTE AS after_pause
    FROM invoice_backlog WHERE invoice_number IS NOT NULL AND creation_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY invoice_number, region ORDER BY creation_date) AS burst
    FROM marked
)
SELECT invoice_number, region, min(creation_date) AS started_at, max(creation_date) AS ended_at, count(*) AS attempts,
    count(*) FILTER (load_status = 'E') AS failures
FROM numbered
GROUP BY invoice_number, region, burst
