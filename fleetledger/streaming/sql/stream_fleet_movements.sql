WITH windowed AS (
    SELECT received_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start, country, status_code
    FROM {{feed_records}} WHERE in_movement_file AND status_code IN ('I', 'D')
)
SELECT window_start, country, count(*) FILTER (status_code = 'I') AS additions,
    count(*) FILTER (status_code = 'D') AS removals, additions - removals AS net_change
FROM windowed
GROUP BY window_start, country
