-- The records of the listed runs that hold no bad date.
SELECT * FROM {{feed_records}} WHERE listed QUALIFY count(bad_field) OVER (PARTITION BY run_id) = 0
