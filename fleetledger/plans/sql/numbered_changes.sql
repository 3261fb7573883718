-- The table `changes`, which the enclosing statement defines, with batch numbers.
SELECT batch_id, action, vs_value, country,
    CASE WHEN batch_id IS NOT NULL AND vs_value IS NOT NULL AND action IN ('I', 'D')
         THEN ceil(rank() OVER (PARTITION BY batch_id, action ORDER BY vs_value) / 100)::BIGINT END AS batch_no
FROM changes
