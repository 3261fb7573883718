SELECT DISTINCT batch_id, vs_value, country, action FROM {{vehicle_value_changes}} WHERE action IN ('I', 'D')
