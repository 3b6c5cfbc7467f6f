SELECT row_number() OVER (
           ORDER BY read_time, meter_key NULLS FIRST, usage_kwh NULLS FIRST, user_id NULLS FIRST,
                    meter_location NULLS FIRST
       )::INTEGER AS row_no, *
FROM energy_readings
WHERE read_time IS NOT NULL
QUALIFY row_no <= 500
