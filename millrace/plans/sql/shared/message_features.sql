-- Each meter message with its day and its feature vector for the default run date.
SELECT meter_key, read_time, usage_kwh, user_id, meter_location,
       DATE '1970-01-01' + floor(read_time / 86400)::INTEGER AS read_day,
       if(usage_kwh IS NULL, NULL, [epoch(DATE '2022-12-05'), usage_kwh::DOUBLE]) AS features
FROM $energy_rows
