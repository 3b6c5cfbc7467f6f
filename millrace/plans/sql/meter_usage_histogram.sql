WITH usages AS (
    SELECT usage_kwh FROM energy_readings WHERE meter_key = '48207316' AND usage_kwh IS NOT NULL
), span AS (
    SELECT if(min(usage_kwh) = max(usage_kwh), 0.5, 0) AS margin,
           min(usage_kwh) - margin AS low, max(usage_kwh) + margin AS high
    FROM usages
    HAVING count(*) > 0
), bins AS (
    SELECT bin_no, low + (bin_no - 1) * ((high - low) / 100) AS bin_low,
           if(bin_no = 100, high, low + bin_no * ((high - low) / 100)) AS bin_high
    FROM (SELECT *, unnest(range(1, 101))::INTEGER AS bin_no FROM span)
)
SELECT bins.*, count(usage_kwh) AS reading_count
FROM bins LEFT JOIN usages ON usage_kwh >= bin_low AND (usage_kwh < bin_high OR bin_no = 100)
GROUP BY ALL
