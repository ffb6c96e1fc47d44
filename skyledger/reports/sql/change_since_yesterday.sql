-- uses: series_readings
WITH measured AS (SELECT id, city_name, t, temperature FROM series_readings WHERE temperature IS NOT NULL)
SELECT a.id, a.temperature, b.id AS previous_id, b.temperature AS previous_temperature,
       a.temperature - b.temperature AS temperature_change
FROM measured AS a
LEFT JOIN measured AS b
       ON a.city_name = b.city_name AND b.t BETWEEN a.t - INTERVAL 1470 MINUTE AND a.t - INTERVAL 1410 MINUTE
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY abs(epoch_us(a.t) - epoch_us(b.t) - 86400000000), b.t, b.id) = 1
