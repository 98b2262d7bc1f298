-- Box-plot figures per signal column.
WITH v AS (SELECT * FROM (SELECT 't24' AS sensor, CASE WHEN NOT isnan(t24::DOUBLE) THEN t24::DOUBLE END AS v FROM sensor_readings
UNION ALL
SELECT 't30' AS sensor, CASE WHEN NOT isnan(t30::DOUBLE) THEN t30::DOUBLE END AS v FROM sensor_readings
UNION ALL
SELECT 't50' AS sensor, CASE WHEN NOT isnan(t50::DOUBLE) THEN t50::DOUBLE END AS v FROM sensor_readings
UNION ALL
SELECT 'p30' AS sensor, CASE WHEN NOT isnan(p30::DOUBLE) THEN p30::DOUBLE END AS v FROM sensor_readings
UNION ALL
SELECT 'nf' AS sensor, CASE WHEN NOT isnan(nf::DOUBLE) THEN nf::DOUBLE END AS v FROM sensor_readings
UNION ALL
SELECT 'nc' AS sensor, CASE WHEN NOT isnan(nc::DOUBLE) THEN nc::DOUBLE END AS v FROM sensor_readings
UNION ALL
SELECT 'ps30' AS sensor, CASE WHEN NOT isnan(ps30::DOUBLE) THEN ps30::DOUBLE END AS v FROM sensor_readings
UNION ALL
SELECT 'phi' AS sensor, CASE WHEN NOT isnan(phi::DOUBLE) THEN phi::DOUBLE END AS v FROM sensor_readings
UNION ALL
SELECT 'nrf' AS sensor, CASE WHEN NOT isnan(nrf::DOUBLE) THEN nrf::DOUBLE END AS v FROM sensor_readings
UNION ALL
SELECT 'nrc' AS sensor, CASE WHEN NOT isnan(nrc::DOUBLE) THEN nrc::DOUBLE END AS v FROM sensor_readings
UNION ALL
SELECT 'bpr' AS sensor, CASE WHEN NOT isnan(bpr::DOUBLE) THEN bpr::DOUBLE END AS v FROM sensor_readings
UNION ALL
SELECT 'htbleed' AS sensor, CASE WHEN NOT isnan(htbleed::DOUBLE) THEN htbleed::DOUBLE END AS v FROM sensor_readings
UNION ALL
SELECT 'w31' AS sensor, CASE WHEN NOT isnan(w31::DOUBLE) THEN w31::DOUBLE END AS v FROM sensor_readings
UNION ALL
SELECT 'w32' AS sensor, CASE WHEN NOT isnan(w32::DOUBLE) THEN w32::DOUBLE END AS v FROM sensor_readings) x WHERE v IS NOT NULL),
q AS (SELECT sensor, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM v GROUP BY sensor)
SELECT q.sensor, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM v JOIN q USING (sensor) GROUP BY q.sensor, q.q1, q.median, q.q3
