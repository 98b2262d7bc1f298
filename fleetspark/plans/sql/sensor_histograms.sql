-- Ten equal-width bins per signal between its min and max.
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
r0 AS (SELECT sensor, min(v) AS lo, max(v) AS hi FROM v GROUP BY sensor),
r AS (SELECT sensor, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM r0),
b AS (SELECT v.sensor, least(floor((v.v - r.lo) * 10 / (r.hi - r.lo)), 9)::INTEGER AS bin FROM v JOIN r USING (sensor)),
c AS (SELECT sensor, bin, count(*) AS cnt FROM b GROUP BY 1, 2),
g AS (SELECT sensor, lo, hi, range::INTEGER AS bin FROM r, range(10))
SELECT g.sensor, g.bin, g.lo + g.bin * (g.hi - g.lo) / 10 AS lower, g.lo + (g.bin + 1) * (g.hi - g.lo) / 10 AS upper,
       coalesce(c.cnt, 0) AS count
FROM g LEFT JOIN c USING (sensor, bin)
