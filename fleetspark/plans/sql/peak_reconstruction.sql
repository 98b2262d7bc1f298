-- Peak reconstruction of each unit's signals (reference mirror bin n-1-p).
WITH pc0 AS (SELECT unit_id, time_in_cycles, avg(t24) AS t24, avg(t30) AS t30, avg(t50) AS t50, avg(p30) AS p30, avg(nf) AS nf, avg(nc) AS nc, avg(ps30) AS ps30, avg(phi) AS phi, avg(nrf) AS nrf, avg(nrc) AS nrc, avg(bpr) AS bpr, avg(htbleed) AS htbleed, avg(w31) AS w31, avg(w32) AS w32 FROM (SELECT DISTINCT * FROM sensor_readings) d GROUP BY unit_id, time_in_cycles),
pc AS (SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY time_in_cycles) - 1 AS t,
              count(*) OVER (PARTITION BY unit_id) AS n FROM pc0),
x AS (SELECT unit_id, time_in_cycles, t, n, 't24' AS sensor, t24 AS x FROM pc
UNION ALL
SELECT unit_id, time_in_cycles, t, n, 't30' AS sensor, t30 AS x FROM pc
UNION ALL
SELECT unit_id, time_in_cycles, t, n, 't50' AS sensor, t50 AS x FROM pc
UNION ALL
SELECT unit_id, time_in_cycles, t, n, 'p30' AS sensor, p30 AS x FROM pc
UNION ALL
SELECT unit_id, time_in_cycles, t, n, 'nf' AS sensor, nf AS x FROM pc
UNION ALL
SELECT unit_id, time_in_cycles, t, n, 'nc' AS sensor, nc AS x FROM pc
UNION ALL
SELECT unit_id, time_in_cycles, t, n, 'ps30' AS sensor, ps30 AS x FROM pc
UNION ALL
SELECT unit_id, time_in_cycles, t, n, 'phi' AS sensor, phi AS x FROM pc
UNION ALL
SELECT unit_id, time_in_cycles, t, n, 'nrf' AS sensor, nrf AS x FROM pc
UNION ALL
SELECT unit_id, time_in_cycles, t, n, 'nrc' AS sensor, nrc AS x FROM pc
UNION ALL
SELECT unit_id, time_in_cycles, t, n, 'bpr' AS sensor, bpr AS x FROM pc
UNION ALL
SELECT unit_id, time_in_cycles, t, n, 'htbleed' AS sensor, htbleed AS x FROM pc
UNION ALL
SELECT unit_id, time_in_cycles, t, n, 'w31' AS sensor, w31 AS x FROM pc
UNION ALL
SELECT unit_id, time_in_cycles, t, n, 'w32' AS sensor, w32 AS x FROM pc),
bad AS (SELECT unit_id, sensor, bool_or(x IS NULL OR isnan(x)) AS missing FROM x GROUP BY unit_id, sensor),
k AS (SELECT DISTINCT unit_id, n, range AS k FROM (SELECT DISTINCT unit_id, n FROM pc) u, range(u.n) WHERE true),
f AS (SELECT x.unit_id, x.sensor, k.n, k.k,
             sum(x.x * cos(2 * pi() * k.k * x.t / k.n)) AS re, -sum(x.x * sin(2 * pi() * k.k * x.t / k.n)) AS im
      FROM x JOIN k ON x.unit_id = k.unit_id GROUP BY x.unit_id, x.sensor, k.n, k.k),
fm AS (SELECT f.*, CASE WHEN b.missing THEN NULL ELSE sqrt(re * re + im * im) END AS magnitude
       FROM f JOIN bad b USING (unit_id, sensor)),
runs0 AS (SELECT *, CASE WHEN lag(m) OVER w IS NOT NULL AND lag(m) OVER w = m THEN 0 ELSE 1 END AS brk
            FROM (SELECT unit_id, sensor, k, sqrt(re * re + im * im) AS m FROM f WHERE k < n // 2) s WINDOW w AS (PARTITION BY unit_id, sensor ORDER BY k)),
runs1 AS (SELECT *, sum(brk) OVER (PARTITION BY unit_id, sensor ORDER BY k) AS run FROM runs0),
runs AS (SELECT unit_id, sensor, run, min(k) AS first_k, max(k) AS last_k, any_value(m) AS m FROM runs1 GROUP BY 1, 2, 3),
pk AS (SELECT unit_id, sensor, (first_k + last_k) // 2 AS p FROM (
         SELECT *, lag(m) OVER w AS prev_m, lead(m) OVER w AS next_m FROM runs
         WINDOW w AS (PARTITION BY unit_id, sensor ORDER BY run)) z
       WHERE prev_m IS NOT NULL AND next_m IS NOT NULL AND m > prev_m AND m > next_m),
kept AS (SELECT f.unit_id, f.sensor, f.n, f.k, f.re, f.im FROM f JOIN pk ON f.unit_id = pk.unit_id AND f.sensor = pk.sensor AND f.k = pk.p
         UNION ALL
         SELECT f.unit_id, f.sensor, f.n, f.n - 1 - f.k, f.re, -f.im FROM f JOIN pk ON f.unit_id = pk.unit_id AND f.sensor = pk.sensor AND f.k = pk.p),
rec AS (SELECT x.unit_id, x.sensor, x.time_in_cycles,
               CASE WHEN b.missing THEN NULL
                    ELSE coalesce(sum(kept.re * cos(2 * pi() * kept.k * x.t / x.n) - kept.im * sin(2 * pi() * kept.k * x.t / x.n)), 0) / x.n END AS v
        FROM x JOIN bad b USING (unit_id, sensor)
        LEFT JOIN kept ON kept.unit_id = x.unit_id AND kept.sensor = x.sensor
        GROUP BY x.unit_id, x.sensor, x.time_in_cycles, x.t, x.n, b.missing)
SELECT unit_id, time_in_cycles, max(v) FILTER (WHERE sensor = 't24') AS peak_recon_t24, max(v) FILTER (WHERE sensor = 't30') AS peak_recon_t30, max(v) FILTER (WHERE sensor = 't50') AS peak_recon_t50, max(v) FILTER (WHERE sensor = 'p30') AS peak_recon_p30, max(v) FILTER (WHERE sensor = 'nf') AS peak_recon_nf, max(v) FILTER (WHERE sensor = 'nc') AS peak_recon_nc, max(v) FILTER (WHERE sensor = 'ps30') AS peak_recon_ps30, max(v) FILTER (WHERE sensor = 'phi') AS peak_recon_phi, max(v) FILTER (WHERE sensor = 'nrf') AS peak_recon_nrf, max(v) FILTER (WHERE sensor = 'nrc') AS peak_recon_nrc, max(v) FILTER (WHERE sensor = 'bpr') AS peak_recon_bpr, max(v) FILTER (WHERE sensor = 'htbleed') AS peak_recon_htbleed, max(v) FILTER (WHERE sensor = 'w31') AS peak_recon_w31, max(v) FILTER (WHERE sensor = 'w32') AS peak_recon_w32 FROM rec GROUP BY unit_id, time_in_cycles
