-- Violations per unit and sensor with first and last cycle and the unit's rows.
WITH v AS (
SELECT unit_id, time_in_cycles, 'setting_3' AS sensor, setting_3 AS reading FROM sensor_readings WHERE NOT coalesce(setting_3 = 100.0 AND NOT isnan(setting_3), false)
UNION ALL
SELECT unit_id, time_in_cycles, 't2' AS sensor, t2 AS reading FROM sensor_readings WHERE NOT coalesce(t2 = 518.67 AND NOT isnan(t2), false)
UNION ALL
SELECT unit_id, time_in_cycles, 'p2' AS sensor, p2 AS reading FROM sensor_readings WHERE NOT coalesce(p2 = 14.62 AND NOT isnan(p2), false)
UNION ALL
SELECT unit_id, time_in_cycles, 'epr' AS sensor, epr AS reading FROM sensor_readings WHERE NOT coalesce(epr = 1.3 AND NOT isnan(epr), false)
UNION ALL
SELECT unit_id, time_in_cycles, 'farb' AS sensor, farb AS reading FROM sensor_readings WHERE NOT coalesce(farb = 0.03 AND NOT isnan(farb), false)
UNION ALL
SELECT unit_id, time_in_cycles, 'nf_dmd' AS sensor, nf_dmd AS reading FROM sensor_readings WHERE NOT coalesce(nf_dmd = 2388.0 AND NOT isnan(nf_dmd), false)
UNION ALL
SELECT unit_id, time_in_cycles, 'pcrfr_dmd' AS sensor, pcrfr_dmd AS reading FROM sensor_readings WHERE NOT coalesce(pcrfr_dmd = 100.0 AND NOT isnan(pcrfr_dmd), false)
UNION ALL
SELECT unit_id, time_in_cycles, 'p15' AS sensor, p15 AS reading FROM sensor_readings WHERE NOT coalesce(p15 BETWEEN 21.60 AND 21.61 AND NOT isnan(p15), false)
), u AS (SELECT unit_id, count(*) AS unit_rows FROM sensor_readings GROUP BY unit_id)
SELECT v.unit_id, v.sensor, count(*) AS alert_count, min(v.time_in_cycles) AS first_cycle,
       max(v.time_in_cycles) AS last_cycle, max(u.unit_rows) AS unit_rows
FROM v JOIN u USING (unit_id) GROUP BY v.unit_id, v.sensor
