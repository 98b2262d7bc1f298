-- Per-unit cycle span, rows, distinct cycles, gaps and repeated keys.
SELECT unit_id, min(time_in_cycles) AS first_cycle, max(time_in_cycles) AS last_cycle,
       sum(n) AS n_rows, count(*) AS n_cycles,
       max(time_in_cycles) - min(time_in_cycles) + 1 - count(*) AS missing_cycles,
       count(*) FILTER (WHERE n > 1) AS repeated_keys
FROM (SELECT unit_id, time_in_cycles, count(*) AS n FROM sensor_readings GROUP BY 1, 2) k
GROUP BY unit_id
