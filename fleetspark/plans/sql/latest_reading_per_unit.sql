-- Distinct reduced rows at each in-service unit's greatest cycle.
SELECT DISTINCT r.unit_id, time_in_cycles, setting_1, setting_2, t24, t30, t50, p30, nf, nc, ps30, phi, nrf, nrc, bpr, htbleed, w31, w32
FROM sensor_readings_open r
JOIN (SELECT unit_id, max(time_in_cycles) AS last_cycle FROM sensor_readings_open GROUP BY unit_id) m
  ON r.unit_id = m.unit_id AND r.time_in_cycles = m.last_cycle
