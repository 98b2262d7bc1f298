-- In-service label from the truth table, joined by unit.
SELECT r.unit_id, r.time_in_cycles, m.last_cycle + t.rul - r.time_in_cycles AS rul
FROM sensor_readings_open r JOIN (SELECT unit_id, max(time_in_cycles) AS last_cycle FROM sensor_readings_open GROUP BY unit_id) m USING (unit_id)
LEFT JOIN rul_truth t USING (unit_id)
