-- Run-to-failure label: the unit's last cycle minus the reading's cycle.
SELECT r.unit_id, r.time_in_cycles, m.last_cycle - r.time_in_cycles AS rul
FROM sensor_readings r JOIN (SELECT unit_id, max(time_in_cycles) AS last_cycle FROM sensor_readings GROUP BY unit_id) m USING (unit_id)
