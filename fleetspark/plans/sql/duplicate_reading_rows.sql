-- Every row whose (unit, cycle) key occurs more than once, with the group size.
SELECT r.*, g.group_size FROM sensor_readings r
JOIN (SELECT unit_id, time_in_cycles, count(*) AS group_size FROM sensor_readings
      GROUP BY unit_id, time_in_cycles HAVING count(*) > 1) g USING (unit_id, time_in_cycles)
