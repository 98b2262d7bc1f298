-- Actions and latest date per technician and engine.
SELECT technician_id, engine_id, count(*) AS total_actions, max(date) AS last_maintenance_date
FROM maintenance_actions GROUP BY technician_id, engine_id
