-- Per technician: actions, distinct engines, first and last action date.
SELECT technician_id, count(*) AS actions, count(DISTINCT engine_id) AS engines,
       min(date) AS first_action_date, max(date) AS last_action_date
FROM maintenance_actions GROUP BY technician_id
