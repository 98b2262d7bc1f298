-- Maintenance actions dated more than a year before 2025-01-06 12:00.
SELECT * FROM maintenance_actions WHERE date::TIMESTAMP < TIMESTAMP '2025-01-06 12:00:00' - INTERVAL 1 YEAR
