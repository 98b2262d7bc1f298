-- Per engine: maintenance actions and latest date, orders and total amount, shipments.
WITH a AS (SELECT engine_id, count(*) AS maintenance_actions, max(date) AS last_maintenance_date FROM maintenance_actions GROUP BY engine_id),
o AS (SELECT engine_id, count(*) AS orders, sum(order_amount) AS order_amount FROM engine_orders GROUP BY engine_id),
s AS (SELECT engine_id, count(*) AS shipments FROM shipments GROUP BY engine_id),
k AS (SELECT engine_id FROM a UNION SELECT engine_id FROM o UNION SELECT engine_id FROM s)
SELECT k.engine_id, coalesce(a.maintenance_actions, 0) AS maintenance_actions, a.last_maintenance_date,
       coalesce(o.orders, 0) AS orders, o.order_amount, coalesce(s.shipments, 0) AS shipments
FROM k LEFT JOIN a ON a.engine_id IS NOT DISTINCT FROM k.engine_id
LEFT JOIN o ON o.engine_id IS NOT DISTINCT FROM k.engine_id
LEFT JOIN s ON s.engine_id IS NOT DISTINCT FROM k.engine_id
