WITH placed AS (SELECT order_id, min(order_date)::DATE AS order_date FROM engine_orders GROUP BY order_id)
SELECT p.order_id, p.order_date, count(DISTINCT s.shipment_id) AS shipment_count,
       min(s.shipment_date)::DATE AS first_shipment_date, max(s.shipment_date)::DATE AS last_shipment_date,
       count(s.shipment_id) = 0 AS is_open
FROM placed p LEFT JOIN shipments s ON s.order_id = p.order_id
GROUP BY p.order_id, p.order_date
