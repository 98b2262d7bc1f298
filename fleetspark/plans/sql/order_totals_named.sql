-- Order totals with airport name and product type and maker.
WITH t AS (SELECT airport_id, product_id, count(*) AS order_count, sum(order_amount) AS total_order_amount
           FROM engine_orders GROUP BY airport_id, product_id),
p AS (SELECT DISTINCT product_id, product_type, manufacturer_name FROM products WHERE product_id IS NOT NULL)
SELECT t.airport_id, a.airport_name, t.product_id, p.product_type, p.manufacturer_name, t.order_count, t.total_order_amount
FROM t LEFT JOIN airports a ON a.airport_id = t.airport_id LEFT JOIN p ON p.product_id = t.product_id
