-- Exact total order amount per airport and product.
SELECT airport_id, product_id, sum(order_amount) AS total_order_amount FROM engine_orders GROUP BY airport_id, product_id
