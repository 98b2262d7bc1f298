-- Non-null references that match no key of the referenced table.
SELECT 'technicians' AS source_table, technician_id AS source_key, 'airport_id' AS ref_column, 'airports' AS target_table, airport_id AS ref_value FROM technicians WHERE airport_id IS NOT NULL AND airport_id NOT IN (SELECT airport_id FROM airports WHERE airport_id IS NOT NULL)
UNION ALL
SELECT 'maintenance_actions' AS source_table, maintenance_id AS source_key, 'engine_id' AS ref_column, 'engines' AS target_table, engine_id AS ref_value FROM maintenance_actions WHERE engine_id IS NOT NULL AND engine_id NOT IN (SELECT engine_id FROM engines WHERE engine_id IS NOT NULL)
UNION ALL
SELECT 'maintenance_actions' AS source_table, maintenance_id AS source_key, 'technician_id' AS ref_column, 'technicians' AS target_table, technician_id AS ref_value FROM maintenance_actions WHERE technician_id IS NOT NULL AND technician_id NOT IN (SELECT technician_id FROM technicians WHERE technician_id IS NOT NULL)
UNION ALL
SELECT 'engine_orders' AS source_table, order_id AS source_key, 'engine_id' AS ref_column, 'engines' AS target_table, engine_id AS ref_value FROM engine_orders WHERE engine_id IS NOT NULL AND engine_id NOT IN (SELECT engine_id FROM engines WHERE engine_id IS NOT NULL)
UNION ALL
SELECT 'engine_orders' AS source_table, order_id AS source_key, 'airport_id' AS ref_column, 'airports' AS target_table, airport_id AS ref_value FROM engine_orders WHERE airport_id IS NOT NULL AND airport_id NOT IN (SELECT airport_id FROM airports WHERE airport_id IS NOT NULL)
UNION ALL
SELECT 'engine_orders' AS source_table, order_id AS source_key, 'product_id' AS ref_column, 'products' AS target_table, product_id AS ref_value FROM engine_orders WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'shipments' AS source_table, shipment_id AS source_key, 'airport_id' AS ref_column, 'airports' AS target_table, airport_id AS ref_value FROM shipments WHERE airport_id IS NOT NULL AND airport_id NOT IN (SELECT airport_id FROM airports WHERE airport_id IS NOT NULL)
UNION ALL
SELECT 'shipments' AS source_table, shipment_id AS source_key, 'engine_id' AS ref_column, 'engines' AS target_table, engine_id AS ref_value FROM shipments WHERE engine_id IS NOT NULL AND engine_id NOT IN (SELECT engine_id FROM engines WHERE engine_id IS NOT NULL)
UNION ALL
SELECT 'shipments' AS source_table, shipment_id AS source_key, 'order_id' AS ref_column, 'engine_orders' AS target_table, order_id AS ref_value FROM shipments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM engine_orders WHERE order_id IS NOT NULL)
