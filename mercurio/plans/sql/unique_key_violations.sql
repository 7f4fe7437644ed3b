-- Repeated non-NULL key values in the nine keyed outputs.
SELECT 'stg_customers' AS model, 'cpf' AS column_name, CAST(cpf AS VARCHAR) AS value, count(*) AS rows
FROM (%%stg_customers%%) WHERE cpf IS NOT NULL GROUP BY cpf HAVING count(*) > 1
UNION ALL
SELECT 'stg_products' AS model, 'produto_id' AS column_name, CAST(produto_id AS VARCHAR) AS value, count(*) AS rows
FROM (%%stg_products%%) WHERE produto_id IS NOT NULL GROUP BY produto_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_order_items_incremental' AS model, 'item_id' AS column_name, CAST(item_id AS VARCHAR) AS value, count(*) AS rows
FROM (%%stg_order_items_incremental%%) WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_api_orders_incremental' AS model, 'pedido_id' AS column_name, CAST(pedido_id AS VARCHAR) AS value, count(*) AS rows
FROM (%%stg_api_orders_incremental%%) WHERE pedido_id IS NOT NULL GROUP BY pedido_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_customer' AS model, 'cpf' AS column_name, CAST(cpf AS VARCHAR) AS value, count(*) AS rows
FROM (%%dim_customer%%) WHERE cpf IS NOT NULL GROUP BY cpf HAVING count(*) > 1
UNION ALL
SELECT 'dim_product' AS model, 'produto_id' AS column_name, CAST(produto_id AS VARCHAR) AS value, count(*) AS rows
FROM (%%dim_product%%) WHERE produto_id IS NOT NULL GROUP BY produto_id HAVING count(*) > 1
UNION ALL
SELECT 'fct_api_orders' AS model, 'pedido_id' AS column_name, CAST(pedido_id AS VARCHAR) AS value, count(*) AS rows
FROM (%%fct_api_orders%%) WHERE pedido_id IS NOT NULL GROUP BY pedido_id HAVING count(*) > 1
UNION ALL
SELECT 'fct_order_items' AS model, 'item_id' AS column_name, CAST(item_id AS VARCHAR) AS value, count(*) AS rows
FROM (%%fct_order_items%%) WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1
UNION ALL
SELECT 'customer_history_scd2' AS model, 'scd_id' AS column_name, CAST(scd_id AS VARCHAR) AS value, count(*) AS rows
FROM (%%customer_history_scd2%%) WHERE scd_id IS NOT NULL GROUP BY scd_id HAVING count(*) > 1
