-- Every customer with the lines and orders of its document; purchases without one stand alone.
WITH items AS (%%fct_order_items%%),
api AS (%%fct_api_orders%%),
customers AS (
    SELECT cpf, nome, cidade, estado, segmento FROM (%%dim_customer%%) WHERE cpf IS NOT NULL
    UNION ALL
    SELECT NULL, NULL, NULL, NULL, NULL
    WHERE EXISTS (SELECT 1 FROM items WHERE cliente_cpf IS NULL) OR EXISTS (SELECT 1 FROM api WHERE cliente_cpf IS NULL)
),
i AS (SELECT cliente_cpf, count(*) AS n, sum(receita) AS r, min(data_item) AS lo, max(data_item) AS hi FROM items GROUP BY 1),
a AS (SELECT cliente_cpf, count(*) AS n, sum(receita) AS r, min(data_pedido) AS lo, max(data_pedido) AS hi FROM api GROUP BY 1)
SELECT c.*, coalesce(i.n, 0), CAST(i.r AS DECIMAL(38, 9)), coalesce(a.n, 0), CAST(a.r AS DECIMAL(38, 9)),
    CAST(least(i.lo, a.lo) AS DATE), CAST(greatest(i.hi, a.hi) AS DATE)
FROM customers c
LEFT JOIN i ON i.cliente_cpf IS NOT DISTINCT FROM c.cpf
LEFT JOIN a ON a.cliente_cpf IS NOT DISTINCT FROM c.cpf
