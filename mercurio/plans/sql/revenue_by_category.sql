-- Daily order-line revenue per product category.
WITH f AS (%%fct_order_items%%),
cats AS (SELECT DISTINCT produto_id, coalesce(categoria, 'Não informado') AS categoria FROM (%%stg_products%%))
SELECT CAST(f.data_item AS DATE) AS data, coalesce(c.categoria, 'Não informado') AS categoria,
    count(*) AS linhas, CAST(sum(f.receita) AS DECIMAL(38, 9)) AS receita,
    CAST(sum(coalesce(f.quantidade, 0)) AS BIGINT) AS quantidade, count(DISTINCT f.produto_id) AS produtos
FROM f LEFT JOIN cats c ON f.produto_id = c.produto_id
GROUP BY 1, 2
