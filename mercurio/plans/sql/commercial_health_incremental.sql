-- The mart over keyed state after every load.
WITH cust AS (
    SELECT DISTINCT cliente_id FROM raw_clientes
    WHERE dt = (SELECT max(dt) FROM raw_clientes) AND cliente_id IS NOT NULL
),
prod AS (
    SELECT DISTINCT produto_id FROM raw_produtos
    WHERE dt = (SELECT max(dt) FROM raw_produtos) AND produto_id IS NOT NULL
),
api_day AS (
    SELECT CAST(a.data_pedido AS DATE) AS data, count(*) AS n,
        CAST(sum(CAST(coalesce(a.quantidade, 0) AS DECIMAL(13, 0)) * a.valor_unitario) AS DECIMAL(38, 9)) AS receita,
        count(c.cliente_id) AS cli, count(p.produto_id) AS pro
    FROM (%%stg_api_orders_incremental%%) a
    LEFT JOIN cust c ON a.cliente_id = c.cliente_id LEFT JOIN prod p ON a.produto_id = p.produto_id
    GROUP BY 1
),
item_day AS (
    SELECT CAST(data_item AS DATE) AS data, count(*) AS n,
        CAST(sum(CAST(coalesce(quantidade, 0) AS DECIMAL(13, 0)) * valor_unitario) AS DECIMAL(38, 9)) AS receita,
        count(*) FILTER (WHERE fk_cliente_valido) AS cli, count(*) FILTER (WHERE fk_produto_valido) AS pro
    FROM (%%stg_order_items_incremental%%)
    GROUP BY 1
)
SELECT
    coalesce(a.data, i.data) AS data,
    CAST(a.n AS BIGINT) AS pedidos_api_count, a.receita AS receita_api,
    CAST((20000 * a.cli + a.n) // (2 * a.n) AS DOUBLE) / 100 AS pct_fk_cliente_valida_api,
    CAST((20000 * a.pro + a.n) // (2 * a.n) AS DOUBLE) / 100 AS pct_fk_produto_valida_api,
    CAST(i.n AS BIGINT) AS itens_pedido_count, i.receita AS receita_itens_pedido,
    CAST((20000 * i.cli + i.n) // (2 * i.n) AS DOUBLE) / 100 AS pct_fk_cliente_valida_itens,
    CAST((20000 * i.pro + i.n) // (2 * i.n) AS DOUBLE) / 100 AS pct_fk_produto_valida_itens
FROM api_day a FULL OUTER JOIN item_day i ON a.data = i.data
