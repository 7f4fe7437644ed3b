-- Invalid customer or product share of the order-line state above 5%.
WITH s AS (%%stg_order_items_incremental%%),
agg AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE NOT fk_cliente_valido) AS c,
        count(*) FILTER (WHERE NOT fk_produto_valido) AS p FROM s
),
m AS (
    SELECT 'fk_cliente_invalido' AS metrica, CAST((20000 * c + n) // (2 * n) AS DOUBLE) / 100 AS taxa_pct FROM agg WHERE n > 0
    UNION ALL
    SELECT 'fk_produto_invalido', CAST((20000 * p + n) // (2 * n) AS DOUBLE) / 100 FROM agg WHERE n > 0
)
SELECT metrica, taxa_pct FROM m WHERE taxa_pct > 5.0
