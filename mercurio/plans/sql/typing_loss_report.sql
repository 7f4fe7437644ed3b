-- Values that typing turned into NULL in the newest loads.
WITH cust AS (SELECT * FROM raw_clientes WHERE dt = (SELECT max(dt) FROM raw_clientes)),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY cpf
        ORDER BY (CAST(nome IS NOT NULL AS INT) + CAST(email IS NOT NULL AS INT) + CAST(cidade IS NOT NULL AS INT)
                  + CAST(estado IS NOT NULL AS INT) + CAST(data_cadastro IS NOT NULL AS INT) + CAST(segmento IS NOT NULL AS INT)) DESC,
                 data_cadastro DESC NULLS LAST, cliente_id ASC NULLS LAST,
                 nome ASC NULLS FIRST, email ASC NULLS FIRST, cidade ASC NULLS FIRST,
                 estado ASC NULLS FIRST, segmento ASC NULLS FIRST) AS rn
    FROM cust
),
best AS (SELECT * FROM ranked WHERE rn = 1),
prod AS (SELECT * FROM raw_produtos WHERE dt = (SELECT max(dt) FROM raw_produtos)),
items AS (SELECT * FROM raw_itens_pedido WHERE dt = (SELECT max(dt) FROM raw_itens_pedido)),
objs AS (
    SELECT CAST(o AS VARCHAR) AS o
    FROM landed_api_pages p, unnest(CAST(json_extract(p.body, '$.data') AS JSON[])) AS u(o)
    WHERE p.dt = (SELECT max(dt) FROM landed_api_pages) AND json_valid(p.body) AND json_type(p.body, '$.data') = 'ARRAY'
),
iso AS (SELECT '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?' AS p),
m AS (
    SELECT 'clientes' AS source, 'data_cadastro' AS column_name, count(data_cadastro) AS raw_non_null,
        count(*) FILTER (WHERE data_cadastro IS NOT NULL AND NOT (regexp_full_match(data_cadastro, '\d{4}-\d{1,2}-\d{1,2}') AND TRY_CAST(data_cadastro AS DATE) IS NOT NULL)) AS lost
    FROM best
    UNION ALL
    SELECT 'produtos', 'preco_tabela', count(preco_tabela),
        count(*) FILTER (WHERE preco_tabela IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(preco_tabela, '[-+]?\d+(?:[.,]\d+)?'), '') AS DECIMAL(24, 9)) IS NULL)
    FROM prod
    UNION ALL
    SELECT 'produtos', 'ativo', count(ativo), count(*) FILTER (WHERE ativo IS NOT NULL AND ativo NOT IN ('1', 'S', '0', 'N')) FROM prod
    UNION ALL
    SELECT 'itens_pedido', 'data_item', count(data_item),
        count(*) FILTER (WHERE data_item IS NOT NULL AND NOT coalesce(regexp_full_match(data_item, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?') AND TRY_CAST(data_item AS TIMESTAMP) IS NOT NULL, false))
    FROM items
    UNION ALL
    SELECT 'itens_pedido', 'valor_unitario', count(valor_unitario),
        count(*) FILTER (WHERE valor_unitario IS NOT NULL AND TRY_CAST(valor_unitario AS DECIMAL(24, 9)) IS NULL) FROM items
    UNION ALL
    SELECT 'pedidos_api', 'data_pedido', count(*) FILTER (WHERE json_type(o, '$.data_pedido') NOT IN ('NULL')),
        count(*) FILTER (WHERE json_type(o, '$.data_pedido') NOT IN ('NULL') AND NOT coalesce(
            (regexp_full_match(o ->> '$.data_pedido', (SELECT p FROM iso)) AND TRY_CAST(o ->> '$.data_pedido' AS TIMESTAMP) IS NOT NULL)
            OR (regexp_full_match(o ->> '$.data_pedido', '\d{1,2}/\d{1,2}/\d{4}') AND try_strptime(o ->> '$.data_pedido', '%d/%m/%Y') IS NOT NULL), false))
    FROM objs
    UNION ALL
    SELECT 'pedidos_api', 'updated_at', count(*) FILTER (WHERE json_type(o, '$.updated_at') NOT IN ('NULL')),
        count(*) FILTER (WHERE json_type(o, '$.updated_at') NOT IN ('NULL') AND NOT coalesce(
            regexp_full_match(o ->> '$.updated_at', (SELECT p FROM iso)) AND TRY_CAST(o ->> '$.updated_at' AS TIMESTAMP) IS NOT NULL, false))
    FROM objs
    UNION ALL
    SELECT 'pedidos_api', 'valor_unitario', count(*) FILTER (WHERE json_type(o, '$.valor_unitario') NOT IN ('NULL')),
        count(*) FILTER (WHERE json_type(o, '$.valor_unitario') NOT IN ('NULL') AND NOT (
            json_type(o, '$.valor_unitario') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR (json_type(o, '$.valor_unitario') = 'VARCHAR' AND regexp_matches(o ->> '$.valor_unitario', '\d'))))
    FROM objs
    UNION ALL
    SELECT 'pedidos_api', 'quantidade', count(*) FILTER (WHERE json_type(o, '$.quantidade') NOT IN ('NULL')),
        count(*) FILTER (WHERE json_type(o, '$.quantidade') NOT IN ('NULL', 'BIGINT', 'UBIGINT'))
    FROM objs
)
SELECT source, column_name, CAST(raw_non_null AS BIGINT) AS raw_non_null, CAST(lost AS BIGINT) AS lost,
    CASE WHEN raw_non_null > 0 THEN CAST((20000 * lost + raw_non_null) // (2 * raw_non_null) AS DOUBLE) / 100 END AS lost_pct
FROM m
