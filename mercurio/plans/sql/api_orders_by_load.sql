-- Typed API orders of every pull, one row per (dt, pedido_id).
WITH objs AS (
    SELECT DISTINCT p.dt, CAST(o AS VARCHAR) AS o
    FROM landed_api_pages p, unnest(CAST(json_extract(p.body, '$.data') AS JSON[])) AS u(o)
    WHERE json_valid(p.body) AND json_type(p.body, '$.data') = 'ARRAY'
),
typed AS (
    SELECT dt,
        CASE WHEN json_type(o, '$.pedido_id') IN ('BIGINT', 'UBIGINT') THEN CAST(o ->> '$.pedido_id' AS BIGINT) END AS pedido_id,
        CASE WHEN json_type(o, '$.cliente_id') IN ('BIGINT', 'UBIGINT') THEN CAST(o ->> '$.cliente_id' AS BIGINT) END AS cliente_id,
        CASE WHEN json_type(o, '$.produto_id') IN ('BIGINT', 'UBIGINT') THEN CAST(o ->> '$.produto_id' AS BIGINT) END AS produto_id,
        o ->> '$.data_pedido' AS data_pedido_raw,
        o ->> '$.updated_at' AS updated_at_raw,
        o ->> '$.status' AS status,
        CASE WHEN json_type(o, '$.quantidade') IN ('BIGINT', 'UBIGINT') THEN CAST(o ->> '$.quantidade' AS BIGINT) END AS quantidade,
        CASE
            WHEN json_type(o, '$.valor_unitario') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(o ->> '$.valor_unitario' AS DOUBLE)
            WHEN json_type(o, '$.valor_unitario') = 'VARCHAR' THEN TRY_CAST(replace(regexp_extract(o ->> '$.valor_unitario', '[-+]?\d+([.,]\d+)?'), ',', '.') AS DOUBLE)
        END AS valor_unitario_raw
    FROM objs
)
SELECT dt, pedido_id, cliente_id, produto_id,
    coalesce(
        CASE WHEN regexp_full_match(data_pedido_raw, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?') THEN TRY_CAST(data_pedido_raw AS TIMESTAMP) END,
        CASE WHEN regexp_full_match(data_pedido_raw, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(data_pedido_raw, '%d/%m/%Y') END
    ) AS data_pedido,
    CASE WHEN regexp_full_match(updated_at_raw, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?') THEN TRY_CAST(updated_at_raw AS TIMESTAMP) END AS updated_at,
    status, quantidade, CAST(valor_unitario_raw AS DECIMAL(24, 9)) AS valor_unitario
FROM typed
