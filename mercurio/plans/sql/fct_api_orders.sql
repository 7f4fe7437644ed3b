-- API order fact over the merged state, flagged against the newest registers.
WITH bridge AS (SELECT DISTINCT cliente_id, cpf FROM raw_clientes WHERE dt = (SELECT max(dt) FROM raw_clientes)),
prod AS (SELECT DISTINCT produto_id FROM raw_produtos WHERE dt = (SELECT max(dt) FROM raw_produtos))
SELECT s.pedido_id, b.cpf AS cliente_cpf, s.produto_id, s.data_pedido, s.updated_at, s.status, s.quantidade,
    s.valor_unitario,
    CAST(CAST(coalesce(s.quantidade, 0) AS DECIMAL(13, 0)) * s.valor_unitario AS DECIMAL(38, 9)) AS receita,
    b.cliente_id IS NOT NULL AS fk_cliente_valido, p.produto_id IS NOT NULL AS fk_produto_valido,
    s.quantidade IS NOT NULL AS quantidade_valida
FROM (%%stg_api_orders_incremental%%) s
LEFT JOIN bridge b ON s.cliente_id = b.cliente_id
LEFT JOIN prod p ON s.produto_id = p.produto_id
