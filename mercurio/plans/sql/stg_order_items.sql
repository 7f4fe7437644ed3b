-- Typed and flagged order lines of the newest load.
WITH bridge AS (
    SELECT DISTINCT cliente_id, cpf FROM raw_clientes WHERE dt = (SELECT max(dt) FROM raw_clientes)
),
prod AS (
    SELECT produto_id FROM raw_produtos WHERE dt = (SELECT max(dt) FROM raw_produtos)
)
SELECT i.item_id, i.pedido_id, i.cliente_id, i.produto_id,
    CASE WHEN regexp_full_match(i.data_item, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?') THEN TRY_CAST(i.data_item AS TIMESTAMP) END AS data_item,
    i.quantidade, CAST(i.valor_unitario AS DECIMAL(24, 9)) AS valor_unitario,
    b.cpf AS cliente_cpf, b.cliente_id IS NOT NULL AS fk_cliente_valido,
    p.produto_id IS NOT NULL AS fk_produto_valido, i.quantidade IS NOT NULL AS quantidade_valida
FROM raw_itens_pedido i
LEFT JOIN bridge b ON i.cliente_id = b.cliente_id
LEFT JOIN prod p ON i.produto_id = p.produto_id
WHERE i.dt = (SELECT max(dt) FROM raw_itens_pedido)
