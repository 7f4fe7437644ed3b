-- Order-line fact over the merged state.
SELECT item_id, pedido_id, cliente_cpf, produto_id, data_item, quantidade, valor_unitario,
    CAST(CAST(coalesce(quantidade, 0) AS DECIMAL(13, 0)) * valor_unitario AS DECIMAL(38, 9)) AS receita,
    fk_cliente_valido, fk_produto_valido, quantidade_valida
FROM (%%stg_order_items_incremental%%)
