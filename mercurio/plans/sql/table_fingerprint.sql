-- Row count, XOR and sum of a per-row hash for each published table.
SELECT 'dim_customer' AS table_name, count(*) AS rows, coalesce(bit_xor(h), 0) AS xor_checksum,
    CAST(coalesce(sum(CAST(h AS HUGEINT)), 0) AS DECIMAL(38, 0)) AS sum_checksum
FROM (SELECT CAST(('0x' || left(md5(CASE WHEN cpf IS NULL THEN 'N' ELSE 'V' || length(CAST(cpf AS VARCHAR)) || ':' || CAST(cpf AS VARCHAR) END || CASE WHEN cliente_id IS NULL THEN 'N' ELSE 'V' || length(CAST(cliente_id AS VARCHAR)) || ':' || CAST(cliente_id AS VARCHAR) END || CASE WHEN nome IS NULL THEN 'N' ELSE 'V' || length(CAST(nome AS VARCHAR)) || ':' || CAST(nome AS VARCHAR) END || CASE WHEN email IS NULL THEN 'N' ELSE 'V' || length(CAST(email AS VARCHAR)) || ':' || CAST(email AS VARCHAR) END || CASE WHEN cidade IS NULL THEN 'N' ELSE 'V' || length(CAST(cidade AS VARCHAR)) || ':' || CAST(cidade AS VARCHAR) END || CASE WHEN estado IS NULL THEN 'N' ELSE 'V' || length(CAST(estado AS VARCHAR)) || ':' || CAST(estado AS VARCHAR) END || CASE WHEN data_cadastro IS NULL THEN 'N' ELSE 'V' || length(strftime(data_cadastro, '%Y-%m-%d')) || ':' || strftime(data_cadastro, '%Y-%m-%d') END || CASE WHEN segmento IS NULL THEN 'N' ELSE 'V' || length(CAST(segmento AS VARCHAR)) || ':' || CAST(segmento AS VARCHAR) END), 15)) AS BIGINT) AS h FROM (%%dim_customer%%))
UNION ALL
SELECT 'dim_product' AS table_name, count(*) AS rows, coalesce(bit_xor(h), 0) AS xor_checksum,
    CAST(coalesce(sum(CAST(h AS HUGEINT)), 0) AS DECIMAL(38, 0)) AS sum_checksum
FROM (SELECT CAST(('0x' || left(md5(CASE WHEN produto_id IS NULL THEN 'N' ELSE 'V' || length(CAST(produto_id AS VARCHAR)) || ':' || CAST(produto_id AS VARCHAR) END || CASE WHEN nome_produto IS NULL THEN 'N' ELSE 'V' || length(CAST(nome_produto AS VARCHAR)) || ':' || CAST(nome_produto AS VARCHAR) END || CASE WHEN categoria IS NULL THEN 'N' ELSE 'V' || length(CAST(categoria AS VARCHAR)) || ':' || CAST(categoria AS VARCHAR) END || CASE WHEN preco_tabela IS NULL THEN 'N' ELSE 'V' || length(CAST(preco_tabela AS VARCHAR)) || ':' || CAST(preco_tabela AS VARCHAR) END || CASE WHEN ativo IS NULL THEN 'N' ELSE 'V' || length(CASE WHEN ativo THEN 'true' ELSE 'false' END) || ':' || CASE WHEN ativo THEN 'true' ELSE 'false' END END || CASE WHEN status_ativo IS NULL THEN 'N' ELSE 'V' || length(CAST(status_ativo AS VARCHAR)) || ':' || CAST(status_ativo AS VARCHAR) END), 15)) AS BIGINT) AS h FROM (%%dim_product%%))
UNION ALL
SELECT 'fct_order_items' AS table_name, count(*) AS rows, coalesce(bit_xor(h), 0) AS xor_checksum,
    CAST(coalesce(sum(CAST(h AS HUGEINT)), 0) AS DECIMAL(38, 0)) AS sum_checksum
FROM (SELECT CAST(('0x' || left(md5(CASE WHEN item_id IS NULL THEN 'N' ELSE 'V' || length(CAST(item_id AS VARCHAR)) || ':' || CAST(item_id AS VARCHAR) END || CASE WHEN pedido_id IS NULL THEN 'N' ELSE 'V' || length(CAST(pedido_id AS VARCHAR)) || ':' || CAST(pedido_id AS VARCHAR) END || CASE WHEN cliente_cpf IS NULL THEN 'N' ELSE 'V' || length(CAST(cliente_cpf AS VARCHAR)) || ':' || CAST(cliente_cpf AS VARCHAR) END || CASE WHEN produto_id IS NULL THEN 'N' ELSE 'V' || length(CAST(produto_id AS VARCHAR)) || ':' || CAST(produto_id AS VARCHAR) END || CASE WHEN data_item IS NULL THEN 'N' ELSE 'V' || length(strftime(data_item, '%Y-%m-%d %H:%M:%S.%f')) || ':' || strftime(data_item, '%Y-%m-%d %H:%M:%S.%f') END || CASE WHEN quantidade IS NULL THEN 'N' ELSE 'V' || length(CAST(quantidade AS VARCHAR)) || ':' || CAST(quantidade AS VARCHAR) END || CASE WHEN valor_unitario IS NULL THEN 'N' ELSE 'V' || length(CAST(valor_unitario AS VARCHAR)) || ':' || CAST(valor_unitario AS VARCHAR) END || CASE WHEN receita IS NULL THEN 'N' ELSE 'V' || length(CAST(receita AS VARCHAR)) || ':' || CAST(receita AS VARCHAR) END || CASE WHEN fk_cliente_valido IS NULL THEN 'N' ELSE 'V' || length(CASE WHEN fk_cliente_valido THEN 'true' ELSE 'false' END) || ':' || CASE WHEN fk_cliente_valido THEN 'true' ELSE 'false' END END || CASE WHEN fk_produto_valido IS NULL THEN 'N' ELSE 'V' || length(CASE WHEN fk_produto_valido THEN 'true' ELSE 'false' END) || ':' || CASE WHEN fk_produto_valido THEN 'true' ELSE 'false' END END || CASE WHEN quantidade_valida IS NULL THEN 'N' ELSE 'V' || length(CASE WHEN quantidade_valida THEN 'true' ELSE 'false' END) || ':' || CASE WHEN quantidade_valida THEN 'true' ELSE 'false' END END), 15)) AS BIGINT) AS h FROM (%%fct_order_items%%))
UNION ALL
SELECT 'fct_api_orders' AS table_name, count(*) AS rows, coalesce(bit_xor(h), 0) AS xor_checksum,
    CAST(coalesce(sum(CAST(h AS HUGEINT)), 0) AS DECIMAL(38, 0)) AS sum_checksum
FROM (SELECT CAST(('0x' || left(md5(CASE WHEN pedido_id IS NULL THEN 'N' ELSE 'V' || length(CAST(pedido_id AS VARCHAR)) || ':' || CAST(pedido_id AS VARCHAR) END || CASE WHEN cliente_cpf IS NULL THEN 'N' ELSE 'V' || length(CAST(cliente_cpf AS VARCHAR)) || ':' || CAST(cliente_cpf AS VARCHAR) END || CASE WHEN produto_id IS NULL THEN 'N' ELSE 'V' || length(CAST(produto_id AS VARCHAR)) || ':' || CAST(produto_id AS VARCHAR) END || CASE WHEN data_pedido IS NULL THEN 'N' ELSE 'V' || length(strftime(data_pedido, '%Y-%m-%d %H:%M:%S.%f')) || ':' || strftime(data_pedido, '%Y-%m-%d %H:%M:%S.%f') END || CASE WHEN updated_at IS NULL THEN 'N' ELSE 'V' || length(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')) || ':' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') END || CASE WHEN status IS NULL THEN 'N' ELSE 'V' || length(CAST(status AS VARCHAR)) || ':' || CAST(status AS VARCHAR) END || CASE WHEN quantidade IS NULL THEN 'N' ELSE 'V' || length(CAST(quantidade AS VARCHAR)) || ':' || CAST(quantidade AS VARCHAR) END || CASE WHEN valor_unitario IS NULL THEN 'N' ELSE 'V' || length(CAST(valor_unitario AS VARCHAR)) || ':' || CAST(valor_unitario AS VARCHAR) END || CASE WHEN receita IS NULL THEN 'N' ELSE 'V' || length(CAST(receita AS VARCHAR)) || ':' || CAST(receita AS VARCHAR) END || CASE WHEN fk_cliente_valido IS NULL THEN 'N' ELSE 'V' || length(CASE WHEN fk_cliente_valido THEN 'true' ELSE 'false' END) || ':' || CASE WHEN fk_cliente_valido THEN 'true' ELSE 'false' END END || CASE WHEN fk_produto_valido IS NULL THEN 'N' ELSE 'V' || length(CASE WHEN fk_produto_valido THEN 'true' ELSE 'false' END) || ':' || CASE WHEN fk_produto_valido THEN 'true' ELSE 'false' END END || CASE WHEN quantidade_valida IS NULL THEN 'N' ELSE 'V' || length(CASE WHEN quantidade_valida THEN 'true' ELSE 'false' END) || ':' || CASE WHEN quantidade_valida THEN 'true' ELSE 'false' END END), 15)) AS BIGINT) AS h FROM (%%fct_api_orders%%))
UNION ALL
SELECT 'commercial_health_incremental' AS table_name, count(*) AS rows, coalesce(bit_xor(h), 0) AS xor_checksum,
    CAST(coalesce(sum(CAST(h AS HUGEINT)), 0) AS DECIMAL(38, 0)) AS sum_checksum
FROM (SELECT CAST(('0x' || left(md5(CASE WHEN data IS NULL THEN 'N' ELSE 'V' || length(strftime(data, '%Y-%m-%d')) || ':' || strftime(data, '%Y-%m-%d') END || CASE WHEN pedidos_api_count IS NULL THEN 'N' ELSE 'V' || length(CAST(pedidos_api_count AS VARCHAR)) || ':' || CAST(pedidos_api_count AS VARCHAR) END || CASE WHEN receita_api IS NULL THEN 'N' ELSE 'V' || length(CAST(receita_api AS VARCHAR)) || ':' || CAST(receita_api AS VARCHAR) END || CASE WHEN pct_fk_cliente_valida_api IS NULL THEN 'N' ELSE 'V' || length(printf('%.2f', pct_fk_cliente_valida_api)) || ':' || printf('%.2f', pct_fk_cliente_valida_api) END || CASE WHEN pct_fk_produto_valida_api IS NULL THEN 'N' ELSE 'V' || length(printf('%.2f', pct_fk_produto_valida_api)) || ':' || printf('%.2f', pct_fk_produto_valida_api) END || CASE WHEN itens_pedido_count IS NULL THEN 'N' ELSE 'V' || length(CAST(itens_pedido_count AS VARCHAR)) || ':' || CAST(itens_pedido_count AS VARCHAR) END || CASE WHEN receita_itens_pedido IS NULL THEN 'N' ELSE 'V' || length(CAST(receita_itens_pedido AS VARCHAR)) || ':' || CAST(receita_itens_pedido AS VARCHAR) END || CASE WHEN pct_fk_cliente_valida_itens IS NULL THEN 'N' ELSE 'V' || length(printf('%.2f', pct_fk_cliente_valida_itens)) || ':' || printf('%.2f', pct_fk_cliente_valida_itens) END || CASE WHEN pct_fk_produto_valida_itens IS NULL THEN 'N' ELSE 'V' || length(printf('%.2f', pct_fk_produto_valida_itens)) || ':' || printf('%.2f', pct_fk_produto_valida_itens) END), 15)) AS BIGINT) AS h FROM (%%commercial_health_incremental%%))
