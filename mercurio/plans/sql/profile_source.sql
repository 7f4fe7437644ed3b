-- Column profile of the newest relational loads.
SELECT 'raw_clientes' AS table_name, 'cliente_id' AS column_name, count(*) AS rows, count(DISTINCT cliente_id) AS distinct_values,
    count(*) - count(cliente_id) AS null_values, CAST(min(cliente_id) AS VARCHAR) AS min_value, CAST(max(cliente_id) AS VARCHAR) AS max_value
FROM raw_clientes WHERE dt = (SELECT max(dt) FROM raw_clientes)
UNION ALL
SELECT 'raw_clientes' AS table_name, 'nome' AS column_name, count(*) AS rows, count(DISTINCT nome) AS distinct_values,
    count(*) - count(nome) AS null_values, CAST(min(nome) AS VARCHAR) AS min_value, CAST(max(nome) AS VARCHAR) AS max_value
FROM raw_clientes WHERE dt = (SELECT max(dt) FROM raw_clientes)
UNION ALL
SELECT 'raw_clientes' AS table_name, 'cpf' AS column_name, count(*) AS rows, count(DISTINCT cpf) AS distinct_values,
    count(*) - count(cpf) AS null_values, CAST(min(cpf) AS VARCHAR) AS min_value, CAST(max(cpf) AS VARCHAR) AS max_value
FROM raw_clientes WHERE dt = (SELECT max(dt) FROM raw_clientes)
UNION ALL
SELECT 'raw_clientes' AS table_name, 'email' AS column_name, count(*) AS rows, count(DISTINCT email) AS distinct_values,
    count(*) - count(email) AS null_values, CAST(min(email) AS VARCHAR) AS min_value, CAST(max(email) AS VARCHAR) AS max_value
FROM raw_clientes WHERE dt = (SELECT max(dt) FROM raw_clientes)
UNION ALL
SELECT 'raw_clientes' AS table_name, 'cidade' AS column_name, count(*) AS rows, count(DISTINCT cidade) AS distinct_values,
    count(*) - count(cidade) AS null_values, CAST(min(cidade) AS VARCHAR) AS min_value, CAST(max(cidade) AS VARCHAR) AS max_value
FROM raw_clientes WHERE dt = (SELECT max(dt) FROM raw_clientes)
UNION ALL
SELECT 'raw_clientes' AS table_name, 'estado' AS column_name, count(*) AS rows, count(DISTINCT estado) AS distinct_values,
    count(*) - count(estado) AS null_values, CAST(min(estado) AS VARCHAR) AS min_value, CAST(max(estado) AS VARCHAR) AS max_value
FROM raw_clientes WHERE dt = (SELECT max(dt) FROM raw_clientes)
UNION ALL
SELECT 'raw_clientes' AS table_name, 'data_cadastro' AS column_name, count(*) AS rows, count(DISTINCT data_cadastro) AS distinct_values,
    count(*) - count(data_cadastro) AS null_values, CAST(min(data_cadastro) AS VARCHAR) AS min_value, CAST(max(data_cadastro) AS VARCHAR) AS max_value
FROM raw_clientes WHERE dt = (SELECT max(dt) FROM raw_clientes)
UNION ALL
SELECT 'raw_clientes' AS table_name, 'segmento' AS column_name, count(*) AS rows, count(DISTINCT segmento) AS distinct_values,
    count(*) - count(segmento) AS null_values, CAST(min(segmento) AS VARCHAR) AS min_value, CAST(max(segmento) AS VARCHAR) AS max_value
FROM raw_clientes WHERE dt = (SELECT max(dt) FROM raw_clientes)
UNION ALL
SELECT 'raw_produtos' AS table_name, 'produto_id' AS column_name, count(*) AS rows, count(DISTINCT produto_id) AS distinct_values,
    count(*) - count(produto_id) AS null_values, CAST(min(produto_id) AS VARCHAR) AS min_value, CAST(max(produto_id) AS VARCHAR) AS max_value
FROM raw_produtos WHERE dt = (SELECT max(dt) FROM raw_produtos)
UNION ALL
SELECT 'raw_produtos' AS table_name, 'nome_produto' AS column_name, count(*) AS rows, count(DISTINCT nome_produto) AS distinct_values,
    count(*) - count(nome_produto) AS null_values, CAST(min(nome_produto) AS VARCHAR) AS min_value, CAST(max(nome_produto) AS VARCHAR) AS max_value
FROM raw_produtos WHERE dt = (SELECT max(dt) FROM raw_produtos)
UNION ALL
SELECT 'raw_produtos' AS table_name, 'categoria' AS column_name, count(*) AS rows, count(DISTINCT categoria) AS distinct_values,
    count(*) - count(categoria) AS null_values, CAST(min(categoria) AS VARCHAR) AS min_value, CAST(max(categoria) AS VARCHAR) AS max_value
FROM raw_produtos WHERE dt = (SELECT max(dt) FROM raw_produtos)
UNION ALL
SELECT 'raw_produtos' AS table_name, 'preco_tabela' AS column_name, count(*) AS rows, count(DISTINCT preco_tabela) AS distinct_values,
    count(*) - count(preco_tabela) AS null_values, CAST(min(preco_tabela) AS VARCHAR) AS min_value, CAST(max(preco_tabela) AS VARCHAR) AS max_value
FROM raw_produtos WHERE dt = (SELECT max(dt) FROM raw_produtos)
UNION ALL
SELECT 'raw_produtos' AS table_name, 'ativo' AS column_name, count(*) AS rows, count(DISTINCT ativo) AS distinct_values,
    count(*) - count(ativo) AS null_values, CAST(min(ativo) AS VARCHAR) AS min_value, CAST(max(ativo) AS VARCHAR) AS max_value
FROM raw_produtos WHERE dt = (SELECT max(dt) FROM raw_produtos)
UNION ALL
SELECT 'raw_itens_pedido' AS table_name, 'item_id' AS column_name, count(*) AS rows, count(DISTINCT item_id) AS distinct_values,
    count(*) - count(item_id) AS null_values, CAST(min(item_id) AS VARCHAR) AS min_value, CAST(max(item_id) AS VARCHAR) AS max_value
FROM raw_itens_pedido WHERE dt = (SELECT max(dt) FROM raw_itens_pedido)
UNION ALL
SELECT 'raw_itens_pedido' AS table_name, 'pedido_id' AS column_name, count(*) AS rows, count(DISTINCT pedido_id) AS distinct_values,
    count(*) - count(pedido_id) AS null_values, CAST(min(pedido_id) AS VARCHAR) AS min_value, CAST(max(pedido_id) AS VARCHAR) AS max_value
FROM raw_itens_pedido WHERE dt = (SELECT max(dt) FROM raw_itens_pedido)
UNION ALL
SELECT 'raw_itens_pedido' AS table_name, 'cliente_id' AS column_name, count(*) AS rows, count(DISTINCT cliente_id) AS distinct_values,
    count(*) - count(cliente_id) AS null_values, CAST(min(cliente_id) AS VARCHAR) AS min_value, CAST(max(cliente_id) AS VARCHAR) AS max_value
FROM raw_itens_pedido WHERE dt = (SELECT max(dt) FROM raw_itens_pedido)
UNION ALL
SELECT 'raw_itens_pedido' AS table_name, 'produto_id' AS column_name, count(*) AS rows, count(DISTINCT produto_id) AS distinct_values,
    count(*) - count(produto_id) AS null_values, CAST(min(produto_id) AS VARCHAR) AS min_value, CAST(max(produto_id) AS VARCHAR) AS max_value
FROM raw_itens_pedido WHERE dt = (SELECT max(dt) FROM raw_itens_pedido)
UNION ALL
SELECT 'raw_itens_pedido' AS table_name, 'data_item' AS column_name, count(*) AS rows, count(DISTINCT data_item) AS distinct_values,
    count(*) - count(data_item) AS null_values, CAST(min(data_item) AS VARCHAR) AS min_value, CAST(max(data_item) AS VARCHAR) AS max_value
FROM raw_itens_pedido WHERE dt = (SELECT max(dt) FROM raw_itens_pedido)
UNION ALL
SELECT 'raw_itens_pedido' AS table_name, 'quantidade' AS column_name, count(*) AS rows, count(DISTINCT quantidade) AS distinct_values,
    count(*) - count(quantidade) AS null_values, CAST(min(quantidade) AS VARCHAR) AS min_value, CAST(max(quantidade) AS VARCHAR) AS max_value
FROM raw_itens_pedido WHERE dt = (SELECT max(dt) FROM raw_itens_pedido)
UNION ALL
SELECT 'raw_itens_pedido' AS table_name, 'valor_unitario' AS column_name, count(*) AS rows, count(DISTINCT valor_unitario) AS distinct_values,
    count(*) - count(valor_unitario) AS null_values, CAST(min(valor_unitario) AS VARCHAR) AS min_value, CAST(max(valor_unitario) AS VARCHAR) AS max_value
FROM raw_itens_pedido WHERE dt = (SELECT max(dt) FROM raw_itens_pedido)
