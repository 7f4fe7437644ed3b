-- Product dimension over the newest catalog load.
SELECT produto_id, nome_produto, coalesce(categoria, 'Não informado') AS categoria, preco_tabela, ativo,
    CASE WHEN ativo THEN 'Ativo' WHEN NOT ativo THEN 'Inativo' ELSE 'Não informado' END AS status_ativo
FROM (%%stg_products%%)
