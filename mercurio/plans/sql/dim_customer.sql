-- Open version of each document, state and segment labelled.
SELECT cpf, cliente_id, nome, email, cidade, coalesce(estado, 'Não informado') AS estado, data_cadastro,
    coalesce(segmento, 'Não informado') AS segmento
FROM (%%customer_history_scd2%%) WHERE valid_to IS NULL
