-- Overlapping validity windows within one document's history.
WITH h AS (SELECT cpf, valid_from AS s, coalesce(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS e FROM (%%customer_history_scd2%%))
SELECT a.cpf, a.s AS versao_a_inicio, a.e AS versao_a_fim, b.s AS versao_b_inicio, b.e AS versao_b_fim
FROM h a JOIN h b ON a.cpf IS NOT DISTINCT FROM b.cpf AND a.s < b.s AND a.e > b.s
