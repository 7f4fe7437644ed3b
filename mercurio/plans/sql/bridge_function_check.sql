-- Customer ids mapped to two or more documents in the newest register load.
SELECT cliente_id, count(DISTINCT cpf) AS cpf_count
FROM raw_clientes WHERE dt = (SELECT max(dt) FROM raw_clientes) AND cliente_id IS NOT NULL AND cpf IS NOT NULL
GROUP BY cliente_id HAVING count(DISTINCT cpf) >= 2
