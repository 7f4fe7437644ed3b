-- Distinct (cliente_id, cpf) pairs of the newest register load.
SELECT DISTINCT cliente_id, cpf FROM raw_clientes WHERE dt = (SELECT max(dt) FROM raw_clientes)
