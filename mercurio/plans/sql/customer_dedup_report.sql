-- Documents with several register rows: kept id and losing ids.
WITH c AS (SELECT * FROM raw_clientes WHERE dt = (SELECT max(dt) FROM raw_clientes)),
kept AS (SELECT cpf, cliente_id AS kept FROM (%%stg_customers%%)),
g AS (
    SELECT cpf, count(*) AS registros,
        list_sort(list_distinct(list(cliente_id) FILTER (WHERE cliente_id IS NOT NULL))) AS ids
    FROM c GROUP BY cpf HAVING count(*) >= 2
)
SELECT g.cpf, g.registros, k.kept AS cliente_id_mantido,
    list_filter(coalesce(g.ids, []), lambda x: x IS DISTINCT FROM k.kept) AS ids_perdedores
FROM g LEFT JOIN kept k ON g.cpf IS NOT DISTINCT FROM k.cpf
