-- Documents with versions sharing a start, or without exactly one open version.
WITH h AS (%%customer_history_scd2%%),
s AS (SELECT cpf, valid_from, count(*) AS n, count(*) FILTER (WHERE valid_to IS NULL) AS o FROM h GROUP BY cpf, valid_from)
SELECT cpf, count(*) FILTER (WHERE n >= 2) AS same_start_groups, CAST(sum(o) AS BIGINT) AS open_versions
FROM s GROUP BY cpf
HAVING count(*) FILTER (WHERE n >= 2) > 0 OR sum(o) <> 1
