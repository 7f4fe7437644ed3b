-- Inserted, missing, changed and unchanged item ids between consecutive loads.
WITH rows_text AS (
    SELECT DISTINCT dt, item_id,
        concat_ws('|', coalesce('V' || pedido_id, 'N'), coalesce('V' || cliente_id, 'N'), coalesce('V' || produto_id, 'N'),
                  coalesce('V' || data_item, 'N'), coalesce('V' || quantidade, 'N'), coalesce('V' || valor_unitario, 'N')) AS r
    FROM raw_itens_pedido WHERE item_id IS NOT NULL
),
sets AS (SELECT dt, item_id, string_agg(r, '#' ORDER BY r) AS s FROM rows_text GROUP BY dt, item_id),
d AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS prev FROM (SELECT DISTINCT dt FROM raw_itens_pedido)),
pairs AS (SELECT * FROM d WHERE prev IS NOT NULL),
cur AS (SELECT s.*, p.prev FROM sets s JOIN pairs p ON s.dt = p.dt),
pre AS (SELECT s.item_id, s.s, p.dt AS cur_dt FROM sets s JOIN pairs p ON s.dt = p.prev),
j AS (
    SELECT coalesce(c.dt, pre.cur_dt) AS dt, c.s AS cs, pre.s AS ps
    FROM cur c FULL OUTER JOIN pre ON c.dt = pre.cur_dt AND c.item_id = pre.item_id
)
SELECT p.dt, p.prev AS previous_dt,
    count(*) FILTER (WHERE ps IS NULL AND cs IS NOT NULL) AS inserted,
    count(*) FILTER (WHERE cs IS NULL AND ps IS NOT NULL) AS missing,
    count(*) FILTER (WHERE cs IS NOT NULL AND ps IS NOT NULL AND cs <> ps) AS changed,
    count(*) FILTER (WHERE cs IS NOT NULL AND ps IS NOT NULL AND cs = ps) AS unchanged
FROM pairs p LEFT JOIN j ON j.dt = p.dt GROUP BY p.dt, p.prev
