-- Orders whose status differs between consecutive pulls.
WITH o AS (%%api_orders_by_load%%),
d AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS prev FROM (SELECT DISTINCT dt FROM landed_api_pages))
SELECT c.dt, c.pedido_id, p.status AS status_before, c.status AS status_after,
    p.updated_at AS updated_at_before, c.updated_at AS updated_at_after
FROM o c JOIN d ON c.dt = d.dt JOIN o p ON p.dt = d.prev AND p.pedido_id = c.pedido_id
WHERE p.status IS DISTINCT FROM c.status
