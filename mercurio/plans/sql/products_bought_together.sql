-- Products that share orders of the latest load, with how much more often than chance.
WITH lines AS (
    SELECT DISTINCT pedido_id, produto_id
    FROM raw_itens_pedido
    WHERE dt = (SELECT max(dt) FROM raw_itens_pedido) AND pedido_id IS NOT NULL AND produto_id IS NOT NULL
), sold AS (
    SELECT produto_id, count(*) AS n FROM lines GROUP BY produto_id
), pairs AS (
    SELECT a.produto_id AS produto_a, b.produto_id AS produto_b, count(*) AS pedidos_ambos
    FROM lines a JOIN lines b ON a.pedido_id = b.pedido_id AND a.produto_id < b.produto_id
    GROUP BY ALL
)
SELECT produto_a, produto_b, pedidos_ambos, a.n AS pedidos_a, b.n AS pedidos_b,
       pedidos_ambos::DOUBLE * (SELECT count(DISTINCT pedido_id) FROM lines) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN sold a ON a.produto_id = produto_a JOIN sold b ON b.produto_id = produto_b
