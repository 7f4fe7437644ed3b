-- Daily API revenue by status over the API order fact.
SELECT CAST(data_pedido AS DATE) AS data, status, count(*) AS pedidos,
    CAST(sum(receita) AS DECIMAL(38, 9)) AS receita, count(*) FILTER (WHERE quantidade IS NULL) AS quantidade_nula
FROM (%%fct_api_orders%%) GROUP BY 1, 2
