-- Typed API orders of the newest pull, one row per pedido_id.
%%api_orders_latest%%
