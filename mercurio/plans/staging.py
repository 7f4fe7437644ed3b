"""Staging models: typed, flagged, never-dropped views of the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from mercurio.functions import columns as C
from mercurio.operators import relational as R
from mercurio.sources import api_pages

CUSTOMER_COLUMNS = ["cliente_id", "nome", "cpf", "email", "cidade", "estado",
                    "data_cadastro", "segmento"]
COMPLETENESS_COLUMNS = ["nome", "email", "cidade", "estado", "data_cadastro", "segmento"]
ORDER_ITEM_COLUMNS = ["item_id", "pedido_id", "cliente_id", "produto_id", "data_item",
                      "quantidade", "valor_unitario", "cliente_cpf", "fk_cliente_valido",
                      "fk_produto_valido", "quantidade_valida"]
API_ORDER_COLUMNS = ["pedido_id", "cliente_id", "produto_id", "data_pedido", "updated_at",
                     "status", "quantidade", "valor_unitario"]
# What the errors of a pull that can't be merged say.
REFUSED_PULL = ("API pull: order without pedido_id", "API pull: differing orders share a pedido_id")


def fail_when(df: DataFrame, condition, message: str) -> DataFrame:
    """Keep every row, but fail the job at run time when ``condition`` holds on one."""
    return df.where(F.when(condition, F.raise_error(F.lit(message))).otherwise(F.lit(True)))


def best_customer_order() -> list:
    """Dedup order: most complete, newest registration text (NULL last), smallest
    id, then the remaining columns so that ties are repeatable."""
    return [
        C.completeness(*COMPLETENESS_COLUMNS).desc(),
        F.col("data_cadastro").desc_nulls_last(),
        F.col("cliente_id").asc_nulls_last(),
        F.col("nome").asc_nulls_first(),
        F.col("email").asc_nulls_first(),
        F.col("cidade").asc_nulls_first(),
        F.col("estado").asc_nulls_first(),
        F.col("segmento").asc_nulls_first(),
    ]


def stg_customers(raw_customers_load: DataFrame) -> DataFrame:
    """One best record per cpf of one register load, with a strictly typed date."""
    best = R.dedup_best_record(raw_customers_load.select(*CUSTOMER_COLUMNS), "cpf",
                               best_customer_order())
    return best.select(
        "cliente_id", "nome", "cpf", "email", "cidade", "estado",
        C.parse_strict_date("data_cadastro").alias("data_cadastro"), "segmento")


def stg_products(raw_products_load: DataFrame) -> DataFrame:
    """Typed catalog rows: exact list price and three-valued active flag."""
    return raw_products_load.select(
        "produto_id", "nome_produto", "categoria",
        C.parse_list_price("preco_tabela").alias("preco_tabela"),
        C.normalize_boolean("ativo").alias("ativo"))


def typed_order_items(raw_items_load: DataFrame) -> DataFrame:
    """Order lines with typed time and exact price, before any enrichment."""
    return raw_items_load.select(
        "item_id", "pedido_id", "cliente_id", "produto_id",
        C.parse_item_timestamp("data_item").alias("data_item"),
        "quantidade",
        C.exact_money("valor_unitario").alias("valor_unitario"))


def stg_order_items(raw_items_load: DataFrame, bridge: DataFrame, products: DataFrame) -> DataFrame:
    """Typed order lines resolved to the customer's document and flagged.

    Rows are never dropped; an id matching two bridge pairs, or a product key
    repeated in the catalog, yields one row per match.
    """
    typed = typed_order_items(raw_items_load)
    enriched = R.resolve_customer(typed, bridge)
    enriched = R.flag_product_fk(enriched, products.select("produto_id"))
    return enriched.withColumn("quantidade_valida", C.quantity_valid("quantidade")) \
        .select(*ORDER_ITEM_COLUMNS)


def order_items_without_customer(raw_items_load: DataFrame, product_bits: DataFrame) -> DataFrame:
    """Typed order lines with every flag that needs no customer; product validity is an existence
    test against the bitmaps of catalog ids (it never multiplies rows)."""
    flagged = R.flag_by_bits(typed_order_items(raw_items_load), product_bits, "produto_id", "fk_produto_valido")
    return flagged.withColumn("quantidade_valida", C.quantity_valid("quantidade"))


def stg_order_items_keyed(raw_items_load: DataFrame, bridge: DataFrame, product_bits: DataFrame) -> DataFrame:
    """The order-line build used as keyed state."""
    return R.resolve_customer(order_items_without_customer(raw_items_load, product_bits), bridge).select(*ORDER_ITEM_COLUMNS)


def require_unique_key(df: DataFrame, key: str, what: str) -> DataFrame:
    """Fail the job when ``key`` is NULL or repeated; otherwise pass rows through."""
    from mercurio.operators.state import require_unique_key as check
    return check(df, key, what)


def api_orders_typed(raw_orders: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw API order rows typed: multi-format order time, ISO update time, exact price."""
    return raw_orders.select(
        "pedido_id", "cliente_id", "produto_id",
        C.parse_timestamp_multi("data_pedido").alias("data_pedido"),
        C.parse_iso_timestamp("updated_at").alias("updated_at"),
        "status", "quantidade",
        C.exact_money("valor_unitario").alias("valor_unitario"), *(keep or []))


def stg_api_orders(pages_load: DataFrame) -> DataFrame:
    """Typed API orders of one pull, one row per pedido_id.

    Identical order objects count once. Differing objects sharing a pedido_id,
    or a NULL pedido_id, fail the job. The dedup is an aggregate by pedido_id,
    so repeated objects are merged map-side before the shuffle.
    """
    objs = api_pages.flatten_order_objects(pages_load.select("body"))
    return _one_row_per_order(objs.select(*api_pages.order_fields(), "_obj_json"))


def stg_api_orders_from_raw(raw_orders_load: DataFrame) -> DataFrame:
    """``stg_api_orders`` built from one loaded partition of the raw orders table.

    Rows that agree in every order column count once, whatever page sent them.
    """
    row = F.to_json(F.struct(*API_ORDER_COLUMNS))
    return _one_row_per_order(raw_orders_load.select(*API_ORDER_COLUMNS, row.alias("_obj_json")))


def _one_row_per_order(raw_orders: DataFrame) -> DataFrame:
    """Typed orders by pedido_id; ``_obj_json`` tells identical orders from conflicting ones."""
    typed = api_orders_typed(raw_orders, keep=["_obj_json"])
    row = F.struct(*[F.col(c) for c in API_ORDER_COLUMNS if c != "pedido_id"])
    per_id = typed.groupBy("pedido_id").agg(
        F.min_by(row, F.col("_obj_json")).alias("_row"),
        F.min("_obj_json").alias("_lo"), F.max("_obj_json").alias("_hi"))
    per_id = fail_when(per_id, F.col("pedido_id").isNull(), REFUSED_PULL[0])
    per_id = fail_when(per_id, F.col("_lo") != F.col("_hi"),
                       REFUSED_PULL[1])
    return per_id.select("pedido_id", *[F.col(f"_row.{c}").alias(c)
                                        for c in API_ORDER_COLUMNS if c != "pedido_id"])


def stg_api_orders_by_load(pages: DataFrame) -> DataFrame:
    """``stg_api_orders`` for every pull at once, one row per (dt, pedido_id),
    with the same identical-object and conflict rules within each pull."""
    objs = api_pages.flatten_order_objects(pages.select("dt", "body"))
    raw = objs.select("dt", *api_pages.order_fields(), "_obj_json")
    typed = api_orders_typed(raw, keep=["dt", "_obj_json"])
    row = F.struct(*[F.col(c) for c in API_ORDER_COLUMNS if c != "pedido_id"])
    per_id = typed.groupBy("dt", "pedido_id").agg(
        F.min_by(row, F.col("_obj_json")).alias("_row"),
        F.min("_obj_json").alias("_lo"), F.max("_obj_json").alias("_hi"))
    per_id = fail_when(per_id, F.col("pedido_id").isNull(), REFUSED_PULL[0])
    per_id = fail_when(per_id, F.col("_lo") != F.col("_hi"),
                       REFUSED_PULL[1])
    return per_id.select("dt", "pedido_id", *[F.col(f"_row.{c}").alias(c)
                                              for c in API_ORDER_COLUMNS if c != "pedido_id"])


API_STATE_SCHEMA = ("pedido_id bigint, _src_dt date, _obj_json string, cliente_id bigint, "
                    "produto_id bigint, data_pedido timestamp, updated_at timestamp, "
                    "status string, quantidade bigint, valor_unitario decimal(24,9)")


def stg_api_orders_by_load_with_object(pages: DataFrame) -> DataFrame:
    """Typed API orders per (load date, object), keeping the load date as
    ``_src_dt`` and the canonical object text; identical objects are one row."""
    objs = api_pages.flatten_order_objects(pages.select("dt", "body"))
    raw = objs.select("dt", *api_pages.order_fields(), "_obj_json")
    typed = api_orders_typed(raw, keep=["dt", "_obj_json"]).dropDuplicates(["dt", "_obj_json"])
    typed = fail_when(typed, F.col("pedido_id").isNull(), REFUSED_PULL[0])
    return typed.withColumnRenamed("dt", "_src_dt")
