"""Reporting layer: dimensions, facts and the daily commercial-health mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from mercurio.functions import columns as C
from mercurio.operators import relational as R

MART_COLUMNS = ["data", "pedidos_api_count", "receita_api", "pct_fk_cliente_valida_api",
                "pct_fk_produto_valida_api", "itens_pedido_count", "receita_itens_pedido",
                "pct_fk_cliente_valida_itens", "pct_fk_produto_valida_itens"]
FCT_ITEM_COLUMNS = ["item_id", "pedido_id", "cliente_cpf", "produto_id", "data_item",
                    "quantidade", "valor_unitario", "receita", "fk_cliente_valido",
                    "fk_produto_valido", "quantidade_valida"]
FCT_API_COLUMNS = ["pedido_id", "cliente_cpf", "produto_id", "data_pedido", "updated_at",
                   "status", "quantidade", "valor_unitario", "receita", "fk_cliente_valido",
                   "fk_produto_valido", "quantidade_valida"]
DIM_CUSTOMER_COLUMNS = ["cpf", "cliente_id", "nome", "email", "cidade", "estado",
                        "data_cadastro", "segmento"]


def dim_product(stg_products: DataFrame) -> DataFrame:
    """Catalog with labelled missing categories and a readable status."""
    return stg_products.select(
        "produto_id", "nome_produto", C.default_label("categoria").alias("categoria"),
        "preco_tabela", "ativo", C.status_label("ativo").alias("status_ativo"))


def dim_customer(history: DataFrame) -> DataFrame:
    """Open version of each document, state and segment labelled for display."""
    current = history.where(F.col("valid_to").isNull())
    return current.select(
        "cpf", "cliente_id", "nome", "email", "cidade",
        C.default_label("estado").alias("estado"), "data_cadastro",
        C.default_label("segmento").alias("segmento"))


def fct_order_items(items_state: DataFrame) -> DataFrame:
    """Order-line fact: exact line revenue; the raw customer id is dropped."""
    return items_state.withColumn("receita", C.line_revenue("quantidade", "valor_unitario")) \
        .select(*FCT_ITEM_COLUMNS)


def fct_api_orders(api_state: DataFrame, bridge: DataFrame, products: DataFrame) -> DataFrame:
    """API order fact, flagged again on every run against the current registers."""
    f = R.resolve_customer(api_state, bridge)
    f = R.flag_key_exists(f, products, "produto_id", "fk_produto_valido")
    f = f.withColumn("quantidade_valida", C.quantity_valid("quantidade")) \
        .withColumn("receita", C.line_revenue("quantidade", "valor_unitario"))
    return f.select(*FCT_API_COLUMNS)


def flag_by_existence(fact: DataFrame, customer_bits: DataFrame, product_bits: DataFrame) -> DataFrame:
    """Customer and product validity as existence tests against the registers' bitmaps: rows never multiply."""
    f = R.flag_by_bits(fact, customer_bits, "cliente_id", "fk_cliente_valido")
    return R.flag_by_bits(f, product_bits, "produto_id", "fk_produto_valido")


def daily_sums(fact: DataFrame, ts_col: str, sign: str) -> DataFrame:
    """Per business day: rows, rows with revenue, revenue and rows with valid keys; ``sign`` is 1 or -1 for each row."""
    n = F.col(sign).cast("long")
    return fact.groupBy(C.business_day(F.col(ts_col)).alias("data")).agg(
        F.sum(n).alias("rows"), F.sum(F.when(F.col("receita").isNotNull(), n)).alias("priced"),
        F.sum(F.when(n > 0, F.col("receita")).otherwise(-F.col("receita"))).cast("decimal(38,9)").alias("revenue"),
        F.sum(F.when(F.col("fk_cliente_valido"), n)).alias("customers"), F.sum(F.when(F.col("fk_produto_valido"), n)).alias("products"))


def add_daily_sums(sums: DataFrame) -> DataFrame:
    """One row for each day that has rows left."""
    total = sums.groupBy("data").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "priced", "customers", "products")],
                                     F.sum("revenue").cast("decimal(38,9)").alias("revenue"))
    return total.where("rows > 0")


def _items_by_day(sums: DataFrame) -> DataFrame:
    return sums.select(
        "data", F.col("rows").alias("itens_pedido_count"), F.when(F.col("priced") > 0, F.col("revenue")).alias("receita_itens_pedido"),
        C.pct_half_up(F.col("customers"), F.col("rows")).alias("pct_fk_cliente_valida_itens"),
        C.pct_half_up(F.col("products"), F.col("rows")).alias("pct_fk_produto_valida_itens"))


def commercial_health(api_fact: DataFrame, items_fact: DataFrame | None = None, item_sums: DataFrame | None = None) -> DataFrame:
    """Per business day, both order sources side by side.

    Each fact is reduced to one row per day first (partial aggregation), so the
    full outer join only sees a few hundred rows per source. Order lines come as
    facts or as the sums of :func:`add_daily_sums`.
    """
    api = R.daily_health(api_fact, "data_pedido", "pct_fk", "api",
                         "pedidos_api_count", "receita_api")
    if item_sums is None:
        item_sums = add_daily_sums(daily_sums(items_fact.withColumn("_sign", F.lit(1)), "data_item", "_sign"))
    return R.align_daily(api, _items_by_day(item_sums)).select(*MART_COLUMNS)


def with_revenue(fact: DataFrame) -> DataFrame:
    """Adds exact line revenue."""
    return fact.withColumn("receita", C.line_revenue("quantidade", "valor_unitario"))
