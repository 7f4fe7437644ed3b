"""Flatten landed order-API responses into order rows.

Each landed body is a JSON envelope ``{"data": [order, ...], "total_pages": ...}``.
Bodies are parsed once into Spark's ``variant`` type on the executors, so JSON
numbers stay distinguishable from text (a price may arrive as ``30.98`` or as
``"593.57 BRL"``) and ids are kept only when they are JSON integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from mercurio.functions import columns as C

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _field(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "variant")


def _json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def json_integer(obj: Column, name: str) -> Column:
    """The field as bigint when it is a JSON integer, else NULL."""
    v = _field(obj, name)
    return F.when(_json_type(v).isin(*_INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))


def json_text(obj: Column, name: str) -> Column:
    """The field's text as sent (a JSON string unquoted, other scalars as written)."""
    return F.try_variant_get(_field(obj, name), "$", "string")


def json_amount(obj: Column, name: str) -> Column:
    """A JSON number as its double value; text parsed by its first signed number."""
    v = _field(obj, name)
    t = _json_type(v)
    is_number = t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    text = F.try_variant_get(v, "$", "string")
    return (F.when(is_number, F.try_variant_get(v, "$", "double"))
            .when(t == "STRING", C.parse_amount_text(text)))


def parse_envelope(pages: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``_env`` (variant, NULL when the body is not JSON), ``_data`` (the
    data array, NULL when absent or not an array) and ``total_pages``."""
    env = F.try_parse_json(F.col(body))
    return (pages.withColumn("_env", env)
            .withColumn("_data", F.try_variant_get(F.col("_env"), "$.data", "array<variant>"))
            .withColumn("total_pages", F.try_variant_get(F.col("_env"), "$.total_pages", "int")))


def flatten_order_objects(pages: DataFrame) -> DataFrame:
    """One row per element of each body's data array, with the element as
    ``_obj`` (variant) and its canonical JSON text as ``_obj_json``.

    Page columns other than the body are carried along.
    """
    keep = [c for c in pages.columns if c != "body"]
    env = parse_envelope(pages)
    # explode_outer, then dropping the NULL rows, keeps the optimizer from
    # copying the JSON parse into an inferred filter (one parse per body).
    rows = env.select(*keep, F.explode_outer(F.col("_data")).alias("_obj")) \
        .where(F.col("_obj").isNotNull())
    return rows.withColumn("_obj_json", F.to_json(F.col("_obj")))


def order_fields(obj: Column | None = None) -> list[Column]:
    """Raw order columns read from one order object (default column ``_obj``)."""
    obj = F.col("_obj") if obj is None else obj
    return [
        json_integer(obj, "pedido_id").alias("pedido_id"),
        json_integer(obj, "cliente_id").alias("cliente_id"),
        json_integer(obj, "produto_id").alias("produto_id"),
        json_text(obj, "data_pedido").alias("data_pedido"),
        json_text(obj, "updated_at").alias("updated_at"),
        json_text(obj, "status").alias("status"),
        json_integer(obj, "quantidade").alias("quantidade"),
        json_amount(obj, "valor_unitario").alias("valor_unitario"),
    ]


def flatten_order_pages(pages: DataFrame, page_col: str = "page") -> DataFrame:
    """Raw order rows of landed pages: repeats kept as sent, ``_source_page`` added.

    Bodies that are not JSON or have no data array give no rows.
    """
    flat = flatten_order_objects(pages)
    extra = [c for c in pages.columns if c not in ("body", page_col)]
    return flat.select(*order_fields(), F.col(page_col).alias("_source_page"), *extra)
