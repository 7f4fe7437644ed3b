"""Partition selection, enrichment joins, daily aggregates and best-record dedup.

Joins are declared as plain equi-joins: Catalyst and adaptive execution pick a
broadcast only when the measured size of a side is under the broadcast
threshold, and otherwise a sort-merge join whose skewed partitions (the hot
product and hot customer) are split at runtime.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from mercurio.functions import columns as C


def latest_partition(raw: DataFrame, col: str = "dt") -> DataFrame:
    """Rows of the table's newest load date: one maximum per table, not per key.

    The maximum is a scalar subquery, so on a partitioned table it becomes a
    partition filter and only the newest folder is read.
    """
    newest = raw.select(F.max(col)).scalar()
    return raw.where(F.col(col) == newest)


def partition_at(raw: DataFrame, run_date, col: str = "dt") -> DataFrame:
    """Rows of one load date (a literal filter, pruned at the scan)."""
    return raw.where(F.col(col) == F.lit(run_date).cast("date"))


def partition_as_of(raw: DataFrame, run_date, col: str = "dt") -> DataFrame:
    """Rows of the greatest load date not after ``run_date`` (none when there is none)."""
    bounded = raw.where(F.col(col) <= F.lit(run_date).cast("date"))
    newest = bounded.select(F.max(col)).scalar()
    return bounded.where(F.col(col) == newest)


def partition_history(raw: DataFrame, col: str = "dt", alias: str = "data_coleta") -> DataFrame:
    """Every load, with its load date exposed as ``alias``; nothing deduplicated."""
    return raw.withColumn(alias, F.col(col))


def customer_bridge(raw_customers_latest: DataFrame) -> DataFrame:
    """Distinct (cliente_id, cpf) pairs, taken before any deduplication."""
    return raw_customers_latest.select("cliente_id", "cpf").distinct()


def resolve_customer(fact: DataFrame, bridge: DataFrame, key: str = "cliente_id",
                     cpf_col: str = "cliente_cpf", flag: str = "fk_cliente_valido") -> DataFrame:
    """Left join to the bridge: adds the tax document and the validity flag.

    An id with two documents yields two rows, as the bridge check warns.
    """
    b = bridge.select(F.col(key).alias("_b_id"), F.col("cpf").alias(cpf_col))
    joined = fact.join(b, fact[key] == b["_b_id"], "left")
    return joined.withColumn(flag, F.col("_b_id").isNotNull()).drop("_b_id")


def flag_product_fk(fact: DataFrame, products: DataFrame, key: str = "produto_id",
                    flag: str = "fk_produto_valido") -> DataFrame:
    """Left join to the product keys only to set the validity flag.

    Repeated product keys multiply rows, like the join they model.
    """
    p = products.select(F.col(key).alias("_p_id"))
    joined = fact.join(p, fact[key] == p["_p_id"], "left")
    return joined.withColumn(flag, F.col("_p_id").isNotNull()).drop("_p_id")


def distinct_keys(keys: DataFrame, key: str) -> DataFrame:
    """The different non-NULL values of one key column."""
    return keys.select(key).where(F.col(key).isNotNull()).distinct()


def flag_key_exists(fact: DataFrame, keys: DataFrame, key: str, flag: str,
                    keys_are_distinct: bool = False) -> DataFrame:
    """Existence flag that never multiplies rows: joins against distinct keys.

    An aggregate right before the join keeps Spark from splitting a hot key's rows;
    where that matters, write :func:`distinct_keys` first and say so.
    """
    k = (keys if keys_are_distinct else distinct_keys(keys, key)).select(F.col(key).alias("_k"))
    joined = fact.join(k, fact[key] == k["_k"], "left")
    return joined.withColumn(flag, F.col("_k").isNotNull()).drop("_k")


def key_bit(key: str) -> Column:
    """The bit of an integer key among its 64 neighbours."""
    return F.expr(f"shiftleft(1L, cast(`{key}` & 63 as int))")


def key_bits(keys: DataFrame, key: str) -> DataFrame:
    """``(word, bits)``: which values of an integer key exist, as exact bitmaps of 64 neighbours each."""
    return keys.where(F.col(key).isNotNull()).groupBy(F.shiftright(key, 6).alias("word")).agg(
        F.bit_or(key_bit(key)).alias("bits"))


def flag_by_bits(fact: DataFrame, bits: DataFrame, key: str, flag: str) -> DataFrame:
    """Existence flag from :func:`key_bits`; rows never multiply.

    The bitmaps take a few bytes for each 64 keys. Written before, they are small enough for
    Spark to send to every task up to tens of millions of keys, and the facts stay where they are.
    """
    word = bits.select(F.col("word").alias("_word"), F.col("bits").alias("_bits"))
    joined = fact.join(word, F.shiftright(key, 6) == F.col("_word"), "left")
    held = F.expr(f"(shiftright(_bits, cast(`{key}` & 63 as int)) & 1) = 1")
    return joined.withColumn(flag, F.coalesce(held, F.lit(False))).drop("_word", "_bits")


def daily_health(fact: DataFrame, ts_col: str, prefix: str, suffix: str,
                 count_name: str, revenue_name: str) -> DataFrame:
    """Per business day: rows, exact revenue and the two valid-key percentages.

    One aggregate computes all of them (partial aggregation runs map-side, so
    only one small row per day and task is shuffled).
    """
    day = C.business_day(F.col(ts_col)).alias("data")
    agg = fact.groupBy(day).agg(
        F.count(F.lit(1)).alias(count_name),
        F.sum("receita").cast("decimal(38,9)").alias(revenue_name),
        F.count_if(F.col("fk_cliente_valido")).alias("_cli"),
        F.count_if(F.col("fk_produto_valido")).alias("_pro"),
    )
    return agg.select(
        "data", count_name, revenue_name,
        C.pct_half_up(F.col("_cli"), F.col(count_name)).alias(f"{prefix}_cliente_valida_{suffix}"),
        C.pct_half_up(F.col("_pro"), F.col(count_name)).alias(f"{prefix}_produto_valida_{suffix}"),
    )


def align_daily(left: DataFrame, right: DataFrame, key: str = "data") -> DataFrame:
    """Full outer join on day with a coalesced key; NULL days never match."""
    l = left.withColumnRenamed(key, "_l_key")
    r = right.withColumnRenamed(key, "_r_key")
    joined = l.join(r, l["_l_key"] == r["_r_key"], "full")
    rest = [c for c in joined.columns if c not in ("_l_key", "_r_key")]
    return joined.select(F.coalesce("_l_key", "_r_key").alias(key), *rest)


def dedup_best_record(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order``. NULL keys form one group.

    ``row_number`` followed by ``== 1`` is planned as a window group limit, so
    each partition keeps only its current best row per key before the final
    sort, and the shuffle is by key only.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def stack_metrics(*frames: DataFrame) -> DataFrame:
    """UNION ALL of labelled metric rows, matched by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
