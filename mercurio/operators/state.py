"""Keyed state: upsert, full refresh and type 2 history, as DataFrame steps.

Each step computes the next state from the previous one and a batch; callers
persist it to a new folder and use that as the next input, so the state being
read is never overwritten and a failed step leaves the previous state intact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F, types as T

from mercurio.operators.relational import key_bit


class SchemaMismatch(ValueError):
    """A batch's column types differ from the stored state's."""


class RefusedBatch(ValueError):
    """A load whose rows can't be merged; the state stays as it was."""


def require_same_schema(target: DataFrame, batch: DataFrame) -> None:
    """Reject a batch whose columns or types differ from the state's.

    A keyed merge would otherwise silently keep the old column type; after a
    type change the state must be rebuilt with :func:`full_refresh`.
    """
    a = [(f.name, f.dataType.simpleString()) for f in target.schema.fields]
    b = [(f.name, f.dataType.simpleString()) for f in batch.schema.fields]
    if a != b:
        raise SchemaMismatch(f"batch schema {b} differs from state schema {a}")


def merge_upsert(target: DataFrame, batch: DataFrame, key: str | Sequence[str],
                 require_unique: bool = False) -> DataFrame:
    """Batch rows replace stored rows with the same key unconditionally; new keys
    are inserted; stored keys absent from the batch stay as they are.

    Planned as an anti join of the state against the batch keys plus a union:
    only the state's rows and the batch's key column are shuffled, the batch
    rows themselves are not. With ``require_unique`` the job fails when the
    batch holds a NULL or repeated key, so the persisted state stays as it was.
    """
    keys = [key] if isinstance(key, str) else list(key)
    require_same_schema(target, batch)
    if require_unique:
        batch = require_unique_key(batch, keys)
    kept = target.join(batch.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(batch)


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Groups of rows by key, each with ``bad``: whether a key of the group is NULL or repeated.

    A single long key is counted by 64 neighbours, which set as many bits as there are rows if none
    is repeated. Tables that hold neighbours together move one row for them instead of 64.
    """
    if len(keys) == 1 and isinstance(df.schema[keys[0]].dataType, T.LongType):
        words = df.groupBy(F.shiftright(keys[0], 6).alias("_word")).agg(F.count(F.lit(1)).alias("_n"), F.bit_or(key_bit(keys[0])).alias("_bits"))
        return words.select(F.expr("_word is null or _n > bit_count(_bits)").alias("bad"))
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.select(F.expr(" or ".join([f"`{k}` is null" for k in keys] + ["_n > 1"])).alias("bad"))


def newest_keys(loads: DataFrame, key: str, load: str) -> DataFrame:
    """``(load, word, bits)``: the values of an integer key whose newest row came with that load, as
    bitmaps of 64 neighbours. Only keys are read, and neighbours that a file holds together move as one row."""
    newer = Window.partitionBy("word").orderBy(F.desc(load)).rowsBetween(Window.unboundedPreceding, -1)
    words = loads.groupBy(F.shiftright(key, 6).alias("word"), load).agg(F.bit_or(key_bit(key)).alias("bits"))
    newest = words.withColumn("_newer", F.coalesce(F.bit_or("bits").over(newer), F.lit(0).cast("long")))
    return newest.select(load, "word", F.col("bits").bitwiseAND(F.bitwise_not("_newer")).alias("bits")).where("bits != 0")


def check_unique_key(df: DataFrame, keys: Sequence[str] | str, what: str = "batch") -> None:
    """Raise when a key of a written table is NULL or repeated."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    if not key_counts(df, keys).where("bad").isEmpty():
        raise RefusedBatch(f"{what}: NULL or repeated {', '.join(keys)}")


def require_unique_key(df: DataFrame, keys: Sequence[str] | str, what: str = "batch") -> DataFrame:
    """Pass rows through, failing the job when a key is NULL or repeated.

    Keys are counted with a map-side partial aggregate (only key columns move);
    the offending keys, normally none, are joined back to raise the error.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    bad = counts.where(null_key | (F.col("_n") > 1)).select(
        *[F.col(k).alias(f"_bad_{k}") for k in keys], "_n")
    cond = F.lit(True)
    for k in keys:
        cond = cond & df[k].eqNullSafe(F.col(f"_bad_{k}"))
    checked = df.join(bad, cond, "left")
    checked = checked.where(F.when(F.col("_n").isNotNull(), F.raise_error(
        F.lit(f"{what}: NULL or repeated {', '.join(keys)}"))).otherwise(F.lit(True)))
    return checked.select(*df.columns)


def full_refresh(batch: DataFrame) -> DataFrame:
    """The next state is the batch alone (column types are the batch's)."""
    return batch


def scd_id(key: str, valid_from: str = "valid_from") -> F.Column:
    """Version id: equal for equal (key, valid_from), distinct otherwise."""
    marked_key = F.coalesce(F.concat(F.lit("V"), F.col(key)), F.lit("N"))
    stamp = F.date_format(F.col(valid_from), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.sha2(F.concat_ws("|", marked_key, stamp), 256)


def _null_safe_equal(cols: Sequence[str], left: str, right: str) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def scd2_snapshot(history: DataFrame | None, current: DataFrame, key: str,
                  check_cols: Sequence[str], as_of) -> DataFrame:
    """One type 2 step: compare the open versions with the current rows.

    - a new key opens a version ``[as_of, open)`` with the current row;
    - a change in any of ``check_cols`` (NULL equals only NULL) closes the open
      version at ``as_of`` and opens a new one;
    - otherwise the stored row stays as it is, other columns included;
    - a key missing from ``current`` stays open.

    Open and current rows meet in one full outer join on the key (NULL keys
    match each other). A change whose ``as_of`` is not after the open version's
    start fails the step.
    """
    data_cols = list(current.columns)
    as_of_ts = F.lit(as_of).cast("timestamp")
    if history is None:
        opened = current.select(*data_cols, as_of_ts.alias("valid_from"),
                                F.lit(None).cast("timestamp").alias("valid_to"))
        return opened.select(*data_cols, scd_id(key).alias("scd_id"), "valid_from", "valid_to")
    return _scd2_step(history, current, key, check_cols, as_of)


def _scd2_step(history: DataFrame, current: DataFrame, key: str,
               check_cols: Sequence[str], as_of) -> DataFrame:
    data_cols = list(current.columns)
    as_of_ts = F.lit(as_of).cast("timestamp")
    closed = history.where(F.col("valid_to").isNotNull())
    o = history.where(F.col("valid_to").isNull()).alias("o")
    c = current.withColumn("_in", F.lit(True)).alias("c")
    j = o.join(c, F.col(f"o.{key}").eqNullSafe(F.col(f"c.{key}")), "full")
    has_o = F.col("o.valid_from").isNotNull()
    has_c = F.col("c._in").isNotNull()
    same = _null_safe_equal(check_cols, "o", "c")
    changed = has_o & has_c & ~same
    j = j.withColumn("_kind", F.when(~has_o, F.lit("new"))
                     .when(~has_c, F.lit("keep"))
                     .when(changed, F.lit("change"))
                     .otherwise(F.lit("keep")))
    # A backdated load is refused as a whole: a single newer open version shows it.
    # Replaying the newest load changes nothing and passes.
    newest = history.where(F.col("valid_to").isNull()).agg(F.max("valid_from")).scalar()
    bad = (newest > as_of_ts) | (F.col("_kind").isin("new", "change") & (newest >= as_of_ts))
    j = j.where(F.when(bad, F.raise_error(F.lit(
        "history step: as_of is not after the open version's start"))).otherwise(F.lit(True)))
    # One pass over the joined rows: each key emits its kept or closed old
    # version and/or its newly opened version.
    null_ts = F.lit(None).cast("timestamp")
    old_version = F.struct(
        *[F.col(f"o.{x}").alias(x) for x in data_cols],
        F.col("o.scd_id").alias("scd_id"), F.col("o.valid_from").alias("valid_from"),
        F.when(F.col("_kind") == "change", as_of_ts).otherwise(F.col("o.valid_to"))
        .alias("valid_to"))
    new_version = F.struct(
        *[F.col(f"c.{x}").alias(x) for x in data_cols],
        F.lit(None).cast("string").alias("scd_id"), as_of_ts.alias("valid_from"),
        null_ts.alias("valid_to"))
    versions = F.array(
        F.when(F.col("_kind").isin("keep", "change"), old_version),
        F.when(F.col("_kind").isin("new", "change"), new_version))
    out = j.select(F.explode(versions).alias("v")).where(F.col("v").isNotNull()).select("v.*")
    out = out.withColumn("scd_id", F.coalesce(F.col("scd_id"), scd_id(key)))
    cols = data_cols + ["scd_id", "valid_from", "valid_to"]
    return closed.select(*cols).unionByName(out.select(*cols))


def scd2_current(history: DataFrame) -> DataFrame:
    """The open version of each key."""
    return history.where(F.col("valid_to").isNull())
