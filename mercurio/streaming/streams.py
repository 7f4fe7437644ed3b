"""Structured Streaming versions of three batch jobs.

Each stream reads a landed table as files arrive, keeps its progress in a
checkpoint under the shared checkpoint folder (so a restarted query resumes
from the last committed batch), and writes to a table that is exactly the
batch job's result once all input has been seen. ``trigger(availableNow)``
drains what has landed and stops, which is how a daily scheduler runs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from mercurio.functions import columns as C
from mercurio.operators import extract as EX
from mercurio.plans import prices as PR
from mercurio.plans import staging as S
from mercurio.schemas import API_REQUEST_LOG, LANDED_API_PAGES, LANDED_PRICE_PAGES
from mercurio.session import new_run_dir
from mercurio.sources.tables import table_path


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Epoch numbers of state versions whose write completed (``_SUCCESS`` present)."""
    fs, p = _hadoop_fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("epoch=") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


class VersionedState:
    """Keyed state rewritten once per micro-batch as ``<root>/epoch=<id>``.

    A replayed epoch (after a restart) rewrites its own version from the
    version before it, so replays are idempotent; readers take the newest
    completed version.
    """

    def __init__(self, spark: SparkSession, root: str, schema):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def read_before(self, epoch: int) -> DataFrame:
        prior = [v for v in committed_versions(self.spark, self.root) if v < epoch]
        if not prior:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/epoch={prior[-1]}")

    def write(self, df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/epoch={epoch}")

    def current(self) -> DataFrame:
        versions = committed_versions(self.spark, self.root)
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/epoch={versions[-1]}")


def _stream_source(spark: SparkSession, root: str, name: str, schema, files_per_trigger=None):
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(table_path(spark, root, name)))


def stream_path(path: str) -> str:
    """A file source needs a folder or a glob; a single landed file becomes a
    one-file glob (its first character in brackets), a folder stays as it is."""
    import os
    local = path.replace("file:", "")
    if "://" in path and not path.startswith("file:"):
        return path
    if os.path.isfile(local):
        head, tail = os.path.split(path)
        return f"{head}/[{tail[0]}]{tail[1:]}"
    return path


API_STATE_COLUMNS = ["pedido_id", "_src_dt", "_obj_json", "cliente_id", "produto_id",
                     "data_pedido", "updated_at", "status", "quantidade", "valor_unitario"]


def merge_api_batch(state: DataFrame, pages_batch: DataFrame) -> DataFrame:
    """Fold one micro-batch of page bodies into the API-order state.

    Per pedido_id the object from the greatest load date wins; within one load
    date identical objects are one, and differing ones fail the batch (as the
    batch job does). A body arriving again yields the same object and changes
    nothing.
    """
    rows = S.stg_api_orders_by_load_with_object(pages_batch)
    both = state.unionByName(rows.select(*API_STATE_COLUMNS))
    row = F.struct(*[F.col(c) for c in API_STATE_COLUMNS if c != "pedido_id"])
    per_id = both.groupBy("pedido_id").agg(F.max_by(row, F.struct("_src_dt", "_obj_json"))
                                           .alias("_w"),
                                           F.max("_src_dt").alias("_dt"))
    conflicts = both.groupBy("pedido_id", "_src_dt").agg(
        F.count_distinct("_obj_json").alias("_n")).where(F.col("_n") > 1)
    conflicts = conflicts.select(F.col("pedido_id").alias("_cid"),
                                 F.col("_src_dt").alias("_cdt"), "_n")
    per_id = per_id.join(conflicts, (F.col("pedido_id") == F.col("_cid"))
                         & (F.col("_dt") == F.col("_cdt")), "left").drop("_cid", "_cdt")
    per_id = S.fail_when(per_id, F.col("_n").isNotNull(),
                         "API stream: differing orders share a pedido_id in one pull")
    return per_id.select("pedido_id", *[F.col(f"_w.{c}").alias(c)
                                        for c in API_STATE_COLUMNS if c != "pedido_id"])


def stream_api_orders_upsert(spark: SparkSession, root: str, work_dir: str | None = None,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Keep the API-order state current while page bodies land as a stream."""
    work = work_dir or new_run_dir(spark, "stream-api-orders")
    empty = spark.createDataFrame([], S.API_STATE_SCHEMA)
    state = VersionedState(spark, f"{work}/state", empty.schema)

    def upsert(batch: DataFrame, epoch: int) -> None:
        prev = state.read_before(epoch)
        state.write(merge_api_batch(prev, batch), epoch)

    src = _stream_source(spark, root, "landed_api_pages", LANDED_API_PAGES, files_per_trigger)
    q = (src.writeStream.foreachBatch(upsert)
         .option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return state.current().select(*S.API_ORDER_COLUMNS)


def stream_competitor_quotes(spark: SparkSession, root: str, work_dir: str | None = None,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Append competitor quotes to the history as captured pages land.

    Pages are parsed where they are read; the streaming deduplication keeps the
    (page_id, row_no) keys already emitted, for as long as the query lives, so
    a capture landed again at any later time adds nothing.
    """
    work = work_dir or new_run_dir(spark, "stream-quotes")
    src = _stream_source(spark, root, "landed_price_pages", LANDED_PRICE_PAGES,
                         files_per_trigger)
    parsed = EX.parse_pages(src)
    quotes = (parsed.where(F.col("_parser_strategy") != EX.NO_STRATEGY)
              .dropDuplicates(["page_id", "row_no"]))
    history = PR.stg_competitor_prices(quotes)
    out = f"{work}/stg_competitor_prices"
    q = (history.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start(out))
    q.awaitTermination()
    return spark.read.schema(history.schema).parquet(out)


def stream_request_stats(spark: SparkSession, root: str, work_dir: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Per-pull request statistics maintained as request-log rows stream in.

    request_ids already counted are kept in the deduplication state, so a row
    arriving again is counted once; late rows update their pull's counts.
    """
    work = work_dir or new_run_dir(spark, "stream-request-stats")
    src = _stream_source(spark, root, "api_request_log", API_REQUEST_LOG, files_per_trigger)
    counts = (src.dropDuplicates(["request_id"]).groupBy("dt").agg(
        F.count(F.lit(1)).alias("total_attempts"),
        F.count_if(F.col("status_code").isin(*C.RETRYABLE_STATUS)).alias("retryable_errors")))
    table = VersionedState(spark, f"{work}/stats",
                           "dt date, total_attempts bigint, retryable_errors bigint")

    def publish(batch: DataFrame, epoch: int) -> None:
        table.write(batch, epoch)

    q = (counts.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    stats = table.current()
    rate = F.when(F.col("total_attempts") > 0,
                  F.col("retryable_errors").cast("double") / F.col("total_attempts"))
    return stats.select("dt", "total_attempts", "retryable_errors",
                        F.coalesce(rate, F.lit(0.0)).alias("error_rate"))
