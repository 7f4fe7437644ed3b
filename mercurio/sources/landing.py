"""Sinks: landing files, raw partition loads and published tables.

Loads target a deterministic path and overwrite it, so a rerun of the same day
replaces that day's output and never appends duplicates. Published tables are
versioned and switch to a new version only when it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from mercurio.storage import child_names, commit_bytes, remove_folder


def dated_path(root: str, source: str, run_date) -> str:
    """``<root>/<source>/dt=YYYY-MM-DD``."""
    return f"{root.rstrip('/')}/{source}/dt={run_date}"


def land_ndjson(df: DataFrame, root: str, source: str, run_date) -> str:
    """UTF-8 NDJSON at a dated path, NULL fields written; a rerun overwrites."""
    path = dated_path(root, source, run_date)
    (df.write.mode("overwrite").option("ignoreNullFields", False)
     .option("encoding", "UTF-8").json(path))
    return path


def land_parquet(df: DataFrame, root: str, source: str, run_date,
                 rows_per_file: int = 50_000) -> str:
    """Parquet at a dated path, at most ``rows_per_file`` rows per file."""
    path = dated_path(root, source, run_date)
    df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return path


def load_raw_partition(spark: SparkSession, paths, table_root: str, run_date,
                       fmt: str = "parquet", schema=None) -> DataFrame:
    """Load landed files as partition ``dt=run_date`` of a raw table.

    Only that day's folder is replaced; other days stay untouched. The folder is
    overwritten directly (not through dynamic partition overwrite), so an empty
    load leaves an empty partition instead of the previous rows.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = reader.format(fmt).load(paths) if fmt != "json" else reader.json(paths)
    df = df.drop("dt") if "dt" in df.columns else df
    target = f"{table_root.rstrip('/')}/dt={run_date}"
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(table_root).where(F.col("dt") == F.lit(run_date).cast("date"))


def write_partition(df: DataFrame, table_root: str, run_date) -> str:
    """Replace folder ``dt=run_date`` of a partitioned table with ``df`` (no dt column)."""
    target = f"{table_root.rstrip('/')}/dt={run_date}"
    (df.drop("dt") if "dt" in df.columns else df).write.mode("overwrite").parquet(target)
    return target


# Table versions that this process wrote; only these are ever removed.
_WRITTEN: set[str] = set()


def publish_table(spark: SparkSession, df: DataFrame, path: str, keep: int = 2) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path`` and read it back.

    Each version has a folder of its own and counts once its commit file exists, so an
    interrupted publication leaves the previous table readable. Of the versions that this
    process wrote, those older than the newest ``keep`` are removed; others are left to the
    storage's retention rule.
    """
    path = path.rstrip("/")
    taken = [int(v.removeprefix("v=")) for v in child_names(spark, path) if v.startswith("v=")]
    version = max(taken, default=0) + 1
    target = f"{path}/v={version:05d}"
    df.write.option("compression", "zstd").parquet(target)
    _WRITTEN.add(target)
    commit_bytes(spark, f"{path}/_commits/{version:05d}", b"")
    for old in sorted(t for t in _WRITTEN.copy() if t.rpartition("/")[0] == path)[:-keep]:
        remove_folder(spark, old)
        _WRITTEN.remove(old)
    return spark.read.parquet(target)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a published table."""
    done = [c for c in child_names(spark, f"{path.rstrip('/')}/_commits") if c.isdigit()]
    if not done:
        raise FileNotFoundError(f"no published table at {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/v={max(done)}")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a (lazy) temporary view."""
    df.createOrReplaceTempView(name)
    return df


def materialize(spark: SparkSession, df: DataFrame, name: str, mode: str = "view",
                path: str | None = None) -> DataFrame:
    """Publish a model as a view or as a fully replaced table at ``path``."""
    if mode == "view":
        return publish_view(df, name)
    if path is None:
        raise ValueError("a table needs a path")
    return publish_table(spark, df, path)


def scan_source_table(spark: SparkSession, url: str, table: str,
                      properties: dict | None = None) -> DataFrame:
    """Read a whole relational table over JDBC, values and NULLs untouched."""
    return spark.read.jdbc(url, table, properties=properties or {})


def scan_source_partitioned(spark: SparkSession, url: str, table: str, key: str,
                            num_partitions: int, lower: int, upper: int,
                            fetch_size: int = 50_000, properties: dict | None = None) -> DataFrame:
    """Read a large table as parallel key ranges with no loss or duplicates.

    Spark's JDBC range partitioning puts keys below ``lower`` in the first range
    and keys above ``upper`` (and NULL keys) in the edge ranges, so the union
    of the ranges is the whole table.
    """
    props = dict(properties or {})
    props["fetchsize"] = str(fetch_size)
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=props)
