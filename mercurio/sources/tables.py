"""Read the raw tables of a data folder with their declared schemas."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from mercurio.operators.relational import latest_partition
from mercurio.schemas import RAW_SCHEMAS
from mercurio.session import apply_job_conf
from mercurio.storage import child_names, exists, file_marks


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """``<root>/<name>.parquet`` when it exists in its store, else the ``<root>/<name>`` folder."""
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    return candidate if exists(spark, candidate) else f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; known raw tables get their declared schema (no inference)."""
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(spark, root, name))


def load_dates(df: DataFrame, col: str = "dt") -> list:
    """Distinct load dates, ascending (a handful of values)."""
    return [r[0] for r in df.select(col).distinct().orderBy(col).collect() if r[0] is not None]


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, root).raw_clientes``.

    ``moved`` names tables that lie in another folder; ``before`` leaves out loads from that day on.
    """

    def __init__(self, spark: SparkSession, root: str, moved: dict[str, str] | None = None, before: datetime.date | None = None):
        # Business days and zone-less times are UTC whatever the caller's session says.
        apply_job_conf(spark)
        self.spark = spark
        self.root = root
        self.moved = moved or {}
        self.before = before

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        rows = read_table(self.spark, self.moved.get(name, self.root), name)
        return rows if self.before is None else rows.where(F.col("dt") < F.lit(self.before))

    def _loads(self, name: str) -> tuple[str, list[str]]:
        """A table's folder and its ``dt=`` subfolders, newest first."""
        folder = table_path(self.spark, self.moved.get(name, self.root), name)
        loads = sorted((c for c in child_names(self.spark, folder) if c.startswith("dt=")), reverse=True)
        return folder, [c for c in loads if self.before is None or c < f"dt={self.before}"]

    def latest(self, name: str) -> DataFrame:
        """Rows of a table's newest load that has any.

        If each load has its folder, the newest is told by name and no older one is opened.
        """
        folder, loads = self._loads(name)
        for load in loads:
            day = _day(load)
            if day is None:
                continue
            schema = RAW_SCHEMAS[name]
            bare = type(schema)([f for f in schema.fields if f.name != "dt"])
            rows = self.spark.read.schema(bare).parquet(f"{folder}/{load}").withColumn("dt", F.lit(day)).select(*schema.names)
            if not rows.isEmpty():
                return rows
        return latest_partition(getattr(self, name))

    def load_marks(self, name: str) -> dict:
        """Each load date of a table, ascending, with a mark that changes when the load's rows do.

        With a folder for each load the mark is made of its files' names, sizes and times;
        otherwise of a checksum over the load's rows.
        """
        folder, loads = self._loads(name)
        if loads:
            marks = {_day(load): file_marks(self.spark, f"{folder}/{load}") for load in reversed(loads)}
            return {day: mark for day, mark in marks.items() if day is not None}
        rows = getattr(self, name)
        found = rows.where("dt is not null").groupBy("dt").agg(
            F.count("*").alias("n"), F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)")).alias("sum")).orderBy("dt").collect()
        return {r.dt: f"{r.n}:{r.sum}" for r in found}


def _day(load: str) -> datetime.date | None:
    """The date in a folder's name; None for the folder of rows without one."""
    try:
        return datetime.date.fromisoformat(load.removeprefix("dt="))
    except ValueError:
        return None
