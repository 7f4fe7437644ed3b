"""Small file operations on whatever store a path names, through Spark's own file systems."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from mercurio.session import new_run_dir


def _open(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    fs, target = _open(spark, path)
    return fs.exists(target)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly below a folder; none if the folder is missing."""
    fs, target = _open(spark, path)
    if not fs.exists(target):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(target))


def file_marks(spark: SparkSession, path: str) -> str:
    """The names, sizes and times of the data files in a folder, as one checksum."""
    fs, target = _open(spark, path)
    files = sorted(f"{s.getPath().getName()}:{s.getLen()}:{s.getModificationTime()}" for s in fs.listStatus(target)
                   if s.getPath().getName()[0] not in "_.")
    return hashlib.sha256("\n".join(files).encode()).hexdigest()[:16]


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write one new file; an existing one is an error."""
    fs, target = _open(spark, path)
    out = fs.create(target, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def commit_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write one new small file that appears under its name only when complete."""
    fs, target = _open(spark, path)
    draft = f"{path}.{uuid.uuid4().hex}.tmp"
    write_bytes(spark, draft, data)
    if not fs.rename(_open(spark, draft)[1], target):
        raise OSError(f"could not commit {path}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself."""
    fs, target = _open(spark, path)
    fs.delete(target, True)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """The content of one small file."""
    fs, target = _open(spark, path)
    stream = fs.open(target)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder as Parquet and read back.

    Like a checkpoint this cuts the lineage and survives lost executors, but large
    tables take far less room.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
