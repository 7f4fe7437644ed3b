"""Near-duplicate documents by SimHash, searched through a vantage-point tree.

A small sample of fingerprints fixes the tree: every inner node holds a vantage point
and a radius, every leaf is a shard. A fingerprint lives in one shard and also visits
those that the triangle inequality cannot rule out for the allowed distance. Shards are
searched exactly and report only the links that join groups, never all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from mercurio.llm.components import connected_components
from mercurio.session import checkpoint_root, ship_package

# Distinct fingerprints aimed at per shard, sampled ones per shard, and the most shards.
SHARD_SIZE = 1024
SAMPLE_PER_SHARD = 16
MAX_SHARDS = 1 << 16


def simhash(text: str | None, words_per_shingle: int = 3) -> int:
    """64-bit fingerprint as a signed integer.

    Words are runs without ASCII white space, A-Z in lower case; every shingle counts as
    often as it occurs. Fewer words than a shingle holds make one shingle, none give zero.
    A bit is set if more than half of the shingle hashes (XXH64, seed 42) have it.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1].tolist()
    ends = ends[min(words_per_shingle, len(words)) - 1:].tolist()
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends)), np.uint64, len(ends))
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 15):  # bounded memory for very long texts
        block = hashes[part:part + (1 << 15)].astype(">u8").view(np.uint8)
        ones += np.unpackbits(block).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fp)`` for every row; a NULL text counts as an empty one."""
    from pyspark.sql import types as T

    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            fps = [simhash(t, words_per_shingle) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], names=["doc_id", "fp"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, T.StructType([T.StructField("doc_id", source.schema["doc_id"].dataType),
                                                T.StructField("fp", T.LongType())]))


def distances(a: np.ndarray, b) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


@dataclass
class VantageTree:
    """Inner nodes as parallel lists; a negative child ``-1 - n`` is shard n."""

    point: list[int]
    radius: list[int]
    inner: list[int]
    outer: list[int]
    slices: list[int]  # per shard: parts that share the comparisons of a crowded one

    @classmethod
    def grow(cls, sample: np.ndarray, total: int) -> "VantageTree":
        """Split the sample at median distances until shards reach their aimed size."""
        tree = cls([], [], [], [], [])
        per_row = total / max(len(sample), 1)
        rng = np.random.default_rng(7)

        def build(rows: np.ndarray) -> int:
            if len(rows) * per_row > SHARD_SIZE and len(rows) >= 4:
                point = rows[rng.integers(len(rows))]
                far = distances(rows, point)
                radius = int(np.median(far))
                near = far <= radius
                if not near.all():
                    node = len(tree.point)
                    tree.point.append(int(point))
                    tree.radius.append(radius)
                    tree.inner.append(0)
                    tree.outer.append(0)
                    tree.inner[node] = build(rows[near])
                    tree.outer[node] = build(rows[~near])
                    return node
            tree.slices.append(max(1, round(len(rows) * per_row / (4 * SHARD_SIZE))))
            return -len(tree.slices)

        build(sample)
        return tree

    def route(self, fps: np.ndarray, reach: int):
        """Yield (shard, rows, at_home): where each fingerprint lives and which shards it visits.

        Of two fingerprints on different sides of a radius only the outer one crosses it,
        so a pair meets once; a visitor keeps every branch within ``reach`` of it.
        """
        todo = [(0 if self.point else -1, np.arange(len(fps)), np.ones(len(fps), bool))]
        while todo:
            node, rows, home = todo.pop()
            if not len(rows):
                continue
            if node < 0:
                yield -1 - node, rows, home
                continue
            far, radius = distances(fps[rows], np.int64(self.point[node])).astype(np.int64), self.radius[node]
            inner = far <= radius + reach
            todo.append((self.inner[node], rows[inner], home[inner] & (far[inner] <= radius)))
            outer = (far > radius) | (~home & (far > radius - reach))
            todo.append((self.outer[node], rows[outer], home[outer]))


def linked_groups(rows: np.ndarray, columns: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of at most ``reach`` bits between ``rows`` and ``columns`` that join separate groups."""
    nodes, at = np.unique(np.concatenate([rows, columns]), return_inverse=True)
    row_at, column_at = at[:len(rows)], at[len(rows):]
    label = np.arange(len(nodes))
    left, right = [], []
    for start in range(0, len(rows), 256):
        block = rows[start:start + 256]
        close = distances(block[:, None], columns[None, :]) <= reach
        for i in np.flatnonzero(close.sum(axis=1) > 0):
            me = row_at[start + i]
            near = column_at[close[i]]
            groups, first = np.unique(label[near], return_index=True)
            new = groups != label[me]
            if new.any():
                right.append(nodes[near[first[new]]])
                left.append(np.full(int(new.sum()), nodes[me]))
                label[np.isin(label, groups)] = label[me]
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def link_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``fp``: enough to connect all that are within ``max_bits``."""
    spark = distinct.sparkSession
    total = distinct.count()
    shards = min(MAX_SHARDS, total // SHARD_SIZE + 1)
    # A bounded sample, the same on every run: the smallest hashes of the fingerprints.
    sample = distinct.orderBy(F.xxhash64("fp"), "fp").limit(shards * SAMPLE_PER_SHARD).toPandas()["fp"]
    tree = VantageTree.grow(sample.to_numpy(np.int64), total)
    shared = spark.sparkContext.broadcast(tree)

    def route(batches):
        for batch in batches:
            fps = np.asarray(batch.column(0))
            for shard, rows, home in shared.value.route(fps, max_bits):
                parts = shared.value.slices[shard]
                if parts == 1:
                    frame = [np.zeros(len(rows), np.int64), fps[rows], np.ones(len(rows), bool), home]
                    yield _routed(shard, *frame)
                    continue
                # Crowded shard: every part compares one share of the rows with one of the columns.
                share = (fps[rows].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % parts
                for other in range(parts):
                    yield _routed(shard, share * parts + other, fps[rows], np.ones(len(rows), bool), np.zeros(len(rows), bool))
                    yield _routed(shard, other * parts + share[home], fps[rows][home], np.zeros(home.sum(), bool), np.ones(home.sum(), bool))

    def search(key, table):
        fps, row, column = (table.column(n).to_numpy() for n in ("fp", "row", "home"))
        a, b = linked_groups(fps[row.astype(bool)], fps[column.astype(bool)], max_bits)
        return pa.table({"a": a, "b": b})

    # Few bytes but much routing: spread the fingerprints before it.
    routed = distinct.select("fp").repartition(shards, "fp").mapInArrow(route, "shard long, part long, fp long, row boolean, home boolean")
    # Shards are small but costly to search: a fixed number of partitions keeps them spread out.
    return routed.repartition(shards, "shard", "part").groupBy("shard", "part").applyInArrow(search, "a long, b long")


def _routed(shard, part, fps, row, home) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"shard": np.full(len(fps), shard, np.int64), "part": part, "fp": fps,
                                       "row": row, "home": home})


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links. Empty and NULL texts have
    fingerprint zero and are linked like any other. Repeated rows stay, a row with a NULL
    id takes its group's smallest id (NULL if the whole group has none), an empty table
    gives no rows, and other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, words_per_shingle, id_col, text_col).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("low")).checkpoint()
    roots = connected_components(link_fingerprints(distinct, max_bits))
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "low", F.coalesce("root", "fp").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    groups = rooted.join(lowest, "root").select("fp", "component_id").checkpoint()
    return prints.join(groups, "fp").select(
        F.col("doc_id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
