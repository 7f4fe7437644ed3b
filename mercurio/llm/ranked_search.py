"""Ranked lexical search over bit-sliced Bloom signatures.

Documents of similar length share a block: a matrix of bits with a column for each document
and rows that terms are hashed to. The rows of a term, combined by AND, mark every document
that holds it and a few that don't. Terms that occur several times are also entered under how
often they do. Adding up the weights of the marked slices never gives a document less than its
true score, so a document whose sum stays below the k-th best score found so far is left out,
and all others are scored exactly from their texts.
"""

from __future__ import annotations

from collections import Counter
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from mercurio.session import ship_package
from mercurio.storage import written

# ASCII letters in lower case, digits and everything beyond ASCII stay; the rest parts terms.
TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())
# Numbers of occurrences that are entered apart.
LEVELS = (1, 2, 3, 4, 6, 8, 12, 16, 32, 64)
HASHES = 5  # rows for each term and level
SPARSITY = 2.2  # signature bits for each bit that a document sets
BLOCK_DOCS = 2048
BLOCK_BITS = 1 << 25
BUFFER_DOCS, BUFFER_TERMS = 4 * BLOCK_DOCS, 1 << 22  # documents and their terms sorted together by length
SLICE_DOCS, SLICE_TERMS = 512, 1 << 16  # documents split into terms, and terms entered into a block, at a time
QUERY_BYTES = 1 << 20  # text of the queries answered together, which every task holds


def terms_of(text: str | None) -> list[bytes]:
    """Terms of a text in UTF-8; NULL has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def term_hashes(terms) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, terms), np.uint64, len(terms))


def _rows(hashes: np.ndarray, level, height: int) -> np.ndarray:
    """The signature rows of each term at a level of occurrences, one line for each term."""
    mixed = (hashes ^ np.asarray(level, np.uint64) * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0x9E3779B97F4A7C15)
    low, high = mixed & np.uint64(0xFFFFFFFF), mixed >> np.uint64(32) | np.uint64(1)
    return ((low[:, None] + high[:, None] * np.arange(HASHES, dtype=np.uint64)) % np.uint64(height)).astype(np.int64)


def _impact(tf, length, total_docs: int, total_terms: int):
    """What ``tf`` occurrences of a term add per weight, in a document of ``length`` terms."""
    norm = 10 + 90 * length * total_docs // total_terms
    return 1_000_000_000 * tf // (1000 * tf + 8 * norm)


class _Buffer:
    """Documents waiting to be sorted into blocks."""

    def __init__(self, id_type: pa.DataType):
        self.id_type = id_type
        self.clear()

    def clear(self):
        self.ids, self.lengths, self.keys, self.docs, self.hashes, self.tf, self.frequencies = [], [], [], [], [], [], []
        self.count = self.size = 0

    def add(self, ids: pa.Array, texts: list) -> None:
        words = [terms_of(t) for t in texts]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        coded = pa.array([w for own in words for w in own], pa.binary()).dictionary_encode()
        width = max(len(coded.dictionary), 1)
        pair, tf = np.unique(np.repeat(np.arange(len(words)), lengths) * width + np.asarray(coded.indices), return_counts=True)
        code = pair % width
        self.frequencies.append(pa.table({"term": coded.dictionary, "df": np.bincount(code, minlength=len(coded.dictionary))}))
        self.ids.append(ids)
        self.lengths.append(lengths)
        self.keys.append(np.bincount(pair // width, np.searchsorted(LEVELS, tf, "right"), len(words)).astype(np.int64))
        self.docs.append((pair // width + self.count).astype(np.int32))
        self.hashes.append(term_hashes(coded.dictionary.to_pylist())[code])
        self.tf.append(tf.astype(np.int32))
        self.count += len(words)
        self.size += len(tf)

    def blocks(self):
        """Record batches of one block each; the first also holds the terms' document frequencies."""
        if not self.count:
            return
        ids, lengths, keys = pa.concat_arrays(self.ids), np.concatenate(self.lengths), np.concatenate(self.keys)
        # Let go one by one, so that no more than one of them is held twice.
        docs, self.docs = np.concatenate(self.docs), []
        hashes, self.hashes = np.concatenate(self.hashes), []
        tf, self.tf = np.concatenate(self.tf), []
        known = pa.concat_tables(self.frequencies).group_by("term").aggregate([("df", "sum")])
        known = pa.RecordBatch.from_arrays([pa.concat_arrays(known[c].chunks or [pa.array([], known[c].type)]) for c in ("term", "df_sum")], ["term", "df_sum"])
        order = np.argsort(keys, kind="stable")
        order = order[lengths[order] > 0]
        end = len(order)
        while end > 0:
            height = max(64, int(keys[order[end - 1]] * HASHES * SPARSITY))
            start = max(0, end - min(BLOCK_DOCS, max(8, BLOCK_BITS // height)))
            own = order[start:end]
            column = np.full(self.count, -1, np.int32)
            column[own] = np.arange(len(own))
            inside = column[docs] >= 0
            bits = np.zeros((height, len(own)), bool)
            at, term, often = column[docs[inside]], hashes[inside], tf[inside]
            for level in LEVELS:
                held = often >= level
                at, term, often = at[held], term[held], often[held]
                for some in range(0, len(at), SLICE_TERMS):
                    part = slice(some, some + SLICE_TERMS)
                    bits[_rows(term[part], level, height), at[part, None]] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids.take(pa.array(own))], pa.list_(self.id_type)), pa.array([lengths[own]], pa.list_(pa.int64())),
                 pa.array([height]), pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary()),
                 pa.ListArray.from_arrays([0, len(known)], known["term"]), pa.ListArray.from_arrays([0, len(known)], known["df_sum"])],
                names=["ids", "lengths", "height", "bits", "terms", "frequencies"])
            known, end = known.slice(0, 0), start


def sign_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The signature blocks of a corpus, written to the shared work folder.

    One row per block: the documents' ``ids`` and ``lengths`` in terms, the ``height`` of the
    matrix and its ``bits``, and ``terms`` with the ``frequencies`` of documents that hold them
    in this part of the corpus. Documents without a term are left out.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches):
        buffer = None
        for batch in batches:
            buffer = buffer or _Buffer(batch.schema.field(0).type)
            for start in range(0, len(batch), SLICE_DOCS):
                part = batch.slice(start, SLICE_DOCS)
                buffer.add(part.column(0), part.column(1).to_pylist())
                if buffer.count >= BUFFER_DOCS or buffer.size >= BUFFER_TERMS:
                    yield from buffer.blocks()
                    buffer.clear()
        if buffer:
            yield from buffer.blocks()

    kind = source.schema["id"].dataType.simpleString()
    return written(source.mapInArrow(run, f"ids array<{kind}>, lengths array<bigint>, height bigint, bits binary, "
                                          "terms array<binary>, frequencies array<bigint>"), "signatures")


class Queries:
    """Queries that are answered together: the different terms of each, weighted by rarity."""

    def __init__(self, numbers: list[int], texts: list[str], frequencies: dict[bytes, int], total_docs: int, total_terms: int):
        self.numbers, self.total_docs, self.total_terms = np.array(numbers, np.int64), total_docs, total_terms
        self.terms = sorted(frequencies)
        weights = [floor(1000 * log((2 * total_docs + 2) / (2 * frequencies[t] + 1))) for t in self.terms]
        place = {t: i for i, t in enumerate(self.terms)}
        self.members = [np.array(sorted({place[t] for t in terms_of(text) if t in place}), np.int64) for text in texts]
        self.weights = np.array(weights, np.int64)
        self.weighted = dict(zip(self.terms, weights))
        self.sets = {n: [self.terms[i] for i in own] for n, own in zip(numbers, self.members)}

    def bounds(self, lengths: np.ndarray, height: int, bits: bytes, likely: bool = False) -> np.ndarray:
        """For each query and document of a block, a score that the true one doesn't exceed.

        ``likely`` counts the fewest occurrences that fit the bits instead of the most, for a
        guess at the true score.
        """
        matrix = np.frombuffer(bits, np.uint8).reshape(height, -1)
        hashes = term_hashes(self.terms)
        most = np.zeros((len(self.terms), len(lengths)), np.int64)
        open_, held = np.arange(len(self.terms)), None
        for n, level in enumerate(LEVELS):
            marked = np.bitwise_and.reduce(matrix[_rows(hashes[open_], level, height)], axis=1)
            held = marked if held is None else held & marked
            some = held.any(axis=1)
            open_, held = open_[some], held[some]
            if not len(open_):
                break
            term, doc = np.nonzero(np.unpackbits(held, axis=1, count=len(lengths)))
            most[open_[term], doc] = level if likely else LEVELS[n + 1] - 1 if n + 1 < len(LEVELS) else lengths[doc]
        term, doc = np.nonzero(most)
        most[term, doc] = self.weights[term] * _impact(np.minimum(most[term, doc], lengths[doc]), lengths[doc], self.total_docs, self.total_terms)
        return np.stack([most[own].sum(axis=0) for own in self.members]) if self.members else most[:0]

    def score(self, number: int, counts: Counter, length: int) -> int:
        """The exact score of a document for one query."""
        return sum(self.weighted[t] * _impact(counts[t], length, self.total_docs, self.total_terms) for t in self.sets[number] if t in counts)


def _candidates(blocks: DataFrame, shared, choose, likely: bool = False) -> DataFrame:
    """``(query, id, score)`` of the documents that ``choose(bounds)`` picks from each block; the score is the bound, or the ``likely`` score."""
    kind = blocks.schema["ids"].dataType.elementType.simpleString()

    def run(batches):
        for batch in batches:
            for row in range(len(batch)):
                ids, lengths = batch.column(0)[row].values, np.asarray(batch.column(1)[row].values)
                bounds = shared.value.bounds(lengths, batch.column(2)[row].as_py(), batch.column(3)[row].as_py(), likely)
                query, doc = choose(bounds)
                yield pa.RecordBatch.from_arrays([pa.array(shared.value.numbers[query]), ids.take(pa.array(doc)),
                                                  pa.array(bounds[query, doc])], names=["query", "id", "score"])

    return blocks.select("ids", "lengths", "height", "bits").mapInArrow(run, f"query long, id {kind}, score long")


def _exact(docs: DataFrame, candidates: DataFrame, shared) -> DataFrame:
    """``(query, id, score)`` of candidate documents, read from their texts; scores of 0 are left out."""
    # Written first, so that Spark knows its size: texts are shuffled only if many documents are wanted.
    wanted = written(candidates.groupBy("id").agg(F.collect_set("query").alias("queries")).withColumnRenamed("id", "_id"), "search-candidates")
    met = docs.join(wanted, docs["id"].eqNullSafe(wanted["_id"])).select("id", "text", "queries")

    def run(batches):
        for batch in batches:
            query, place, score = [], [], []
            for row, (text, own) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                terms = terms_of(text)
                counts = Counter(terms)
                for number in own:
                    points = shared.value.score(number, counts, len(terms))
                    if points > 0:
                        query.append(number)
                        place.append(row)
                        score.append(points)
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), batch.column(0).take(pa.array(place, pa.int64())),
                                              pa.array(score, pa.int64())], names=["query", "id", "score"])

    return met.mapInArrow(run, f"query long, id {docs.schema['id'].dataType.simpleString()}, score long")


def _best(scored: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for every query: its id, ``rank`` (from 1), the document's id and ``score``.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z in lower
    case. A query's terms count once each; ties go to the smaller id, and documents that score 0
    are never returned, so a query may have fewer rows or none, as have NULL and empty texts.
    Repeated queries are answered once, but different texts under one id each on their own.
    Rows that repeat a document's id are documents of their own and may both be listed; a NULL id
    sorts last. All documents are searched, however many; queries are taken in groups of bounded size.
    """
    spark = docs.sparkSession
    blocks = sign_documents(docs, id_col, text_col)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lengths = blocks.select(F.size("ids").alias("docs"), F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("terms"))
    total_docs, total_terms = lengths.agg(F.sum("docs"), F.sum("terms")).first()
    asked = queries.select(F.col(query_id_col).alias("item"), F.col(query_text_col).alias("asked")).where("asked is not null").distinct()
    asked = written(asked.withColumn("query", F.monotonically_increasing_id()), "search-queries")
    groups = (asked.agg(F.sum(F.octet_length("asked"))).first()[0] or 0) // QUERY_BYTES + 1
    found = []
    for group in range(groups if total_docs else 0):
        # The group's size is bounded: by QUERY_BYTES on average, as the checksum spreads the queries.
        rows = asked.where(F.pmod(F.xxhash64("query"), F.lit(groups)) == group).select("query", "asked").collect()
        terms = [(bytearray(t),) for t in {t for r in rows for t in terms_of(r.asked)}]
        wanted = spark.createDataFrame(terms, "term binary")
        known = blocks.where(F.size("terms") > 0).select(F.explode(F.arrays_zip("terms", "frequencies")).alias("t")).select(
            F.col("t.terms").alias("term"), F.col("t.frequencies").alias("df")).join(wanted, "term").groupBy("term").agg(F.sum("df").alias("df"))
        shared = spark.sparkContext.broadcast(Queries([r.query for r in rows], [r.asked for r in rows],
                                                      {bytes(r.term): r.df for r in known.collect()}, total_docs, total_terms))

        def promising(bounds):
            """The documents that seem best for each query."""
            top = np.argsort(-bounds, axis=1, kind="stable")[:, :2 * k]
            query, place = np.nonzero(np.take_along_axis(bounds, top, 1) > 0)
            return query, top[query, place]

        # Any k documents' scores bound the k-th best one from below; promising ones do so closely.
        first = _best(_exact(source, _best(_candidates(blocks, shared, promising, likely=True), 2 * k), shared), k)
        least = {r.query: r.score for r in first.where(F.col("rank") == k).select("query", "score").collect()}
        floors = np.array([least.get(r.query, 1) for r in rows], np.int64)
        found.append(_best(_exact(source, _candidates(blocks, shared, lambda bounds: np.nonzero(bounds >= floors[:, None])), shared), k))
    empty = spark.createDataFrame([], T.StructType([T.StructField("query", T.LongType()), source.schema["id"], T.StructField("score", T.LongType()),
                                                    T.StructField("rank", T.IntegerType())]))
    for part in found:
        empty = empty.unionByName(part)
    return empty.join(asked, "query").select(F.col("item").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
