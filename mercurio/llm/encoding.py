"""Exact BPE encoding with a lexicon of frequent words, and decoding.

Frequent words are compiled once into a transducer with their ids. Each batch looks up
its distinct words there; only words the lexicon lacks are merged pair by pair.
"""

from __future__ import annotations

import json
import unicodedata
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F, types as T

from mercurio.llm.bpe import byte_letters, load_merges, split_special
from mercurio.llm.lexicon import Lexicon, compile_lexicon
from mercurio.llm.ragged import gather, offsets_of, sum_runs
from mercurio.session import new_run_dir, ship_package
from mercurio.storage import write_bytes

# Pre-token pattern of word-level models; white space separates words and is dropped.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
_SPACES = r"[\s\x{0b}\x{85}\pZ]+"


def normalize(text: str) -> str:
    """NFC, then lower case letter by letter (a final capital sigma is no exception)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def encode_words(words: pa.Array, tokenizer: bytes, lexicon: Lexicon | None = None):
    """Ids of distinct normalized words without white space, as (flat ids, starts, lengths)."""
    import regex

    merges = load_merges(tokenizer)
    known = lexicon.find(words) if lexicon else np.full(len(words), -1, np.int64)
    hit, missed = np.flatnonzero(known >= 0), np.flatnonzero(known < 0)
    rest = words.take(pa.array(missed))
    plain = pc.match_substring_regex(rest, r"^\pL+$").to_numpy(zero_copy_only=False)
    find = regex.compile(PATTERN).findall
    found = [find(w) for w in rest.filter(pa.array(~plain)).to_pylist()]
    tokens = pa.array([t for f in found for t in f], pa.large_string()).dictionary_encode()
    ids, per = merges.encode(pa.concat_arrays([rest.filter(pa.array(plain)), tokens.dictionary]))
    whole, at = int(plain.sum()), offsets_of(per)
    mixed, mixed_per = gather(ids, at, whole + np.asarray(tokens.indices, np.int64))
    mixed_per = sum_runs(mixed_per, offsets_of(np.array([len(f) for f in found], np.int64)))
    known_ids, known_per = gather(lexicon.ids, lexicon.offsets, known[hit]) if lexicon else (ids[:0], per[:0])
    # The three groups lie one after another; ``order`` leads each word to its run.
    order = np.concatenate([hit, missed[plain], missed[~plain]])
    lengths = np.concatenate([known_per, per[:whole], mixed_per]).astype(np.int64)
    starts = offsets_of(lengths)[:-1]
    back = np.empty(len(words), np.int64)
    back[order] = np.arange(len(words))
    return np.concatenate([known_ids, ids[:at[whole]], mixed]).astype(np.int32), starts[back], lengths[back]


def encode_batch(texts: pa.Array, tokenizer: bytes, lexicon: Lexicon | None = None) -> pa.ListArray:
    """Token ids of each text; NULL and empty texts have none."""
    special = load_merges(tokenizer).special
    segments, marks, per_text = [], [], []
    for text in texts.to_pylist():
        cut = split_special(text, special) if text and any(s in text for s in special) else [(text or "", -1)]
        segments += [normalize(piece) for piece, _ in cut]
        marks += [mark for _, mark in cut]
        per_text.append(len(cut))
    spaced = pc.replace_substring_regex(pa.array(segments, pa.large_string()), _SPACES, " ")
    words = pc.split_pattern(spaced, " ")
    flat = words.flatten().dictionary_encode()
    ids, starts, lengths = encode_words(flat.dictionary, tokenizer, lexicon)
    codes = np.asarray(flat.indices, np.int64)
    per_word = lengths[codes]
    out = offsets_of(per_word)
    tokens = ids[np.arange(out[-1]) + np.repeat(starts[codes] - out[:-1], per_word)]
    per_segment = sum_runs(per_word, np.asarray(words.offsets, np.int64))
    marks = np.array(marks, np.int64)
    marked = np.flatnonzero(marks >= 0)
    tokens = np.insert(tokens, offsets_of(per_segment)[marked], marks[marked])
    per_segment[marked] += 1
    bounds = offsets_of(sum_runs(per_segment, offsets_of(np.array(per_text, np.int64))))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tokens, pa.int32()))


def frequent_words(docs: DataFrame, size: int, text_col: str = "text", groups: int = 64) -> list[str]:
    """About the ``size`` most frequent words of all documents, from mergeable sketches.

    Words are dealt into groups with a sketch each, so no task merges the sketches of all words.
    """
    words = docs.select(F.explode(F.split(F.lower(F.col(text_col)), r"\s+")).alias("w")).where("w != ''")
    each = max(1, 2 * size // groups)
    top = words.groupBy(F.pmod(F.xxhash64("w"), F.lit(groups)).alias("g")).agg(
        F.expr(f"approx_top_k(w, {each}, {max(1024, 4 * each)})").alias("top"))
    ranked = top.select(F.inline("top")).orderBy(F.desc("count"), "item").limit(size)
    return [row["item"] for row in ranked.collect()]


def build_lexicon(docs: DataFrame, tokenizer: bytes, size: int = 10_000, text_col: str = "text") -> str:
    """Compile the frequent words of ``docs`` and hand the file to all executors; returns its name.

    The lexicon only saves time: encodings are the same with any word list.
    """
    spark = docs.sparkSession
    words = sorted({w for raw in frequent_words(docs, size, text_col) for w in normalize(raw).split()})
    encoded = encode_batch(pa.array(words, pa.string()), tokenizer)
    block = compile_lexicon({w.encode(): np.asarray(i.values) for w, i in zip(words, encoded)})
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = f"{new_run_dir(spark, 'lexicon')}/{name}"
    write_bytes(spark, path, block.astype("<i8").tobytes())
    spark.sparkContext.addFile(path)
    return name


@lru_cache(maxsize=2)
def _open_lexicon(name: str) -> Lexicon:
    return Lexicon(np.memmap(SparkFiles.get(name), "<i8", "r"))


def encode(docs: DataFrame, tokenizer: bytes, lexicon: str | None = None, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``ids``, the token ids of the whole text.

    NULL and empty texts give an empty list. Ids may be NULL or repeat, as each row is
    encoded by itself; other columns are ignored. ``lexicon`` names a file from
    :func:`build_lexicon`.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches):
        words = _open_lexicon(lexicon) if lexicon else None
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), encode_batch(batch.column(1), shared.value, words)],
                                             names=["id", "ids"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([T.StructField("id", source.schema["id"].dataType),
                           T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)


@lru_cache(maxsize=2)
def _decoder(tokenizer: bytes):
    """Token texts by id, and whether they stand for raw bytes."""
    spec = json.loads(tokenizer)
    tokens = load_merges(tokenizer).tokens
    if not spec.get("decoder"):
        return pa.array(tokens, pa.string()), False
    if spec["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"no decoding for {spec['decoder']['type']}")
    byte_of = {c: b for b, c in enumerate(byte_letters())}
    return pa.array([bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode()
                     for t in tokens], pa.binary()), True


def decode_batch(ids: pa.ListArray, tokenizer: bytes) -> pa.Array:
    """Text of each id list: byte-level models join bytes, models without a decoder join tokens by a space."""
    tokens, raw = _decoder(tokenizer)
    lists = pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values))
    joined = pc.binary_join(lists, b"" if raw else " ")
    if raw:
        joined = pa.array([t.decode("utf-8", "replace") for t in joined.to_pylist()], pa.string())
    return joined


def decode(encoded: DataFrame, tokenizer: bytes, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ids in ``text_col``, special tokens included.

    A NULL list is read as an empty one; a column named ``text_col`` is replaced.
    """
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    source = encoded.drop(text_col).withColumn(ids_col, F.coalesce(ids_col, F.array().cast("array<int>")))
    at = source.columns.index(ids_col)

    def run(batches):
        for batch in batches:
            ids = batch.column(at)
            ids = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), ids.flatten())
            yield pa.RecordBatch.from_arrays([*batch.columns, decode_batch(ids, shared.value)],
                                             names=[*batch.schema.names, text_col])

    return source.mapInArrow(run, T.StructType([*source.schema.fields, T.StructField(text_col, T.StringType())]))
