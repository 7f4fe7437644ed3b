"""Token counts per document with rank-synchronous merging of whole batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

from mercurio.llm.bpe import load_merges, split_special
from mercurio.llm.ragged import sum_runs
from mercurio.session import ship_package

# Pre-token pattern of byte-level models with leading spaces.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space next to a space, or at the end: cuts at single spaces would not be pre-token boundaries.
_UNEVEN = r" [\s\x{0b}\x{85}\pZ]|[\s\x{0b}\x{85}\pZ] |[\s\x{0b}\x{85}\pZ]$"


def count_batch(texts: pa.Array, tokenizer: bytes) -> np.ndarray:
    """Tokens of each text; NULL counts as an empty text."""
    import regex

    merges = load_merges(tokenizer)
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    counts = np.zeros(len(texts), np.int64)
    uneven = pc.match_substring_regex(texts, _UNEVEN)
    for s in merges.special:
        uneven = pc.or_(uneven, pc.match_substring(texts, s))
    uneven = uneven.to_numpy(zero_copy_only=False)
    find = regex.compile(PATTERN).findall

    # Even texts: a cut before each space never splits a pre-token, so every distinct
    # piece is looked at once however often the batch repeats it.
    pieces = pc.split_pattern(pc.if_else(pa.array(uneven), "", texts), " ")
    offsets = np.asarray(pieces.offsets, np.int64)
    flat = pieces.flatten().dictionary_encode()
    codes, distinct = np.asarray(flat.indices, np.int64), flat.dictionary
    first = np.asarray(flat.indices)[offsets[:-1]]

    # Pieces of letters only are one pre-token with their space; the others are matched.
    plain = pc.match_substring_regex(distinct, r"^\pL+$").to_numpy(zero_copy_only=False)
    mixed = np.flatnonzero(~plain)
    loose, loose_unit = [], []
    for unit, piece in zip(mixed, distinct.take(pa.array(mixed)).to_pylist()):
        found = find(" " + piece)
        loose += found
        loose_unit += [unit] * len(found)
    # The first piece of a text has no space before it.
    for row, piece in enumerate(distinct.take(pa.array(first)).to_pylist()):
        found = find(piece)
        loose += found
        loose_unit += [len(distinct) + row] * len(found)
    codes[offsets[:-1]] = len(distinct) + np.arange(len(texts))
    # Uneven texts: pre-tokens one by one, special strings apart.
    for i in np.flatnonzero(uneven):
        for piece, special in split_special(texts[int(i)].as_py(), merges.special):
            counts[i] += special >= 0
            found = find(piece)
            loose += found
            loose_unit += [len(distinct) + i] * len(found)

    spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), distinct.filter(pa.array(plain)),
                                          pa.scalar(" ", pa.large_string()))
    other = pa.array(loose, pa.large_string()).dictionary_encode()
    _, lengths = merges.encode(pa.concat_arrays([spaced, other.dictionary]))
    per_unit = np.bincount(np.asarray(loose_unit, np.int64), lengths[len(spaced):][np.asarray(other.indices)],
                           len(distinct) + len(texts)).astype(np.int64)
    per_unit[np.flatnonzero(plain)] = lengths[:len(spaced)]
    return counts + sum_runs(per_unit[codes], offsets)


def count_tokens(docs: DataFrame, tokenizer: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    NULL and empty texts count zero bytes and tokens; ids may be NULL or repeat, as each
    row is counted by itself; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(count_batch(batch.column(1), shared.value))],
                                             names=["id", "n_bytes", "n_tokens"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    schema = T.StructType([T.StructField("id", source.schema["id"].dataType), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])
    return source.mapInArrow(count, schema).withColumnRenamed("id", id_col)
