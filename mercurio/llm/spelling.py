"""Spelling variants: words one letter apart, grouped under their most frequent form.

Near words are found with asymmetric chunks. One word gives two disjoint chunks, its
halves. The other gives its positional grams. A single edit leaves one half whole and moves
it by at most one place, so the near word holds that half as the gram at its start or end.
The rest of both words is then one edit apart too, so its halves are compared in the same
way. Together the matching pieces cover three quarters of a word, which leaves few candidates;
the edit distance confirms them.
"""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from mercurio.session import ship_package
from mercurio.storage import written

LETTER = "[A-Za-zÀ-ÿ]"
# A form is several times as frequent as its variant, so forms of forms end within this many steps.
LONGEST_CHAIN = 32
# Different words counted together before their counts are passed on.
WORDS_AT_ONCE = 1 << 17


def typed_words(docs: DataFrame, min_length: int = 6, typo_every: int = 199, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``(word, n)``: how often each word of at least ``min_length`` letters occurs.

    Words are runs of Latin letters with A-Z in lower case; a NULL text has none. One of
    ``typo_every`` words of a document loses a letter, told by the checksum of the document's
    id and the word, so that any corpus holds misspellings whose right form is known; with 0
    all words stay as they are.
    """
    ship_package(docs.sparkSession)
    runs = re.compile("%s{%d,}" % (LETTER, min_length))

    def count(batches):
        found = Counter()
        for batch in batches:
            for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
                words = runs.findall(lowered)
                found.update(words)
                start = crc32(f"{doc}:".encode())
                for word in set(words) if typo_every else ():
                    code = crc32(word.encode(), start)
                    if code % typo_every == 0:
                        n, at = words.count(word), code % len(word)
                        found[word] -= n
                        if len(word) > min_length:
                            found[word[:at] + word[at + 1:]] += n
                if len(found) > WORDS_AT_ONCE:
                    yield _counts(found)
                    found.clear()
        yield _counts(found)

    texts = docs.where(F.col(text_col).isNotNull()).select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), text_col)
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")


def _counts(found: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])


def _pieces(word: Column, length: Column) -> list[Column]:
    """Keys shared with a near word that has ``length`` letters: one of its halves, and one half of the rest."""
    keys = []
    half = F.floor(length / 2).cast("int")
    for side, size in (("start", half), ("end", length - half)):
        if side == "start":
            piece, rest = F.left(word, size), F.substring(word, size + 1, F.length(word))
        else:
            piece, rest = F.right(word, size), F.left(word, F.length(word) - size)
        part = F.floor((length - size) / 2).cast("int")
        for place, other in (("start", F.left(rest, part)), ("end", F.right(rest, length - size - part))):
            keys.append(F.xxhash64(length, F.lit(side), piece, F.lit(place), other))
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: every two words that differ by one letter put in, taken out or replaced.

    ``words`` holds distinct words with their counts ``n``. Each pair comes in both directions, once.
    """
    chunks = words.select("word", "n", F.explode(F.array(*_pieces(F.col("word"), F.length("word")))).alias("piece"))
    # The word with the chunks is the shorter one, or the first of two equally long ones.
    grams = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.array(*[
        key for less in (0, 1) for key in _pieces(F.col("word"), F.length("word") - less)])).alias("piece"))
    ordered = (F.length("word") < F.length("near")) | (F.col("word") < F.col("near"))
    pairs = chunks.join(grams, "piece").where(ordered & (F.levenshtein("word", "near", 1) == 1)).drop("piece").distinct()
    return pairs.select(F.inline(F.array(F.struct("word", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))))


def follow(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the end of each chain of ``(word, form)``, which must have no circles.

    Every step doubles the length of the chains covered and is checkpointed.
    """
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    for _ in range(LONGEST_CHAIN.bit_length() - 1):
        further = links.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        if links.join(further, links["root"] == further["_word"], "left_semi").isEmpty():
            break
        links = links.join(further, links["root"] == further["_word"], "left").select(
            "word", F.coalesce("_root", "root").alias("root")).checkpoint()
    return links


def group_variants(words: DataFrame, factor: int = 5) -> DataFrame:
    """One row per word: ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` holds distinct words with their counts ``n``. A word's form is its most frequent
    near word (of equal ones the first in code point order), if that is at least ``factor``
    times as frequent, else NULL. ``root`` follows the forms to the last one and is the word
    itself if it has none. ``n_near`` counts the near words. An empty table gives no rows.
    """
    words = written(words.select("word", "n"), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("near"))).alias("best")
    near = written(near_words(words).groupBy("word").agg(best, F.count("*").alias("n_near")), "spelling-near")
    judged = words.join(near, "word", "left").withColumn(
        "_form", F.when(-F.col("best.n") >= F.col("n") * factor, F.col("best")))
    judged = judged.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                           F.col("_form.near").alias("form"), (-F.col("_form.n")).alias("form_n"))
    roots = follow(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
