"""Benchmark passages in training documents, through a distributed positional inverted index.

The index holds one posting (document, position, term) for every occurrence of a test
term in the documents. A passage is located from its rarest terms: subtracting each
term's offset in the test item from its positions gives the place where the item would
start, and only places on which the rarest lists agree are compared word for word.
Reworded passages are looked for where the rarest words stand close together in any order.
Everything here is DataFrame work inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from mercurio.session import checkpoint_root
from mercurio.storage import written

# Separators: every ASCII character but digits and letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Test tables up to this many rows are sent to every executor; larger ones are joined by shuffling.
BROADCAST_ROWS = 200_000


def words(text: Column) -> Column:
    """Words of a text in order, A-Z in lower case; NULL has none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.coalesce(text, F.lit(""))
    # Lower-casing a pure ASCII text changes A-Z only, and is much faster than translating it.
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))
    return F.array_remove(F.split(lowered, _BETWEEN), "")


def _small(table: DataFrame) -> DataFrame:
    """A checkpointed table, marked for broadcasting if its measured size allows."""
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def test_items(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct word sequences ``(seq, item_words)`` with the ids that share them; items without words are left out."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item_id"), words(F.col(text_col)).alias("item_words"))
    return items.where(F.size("item_words") > 0).groupBy("item_words").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")).withColumn("seq", F.xxhash64("item_words"))


def build_index(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stored postings ``(doc_id, pos, term)`` of all documents for the ``term`` values asked for."""
    postings = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(words(F.col(text_col))).alias("pos", "word"))
    numbered = _small(terms.select(F.col("term").alias("word"), F.xxhash64("term").alias("term")).distinct())
    return written(postings.join(numbered, "word").select("doc_id", "pos", "term"), "postings")


def _windows_of(offset: str, n: str, window: int) -> Column:
    """Starts of all windows of an item of ``n`` words that hold the position; a short item is one window."""
    first = F.greatest(F.lit(0), F.col(offset) - window + 1)
    return F.sequence(first, F.greatest(F.lit(0), F.least(F.col(offset), F.col(n) - window)))


def anchors(items: DataFrame, index: DataFrame, window: int, lists: int = 2) -> DataFrame:
    """Item positions whose posting lists are read: the ``lists`` rarest words of every window."""
    frequency = index.groupBy("term").agg(F.count("*").alias("df"))
    places = items.select("seq", F.size("item_words").alias("n"), F.posexplode("item_words").alias("offset", "word"))
    places = places.select("seq", "n", "offset", F.xxhash64("word").alias("term")).join(frequency, "term", "left")
    spread = places.withColumn("start", F.explode(_windows_of("offset", "n", window)))
    rarest = Window.partitionBy("seq", "start").orderBy(F.coalesce("df", F.lit(0)), "offset")
    return spread.withColumn("rank", F.row_number().over(rarest)).where(F.col("rank") <= lists).select(
        "seq", "n", "offset", "term").distinct()


def passage_places(items: DataFrame, index: DataFrame, window: int = 10, lists: int = 2) -> DataFrame:
    """``(doc_id, seq, start)``: where an item may start in a document (before its first word if cut).

    Each place is one on which at least ``lists`` rare words of the item agree, so every
    exact window is among them.
    """
    wanted = _small(anchors(items, index, window, lists))
    lined_up = index.join(wanted, "term").select("doc_id", "seq", "n", "offset", (F.col("pos") - F.col("offset")).alias("start"))
    agreed = lined_up.groupBy("doc_id", "seq", "n", "start").agg(F.count("*").alias("lists"))
    return agreed.where(F.col("lists") >= F.least(F.lit(lists), "n")).select("doc_id", "seq", "start")


def _exact(doc: Column, place: Column, window: int) -> Column:
    """Positions in ``doc`` covered by exact windows of the item laid at ``place``."""
    item, start = place["item_words"], place["start"]
    size = F.least(F.lit(window), F.size(item))
    first = F.greatest(F.lit(0), -start)
    last = F.least(F.size(item), F.size(doc) - start) - size
    starts = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    matching = F.filter(starts, lambda i: F.slice(doc, start + i + 1, size) == F.slice(item, i + 1, size))
    return F.flatten(F.transform(matching, lambda i: F.sequence(start + i, start + i + size - 1)))


def proximity_places(items: DataFrame, index: DataFrame, window: int = 10, lists: int = 2, within: int = 20) -> DataFrame:
    """``(doc_id, seq, start, windows)``: where a reworded passage may stand.

    From ``start`` on, the ``lists`` rarest words of the item's ``windows`` occur in any
    order within ``within`` words. Words that no document has are passed over.
    """
    frequency = index.groupBy("term").agg(F.count("*").alias("df"))
    offsets = items.select("seq", F.size("item_words").alias("n"), F.posexplode("item_words").alias("offset", "word"))
    offsets = offsets.select("seq", "n", "offset", F.xxhash64("word").alias("term")).join(frequency, "term")
    spread = offsets.withColumn("first", F.explode(_windows_of("offset", "n", window)))
    rarest = F.slice(F.array_sort(F.collect_set(F.struct("df", "term"))), 1, lists)["term"]
    # Neighbouring windows mostly share their rarest words and are looked for together.
    wanted = spread.groupBy("seq", "first").agg(F.array_sort(rarest).alias("terms")).where(F.size("terms") > 1).groupBy(
        "seq", "terms").agg(F.array_sort(F.collect_list("first")).alias("windows"))
    wanted = _small(wanted.select("seq", "windows", F.size("terms").alias("n_terms"), F.xxhash64("terms").alias("group"),
                                  F.explode("terms").alias("term")))
    ahead = Window.partitionBy("doc_id", "seq", "group").orderBy("pos").rangeBetween(0, within - 1)
    hits = index.join(wanted.select("seq", "group", "n_terms", "term"), "term").withColumn("seen", F.size(F.collect_set("term").over(ahead)))
    hits = hits.where(F.col("seen") == F.col("n_terms")).select("doc_id", "seq", "group", F.col("pos").alias("start"))
    return hits.join(wanted.select("seq", "group", "windows").distinct(), ["seq", "group"]).select("doc_id", "seq", "start", "windows")


def _reworded(doc: Column, place: Column, window: int, within: int, shared: float) -> Column:
    """Whether some ``within`` words that hold the place hold the share ``shared`` of a window's different words."""
    first = F.greatest(F.lit(0), place["start"] - within + 1)

    def close(at):
        wanted = F.array_distinct(F.slice(place["item_words"], at + 1, window))

        def holds(start, length):
            return F.size(F.array_intersect(wanted, F.slice(doc, start + 1, length))) >= F.size(wanted) * F.lit(shared)

        # The wider surroundings rule most places out at once.
        return holds(first, place["start"] + within - first) & F.exists(F.sequence(first, place["start"]), lambda i: holds(i, F.lit(within)))

    return F.exists(place["windows"], close)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, lists: int = 2, id_col: str = "doc_id",
                  text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                  keep: tuple[str, ...] = (), within: int = 20, shared: float = 0.8) -> DataFrame:
    """One row per document with the benchmark words found in it.

    ``n_words`` counts the document's words, ``hits`` lists the positions inside any exact
    occurrence of ``window`` consecutive item words (all words of a shorter item), and
    ``item_ids`` the items concerned, sorted as text. NULL and empty texts have no words;
    an empty benchmark finds nothing. Repeated rows and NULL ids are allowed: each row is
    compared by its own text. ``reworded_ids`` lists further items of which a window is
    reworded: its ``lists`` rarest words occur in any order within ``within`` words, and so
    does the share ``shared`` of its different words. ``keep`` names further columns of ``docs`` to return.
    """
    checkpoint_root(docs.sparkSession)
    items = test_items(benchmark, item_id_col, item_text_col).checkpoint()
    index = build_index(docs, items.select(F.explode("item_words").alias("term")), id_col, text_col)
    places = passage_places(items, index, window, lists).withColumn("windows", F.lit(None).cast("array<int>")).unionByName(
        proximity_places(items, index, window, lists, within)).join(_small(items), "seq")
    found = places.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows", "item_words", "item_ids")).alias("_places")).withColumnRenamed("doc_id", "_place_id")
    named = [F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), *[F.col(c).alias(f"_keep_{c}") for c in keep]]
    joined = docs.select(*named).join(found, F.col("_id").eqNullSafe(F.col("_place_id")), "left")
    none = F.array().cast("array<struct<hits:array<int>,item_ids:array<string>>>")
    exact = F.filter(F.transform(F.filter("_places", lambda p: p["windows"].isNull()), lambda p: F.struct(
        _exact(F.col("_words"), p, window).alias("hits"), p["item_ids"].alias("item_ids"))), lambda p: F.size(p["hits"]) > 0)
    reworded = F.filter("_places", lambda p: p["windows"].isNotNull() & _reworded(F.col("_words"), p, window, within, shared))
    no_ids = F.array().cast("array<string>")
    checked = joined.withColumn("_words", words(F.col("_text"))).select(
        "_id", "_text", F.size("_words").alias("_n"), *[f"_keep_{c}" for c in keep],
        F.coalesce(F.when(F.col("_places").isNotNull(), exact), none).alias("_exact"),
        F.coalesce(F.flatten(F.transform(reworded, lambda p: p["item_ids"])), no_ids).alias("_reworded"))
    return checked.select(
        F.col("_id").alias(id_col), *[F.col(f"_keep_{c}").alias(c) for c in keep], F.col("_n").cast("long").alias("n_words"),
        F.array_distinct(F.flatten(F.col("_exact.hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.col("_exact.item_ids")))).alias("item_ids"),
        F.array_sort(F.array_except("_reworded", F.flatten(F.col("_exact.item_ids")))).alias("reworded_ids"))
