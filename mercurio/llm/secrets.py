"""Secrets in documents, with the corpus deciding which unlabelled tokens look live.

Three patterns report secrets wherever they stand. Beyond them, long mixed tokens are
candidates: a token hash that spreads over many texts, owners and repositories is a copied
example, one that stays with a few looks like a live credential and is added.
Everything here is DataFrame work inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from mercurio.session import checkpoint_root
from mercurio.storage import written

# Kind, pattern, and the group whose length must reach the minimum. All are tried from left to right.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = (("assign", ASSIGN, 2, 6), ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24))
# Candidates for the ownership test: 24 or more token characters with a capital, a small letter and a digit.
OPAQUE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{24,}"
# Quick to rule out: a text with a span has a long hex run, a digit with twelve token
# characters on one side, "AKIA" or one of these words.
_LONG_RUNS = (r"[0-9a-f]{24}", r"[0-9](?:[A-Za-z0-9+/_-]{12}|(?<=[A-Za-z0-9+/_-]{12}))")
_WORDS = ("passw", "secret", "token", "apikey", "api_key")
_SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _spans(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches as spans in characters; matches with a short group are dropped.

    The pieces between matches give the positions: a match starts after all earlier
    pieces and matches.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), lambda p: F.char_length(p))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("out"))

    def step(state, pair):
        begin = state["at"] + pair["gap"]
        end = begin + F.char_length(pair["match"])
        value = F.regexp_extract(pair["match"], pattern, group) if group else pair["match"]
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), value.alias("value"))
        return F.struct(end.alias("at"), F.when(F.char_length(value) >= least, F.concat(state["out"], F.array(span)))
                        .otherwise(state["out"]).alias("out"))

    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    return F.aggregate(pairs, start, step, lambda s: s["out"])


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in (*[k[0] for k in KINDS], "opaque")])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repository_col: str = "doc_id", max_owners: int = 3) -> DataFrame:
    """One row per document: ``base`` and ``added`` spans, and ``n_shared``, the spans whose value is widely copied.

    A span is (start, kind, end, value): characters of the text, end exclusive, ordered by
    start and then kind. A value is widely copied if more than ``max_owners`` owners, as many
    repositories and as many different texts have it, so copies of a leaking text don't make
    its key an example; only candidates that are not are added, and only outside the base spans.
    NULL texts are empty, rows without an owner share one unnamed owner, and repeated rows and
    NULL ids are kept as they are.
    ``text_key`` is the text's hash, for joining spans back to their text.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col("_text"), F.lit(""))
    none = F.array().cast(f"array<{_SPAN}>")
    named = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("_owner"),
                        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("_repository"), F.col(text_col).alias("_text"))
    lowered = F.lower(text)
    possible = text.contains("AKIA") | F.greatest(*[lowered.contains(w) for w in _WORDS]) | text.rlike(_LONG_RUNS[0]) | text.rlike(_LONG_RUNS[1])
    base = F.array_sort(F.concat(*[_spans(text, i, *k[1:]) for i, k in enumerate(KINDS)]))
    scanned = written(named.select(
        F.monotonically_increasing_id().alias("row"), "_id", "_owner", "_repository", F.xxhash64(text).alias("text_key"),
        F.when(possible, base).otherwise(none).alias("base"),
        F.when(possible, _spans(text, len(KINDS), OPAQUE, 0, 0)).otherwise(none).alias("opaque")), "secret-spans")

    outside = F.filter("opaque", lambda o: ~F.exists("base", lambda b: (o["start"] < b["end"]) & (b["start"] < o["end"])))
    spans = scanned.select("row", "_owner", "_repository", "text_key", F.explode(F.concat("base", outside)).alias("span")).select(
        "row", "_owner", "_repository", "text_key", "span", F.xxhash64("span.value").alias("value"))
    holders = F.least(F.count_distinct("_owner"), F.count_distinct("_owner", "_repository"), F.count_distinct("text_key"))
    # Written first, so that the join reads two plain tables and Spark may split a value that many rows hold.
    shared = written(spans.groupBy("value").agg(holders.alias("holders")).where(F.col("holders") > max_owners)
                     .select("value", F.lit(True).alias("shared")), "shared-secrets")
    judged = spans.join(shared, "value", "left").withColumn("shared", F.coalesce("shared", F.lit(False)))
    extra = F.col("span.kind") == len(KINDS)
    per_row = judged.groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(extra & ~F.col("shared"), F.col("span")))).alias("added"),
        F.count_if(F.col("shared")).alias("n_shared"))
    return scanned.join(per_row, "row", "left").select(
        F.col("_id").alias(id_col), "text_key", "base", F.coalesce("added", none).alias("added"),
        F.coalesce("n_shared", F.lit(0)).cast("long").alias("n_shared"))


def span_digest(found: DataFrame) -> DataFrame:
    """``found`` as flat columns: counts by kind, a digest of the base spans, and all spans as text."""
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k[0]}") for i, k in enumerate(KINDS)]
    return found.select(found.columns[0], *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
                        _joined(F.array_sort(F.concat("base", "added"))).alias("spans"),
                        F.size("added").cast("long").alias("n_added"), "n_shared")


def redact(docs: DataFrame, found: DataFrame, mark: str = "[secret]", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every found span replaced by ``mark``; touching and overlapping spans share one.

    Documents without spans, and all other columns, are unchanged.
    """
    spans = found.select(F.col(id_col).alias("_id"), F.col("text_key").alias("_key"),
                         F.array_sort(F.concat("base", "added")).alias("_spans")).where(F.size("_spans") > 0)
    spans = spans.groupBy("_id", "_key").agg(F.first("_spans").alias("_spans"))
    # The document travels as one column, so none of its names can clash with those used here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col(id_col).alias("_doc"), F.col(text_col).alias("_text"))
    text = F.col("_text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state, span):
        fresh = span["start"] > state["at"]
        fresh = fresh | ((state["at"] == 0) & (span["start"] == 0))
        kept = F.when(fresh, F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), kept.otherwise(state["out"]).alias("out"))

    clean = F.aggregate("_spans", start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    joined = rows.join(spans, F.col("_doc").eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col("_key")), "left")
    redacted = F.when(F.col("_spans").isNull(), text).otherwise(clean)
    return joined.select(*[redacted.alias(c) if c == text_col else F.col(f"_row.`{c}`").alias(c) for c in docs.columns])
