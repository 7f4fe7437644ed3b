"""URL filtering: host and path rules first, gradient-boosted trees on lexical features for the rest.

The URLs that rules decide are the labelled examples; the trees learn from them how
blocked addresses are written and judge the addresses no rule covers.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

from mercurio.storage import written

ALLOW, BLOCK = "allow", "block"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, upper.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule ``(verdict, "host/path")`` that fits, as a struct; NULL if none does.

    A rule covers its host and all subdomains, for paths that start with its own.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, _, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rule_path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def lexical_features(url: Column, host: Column, path: Column, suffix_rate: Column) -> Column:
    """Lengths, depth, digit share, entropy, parameters, host parts and how often the suffix is blocked."""
    url = F.coalesce(url, F.lit(""))
    size = F.greatest(F.char_length(url), F.lit(1))

    def count(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    letters = F.array_distinct(F.split(url, ""))
    shares = F.transform(letters, lambda c: (F.char_length(url) - F.char_length(F.replace(url, c, F.lit("")))) / size)
    entropy = F.aggregate(F.filter(shares, lambda p: p > 0), F.lit(0.0), lambda total, p: total - p * F.log2(p))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return F.array(*[c.cast("double") for c in (
        F.char_length(url), F.char_length(host), F.char_length(path), count(path, "/[^/]"), count(url, "[0-9]") / size,
        entropy, count(query, "[^&=]+="), F.char_length(query), count(host, r"\."), count(host, "-"), count(path, "-"),
        url.contains("#"), path.rlike(r"\.[a-z0-9]{2,5}$"), suffix_rate)])


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], max_examples: int = 20_000, trees: int = 10,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule``, ``verdict`` and ``p_block``.

    ``rule`` is the deciding rule or NULL; without one the trees decide, ``p_block`` being
    their probability (NULL for ruled pages). They learn from at most ``max_examples``
    ruled URLs, those with the smallest hashes. Without examples of both verdicts nothing
    can be learnt and the rest is allowed. NULL and malformed URLs have an empty host and
    path; repeated rows and NULL ids stay.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parsed = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("url")).withColumns({"host": host, "path": path})
    parsed = parsed.withColumn("ruled", matching_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "suffix", F.substring_index("host", ".", -1))
    blocked = (F.col("ruled.verdict") == BLOCK).cast("double")
    # Suffix statistics cover all ruled URLs; one neutral example each keeps rare suffixes moderate.
    suffixes = parsed.where("ruled is not null").groupBy("suffix").agg(((F.sum(blocked) + 0.5) / (F.count("*") + 1)).alias("suffix_rate"))
    rated = parsed.join(suffixes, "suffix", "left")
    features = lexical_features(F.col("url"), F.col("host"), F.col("path"), F.coalesce("suffix_rate", F.lit(0.5)))
    result = [F.col("_id").alias(id_col), "host", "path", F.col("ruled.rule").alias("rule")]

    examples = rated.where("ruled is not null").orderBy(F.xxhash64("url"), "url").limit(max_examples).select(
        array_to_vector(features).alias("features"), blocked.alias("label"))
    examples = written(examples.coalesce(1), "url-examples")
    if examples.select("label").distinct().count() < 2:
        return rated.select(*result, F.coalesce("ruled.verdict", F.lit(ALLOW)).alias("verdict"), F.lit(None).cast("double").alias("p_block"))
    model = GBTClassifier(maxIter=trees, maxDepth=4, seed=1, cacheNodeIds=False).fit(examples)
    judged = model.transform(rated.withColumn("features", array_to_vector(features)))
    from pyspark.ml.functions import vector_to_array

    p_block = F.when(F.col("ruled").isNull(), F.element_at(vector_to_array("probability"), 2))
    return judged.select(*result, F.coalesce("ruled.verdict", F.when(p_block >= 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"),
                         p_block.alias("p_block"))
