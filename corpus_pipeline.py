"""From raw documents to token ids in five stages.

Each stage takes the documents that the one before it kept and applies its operator's
decisions; between stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from mercurio.llm.bpe import read_tokenizer
from mercurio.llm.decontamination import contamination
from mercurio.llm.encoding import build_lexicon, encode
from mercurio.llm.language import fit_language, identify_language
from mercurio.llm.near_duplicates import near_duplicates
from mercurio.llm.queries import table
from mercurio.llm.secrets import find_secrets, redact
from mercurio.session import apply_job_conf
from mercurio.storage import written


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    apply_job_conf(spark)
    columns = docs.columns
    judged = identify_language(docs.withColumn("_text", F.col("text")), fit_language(docs), text_col="_text",
                               keep=tuple(c for c in columns if c != "doc_id"))
    return judged.where(~F.col("rejected")).select(*columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows are told apart by id and text: different texts under one id are judged on their own,
    and of rows that repeat both a single one stays. Rows without an id come last in their group.
    """
    apply_job_conf(spark)
    keyed = docs.withColumn("_document", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")))
    groups = near_duplicates(keyed, words_per_shingle=3, max_bits=2, id_col="_document")
    first = groups.where(F.col("_document") == F.col("component_id")).groupBy("_document").agg(F.count("*").alias("_rows"))
    kept = keyed.join(first, "_document")
    return kept.where("_rows = 1").select(*docs.columns).unionByName(
        kept.where("_rows > 1").dropDuplicates(["_document"]).select(*docs.columns))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, exact or reworded."""
    found = contamination(docs, table(spark, sf_dir, "benchmark"), keep=tuple(c for c in docs.columns if c != "doc_id"))
    return found.where((F.size("hits") == 0) & (F.size("reworded_ids") == 0)).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts and count their characters anew."""
    apply_job_conf(spark)
    clean = redact(docs, written(find_secrets(docs), "secrets"))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    apply_job_conf(spark)
    tokenizer = read_tokenizer("word_bpe_49k.json")
    return encode(docs, tokenizer, build_lexicon(docs, tokenizer))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_documents),
    ("secrets", redact_secrets),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
