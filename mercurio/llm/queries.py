"""The corpus operators applied to whole tables: each query takes (spark, data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from mercurio.llm.bpe import read_tokenizer
from mercurio.llm.decontamination import contamination
from mercurio.llm.encoding import build_lexicon, decode, encode
from mercurio.llm.language import fit_language, identify_language
from mercurio.llm.licenses import scan_licenses
from mercurio.llm.near_duplicates import near_duplicates
from mercurio.llm.page_text import extract_text
from mercurio.llm.quality import fit_quality, score_quality
from mercurio.llm.ranked_search import ranked_search
from mercurio.llm.secrets import find_secrets, span_digest
from mercurio.llm.spelling import group_variants, typed_words
from mercurio.llm.token_counts import count_tokens
from mercurio.llm.top_k import top_k
from mercurio.llm.urls import judge_urls

# Addresses whose verdict is known; the longest fitting rule decides.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]
TOKEN_LIMIT = 1024


def _part(column: str, parts: int):
    """A fixed share of the rows, told by the checksum of their id."""
    return F.pmod(F.crc32(F.col(column).cast("string")), F.lit(parts))
