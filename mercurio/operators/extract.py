"""Competitor quote extraction from captured pages, as one Spark job.

Pages are parsed where they are read, in Arrow batches (``mapInArrow``), one
parse per page; nothing is shuffled until the extracted quotes, which are far
smaller than the pages, are deduplicated. A page_id landed twice is a copy of
the same capture, so duplicates are removed on the small quote rows
(page_id, row_no) instead of shuffling HTML.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from mercurio.functions import columns as C
from mercurio.schemas import QUOTE
from mercurio.session import ship_package

# Quote rows plus a marker row (row_no NULL, strategy 'nenhuma') for pages that
# yield nothing, carrying the page's url and size.
EXTRACT_SCHEMA = T.StructType(QUOTE.fields + [
    T.StructField("url", T.StringType()),
    T.StructField("html_chars", T.LongType()),
])

NO_STRATEGY = "nenhuma"


def _arrow_schema():
    return pa.schema([
        ("page_id", pa.int64()), ("dt", pa.date32()), ("row_no", pa.int32()),
        ("produto_nome", pa.string()), ("categoria", pa.string()), ("preco", pa.string()),
        ("concorrente", pa.string()), ("disponibilidade", pa.string()),
        ("_parser_strategy", pa.string()), ("url", pa.string()), ("html_chars", pa.int64()),
    ])


def _make_extractor(strategies: tuple[str, ...], first_only: bool):
    def extract(batches):
        from mercurio.functions.html import extract_quotes
        schema = _arrow_schema()
        for batch in batches:
            cols = {n: [] for n in schema.names}
            d = batch.to_pydict()
            for pid, dt, url, html in zip(d["page_id"], d["dt"], d["url"], d["html"]):
                found = extract_quotes(html, strategies, first_only)
                if not found:
                    row = (pid, dt, None, None, None, None, None, None, NO_STRATEGY, url,
                           len(html) if html is not None else None)
                    for n, v in zip(schema.names, row):
                        cols[n].append(v)
                    continue
                for strategy, rows in found:
                    for i, (nome, cat, preco, conc, disp) in enumerate(rows, start=1):
                        row = (pid, dt, i, nome, cat, preco, conc, disp, strategy, None, None)
                        for n, v in zip(schema.names, row):
                            cols[n].append(v)
            yield pa.RecordBatch.from_pydict(cols, schema=schema)
    return extract


def parse_pages(pages: DataFrame, strategies=("A", "B", "C", "fallback"),
                first_only: bool = True) -> DataFrame:
    """Quote rows and 'nenhuma' markers for every landed page row (copies included)."""
    ship_package(pages.sparkSession)
    src = pages.select("page_id", "dt", "url", "html")
    raw = T.StructType([T.StructField(f.name, T.StringType() if f.name == "preco" else f.dataType)
                        for f in EXTRACT_SCHEMA.fields])
    cells = src.mapInArrow(_make_extractor(tuple(strategies), first_only), raw)
    # The page step returns cell texts; prices and combined item texts are read here.
    combined = F.col("_parser_strategy") == "C"
    item = C.split_name_category("produto_nome")
    return cells.withColumns({
        "produto_nome": F.when(combined, item["name"]).otherwise(F.col("produto_nome")),
        "categoria": F.when(combined, item["category"]).otherwise(F.col("categoria")),
        "preco": C.parse_price("preco")}).select(*EXTRACT_SCHEMA.names)


def quotes(parsed: DataFrame) -> DataFrame:
    """Quote rows of parsed pages, one per (page_id, row_no)."""
    q = parsed.where(F.col("_parser_strategy") != NO_STRATEGY)
    return q.dropDuplicates(["page_id", "row_no"]).select(*QUOTE.names)


def unparsed(parsed: DataFrame) -> DataFrame:
    """Pages from which no strategy extracted anything, one row per page_id."""
    m = parsed.where(F.col("_parser_strategy") == NO_STRATEGY)
    return m.dropDuplicates(["page_id"]).select("page_id", "dt", "url", "html_chars")


def extract_layout(pages: DataFrame, strategy: str) -> DataFrame:
    """Quotes one layout extracts from every page (other layouts not tried)."""
    return quotes(parse_pages(pages, (strategy,), first_only=True))


def extract_prices(pages: DataFrame) -> DataFrame:
    """For each page, the quotes of the first strategy that yields any: A, B, C,
    then the generic fallback."""
    return quotes(parse_pages(pages))


def unparsed_pages(pages: DataFrame) -> DataFrame:
    """Pages where every strategy, the fallback included, yields nothing."""
    return unparsed(parse_pages(pages))


def unseen_layouts(pages: DataFrame) -> DataFrame:
    """Product names and prices of pages that none of the described layouts fits, one row per repeated element."""
    ship_package(pages.sparkSession)

    def extract(batches):
        from mercurio.functions.html import STRATEGIES, parse_tree, run_strategy
        from mercurio.functions.repeated import repeated_records

        for batch in batches:
            rows = []
            for page_id, dt, html in zip(*(c.to_pylist() for c in batch.columns)):
                root, nodes = parse_tree(html or "")
                if not any(run_strategy(s, root, nodes) for s in STRATEGIES if s != "fallback"):
                    rows += [(page_id, dt, i, *record) for i, record in enumerate(repeated_records(root, nodes), 1)]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.date32(), pa.int32(), pa.string(), pa.float64()))], names=["page_id", "dt", "row_no", "produto_nome", "preco"])

    return pages.select("page_id", "dt", "html").mapInArrow(
        extract, "page_id long, dt date, row_no int, produto_nome string, preco double").dropDuplicates(["page_id", "row_no"])


def fallback_check(parsed: DataFrame) -> DataFrame:
    """Per collection day: quotes, fallback rows, unparsed pages and a warning flag.

    Every page leaves a quote or a marker, so one pass over the parsed rows finds all days.
    """
    rows = parsed.select("dt", "page_id", "row_no", "_parser_strategy").dropDuplicates(["page_id", "row_no"])
    missing = F.col("_parser_strategy") == NO_STRATEGY
    return rows.groupBy("dt").agg(
        F.count_if(~missing).alias("quotes"), F.count_if(F.col("_parser_strategy") == "fallback").alias("fallback_rows"),
        F.count_if(missing).alias("unparsed_pages")).withColumn("warn", F.col("fallback_rows") > 0)
