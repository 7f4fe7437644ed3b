"""The scheduled daily run: ingestion, transformation and checks, resumable.

Stages of one load date, in order:

1. ``ingest``: land and load the relational snapshots and the API pull as raw
   partitions (each replaces only its day);
2. ``staging``: merge the day's order lines and API orders into keyed state;
3. ``snapshot``: advance the type 2 customer history;
4. ``marts``: publish the dimensions, facts and the commercial-health mart;
5. ``checks``: run every data test and write the day's report.

Captured price pages arrive on more days than the other sources. Before the first
date all collection days not loaded yet are read in one pass, each into its own raw
partition, and days without another load get a report of their price checks alone.

After a stage succeeds a small progress marker is written, which names the input it was
based on. A run restarted with the same work folder skips stages whose input is still the
same. If a page lands late, its day and the days after it run again, with the state taken
back to just before that day, so nothing is loaded twice or lost.
"""

from __future__ import annotations

import hashlib
import json
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession, functions as F

from mercurio.operators import extract as EX
from mercurio.operators import quality as Q
from mercurio.operators import relational as R
from mercurio.plans import reports as RP
from mercurio.plans.runs import SOURCES, DailyBatch
from mercurio.plans import staging as S
from mercurio.plans import prices as PR
from mercurio.schemas import QUOTE, RAW_PEDIDOS_API, RAW_SCHEMAS
from mercurio.session import side_by_side
from mercurio.sources import ingest
from mercurio.sources.tables import Tables
from mercurio.storage import exists, read_bytes, written

LOG = logging.getLogger(__name__)

STAGES = ("ingest", "staging", "snapshot", "marts", "checks")
RELATIONAL = {"raw_clientes": "clientes", "raw_produtos": "produtos",
              "raw_itens_pedido": "itens_pedido"}


class StopRequested(RuntimeError):
    """Raised when a run is asked to stop after a given stage."""


class Progress:
    """Progress markers as small JSON files under ``<work>/_progress``."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.root = f"{work.rstrip('/')}/_progress"
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _file(self, run_date, stage: str):
        return self._Path(f"{self.root}/{run_date}__{STAGES.index(stage)}_{stage}.json")

    def done(self, run_date, stage: str, inputs: str) -> bool:
        """Whether the stage ended with this input."""
        return self.payload(self._file(run_date, stage)).get("inputs") == inputs

    def mark(self, run_date, stage: str, inputs: str) -> None:
        self._write(self._file(run_date, stage), {"inputs": inputs})

    def price_days(self) -> dict[str, str]:
        """The collection days whose quotes are loaded, with the marks of their pages."""
        return self.payload(self._Path(f"{self.root}/price_days.json"))

    def mark_price_days(self, marks: dict[str, str]) -> None:
        self._write(self._Path(f"{self.root}/price_days.json"), marks)

    def _write(self, path, payload: dict) -> None:
        out = self.fs.create(path, True)
        out.write(bytearray(json.dumps(payload).encode("utf-8")))
        out.close()

    def payload(self, path) -> dict:
        return json.loads(read_bytes(self.spark, path.toString())) if self.fs.exists(path) else {}


class DailyRun:
    """Runs the daily batch for load dates of the landed sources in ``source_root``.

    Raw tables are (re)built under ``<work>/raw``; the transformation reads
    them from there. Landed API bodies are read again only to check that a pull
    is whole. The check report of each day is always written; with ``strict`` a
    failed error-level data test (a repeated key, a required NULL, an unknown
    status, a repeated mart day, an SCD2 inconsistency or an ambiguous bridge)
    then stops the run, while warnings (foreign-key rate, fallback quotes)
    are only logged.
    """

    def __init__(self, spark: SparkSession, source_root: str, work: str, strict: bool = True):
        self.spark = spark
        self.strict = strict
        self.src = Tables(spark, source_root)
        self.work = work.rstrip("/")
        self.raw_root = f"{self.work}/raw"
        self.landing = f"{self.work}/landing"
        self.progress = Progress(spark, self.work)
        self.batch = DailyBatch(spark, source_root, work_dir=f"{self.work}/build",
                                whole_pulls=True)
        # Raw relational tables come from the loaded raw layer, landed bodies and pages from where they landed.
        self.batch.t = Tables(spark, self.raw_root, moved={name: source_root for name in RAW_SCHEMAS if name not in RELATIONAL})
        # What each day read, by source.
        self.marks = {name: self.src.load_marks(name) for name in (*RELATIONAL, "landed_api_pages")}
        self.batch.marks = self.marks
        self.metrics: list[dict] = []

    def dates(self) -> list:
        return sorted({d for marks in self.marks.values() for d in marks})

    def inputs(self, d) -> str:
        """A checksum over all input up to and including day ``d``."""
        known = sorted((name, str(day), mark) for name, marks in self.marks.items() for day, mark in marks.items() if day <= d)
        return hashlib.sha256(json.dumps(known).encode()).hexdigest()[:16]

    # -- stages
    def ingest(self, d) -> None:
        for name, source in RELATIONAL.items():
            if d not in self.marks[name]:
                continue
            day = R.partition_at(getattr(self.src, name), d)
            _, m = ingest.load_source_snapshot(self.spark, day, d, self.landing,
                                               f"{self.raw_root}/{name}", source)
            self.metrics.append(m)
        if self.api_pull_is_whole(d):
            ingest.ingest_api_orders(self.spark, self.src.landed_api_pages, d, self.landing,
                                     f"{self.raw_root}/raw_pedidos_api")

    def api_pull_is_whole(self, d) -> bool:
        """Whether every page of the day's pull landed; any other pull is not loaded
        and leaves the order state as it was."""
        return RP.api_page_completeness(R.partition_at(self.src.landed_api_pages, d)).isEmpty()

    def ingest_prices(self, dates) -> None:
        """Load the quotes of every collection day that is new or got further pages."""
        known, marks = self.progress.price_days(), self.src.load_marks("landed_price_pages")
        pages = self.src.landed_price_pages
        days = [d for d, mark in marks.items() if known.get(str(d)) != mark]
        if not days:
            return
        parsed = written(EX.parse_pages(pages.where(F.col("dt").isin(days))), "parsed-pages")

        def load(df: DataFrame, path: str) -> None:
            df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(path)

        load(EX.quotes(parsed), f"{self.raw_root}/raw_precos_concorrentes")
        load(EX.unparsed(parsed), f"{self.raw_root}/unparsed_price_pages")
        found = EX.fallback_check(parsed).unpivot(
            ["dt"], ["fallback_rows", "unparsed_pages"], "check_name", "violations")
        found = found.select("check_name", F.lit("warn").alias("severity"), "violations",
                             (F.col("violations") == 0).alias("passed"), "dt")
        load(found.where(~F.col("dt").isin(list(dates))), f"{self.work}/reports")
        self.progress.mark_price_days({str(d): mark for d, mark in marks.items()})

    def staging(self, d) -> None:
        """Merge the day's order lines and API orders; a refused load is noted for the report."""
        for name, step in (("stg_order_items", self.batch.step_items), ("stg_api_orders", self.merge_pull)):
            self.batch.go_back(name, d)
            if d in self.marks[SOURCES[name][1]]:
                self.batch.attempt(name, d, step)

    def merge_pull(self, d) -> None:
        orders = None  # a short pull has no raw partition and is refused
        if self.api_pull_is_whole(d):
            raw = self.spark.read.schema(RAW_PEDIDOS_API).parquet(f"{self.raw_root}/raw_pedidos_api")
            orders = S.stg_api_orders_from_raw(R.partition_at(raw, d))
        self.batch.step_api(d, orders)

    def snapshot(self, d) -> None:
        self.batch.go_back("customer_history", d)
        if d in self.marks["raw_clientes"]:
            self.batch.attempt("customer_history", d, self.batch.step_history)

    def marts(self, d) -> None:
        self.batch.fill_missing_states()
        st = self.batch.state
        side_by_side(self.spark, *[partial(st.store.publish, df, name) for name, df in self.batch.published().items()])
        st.store.publish(RP.mart_headline(self.published()["commercial_health_incremental"]), "mart_headline")

    def load_checks(self, d) -> DataFrame:
        """Did everything that was sent that day arrive: row counts, API pages, and failed pages in a row."""
        on_day = F.col("dt") == F.lit(d).cast("date")
        raw = {source: getattr(self.batch.t, name) for name, source in RELATIONAL.items()}
        found = {
            "load_reconciliation": RP.load_reconciliation(raw, self.src.load_reports).where(on_day & ~F.col("passed")),
            "api_page_completeness": RP.api_page_completeness(R.partition_at(self.src.landed_api_pages, d)),
            "raw_row_count": RP.raw_row_count_check(self.batch.t.raw_itens_pedido, d, self.src.load_reports.where(
                on_day & (F.col("source") == "itens_pedido")).select(F.sum("rows_reported")).scalar()).where(~F.col("passed")),
            "api_pull_circuit_breaker": RP.api_pull_circuit_breaker(self.src.api_request_log.where(on_day)).where("refused"),
        }
        return R.stack_metrics(*[_summary(rows, name, "error") for name, rows in found.items()])

    def checks(self, d) -> None:
        quotes_root = f"{self.raw_root}/raw_precos_concorrentes"
        if exists(self.spark, quotes_root):
            day_quotes = R.partition_at(self.spark.read.schema(QUOTE).parquet(quotes_root), d).select(*QUOTE.names)
        else:  # no price page was ever captured
            day_quotes = self.spark.createDataFrame([], QUOTE)
        report = build_report(self.spark, self.batch, day_quotes, self.published()).unionByName(self.load_checks(d))
        path = f"{self.work}/reports/dt={d}"
        report.write.mode("overwrite").parquet(path)
        failed = [r.check_name for r in self.spark.read.parquet(path)
                  .where((F.col("severity") == "error") & ~F.col("passed")).collect()]
        warned = [r.check_name for r in self.spark.read.parquet(path)
                  .where((F.col("severity") == "warn") & ~F.col("passed")).collect()]
        if warned:
            LOG.warning("%s: warnings from %s", d, ", ".join(warned))
        if failed:
            LOG.error("%s: failed data tests %s", d, ", ".join(failed))
            if self.strict:
                raise Q.CheckFailed(f"{d}: failed data tests {', '.join(failed)}")

    def run(self, dates=None, stop_after: tuple | None = None, force: bool = False) -> DataFrame:
        """Run every stage of every load date (or of ``dates``), skipping stages
        already done with the same input unless ``force``. ``stop_after=(date, stage)`` ends
        the run after that stage, as a scheduler does when a run is cut short."""
        self.ingest_prices(self.dates())
        for d in (dates or self.dates()):
            inputs = self.inputs(d)
            for stage in STAGES:
                if not force and self.progress.done(d, stage, inputs):
                    continue
                getattr(self, stage)(d)
                self.progress.mark(d, stage, inputs)
                if stop_after is not None and (str(stop_after[0]), stop_after[1]) == (str(d), stage):
                    raise StopRequested(f"stopped after {stage} of {d}")
        return self.report()

    def report(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.work}/reports")

    def published(self) -> dict[str, DataFrame]:
        names = ["dim_customer", "dim_product", "fct_order_items", "fct_api_orders",
                 "commercial_health_incremental"]
        return {n: self.batch.state.store.published(n) for n in names}


CHECKS = [
    ("unique_keys", "error"), ("not_null", "error"), ("order_status_accepted_values", "error"),
    ("mart_grain", "error"), ("scd2_overlap", "error"), ("scd2_same_start", "error"),
    ("bridge_function", "error"), ("item_fk_rate", "warn"), ("fallback_rows", "warn"),
    ("refused_loads", "error"),
]


def build_report(spark: SparkSession, batch: DailyBatch,
                 quotes: DataFrame | None = None, published: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per data test: name, severity, violating rows and pass flag.

    ``quotes`` are the competitor quotes to check for fallback rows (default:
    extracted from every captured page), ``published`` the published tables as
    written (default: computed anew).
    """
    from mercurio.plans import jobs
    t = batch.t
    models = jobs.published_models(spark, "", batch, published)
    checks: dict[str, DataFrame] = {}
    checks["unique_keys"] = R.stack_metrics(*[
        Q.check_unique(models[m], c).select(F.lit(m).alias("m")) for m, c in jobs.UNIQUE_KEYS])
    not_null = [Q.check_not_null(models[m], [c]).select(F.lit(m).alias("m"))
                for m, c in jobs.NOT_NULL_COLUMNS if m in models]
    checks["not_null"] = R.stack_metrics(*not_null)
    checks["order_status_accepted_values"] = Q.check_accepted_values(
        batch.state.api, "status", ("pago", "pendente", "cancelado", "reembolsado"))
    checks["mart_grain"] = Q.check_grain(models["commercial_health_incremental"], ["data"])
    checks["scd2_overlap"] = Q.scd2_overlaps(batch.state.history, "cpf")
    checks["scd2_same_start"] = Q.scd2_same_start(batch.state.history, "cpf")
    checks["bridge_function"] = Q.bridge_function_violations(
        R.customer_bridge(t.latest("raw_clientes")))
    checks["item_fk_rate"] = Q.check_fk_rate(batch.state.items, {
        "fk_cliente_invalido": "fk_cliente_valido", "fk_produto_invalido": "fk_produto_valido"})
    quotes = EX.extract_prices(t.landed_price_pages) if quotes is None else quotes
    checks["fallback_rows"] = PR.stg_competitor_prices(quotes).where(F.col("linha_via_fallback"))
    checks["refused_loads"] = spark.range(len(batch.state.store.refused()))
    return R.stack_metrics(*[_summary(checks[name], name, level) for name, level in CHECKS])


def _summary(violations: DataFrame, name: str, severity: str) -> DataFrame:
    """One report row for the violating rows of a check."""
    return violations.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(name).alias("check_name"), F.lit(severity).alias("severity"), "violations",
        (F.col("violations") == 0).alias("passed"))
