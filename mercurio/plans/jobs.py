"""Runnable jobs: each takes a session and the folder holding the raw tables.

These are the entry points a scheduler calls. Each one reads whole tables from
``root`` and returns a lazy DataFrame (or, for jobs that must persist state or
publish tables, the DataFrame read back from what they wrote).
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from mercurio.operators import relational as R
from mercurio.functions import columns as C
from mercurio.operators import extract as EX
from mercurio.operators import fingerprint as FP
from mercurio.operators import profile as PF
from mercurio.operators import quality as Q
from mercurio.operators import state as ST
from mercurio.plans import changes as CH
from mercurio.plans import marts as M
from mercurio.plans import prices as PR
from mercurio.plans import reports as RP
from mercurio.plans import staging as S
from mercurio.plans.daily import DailyRun, StopRequested, build_report
from mercurio.plans.runs import DailyBatch, incremental_mart, item_sums, note_customers, published_facts
from mercurio.plans.store import StateStore
from mercurio.session import new_run_dir, side_by_side
from mercurio.schemas import QUOTE, RAW_PEDIDOS_API
from mercurio.sources import ingest as IN
from mercurio.sources.landing import publish_table, write_partition
from mercurio.sources.tables import Tables, load_dates
from mercurio.storage import written
from mercurio.streaming import streams

LOG = logging.getLogger(__name__)


def _latest(t: Tables):
    """Latest loads of the registers and facts."""
    return (t.latest("raw_clientes"), t.latest("raw_produtos"),
            t.latest("raw_itens_pedido"), t.latest("landed_api_pages"))


def latest_mart(spark: SparkSession, root: str) -> DataFrame:
    """The commercial-health mart over the latest loads, as a lazy plan."""
    t = Tables(spark, root)
    customers, products, items, pages = _latest(t)
    bits = R.key_bits(customers, "cliente_id"), R.key_bits(products, "produto_id")
    items_f = M.with_revenue(M.flag_by_existence(S.typed_order_items(items), *bits))
    api_f = M.with_revenue(M.flag_by_existence(S.stg_api_orders(pages), *bits))
    return M.commercial_health(api_f, items_f)


def commercial_health_mart(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily commercial-health table rebuilt from the latest loads.

    Types and flags both facts, aggregates each to days, joins the days, writes
    the mart (replacing any previous one at ``out``) and fails when a non-NULL
    day occurs twice.
    """
    out = out or f"{new_run_dir(spark, 'commercial_health_mart')}/mart_saude_comercial"
    mart = publish_table(spark, latest_mart(spark, root), out)
    Q.raise_if_any(Q.check_grain(mart.where(F.col("data").isNotNull()), ["data"]),
                   "commercial-health mart has a repeated day")
    return mart


def customer_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Every (cliente_id, cpf) pair of the latest register load, before dedup."""
    return R.customer_bridge(Tables(spark, root).latest("raw_clientes"))


def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """One best record per cpf from the latest register load."""
    return S.stg_customers(Tables(spark, root).latest("raw_clientes"))


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    """Typed product catalog of the latest load."""
    return S.stg_products(Tables(spark, root).latest("raw_produtos"))


def dim_product(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Product dimension, written as a replaced table."""
    out = out or f"{new_run_dir(spark, 'dim_product')}/dim_produto"
    return publish_table(spark, M.dim_product(stg_products(spark, root)), out)


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Typed, resolved and flagged order lines of the latest load."""
    t = Tables(spark, root)
    customers, products, items, _ = _latest(t)
    return S.stg_order_items(items, R.customer_bridge(customers), S.stg_products(products))


def stg_api_orders(spark: SparkSession, root: str) -> DataFrame:
    """Typed API orders of the latest pull, one row per pedido_id."""
    return S.stg_api_orders(Tables(spark, root).latest("landed_api_pages"))


def full_refresh_order_items(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Rebuild the order-line state in ``state_dir`` from the latest load alone.

    The new state is written to a fresh folder and only then becomes current,
    so the old state stays readable until the new one is complete; a NULL or
    repeated item_id fails the refresh before anything is replaced.
    """
    t = Tables(spark, root)
    newest = t.raw_itens_pedido.agg(F.max("dt")).first()[0]
    customers, products, items, _ = _latest(t)
    bridge = written(R.customer_bridge(customers), "customer-keys")
    batch = written(S.stg_order_items_keyed(items, bridge, R.key_bits(products, "produto_id")), "order-line-refresh")
    ST.check_unique_key(batch, "item_id", "order-line load")
    store = StateStore(spark, state_dir or new_run_dir(spark, "full-refresh"))
    note_customers(store, bridge)  # whom these lines were judged by
    return store.write(ST.full_refresh(batch), "stg_order_items", newest, refresh=True, key="item_id")


# The jobs below keep their state in ``state_dir`` (default: a new folder) and, given the
# folder of an earlier run, process only the loads that arrived since.

def stg_order_items_incremental(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Order-line state after merging every load in date order."""
    return DailyBatch(spark, root, state_dir).run(api=False, history=False).items


def stg_api_orders_incremental(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """API-order state after merging every pull in date order (newest pull wins)."""
    return DailyBatch(spark, root, state_dir).run(items=False, history=False).api


def customer_history_scd2(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Type 2 customer history after every register load."""
    return DailyBatch(spark, root, state_dir).run(items=False, api=False).history


def dim_customer(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Current customer per document, written as a replaced table."""
    b = DailyBatch(spark, root, state_dir)
    b.run(items=False, api=False)
    return b.state.store.publish(M.dim_customer(b.state.history), "dim_cliente")


def fct_order_items(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Order-line fact over the merged state, written as a replaced table."""
    b = DailyBatch(spark, root, state_dir)
    b.run(api=False, history=False)
    return b.state.store.publish(M.fct_order_items(b.state.items), "fct_itens_pedido")


def fct_api_orders(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """API order fact over the merged state, flagged against the latest registers."""
    t = Tables(spark, root)
    b = DailyBatch(spark, root, state_dir)
    b.run(items=False, history=False)
    products = S.stg_products(t.latest("raw_produtos"))
    bridge = R.customer_bridge(t.latest("raw_clientes"))
    fact = M.fct_api_orders(b.state.api, bridge, M.dim_product(products))
    return b.state.store.publish(fact, "fct_pedidos_api")


def commercial_health_incremental(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """The mart as it stands after the daily batch ran on every load in order."""
    b = DailyBatch(spark, root, state_dir)
    b.run(history=False)
    return b.state.store.publish(incremental_mart(b.t, b.state), "mart_saude_comercial")


# ---------------------------------------------------------------- what changed between loads

def api_field_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fields and value types of each API pull's orders beside the previous pull's."""
    return CH.api_field_drift(Tables(spark, root).landed_api_pages)


def competitor_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every price move of a competitor's product between the days it was quoted."""
    return CH.competitor_price_changes(stg_competitor_prices(spark, root))


def customer_history_changes(spark: SparkSession, root: str) -> DataFrame:
    """Customer versions opened, closed and left unchanged by each register load."""
    return CH.customer_history_changes(customer_history_scd2(spark, root), Tables(spark, root).raw_clientes)


def customer_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Order lines and API orders per tax document, beside the customer's profile."""
    published = _batch(spark, root).published()
    return CH.customer_sales_summary(published["dim_customer"], published["fct_order_items"],
                                     published["fct_api_orders"])


def mart_restatements(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Business days whose published count or revenue a later load changed.

    The daily figures are written after each load and compared load by load.
    """
    # State of its own: the figures after each load are kept only by runs of this job.
    b = DailyBatch(spark, root, f"{state_dir}/restatements" if state_dir else new_run_dir(spark, "mart-restatements"))
    figures = f"{b.state.store.root}/daily_figures"

    def keep_figures(load, state) -> None:
        write_partition(CH.daily_figures(item_sums(state), M.with_revenue(state.api)), figures, load)

    b.run(history=False, after_load=keep_figures)
    loads = sorted(set(b.item_dates()) | set(b.api_dates()))
    return CH.mart_restatements(spark.read.schema(CH.FIGURES).parquet(figures) if loads
                                else spark.createDataFrame([], CH.FIGURES), loads)


def backfill_missed_load(spark: SparkSession, root: str, missed=None, out: str | None = None) -> DataFrame:
    """Load the day ``missed`` after all later ones and report what that changed.

    ``missed`` defaults to the second newest order-line load. All other loads are
    processed first. Then that day's raw partitions are written, the stored state
    and history go back to just before it and take in its rows and the later loads
    again, and the published tables are replaced.
    """
    source = Tables(spark, root)
    if missed is None:
        newest = load_dates(source.raw_itens_pedido)[-2:]
        missed = newest[0] if newest else None
    out = out or new_run_dir(spark, "backfill")
    raw = ["raw_clientes", "raw_produtos", "raw_itens_pedido", "landed_api_pages"]
    on_day = F.col("dt").eqNullSafe(F.lit(missed).cast("date"))
    for name in raw:
        getattr(source, name).where(~on_day).write.partitionBy("dt").parquet(f"{out}/raw/{name}")
    tables = {}
    for stage in ("before", "after"):
        if stage == "after" and missed is not None:
            for name in raw:
                write_partition(getattr(source, name).where(on_day), f"{out}/raw/{name}", missed)
        batch = DailyBatch(spark, f"{out}/raw", f"{out}/build")
        batch.run()
        models = batch.published() | {"customer_history_scd2": batch.state.history}
        tables[stage] = {name: publish_table(spark, df, f"{out}/{stage}/{name}") for name, df in models.items()}
    return R.stack_metrics(*[CH.table_changes(name, tables["before"][name], tables["after"][name])
                             for name in sorted(tables["after"])])


PUBLISHED_KEYS = {"dim_customer": "cpf", "dim_product": "produto_id", "fct_order_items": "item_id", "fct_api_orders": "pedido_id",
                  "commercial_health_incremental": "data"}


def published_table_changes(spark: SparkSession, root: str, load=None, out: str | None = None) -> DataFrame:
    """Rows of the published tables that one load (default: the newest) added, removed or changed."""
    out = out or new_run_dir(spark, "table-changes")
    t = Tables(spark, root)
    if load is None:
        load = max((d for name in ("raw_clientes", "raw_produtos", "raw_itens_pedido", "landed_api_pages") for d in t.load_marks(name)),
                   default=datetime.date.max - datetime.timedelta(1))
    tables = []
    for before in (load, load + datetime.timedelta(1)):
        batch = DailyBatch(spark, root, f"{out}/build", before=before)
        batch.run()
        tables.append({name: batch.state.store.publish(df, name) for name, df in batch.published().items()})
    return R.stack_metrics(*[CH.row_changes(name, key, tables[0][name], tables[1][name]) for name, key in PUBLISHED_KEYS.items()])


def source_profile_history(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Profile of every source column in each load, from sketches that are stored once per load.

    Given the folder of an earlier run, only loads that are new or have changed are read.
    """
    t, store = Tables(spark, root), StateStore(spark, state_dir or new_run_dir(spark, "source-profiles"))
    parts = []
    for table in ("raw_clientes", "raw_produtos", "raw_itens_pedido"):
        for day, mark in t.load_marks(table).items():
            if store.lacks(f"{table}-{day}", day, mark):
                store.write(PF.column_sketches(R.partition_at(getattr(t, table), day)), f"{table}-{day}", day, mark=mark)
            parts.append(store.read(f"{table}-{day}").select(F.lit(table).alias("table_name"), F.lit(day).alias("dt"), "*"))
    if not parts:
        empty = "table_name string, dt date, column_name string, rows long, null_values long, sketch binary"
        parts = [spark.createDataFrame([], empty)]
    return PF.profile_history(R.stack_metrics(*parts))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cohorts of real customers by first purchase, with who came back and their revenue."""
    b = DailyBatch(spark, root)
    b.run(history=False)
    published = published_facts(b.t, b.state)
    return RP.customer_retention(published["fct_order_items"], published["fct_api_orders"])


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products that share orders of the latest load more often than chance."""
    return RP.products_bought_together(Tables(spark, root).latest("raw_itens_pedido"))


def extract_unseen_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Product names and prices from captured pages in layouts that nobody has described."""
    return EX.unseen_layouts(_price_pages(spark, root))


def reload_late_inputs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the daily tables without each day's last landed API page and price page, let these land,
    run again, and report what they changed.

    A pull that lacks a page is refused until it is complete. The second run finds the days whose
    landed rows have changed, takes the stored state back to just before the first of them and
    goes on from there; nothing else tells it what is late.
    """
    source, out = Tables(spark, root), out or new_run_dir(spark, "late-inputs")
    landed = {"landed_api_pages": "page", "landed_price_pages": "page_id"}
    tables: dict[str, dict[str, DataFrame]] = {}
    for run in ("before", "after"):
        for name, order in landed.items():
            rows = getattr(source, name)
            if run == "before":
                last = rows.groupBy("dt").agg(F.max(order).alias("_last"))
                rows = rows.join(last, "dt").where(F.col(order) < F.col("_last")).select(*rows.columns)
            for day in source.load_marks(name):
                write_partition(R.partition_at(rows, day), f"{out}/raw/{name}", day)
        batch = DailyBatch(spark, root, f"{out}/build", whole_pulls=True, moved={name: f"{out}/raw" for name in landed})
        batch.run()
        for name, load in batch.state.store.refused():
            LOG.warning("%s run: %s of %s refused", run, name, load)
        published = batch.published()
        models = {"stg_api_orders_incremental": batch.state.api, "fct_api_orders": published["fct_api_orders"],
                  "commercial_health_incremental": published["commercial_health_incremental"],
                  "stg_competitor_prices": PR.stg_competitor_prices(EX.extract_prices(batch.t.landed_price_pages))}
        tables[run] = {name: publish_table(spark, df, f"{out}/{run}/{name}") for name, df in models.items()}
    return R.stack_metrics(*[CH.table_changes(name, tables["before"][name], tables["after"][name]) for name in sorted(tables["after"])])


# ---------------------------------------------------------------- ingestion reports

def api_ingestion_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per API pull: request attempts, retryable errors and their ratio."""
    return RP.api_ingestion_stats(Tables(spark, root).api_request_log)


def api_pull_circuit_breaker(spark: SparkSession, root: str) -> DataFrame:
    """Per API pull: refuse it when three consecutive pages failed every attempt."""
    return RP.api_pull_circuit_breaker(Tables(spark, root).api_request_log)


def api_page_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Expected pages of each pull that never landed a usable body."""
    return RP.api_page_completeness(Tables(spark, root).landed_api_pages)


def _raw_sources(t: Tables) -> dict[str, DataFrame]:
    return {"clientes": t.raw_clientes, "produtos": t.raw_produtos,
            "itens_pedido": t.raw_itens_pedido}


def load_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded and files landed per source and load date."""
    return RP.load_metrics(_raw_sources(Tables(spark, root)))


def load_reconciliation_check(spark: SparkSession, root: str) -> DataFrame:
    """Loaded rows per raw partition against the extractor's reported counts."""
    t = Tables(spark, root)
    return RP.load_reconciliation(_raw_sources(t), t.load_reports)


def raw_row_count_check(spark: SparkSession, root: str, run_date=None, expected=None) -> DataFrame:
    """Rows of one order-line load against the expected count.

    Defaults: the newest load date, and as expected count the rows the
    extractor reported for that load's files.
    """
    t = Tables(spark, root)
    items = t.raw_itens_pedido
    if run_date is None:
        run_date = items.agg(F.max("dt")).first()[0]
    if expected is None:
        reported = t.load_reports.where((F.col("source") == "itens_pedido")
                                        & (F.col("dt") == F.lit(run_date).cast("date")))
        expected = reported.select(F.sum("rows_reported")).scalar()
    return RP.raw_row_count_check(items, run_date, expected)


# ---------------------------------------------------------------- data reports

def orphan_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Customer and product ids used by order lines but absent from the registers."""
    t = Tables(spark, root)
    customers, products, items, _ = _latest(t)
    return RP.orphan_key_report(items, customers, products)


def customer_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Documents with several register rows: kept id and losing ids."""
    return RP.customer_dedup_report(Tables(spark, root).latest("raw_clientes"))


def snapshot_load_diff(spark: SparkSession, root: str) -> DataFrame:
    """What changed between consecutive full loads of the order lines."""
    return RP.snapshot_load_diff(Tables(spark, root).raw_itens_pedido)


def api_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose status changed between consecutive API pulls."""
    return RP.api_status_changes(Tables(spark, root).landed_api_pages)


def api_revenue_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Daily API revenue by order status, over the API order fact."""
    return RP.api_revenue_by_status(fct_api_orders(spark, root))


def daily_distinct_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buying documents per day in each order source."""
    t = Tables(spark, root)
    b = DailyBatch(spark, root)
    b.run(history=False)
    products = S.stg_products(t.latest("raw_produtos"))
    bridge = R.customer_bridge(t.latest("raw_clientes"))
    api = M.fct_api_orders(b.state.api, bridge, M.dim_product(products))
    return RP.daily_distinct_customers(M.fct_order_items(b.state.items), api)


def profile_source(spark: SparkSession, root: str) -> DataFrame:
    """Exact profile of every source column of the latest relational loads."""
    return _profiles(spark, root, None)


def profile_source_approx(spark: SparkSession, root: str) -> DataFrame:
    """The same profile with HyperLogLog++ distinct counts (about 1% error)."""
    return _profiles(spark, root, 0.01)


def _profiles(spark: SparkSession, root: str, rsd) -> DataFrame:
    t = Tables(spark, root)
    customers, products, items, _ = _latest(t)
    return R.stack_metrics(PF.profile_source(customers, "raw_clientes", approx_rsd=rsd),
                           PF.profile_source(products, "raw_produtos", approx_rsd=rsd),
                           PF.profile_source(items, "raw_itens_pedido", approx_rsd=rsd))


def typing_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """Values turned into NULL by defensive typing in the latest loads."""
    t = Tables(spark, root)
    customers, products, items, pages = _latest(t)
    return RP.typing_loss(customers, products, items, pages)


def source_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Referential and quantity quality rates of both order sources."""
    t = Tables(spark, root)
    customers, products, items, pages = _latest(t)
    stg_p = S.stg_products(products)
    bridge = R.customer_bridge(customers)
    stg_items = S.stg_order_items(items, bridge, stg_p)
    api = M.fct_api_orders(S.stg_api_orders(pages), bridge, M.dim_product(stg_p))
    return RP.quality_rates(stg_items, api)


# ---------------------------------------------------------------- published-table checks

def _batch(spark: SparkSession, root: str) -> DailyBatch:
    b = DailyBatch(spark, root)
    b.run()
    return b


def mart_headline(spark: SparkSession, root: str) -> DataFrame:
    """Headline row of the incremental mart."""
    return RP.mart_headline(commercial_health_incremental(spark, root))


def table_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of the five published tables after the daily batch."""
    b = _batch(spark, root)
    pub = {name: b.state.store.publish(df, name) for name, df in b.published().items()}
    return FP.fingerprints(pub)


def idempotency_proof(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch twice (the second time replaying the last load) and compare
    the fingerprints of every published table."""
    a = _batch(spark, root)
    b = _batch(spark, root)
    last = max(set(b.item_dates()) | set(b.api_dates()) | set(b.customer_dates()))
    b.run([last])
    pub_a = {n: a.state.store.publish(df, n) for n, df in a.published().items()}
    pub_b = {n: b.state.store.publish(df, n) for n, df in b.published().items()}
    fa = FP.fingerprints(pub_a).alias("a")
    fb = FP.fingerprints(pub_b).alias("b")
    out = fa.join(fb, "table_name").select(
        "table_name", F.col("a.rows").alias("rows_a"), F.col("b.rows").alias("rows_b"),
        F.col("a.xor_checksum").alias("xor_a"), F.col("b.xor_checksum").alias("xor_b"),
        F.col("a.sum_checksum").alias("sum_a"), F.col("b.sum_checksum").alias("sum_b"))
    out = out.withColumn("equal", (F.col("rows_a") == F.col("rows_b"))
                         & (F.col("xor_a") == F.col("xor_b")) & (F.col("sum_a") == F.col("sum_b")))
    out = b.state.store.publish(out, "idempotency_proof")
    for row in out.where(~F.col("equal")).select("table_name").collect():
        diff = FP.differing_rows(pub_a[row[0]], pub_b[row[0]])
        b.state.store.publish(diff, f"differences_{row[0]}")
    return out


def published_models(spark: SparkSession, root: str, b: DailyBatch, published: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Every keyed staging, snapshot and published model of a finished batch.

    ``published`` are the published tables as written; without them they are computed.
    """
    t = b.t
    pub = published or b.published()
    customers = t.latest("raw_clientes")
    return {
        "stg_customers": S.stg_customers(customers),
        "stg_products": S.stg_products(t.latest("raw_produtos")),
        "stg_order_items_incremental": b.state.items,
        "stg_api_orders_incremental": b.state.api,
        "customer_history_scd2": b.state.history,
        **pub,
    }


UNIQUE_KEYS = [("stg_customers", "cpf"), ("stg_products", "produto_id"),
               ("stg_order_items_incremental", "item_id"),
               ("stg_api_orders_incremental", "pedido_id"), ("dim_customer", "cpf"),
               ("dim_product", "produto_id"), ("fct_api_orders", "pedido_id"),
               ("fct_order_items", "item_id"), ("customer_history_scd2", "scd_id")]

NOT_NULL_COLUMNS = [("stg_customers", "cpf"), ("stg_customers", "cliente_id"),
                    ("stg_products", "produto_id"), ("stg_order_items_incremental", "item_id"),
                    ("stg_api_orders_incremental", "pedido_id"),
                    ("stg_competitor_prices", "produto_nome"),
                    ("stg_competitor_prices", "concorrente"), ("dim_customer", "cpf"),
                    ("dim_product", "produto_id"), ("fct_api_orders", "pedido_id"),
                    ("fct_order_items", "item_id"), ("commercial_health_incremental", "data"),
                    ("customer_history_scd2", "scd_id"), ("customer_history_scd2", "cpf")]


def unique_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Repeated key values in the nine keyed outputs of the daily build."""
    models = published_models(spark, root, _batch(spark, root))
    frames = [Q.check_unique(models[m], c).select(
        F.lit(m).alias("model"), F.lit(c).alias("column_name"),
        F.col(c).cast("string").alias("value"), F.col("rows").cast("bigint").alias("rows"))
        for m, c in UNIQUE_KEYS]
    return R.stack_metrics(*frames)


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the fourteen required columns, all fourteen always listed."""
    models = published_models(spark, root, _batch(spark, root))
    models["stg_competitor_prices"] = stg_competitor_prices(spark, root)
    by_model: dict[str, list[str]] = {}
    for m, c in NOT_NULL_COLUMNS:
        by_model.setdefault(m, []).append(c)
    frames = []
    for m, cols in by_model.items():
        counts = Q.null_counts(models[m], cols)
        for c in cols:
            frames.append(counts.select(F.lit(m).alias("model"), F.lit(c).alias("column_name"),
                                        F.col(c).cast("bigint").alias("null_rows")))
    out = R.stack_metrics(*frames)
    return out.withColumn("passed", F.col("null_rows") == 0)


def order_status_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """API orders whose status is not one of the four accepted values."""
    state = stg_api_orders_incremental(spark, root)
    return Q.check_accepted_values(state, "status", C.ACCEPTED_ORDER_STATUS) \
        .select("pedido_id", "status")


def item_fk_rate_warning(spark: SparkSession, root: str, max_pct: float = 5.0) -> DataFrame:
    """Warning rows when the invalid customer or product share exceeds the limit."""
    state = stg_order_items_incremental(spark, root)
    return Q.check_fk_rate(state, {"fk_cliente_invalido": "fk_cliente_valido",
                                   "fk_produto_invalido": "fk_produto_valido"}, max_pct)


def mart_grain_check(spark: SparkSession, root: str) -> DataFrame:
    """Days that occur on more than one mart row (NULL day included)."""
    return Q.check_grain(commercial_health_incremental(spark, root), ["data"])


def bridge_function_check(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids mapped to two or more documents."""
    return Q.bridge_function_violations(customer_bridge(spark, root))


def scd2_overlap_check(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping validity windows within one document's history."""
    return Q.scd2_overlaps(customer_history_scd2(spark, root), "cpf")


def scd2_same_start_check(spark: SparkSession, root: str) -> DataFrame:
    """Documents with versions sharing a start, or without exactly one open version."""
    return Q.scd2_same_start(customer_history_scd2(spark, root), "cpf")


# ---------------------------------------------------------------- competitor prices

def _price_pages(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).landed_price_pages


def extract_table_layout(spark: SparkSession, root: str) -> DataFrame:
    """Quotes of the price-table layout from every captured page."""
    return EX.extract_layout(_price_pages(spark, root), "A")


def extract_card_layout(spark: SparkSession, root: str) -> DataFrame:
    """Quotes of the card-grid layout from every captured page."""
    return EX.extract_layout(_price_pages(spark, root), "B")


def extract_comparison_layout(spark: SparkSession, root: str) -> DataFrame:
    """Quotes of the comparison-table layout from every captured page."""
    return EX.extract_layout(_price_pages(spark, root), "C")


def extract_fallback_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Generic fallback quotes from every captured page, whatever its layout."""
    return EX.extract_layout(_price_pages(spark, root), "fallback")


def unparsed_price_pages(spark: SparkSession, root: str) -> DataFrame:
    """Captured pages from which no strategy extracts any quote."""
    return EX.unparsed_pages(_price_pages(spark, root))


def fallback_quote_check(spark: SparkSession, root: str) -> DataFrame:
    """Per collection day: quotes, fallback-only quotes and unparsed pages."""
    pages = _price_pages(spark, root)
    return EX.fallback_check(EX.parse_pages(pages))


def ingest_competitor_prices(spark: SparkSession, root: str, run_date=None,
                             out: str | None = None) -> DataFrame:
    """Extract one collection day's quotes and load them as that day's raw partition.

    Pages of the day that yield nothing are published next to the quotes, and
    the count of fallback rows is logged as a warning; neither fails the job.
    """
    pages = _price_pages(spark, root)
    if run_date is None:
        run_date = pages.agg(F.max("dt")).first()[0]
    day = R.partition_at(pages, run_date)
    out = out or new_run_dir(spark, "ingest-competitor-prices")
    parsed = written(EX.parse_pages(day), "parsed-pages")
    EX.unparsed(parsed).write.mode("overwrite").parquet(f"{out}/unparsed_pages/dt={run_date}")
    quotes = EX.quotes(parsed)
    fallback_rows = quotes.where(F.col("_parser_strategy") == "fallback").count()
    if fallback_rows:
        LOG.warning("%d competitor quotes of %s came from the fallback parser",
                    fallback_rows, run_date)
    table = f"{out}/raw_precos_concorrentes"
    write_partition(quotes, table, run_date)
    loaded = spark.read.parquet(table).where(F.col("dt") == F.lit(run_date).cast("date"))
    return loaded.select(*QUOTE.names)


def stg_competitor_prices(spark: SparkSession, root: str) -> DataFrame:
    """Typed quote history over every collection day."""
    return PR.stg_competitor_prices(EX.extract_prices(_price_pages(spark, root)))


def competitor_price_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per day and product name: quote count, competitors, lowest and highest price."""
    return PR.daily_price_stats(stg_competitor_prices(spark, root))


def price_competitiveness(spark: SparkSession, root: str) -> DataFrame:
    """Competitor prices against the own list price, per catalog product and day."""
    t = Tables(spark, root)
    catalog = S.stg_products(t.latest("raw_produtos"))
    return PR.price_competitiveness(stg_competitor_prices(spark, root), catalog)


# ---------------------------------------------------------------- streams

def stream_api_orders_upsert(spark: SparkSession, root: str) -> DataFrame:
    """API-order state kept current by a stream of landed page bodies."""
    return streams.stream_api_orders_upsert(spark, root)


def stream_competitor_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quote history appended by a stream of captured pages."""
    return streams.stream_competitor_quotes(spark, root)


def stream_request_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-pull request statistics kept by a stream of request-log rows."""
    return streams.stream_request_stats(spark, root)


# ---------------------------------------------------------------- ingestion and orchestration

def ingest_api_orders(spark: SparkSession, root: str, run_date=None,
                      out: str | None = None) -> DataFrame:
    """Flatten one pull's bodies into raw order rows and load them as that day's
    partition; the pull's missing or unusable pages are reported alongside."""
    pages = Tables(spark, root).landed_api_pages
    if run_date is None:
        run_date = pages.agg(F.max("dt")).first()[0]
    out = out or new_run_dir(spark, "ingest-api-orders")
    gaps = RP.api_page_completeness(R.partition_at(pages, run_date))
    loaded = IN.ingest_api_orders(spark, pages, run_date, f"{out}/landing",
                                  f"{out}/raw/raw_pedidos_api", gaps)
    return loaded.select(*RAW_PEDIDOS_API.names)


def load_source_snapshot(spark: SparkSession, root: str, table: str = "raw_itens_pedido",
                         run_date=None, rows_per_file: int = 50_000,
                         out: str | None = None) -> DataFrame:
    """Land one load of a relational source as chunked Parquet and load it as
    that day's raw partition, values and NULLs untouched."""
    src = getattr(Tables(spark, root), table)
    if run_date is None:
        run_date = src.agg(F.max("dt")).first()[0]
    out = out or new_run_dir(spark, "load-source-snapshot")
    loaded, metrics = IN.load_source_snapshot(
        spark, R.partition_at(src, run_date), run_date, f"{out}/landing",
        f"{out}/raw/{table}", table, rows_per_file)
    LOG.info("loaded %s", metrics)
    spark.createDataFrame([metrics]).write.mode("overwrite").json(
        f"{out}/load_metrics/{table}/dt={run_date}")
    return loaded


def daily_batch_run(spark: SparkSession, root: str, out: str | None = None,
                    strict: bool = False) -> DataFrame:
    """The scheduled run over every load date: ingest, build, publish, check.

    Returns the check report of every processed day; with ``strict`` a failed
    error-level test stops the run after its report is written.
    """
    run = DailyRun(spark, root, out or new_run_dir(spark, "daily-run"), strict=strict)
    return run.run()


def build_and_test(spark: SparkSession, root: str, strict: bool = True) -> DataFrame:
    """Build staging, history and marts from the raw layer and run the data tests.

    Returns the test report; with ``strict`` a failed error-level test raises
    after the report is written.
    """
    b = DailyBatch(spark, root, whole_pulls=True)
    b.run()
    published = {name: b.state.store.publish(df, name) for name, df in b.published().items()}
    report = b.state.store.publish(build_report(spark, b, published=published), "test_report")
    failed = [r.check_name for r in report.where(
        (F.col("severity") == "error") & ~F.col("passed")).collect()]
    if failed:
        LOG.error("failed data tests: %s", ", ".join(failed))
        if strict:
            raise Q.CheckFailed(f"failed data tests: {', '.join(failed)}")
    return report


def transform_build(spark: SparkSession, root: str) -> DataFrame:
    """The test report of a whole build, also when tests fail."""
    return build_and_test(spark, root, strict=False)


def restart_interrupted_run(spark: SparkSession, root: str) -> DataFrame:
    """Stop a daily run part-way (after the last day's staging was written),
    resume it from its progress markers in a new process-like run object, and
    compare its published tables with an uninterrupted run.

    The uninterrupted run has a folder of its own and goes on at the same time."""
    work, clean_work = new_run_dir(spark, "restart"), new_run_dir(spark, "restart-clean")

    def interrupted() -> DailyRun:
        first = DailyRun(spark, root, work, strict=False)
        days = first.dates()
        try:
            first.run(stop_after=(days[-1], "staging"))
        except StopRequested:
            LOG.info("run stopped after staging of %s; resuming", days[-1])
        resumed = DailyRun(spark, root, work, strict=False)
        resumed.run()
        return resumed

    def uninterrupted() -> DailyRun:
        run = DailyRun(spark, root, clean_work, strict=False)
        run.run()
        return run

    resumed, clean = side_by_side(spark, interrupted, uninterrupted)
    a = FP.fingerprints(resumed.published()).alias("a")
    b = FP.fingerprints(clean.published()).alias("b")
    return a.join(b, "table_name").select(
        "table_name", F.col("a.rows").alias("rows_resumed"), F.col("b.rows").alias("rows_clean"),
        ((F.col("a.rows") == F.col("b.rows")) & (F.col("a.xor_checksum") == F.col("b.xor_checksum"))
         & (F.col("a.sum_checksum") == F.col("b.sum_checksum"))).alias("equal"))


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Daily order-line revenue per product category, over the order-line fact
    and the product dimension of the latest catalog."""
    b = DailyBatch(spark, root)
    b.run(api=False, history=False)
    products = M.dim_product(S.stg_products(b.t.latest("raw_produtos")))
    return RP.revenue_by_category(M.fct_order_items(b.state.items), products)
