"""Run-report and diagnostic tables built from the raw and published layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from mercurio.functions import columns as C
from mercurio.operators import fingerprint as FP
from mercurio.operators import profile as PF
from mercurio.operators import relational as R
from mercurio.plans import staging as S
from mercurio.sources import api_pages
from mercurio.storage import written

ITEM_FILE_ROWS = 50_000


def api_ingestion_stats(log: DataFrame) -> DataFrame:
    """Per pull: attempts, retryable error responses and their ratio."""
    agg = log.groupBy("dt").agg(
        F.count(F.lit(1)).alias("total_attempts"),
        F.count_if(F.col("status_code").isin(*C.RETRYABLE_STATUS)).alias("retryable_errors"))
    rate = F.when(F.col("total_attempts") > 0,
                  F.col("retryable_errors").cast("double") / F.col("total_attempts"))
    return agg.select("dt", "total_attempts", "retryable_errors",
                      F.coalesce(rate, F.lit(0.0)).alias("error_rate"))


def api_pull_circuit_breaker(log: DataFrame, max_failed_run: int = 3) -> DataFrame:
    """Per pull: pages, failed pages (no 200 attempt) and the longest run of
    consecutive failed page numbers; a run of ``max_failed_run`` refuses the pull."""
    pages = log.groupBy("dt", "page").agg(
        (F.count_if(F.col("status_code") == 200) == 0).alias("failed"))
    failed = pages.where("failed")
    # Consecutive failed numbers share page - rank (gaps and islands).
    w = Window.partitionBy("dt").orderBy("page")
    runs = (failed.withColumn("_island", F.col("page") - F.row_number().over(w))
            .groupBy("dt", "_island").agg(F.count(F.lit(1)).alias("_len"))
            .groupBy("dt").agg(F.max("_len").alias("longest_failed_run")))
    summary = pages.groupBy("dt").agg(F.count(F.lit(1)).alias("pages"),
                                      F.count_if("failed").alias("failed_pages"))
    out = summary.join(runs, "dt", "left")
    longest = F.coalesce(F.col("longest_failed_run"), F.lit(0)).cast("bigint")
    return out.select("dt", "pages", "failed_pages", longest.alias("longest_failed_run"),
                      (longest >= max_failed_run).alias("refused"))


def api_page_completeness(pages: DataFrame) -> DataFrame:
    """Expected pages 1..T of each pull without a usable body.

    T is the greatest ``total_pages`` stated by a body of that pull that has a
    data array. The expected page numbers are generated per pull on the
    executors and anti-joined with the usable bodies.
    """
    env = api_pages.parse_envelope(pages.select("dt", "page", "body"))
    env = env.select("dt", "page", F.col("_data").isNotNull().alias("usable"), "total_pages")
    per_dt = env.groupBy("dt").agg(
        F.max(F.when(F.col("usable"), F.col("total_pages"))).alias("t"),
        F.count_if("usable").alias("usable_bodies"))
    expected = (per_dt.where(F.col("usable_bodies") > 0)
                .select("dt", F.explode(F.sequence(F.lit(1), F.greatest(F.col("t"), F.lit(1))))
                        .alias("page")).where(F.col("page") >= 1))
    expected = expected.join(per_dt.select("dt", "t"), "dt").where(F.col("page") <= F.col("t")) \
        .drop("t")
    landed = env.select("dt", "page", "usable")
    gaps = (expected.join(landed, ["dt", "page"], "left")
            .where(F.col("usable").isNull() | ~F.col("usable"))
            .select("dt", F.col("page").cast("int").alias("page"),
                    F.when(F.col("usable").isNull(), F.lit("missing"))
                    .otherwise(F.lit("no_data")).alias("reason")))
    nothing = per_dt.where(F.col("usable_bodies") == 0).select(
        "dt", F.lit(None).cast("int").alias("page"), F.lit("no_data").alias("reason"))
    return gaps.unionByName(nothing)


def load_metrics(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows loaded and files landed per source and load date."""
    frames = []
    for source, df in raw.items():
        agg = df.groupBy("dt").agg(F.count(F.lit(1)).alias("rows_loaded"))
        if source == "itens_pedido":
            files = F.greatest(F.ceil(F.col("rows_loaded") / F.lit(ITEM_FILE_ROWS)), F.lit(1))
        else:
            files = F.lit(1)
        frames.append(agg.select(F.lit(source).alias("source"), "dt", "rows_loaded",
                                 files.cast("bigint").alias("files")))
    return R.stack_metrics(*frames)


def load_reconciliation(raw: dict[str, DataFrame], reports: DataFrame) -> DataFrame:
    """Loaded rows per (source, dt) against the extractor's reported counts."""
    loaded = R.stack_metrics(*[
        df.groupBy("dt").agg(F.count(F.lit(1)).alias("rows_loaded"))
        .select(F.lit(source).alias("source"), "dt", "rows_loaded")
        for source, df in raw.items()])
    rep = (reports.where(F.col("source").isin(*raw.keys())).groupBy("source", "dt")
           .agg(F.sum("rows_reported").alias("rows_reported"),
                F.count(F.lit(1)).alias("files_reported")))
    j = loaded.join(rep, ["source", "dt"], "full")
    return j.select(
        "source", "dt", F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.col("rows_reported").cast("bigint").alias("rows_reported"),
        F.coalesce("files_reported", F.lit(0)).cast("bigint").alias("files_reported"),
        (F.col("rows_reported").isNotNull()
         & (F.col("rows_reported") == F.coalesce("rows_loaded", F.lit(0)))).alias("passed"))


def raw_row_count_check(items: DataFrame, run_date, expected) -> DataFrame:
    """That load's row count against the expected count (0 when the load is absent)."""
    n = R.partition_at(items, run_date).agg(F.count(F.lit(1)).alias("rows"))
    exp = expected if isinstance(expected, F.Column) else F.lit(expected)
    return n.select(F.lit(run_date).cast("date").alias("dt"), "rows",
                    exp.cast("bigint").alias("expected"),
                    F.coalesce(F.col("rows") == exp.cast("bigint"), F.lit(False)).alias("passed"))


def orphan_key_report(items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Ids referenced by order lines that exist in no register, with line counts
    and first/last line time. Lines are reduced to one row per id where they are
    read, so a hot id is cheap; only those rows meet the register keys."""
    ts = C.parse_item_timestamp("data_item")
    lines = items.select("cliente_id", "produto_id", ts.alias("ts"))

    def side(kind: str, key: str, register: DataFrame) -> DataFrame:
        per_id = lines.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).alias("linhas"), F.min("ts").alias("primeira_data"),
            F.max("ts").alias("ultima_data"))
        return per_id.join(register.select(key), key, "left_anti").select(
            F.lit(kind).alias("kind"), F.col(key).alias("id"), "linhas", "primeira_data",
            "ultima_data")

    return side("cliente", "cliente_id", customers).unionByName(
        side("produto", "produto_id", products))


def customer_dedup_report(customers_load: DataFrame) -> DataFrame:
    """Documents registered under several rows: the row count, the kept id and
    the ids that lost (distinct, ascending)."""
    counts = customers_load.groupBy("cpf").agg(F.count(F.lit(1)).alias("registros")) \
        .where(F.col("registros") >= 2)
    kept = S.stg_customers(customers_load).select(
        F.col("cpf").alias("_k_cpf"), F.col("cliente_id").alias("cliente_id_mantido"))
    ids = (customers_load.select("cpf", "cliente_id").where(F.col("cliente_id").isNotNull())
           .distinct().groupBy("cpf").agg(F.array_sort(F.collect_list("cliente_id")).alias("_ids")))
    out = counts.join(kept, counts["cpf"].eqNullSafe(kept["_k_cpf"]), "left").drop("_k_cpf")
    out = out.join(ids.withColumnRenamed("cpf", "_i_cpf"),
                   out["cpf"].eqNullSafe(F.col("_i_cpf")), "left").drop("_i_cpf")
    losers = F.filter(F.coalesce(F.col("_ids"), F.array().cast("array<bigint>")),
                      lambda x: ~x.eqNullSafe(F.col("cliente_id_mantido")))
    return out.select("cpf", "registros", "cliente_id_mantido", losers.alias("ids_perdedores"))


def snapshot_load_diff(items: DataFrame) -> DataFrame:
    """Inserted, missing, changed and unchanged item ids between consecutive loads.

    Each (load, item_id) is reduced to a fingerprint of the set of its distinct
    rows (count, XOR and sum of a 64-bit hash of the row's values), so
    even an item_id repeated on a third of the rows is aggregated map-side and
    never gathered into one row. The loads of an item then stand side by side in
    one window, so the table is read once and not joined to itself.
    """
    cols = [c for c in items.columns if c != "dt"]
    rows = items.where(F.col("item_id").isNotNull())
    hashed = rows.select("dt", "item_id", FP.value_hash(cols).alias("_h"))
    sets = hashed.distinct().groupBy("dt", "item_id").agg(*FP.set_fingerprint(F.col("_h")))
    sets = sets.select("dt", "item_id", F.struct("_fp_n", "_fp_x", "_fp_s").alias("_rows"))
    loads = neighbouring_loads(items)
    of_item = Window.partitionBy("item_id").orderBy("dt")
    seen = sets.join(F.broadcast(loads), "dt").select(
        "dt", F.lag("dt").over(of_item).eqNullSafe(F.col("previous_dt")).alias("_stayed"),
        (F.lag("_rows").over(of_item) == F.col("_rows")).alias("_same"),
        F.lead("dt").over(of_item).eqNullSafe(F.col("next_dt")).alias("_goes_on"))
    per_load = seen.groupBy("dt").agg(
        F.count_if(~F.col("_stayed")).alias("inserted"),
        F.count_if(~F.col("_goes_on")).alias("_ended"),
        F.count_if(F.col("_stayed") & ~F.col("_same")).alias("changed"),
        F.count_if(F.col("_stayed") & F.col("_same")).alias("unchanged"))
    # Items that end with a load are missing from the next one.
    compared = loads.join(per_load, "dt", "left").withColumn(
        "missing", F.lag("_ended").over(Window.orderBy("dt")))
    return compared.where(F.col("previous_dt").isNotNull()).select(
        "dt", "previous_dt",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("inserted", "missing", "changed", "unchanged")])


def neighbouring_loads(raw: DataFrame) -> DataFrame:
    """Every load date with the one before and the one after it: one small row per load."""
    by_date = Window.orderBy("dt")
    return raw.select("dt").where(F.col("dt").isNotNull()).distinct().select(
        "dt", F.lag("dt").over(by_date).alias("previous_dt"), F.lead("dt").over(by_date).alias("next_dt"))


def api_status_changes(pages: DataFrame) -> DataFrame:
    """Orders whose status differs between consecutive pulls.

    Bodies are parsed once; the pulls of an order are compared in one window.
    """
    of_order = Window.partitionBy("pedido_id").orderBy("dt")
    seen = S.stg_api_orders_by_load(pages).join(F.broadcast(neighbouring_loads(pages)), "dt").select(
        "dt", "previous_dt", "pedido_id", F.lag("dt").over(of_order).alias("_seen_dt"),
        F.lag("status").over(of_order).alias("status_before"), F.col("status").alias("status_after"),
        F.lag("updated_at").over(of_order).alias("updated_at_before"),
        F.col("updated_at").alias("updated_at_after"))
    changed = ~F.col("status_before").eqNullSafe(F.col("status_after"))
    return seen.where((F.col("_seen_dt") == F.col("previous_dt")) & changed).select(
        "dt", "pedido_id", "status_before", "status_after", "updated_at_before",
        "updated_at_after")


def api_revenue_by_status(fct_api: DataFrame) -> DataFrame:
    """Daily API revenue split by status as stored."""
    return fct_api.groupBy(C.business_day("data_pedido").alias("data"), "status").agg(
        F.count(F.lit(1)).alias("pedidos"),
        F.sum("receita").cast("decimal(38,9)").alias("receita"),
        F.count_if(F.col("quantidade").isNull()).alias("quantidade_nula"))


def daily_distinct_customers(fct_items: DataFrame, fct_api: DataFrame,
                             rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying documents per day and source (HLL sketches,
    about 1% standard error; per-day sketches merge, so days can be combined)."""
    items = fct_items.groupBy(C.business_day("data_item").alias("data")).agg(
        PF.approx_distinct(F.col("cliente_cpf"), "string", rsd).alias("clientes_itens"))
    api = fct_api.groupBy(C.business_day("data_pedido").alias("data")).agg(
        PF.approx_distinct(F.col("cliente_cpf"), "string", rsd).alias("clientes_api"))
    return R.align_daily(items, api).select(
        "data", F.col("clientes_itens").cast("bigint").alias("clientes_itens"),
        F.col("clientes_api").cast("bigint").alias("clientes_api"))


def mart_headline(mart: DataFrame) -> DataFrame:
    """One headline row; an empty mart gives zeros and NULL days."""
    zero = F.lit(0).cast("decimal(38,9)")
    return mart.agg(
        F.count(F.lit(1)).alias("linhas"),
        F.coalesce(F.sum("receita_api"), zero).cast("decimal(38,9)").alias("receita_api_total"),
        F.coalesce(F.sum("receita_itens_pedido"), zero).cast("decimal(38,9)")
        .alias("receita_itens_total"),
        F.min("data").alias("primeiro_dia"), F.max("data").alias("ultimo_dia"))


def typing_loss(customers_load: DataFrame, products_load: DataFrame, items_load: DataFrame,
                pages_load: DataFrame) -> DataFrame:
    """Values that defensive typing turned into NULL, per source column."""
    best = R.dedup_best_record(customers_load, "cpf", S.best_customer_order())
    specs = [
        ("clientes", best, [("data_cadastro", F.col("data_cadastro"),
                             C.parse_strict_date("data_cadastro"))]),
        ("produtos", products_load, [
            ("preco_tabela", F.col("preco_tabela"),
             C.first_number("preco_tabela").try_cast("decimal(24,9)")),
            ("ativo", F.col("ativo"), C.normalize_boolean("ativo"))]),
        ("itens_pedido", items_load, [
            ("data_item", F.col("data_item"), C.parse_item_timestamp("data_item")),
            ("valor_unitario", F.col("valor_unitario"), C.exact_money("valor_unitario"))]),
    ]
    objs = api_pages.flatten_order_objects(pages_load.select("body"))
    o = F.col("_obj")

    def raw_json(name):
        v = F.try_variant_get(o, f"$.{name}", "variant")
        return F.when(F.schema_of_variant(v) != "VOID", v)

    api_cols = [
        ("data_pedido", raw_json("data_pedido"),
         C.parse_timestamp_multi(api_pages.json_text(o, "data_pedido"))),
        ("updated_at", raw_json("updated_at"),
         C.parse_iso_timestamp(api_pages.json_text(o, "updated_at"))),
        ("valor_unitario", raw_json("valor_unitario"),
         C.exact_money(api_pages.json_amount(o, "valor_unitario"))),
        ("quantidade", raw_json("quantidade"), api_pages.json_integer(o, "quantidade")),
    ]
    specs.append(("pedidos_api", objs, api_cols))
    frames = []
    for source, df, cols in specs:
        aggs = []
        for name, raw, typed in cols:
            aggs += [F.count_if(raw.isNotNull()).alias(f"{name}__raw"),
                     F.count_if(raw.isNotNull() & typed.isNull()).alias(f"{name}__lost")]
        agg = df.agg(*aggs)
        rows = F.explode(F.array(*[
            F.struct(F.lit(name).alias("column_name"), F.col(f"{name}__raw").alias("raw_non_null"),
                     F.col(f"{name}__lost").alias("lost")) for name, _, _ in cols]))
        frames.append(agg.select(F.lit(source).alias("source"), rows.alias("r")).select(
            "source", "r.column_name", F.col("r.raw_non_null").cast("bigint").alias("raw_non_null"),
            F.col("r.lost").cast("bigint").alias("lost")))
    out = R.stack_metrics(*frames)
    return out.withColumn("lost_pct", C.pct_half_up(F.col("lost"), F.col("raw_non_null")))


def quality_rates(items: DataFrame, api: DataFrame) -> DataFrame:
    """Invalid customer, product and quantity rates of both order sources."""
    metrics = {"fk_cliente_invalido": "fk_cliente_valido",
               "fk_produto_invalido": "fk_produto_valido",
               "quantidade_nula": "quantidade_valida"}
    frames = []
    for source, df in (("itens_pedido", items), ("pedidos_api", api)):
        agg = df.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.count_if(~F.col(flag)).alias(m) for m, flag in metrics.items()])
        frames.append(agg.unpivot("rows", list(metrics), "metric", "invalid")
                      .select(F.lit(source).alias("source"), "metric", "rows",
                              F.col("invalid").cast("bigint").alias("invalid")))
    out = R.stack_metrics(*frames)
    return out.withColumn("taxa_pct", C.pct_half_up(F.col("invalid"), F.col("rows")))


def revenue_by_category(fct_items: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Daily order-line revenue per product category.

    Lines are first reduced to one row per (day, product) with partial
    aggregation, so a product holding a large share of the lines costs one
    small row per task; only those rows meet the product dimension. A product
    listed under several categories counts under each (the catalog is not
    deduplicated); lines of unknown products fall under 'Não informado'.
    """
    per_product = fct_items.groupBy(C.business_day("data_item").alias("data"), "produto_id").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.sum("receita").alias("receita"),
        F.sum(F.coalesce("quantidade", F.lit(0))).alias("quantidade"))
    cats = dim_product.select("produto_id", "categoria").distinct()
    j = per_product.join(cats, "produto_id", "left")
    return j.groupBy("data", C.default_label("categoria").alias("categoria")).agg(
        F.sum("linhas").cast("bigint").alias("linhas"),
        F.sum("receita").cast("decimal(38,9)").alias("receita"),
        F.sum("quantidade").cast("bigint").alias("quantidade"),
        F.count_distinct("produto_id").alias("produtos"))


def customer_retention(items: DataFrame, api: DataFrame) -> DataFrame:
    """Per source, month of first purchase and months since: customers buying again, and their revenue.

    Purchases are reduced to one row per customer and month before anything else.
    """
    sources = [fact.where(F.col("cliente_cpf").isNotNull() & F.col(time).isNotNull()).groupBy(
        "cliente_cpf", F.trunc(time, "month").alias("_month")).agg(F.sum("receita").alias("receita")).withColumn("source", F.lit(source))
        for source, fact, time in (("itens", items, "data_item"), ("api", api, "data_pedido"))]
    months = R.stack_metrics(*sources).withColumn("safra", F.min("_month").over(Window.partitionBy("source", "cliente_cpf")))
    since = F.months_between("_month", "safra").cast("int").alias("meses")
    cohorts = months.groupBy("source", "safra", since).agg(
        F.count("*").alias("clientes"), F.sum("receita").cast("decimal(38,9)").alias("receita"))
    everyone = F.max(F.when(F.col("meses") == 0, F.col("clientes"))).over(Window.partitionBy("source", "safra"))
    return cohorts.withColumn("clientes_safra", everyone).select(
        "source", "safra", "meses", "clientes", "clientes_safra", C.pct_half_up("clientes", "clientes_safra").alias("retencao_pct"), "receita")


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share orders, with how much more often than chance (``lift``).

    Every pair is returned, so its cost grows with the pairs of an order; an order with very
    many products is split by Spark's skew handling, as both sides of the join are plain rows.
    """
    lines = written(items.where("pedido_id is not null and produto_id is not null").select("pedido_id", "produto_id").distinct(), "baskets")
    orders = lines.select("pedido_id").distinct().count()
    sold = written(lines.groupBy("produto_id").agg(F.count("*").alias("_n")), "products-sold")
    other = lines.select("pedido_id", F.col("produto_id").alias("produto_b"))
    pairs = lines.withColumnRenamed("produto_id", "produto_a").join(other, "pedido_id").where("produto_a < produto_b")
    counted = pairs.groupBy("produto_a", "produto_b").agg(F.count("*").alias("pedidos_ambos"))
    for side in "ab":
        counted = counted.join(sold.select(F.col("produto_id").alias(f"produto_{side}"), F.col("_n").alias(f"pedidos_{side}")), f"produto_{side}")
    lift = F.col("pedidos_ambos").cast("double") * orders / (F.col("pedidos_a").cast("double") * F.col("pedidos_b"))
    return counted.select("produto_a", "produto_b", "pedidos_ambos", "pedidos_a", "pedidos_b", lift.alias("lift"))
