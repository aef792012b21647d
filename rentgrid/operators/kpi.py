"""Period-over-period price, discount and order KPIs.

The report input is one row per day, store and product with six price cells
and six order counts. Each row is tagged with the report periods it falls in
(current and prior 7 and 28 days), so all four periods run in one plan. The
input is hash-partitioned by ``product_sku``; every later window and grouping
has the product among its keys and reuses that layout without a new shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from rentgrid.config import KPI_PERIODS, PERIOD_PAIRS, PLANS
from rentgrid.functions.cells import blank_to_null
from rentgrid.operators.history import (
    PRICE_COLUMNS,
    SNAPSHOT_KEYS,
    as_date,
    distinct_snapshots,
    snapshot_tasks,
    with_discount,
)
from rentgrid.functions.cells import price_parts
from rentgrid.session import task_count

ORDER_COLUMNS = tuple(f"m{p}_orders" for p in PLANS)
CATALOG_COLUMNS = ("product_name", "category_name", "subcategory_name", "brand")


def utc_date(df: DataFrame, name: str) -> Column:
    """Calendar date in UTC of a timestamp column, whatever the session time zone."""
    if isinstance(df.schema[name].dataType, TimestampNTZType):
        return F.to_date(F.col(name))
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(name)) / F.lit(86_400_000_000)).cast("int"))


def created_between(subscriptions: DataFrame, since=None, until=None) -> DataFrame:
    """Orders created from ``since`` to before ``until`` (UTC dates), by a comparison that reaches the scan."""
    zoned = not isinstance(subscriptions.schema["created_date"].dataType, TimestampNTZType)
    for day, test in ((since, "__ge__"), (until, "__lt__")):
        if day is not None:
            text = f"{as_date(day)} 00:00:00" + ("+00:00" if zoned else "")
            bound = F.lit(text).cast("timestamp" if zoned else "timestamp_ntz")
            subscriptions = subscriptions.where(getattr(F.col("created_date"), test)(bound))
    return subscriptions


def active_orders(subscriptions: DataFrame) -> DataFrame:
    """Active orders, each subscription once, with its UTC order date.

    Copies share a ``subscription_id``; removing them shuffles on that id,
    which spreads evenly even when one product holds a large share of orders.
    """
    active = subscriptions.where(F.upper(F.trim("status")) == "ACTIVE")
    return active.withColumn("order_date", utc_date(subscriptions, "created_date")).select(
        "subscription_id", "store_code", "product_sku", "rental_period", "order_date"
    ).dropDuplicates(["subscription_id"])


def daily_orders(subscriptions: DataFrame) -> DataFrame:
    """Active orders per store, product, plan and UTC day."""
    return active_orders(subscriptions).groupBy(
        "store_code", "product_sku", "rental_period", "order_date"
    ).agg(F.count(F.lit(1)).alias("orders"))


def daily_plan_orders(subscriptions: DataFrame) -> DataFrame:
    """Orders per store, product and day with one column per plan (null when none).

    The map-side partial aggregation folds a hot product's orders before the
    shuffle.
    """
    agg = active_orders(subscriptions).groupBy("order_date", "store_code", "product_sku").agg(*[
        F.sum(F.when(F.col("rental_period") == p, F.lit(1))).cast("bigint").alias(f"m{p}_orders") for p in PLANS
    ])
    return agg.where(F.coalesce(*[F.col(c) for c in ORDER_COLUMNS]).isNotNull())


def daily_prices_orders(snapshots: DataFrame, subscriptions: DataFrame, catalog: DataFrame,
                        since=None, until=None) -> DataFrame:
    """Report input: each distinct snapshot row with catalog attributes and its orders.

    ``since``/``until`` (inclusive/exclusive dates) bound the snapshot scan and
    the orders read.
    """
    snaps = snapshots
    if since is not None:
        snaps = snaps.where(F.col("snapshot_date") >= F.lit(as_date(since)))
    if until is not None:
        snaps = snaps.where(F.col("snapshot_date") < F.lit(as_date(until)))
    tasks = snapshot_tasks(snaps)
    snaps = distinct_snapshots(snaps, tasks, SNAPSHOT_KEYS)
    # Copies of an order are equal in every column, so the dates may be filtered before copies go.
    orders = daily_plan_orders(created_between(subscriptions, since, until)).repartition(
        tasks, "order_date", "store_code", "product_sku")
    joined = snaps.join(
        orders,
        (snaps["snapshot_date"] == orders["order_date"])
        & (snaps["store_parent"] == orders["store_code"])
        & (snaps["product_sku"] == orders["product_sku"]),
        "left",
    ).select(*[snaps[c] for c in snaps.columns], *ORDER_COLUMNS)
    cat = catalog.select("product_sku", *CATALOG_COLUMNS)
    return joined.repartition(tasks, "product_sku").join(cat, "product_sku").select(
        *SNAPSHOT_KEYS, *CATALOG_COLUMNS, *PRICE_COLUMNS, *ORDER_COLUMNS)


def report_days(end) -> tuple[dt.date, dt.date]:
    """First day of the longest period and the end (exclusive) of the current ones."""
    end_d = as_date(end)
    return end_d - dt.timedelta(days=max(back + length for _, back, length in KPI_PERIODS)), end_d


def report_input(snapshots: DataFrame, subscriptions: DataFrame, catalog: DataFrame, end) -> DataFrame:
    """The report input restricted to the days any period covers."""
    since, until = report_days(end)
    return daily_prices_orders(snapshots, subscriptions, catalog, since=since, until=until)


def price_input(snapshots: DataFrame, catalog: DataFrame, end) -> DataFrame:
    """The report input without orders, for KPIs that only prices decide."""
    since, until = report_days(end)
    day = F.col("snapshot_date")
    recent = snapshots.where((day >= F.lit(since)) & (day < F.lit(until)))
    listed = distinct_snapshots(recent).join(catalog.select("product_sku"), "product_sku", "left_semi")
    return listed.withColumns({c: F.lit(None).cast("bigint") for c in ORDER_COLUMNS})


def tag_periods(daily: DataFrame, end) -> DataFrame:
    """One row per input row and report period containing its day, with the period bounds."""
    end_d = as_date(end)
    periods = F.array(*[
        F.struct(
            F.lit(name).alias("period"),
            F.lit(end_d - dt.timedelta(days=back + length)).alias("period_start"),
            F.lit(end_d - dt.timedelta(days=back)).alias("period_end"),
            F.lit(length).alias("period_days"),
        )
        for name, back, length in KPI_PERIODS
    ])
    inside = F.filter(
        periods,
        lambda p: (F.col("snapshot_date") >= p["period_start"]) & (F.col("snapshot_date") < p["period_end"]),
    )
    return daily.select("*", F.inline(inside))


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def _m12_measures(tagged: DataFrame) -> DataFrame:
    """Per row: the 12-month discount percent and whether the day's 12-month cell is discounted."""
    parts = price_parts(F.col("m12_price"))
    lines = tagged.withColumns({
        "active": parts["active"], "high": parts["high"], "is_discount": parts["is_discount"],
    })
    return with_discount(lines)


def _discount_aggs() -> list[Column]:
    m12 = _zero("m12_orders")
    return [
        *[F.sum(_zero(c)).cast("bigint").alias(c) for c in ORDER_COLUMNS],
        F.coalesce(F.sum(F.col("discount_pct") * m12), F.lit(0.0)).alias("m12_discount_x_orders"),
        F.coalesce(F.sum(F.when(F.col("is_discount"), m12)), F.lit(0)).cast("bigint").alias("m12_n_discount_orders"),
    ]


def _avg_discount(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "m12_avg_discount",
        F.when(F.col("m12_n_discount_orders") != 0,
               F.col("m12_discount_x_orders") / F.col("m12_n_discount_orders")),
    )


SKU_KPI_COLUMNS = (*ORDER_COLUMNS, "m12_discount_x_orders", "m12_n_discount_orders", "m12_avg_discount")


def sku_discount_kpis(tagged: DataFrame) -> DataFrame:
    """Per period, store and product: orders per plan and the 12-month discount KPIs."""
    agg = _m12_measures(tagged).groupBy("period", "store_parent", "product_sku").agg(*_discount_aggs())
    return _avg_discount(agg).select("period", "store_parent", "product_sku", *SKU_KPI_COLUMNS)


def category_discount_kpis(tagged: DataFrame) -> DataFrame:
    """The discount KPIs per category and per category and subcategory, with discount saturation."""
    m = _m12_measures(tagged)
    agg = m.groupingSets(
        [["period", "store_parent", "category_name", "subcategory_name"],
         ["period", "store_parent", "category_name"]],
        "period", "store_parent", "category_name", "subcategory_name",
    ).agg(*_discount_aggs(), F.grouping_id().alias("_gid"))
    agg = agg.withColumn("level", F.when(F.col("_gid") == 0, "subcategory").otherwise("category"))
    agg = _avg_discount(agg).withColumn(
        "saturation_pct",
        F.when(F.col("m12_orders") != 0, F.lit(100.0) * F.col("m12_n_discount_orders") / F.col("m12_orders")),
    )
    return agg.select(
        "period", "store_parent", "level", "category_name",
        F.when(F.col("level") == "subcategory", F.col("subcategory_name")).alias("subcategory_name"),
        *SKU_KPI_COLUMNS, "saturation_pct",
    )


def dominant_plan(tagged: DataFrame) -> DataFrame:
    """Plan with the most orders per period, store and level; ``no_orders`` when there are none.

    Ties go to the longest plan for products and subcategories and to the
    shortest for categories.
    """
    levels = F.array(
        F.struct(F.lit("sku").alias("level"), F.col("product_sku").alias("group")),
        F.struct(F.lit("subcategory").alias("level"),
                 F.concat(F.col("category_name"), F.lit("|"), F.col("subcategory_name")).alias("group")),
        F.struct(F.lit("category").alias("level"), F.col("category_name").alias("group")),
    )
    per_level = tagged.select("period", "store_parent", *ORDER_COLUMNS, F.inline(levels))
    totals = per_level.groupBy("period", "store_parent", "level", "group").agg(
        *[F.sum(_zero(c)).alias(c) for c in ORDER_COLUMNS]
    )
    by_plan = totals.select(
        "period", "store_parent", "level", "group",
        F.inline(F.array(*[F.struct(F.lit(p).alias("plan"), F.col(f"m{p}_orders").alias("total")) for p in PLANS])),
    )
    shortest = F.col("level") == "category"
    rank_key = F.struct(F.col("total"), F.when(shortest, -F.col("plan")).otherwise(F.col("plan")))
    best = by_plan.groupBy("period", "store_parent", "level", "group").agg(
        F.max_by("plan", rank_key).alias("_plan"), F.max("total").alias("_max")
    )
    return best.select(
        "period", "store_parent", "level", "group",
        F.when(F.col("_max") == 0, F.lit("no_orders")).otherwise(F.col("_plan").cast("string")).alias("dominant"),
    )


def price_sessions(tagged: DataFrame) -> DataFrame:
    """Runs of days with an unchanged cell per period, store, product and plan.

    A change of the whole cell starts a session (a new high price alone counts);
    a missing day does not. Sessions without a usable price drop out, and each
    kept session lasts until the next kept one starts or the period ends.
    """
    plans = F.array(*[
        F.struct(F.lit(p).alias("plan"), blank_to_null(F.col(f"m{p}_price")).alias("cell"),
                 F.col(f"m{p}_orders").alias("orders")) for p in PLANS
    ])
    lines = tagged.select("period", "period_end", "store_parent", "product_sku", "snapshot_date", F.inline(plans))
    key = ["period", "store_parent", "product_sku", "plan"]
    # Rows of one day that disagree are taken in cell order, null cells last. All windows share this
    # order, so the lines are sorted once; after the first window only the starts of sessions are left.
    w = Window.partitionBy(*key).orderBy("snapshot_date", F.col("cell").asc_nulls_last())
    lines = lines.withColumns({
        "_start": (F.row_number().over(w) == 1) | ~F.col("cell").eqNullSafe(F.lag("cell").over(w)),
        "_to_here": F.sum(_zero("orders")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_all": F.sum(_zero("orders")).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    })
    starts = lines.where("_start").withColumn("_before", F.col("_to_here") - _zero("orders"))
    sessions = starts.withColumn("orders", F.coalesce(F.lead("_before").over(w), F.col("_all")) - F.col("_before"))
    parts = price_parts(F.col("cell"))
    kept = sessions.withColumn("active", parts["active"]).where(F.col("active").isNotNull())
    until = F.coalesce(F.lead("snapshot_date").over(w), F.col("period_end"))
    kept = kept.withColumn("days", F.datediff(until, F.col("snapshot_date")).cast("int"))
    return kept.select(*key, F.col("snapshot_date").alias("start_date"), "cell", "active", "orders", "days")


def price_variation(sessions: DataFrame) -> DataFrame:
    """Population deviation over mean of session prices (unweighted)."""
    agg = sessions.groupBy("period", "store_parent", "product_sku", "plan").agg(
        F.stddev_pop(F.col("active").cast("double")).alias("_sd"), F.avg(F.col("active").cast("double")).alias("_mean")
    )
    return agg.select(
        "period", "store_parent", "product_sku", "plan",
        F.when(F.col("_mean") != 0, F.col("_sd") / F.col("_mean")).alias("coeff"),
    )


def time_weighted_price(sessions: DataFrame) -> DataFrame:
    """Average price over days, each session weighted by its length."""
    agg = sessions.groupBy("period", "store_parent", "product_sku", "plan").agg(
        F.sum(F.col("active").cast("double") * F.col("days")).alias("_num"), F.sum("days").alias("_den")
    )
    return agg.select(
        "period", "store_parent", "product_sku", "plan",
        F.when(F.col("_den") != 0, F.col("_num") / F.col("_den")).alias("avg_price_over_days"),
    )


def with_deltas(kpis: DataFrame, keys, measures, pairs=PERIOD_PAIRS) -> DataFrame:
    """``kpis`` with ``window`` and, in the rows of current periods, ``delta_X`` and ``pct_delta_X``.

    Each key has at most one row per period. Current and prior row meet in one window of two rows, so
    nothing is joined or computed twice, and null keys match each other. A difference of less than a
    billionth counts as none.
    """
    windows = [F.when(F.col("period").isin(cur, prev), F.lit(window)) for window, cur, prev in pairs]
    current = F.col("period").isin(*[cur for _, cur, _ in pairs])
    rows = kpis.withColumns({"window": F.coalesce(*windows), "is_current": current})
    both = Window.partitionBy("window", *keys).orderBy("is_current")
    deltas = {}
    for m in measures:
        value = F.col(m).cast("double")
        before = F.lag(value).over(both)
        delta = F.when(F.abs(value - before) < 1e-9, 0.0).otherwise(value - before)
        deltas[f"delta_{m}"] = F.when(F.col("is_current"), delta)
        deltas[f"pct_delta_{m}"] = F.when(F.col("is_current") & (F.abs(before) >= 1e-9), F.lit(100.0) * delta / before)
    return rows.withColumns(deltas)


def compare_periods(kpis: DataFrame, keys=("store_parent", "product_sku"),
                    measures=SKU_KPI_COLUMNS, pairs=PERIOD_PAIRS) -> DataFrame:
    """Each current period against its prior one: ``delta_X`` and ``pct_delta_X`` per measure."""
    return with_deltas(kpis, keys, measures, pairs).where("is_current").select(
        "window", *keys, *[f"{kind}_{m}" for m in measures for kind in ("delta", "pct_delta")])


def dataset_profile(tagged: DataFrame) -> DataFrame:
    """Coverage of the report input per period.

    Each product's rows are folded first: its days become bits of one number, counted back from the
    period's end, and its few shops and names short lists. What is left is a row for each product.
    """
    day = F.call_function("shiftleft", F.lit(1).cast("long"), F.datediff("period_end", "snapshot_date") - 1)
    names = ("store_parent", "category_name", "subcategory_name")
    products = tagged.groupBy("period", "period_days", "product_sku").agg(
        F.bit_or(day).alias("days"), *[F.collect_set(c).alias(c) for c in names])
    shared = products.groupBy("period", "period_days").agg(
        F.count("product_sku").alias("n_products"), F.bit_or("days").alias("days"))
    lists = products.select("period", F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("found")) for c in names])).alias("l"))
    values = lists.select("period", "l.kind", F.explode("l.found").alias("value")).distinct()
    counts = values.groupBy("period").agg(*[F.count_if(F.col("kind") == c).alias(c) for c in names])
    return shared.join(counts, "period", "left").select(
        "period", F.bit_count("days").cast("long").alias("n_days"), "n_products",
        *[F.coalesce(c, F.lit(0)).alias(n) for c, n in zip(names, ("n_stores", "n_categories", "n_subcategories"))],
        F.col("period_days").cast("int").alias("period_days"))


def _most_ordered(tie: Column) -> Column:
    """Plan with the most orders of a row; among equals the longest (``tie`` 1) or shortest (-1)."""
    best = F.array_max(F.array(*[F.struct(F.col(f"m{p}_orders").alias("n"), (tie * p).alias("plan")) for p in PLANS]))
    return F.when(best["n"] == 0, F.lit("no_orders")).otherwise(F.abs(best["plan"]).cast("string"))


PRICE_KPI_COLUMNS = tuple(f"m{p}_{x}" for p in PLANS for x in ("coeff", "avg_price_over_days"))


def report_table(tagged: DataFrame) -> DataFrame:
    """The whole report: rows of products, subcategories and categories (``level``) per period and store.

    Product rows have price, discount and order KPIs; the others sum up discounts and orders. Every
    row of a current period also has the change of each of its KPIs against the prior period.
    """
    products = sku_kpi_table(tagged).withColumn("level", F.lit("sku"))
    tie = F.when(F.col("level") == "category", -1).otherwise(1)
    groups = category_discount_kpis(tagged).withColumn("mode_rental_plan", _most_ordered(tie))
    rows = products.unionByName(groups, allowMissingColumns=True)
    keys = ["store_parent", "level", "category_name", "subcategory_name", "product_sku"]
    measures = (*SKU_KPI_COLUMNS, "saturation_pct", *PRICE_KPI_COLUMNS)
    return with_deltas(rows, keys, measures).select(
        "period", *keys, "mode_rental_plan", *measures, *[f"{kind}_{m}" for m in measures for kind in ("delta", "pct_delta")])


def price_period_deltas(sessions: DataFrame) -> DataFrame:
    """Change of average price and price variation against the prior period, per store, product and plan.

    A variation below a billionth is the rounding of equal prices and counts as none. The sessions are
    read more than once; spread by product, they are grouped, joined and compared where they are.
    """
    keys = ["period", "store_parent", "product_sku", "plan"]
    sessions = sessions.repartition(task_count(sessions), "product_sku")
    coeff = F.when(F.abs("coeff") < 1e-9, 0.0).otherwise(F.col("coeff"))
    kpis = price_variation(sessions).withColumn("coeff", coeff).join(time_weighted_price(sessions), keys)
    return compare_periods(kpis, keys[1:], ("coeff", "avg_price_over_days"))


def sku_kpi_table(tagged: DataFrame) -> DataFrame:
    """The report's product table: per period, store and product the session KPIs of every plan,
    the order and discount KPIs and the dominant plan.

    Two aggregations build it, each one shuffle of partial aggregates: the
    price sessions grouped by product with one conditional aggregate per plan,
    and the daily rows grouped by product for attributes, orders, discount
    KPIs and the dominant plan (taken from the per-plan order sums, longest
    plan on ties), then one join on the product key.
    """
    keys = ["period", "store_parent", "product_sku"]
    sessions = price_sessions(tagged)
    active, days, plan = F.col("active").cast("double"), F.col("days"), F.col("plan")
    session_aggs = []
    for p in PLANS:
        on = plan == p
        session_aggs += [
            F.stddev_pop(F.when(on, active)).alias(f"_sd{p}"), F.avg(F.when(on, active)).alias(f"_mean{p}"),
            F.sum(F.when(on, active * days)).alias(f"_num{p}"), F.sum(F.when(on, days)).alias(f"_den{p}"),
        ]
    plan_kpis = sessions.groupBy(*keys).agg(*session_aggs).select(*keys, *[
        x for p in PLANS for x in (
            F.when(F.col(f"_mean{p}") != 0, F.col(f"_sd{p}") / F.col(f"_mean{p}")).alias(f"m{p}_coeff"),
            F.when(F.col(f"_den{p}") != 0, F.col(f"_num{p}") / F.col(f"_den{p}")).alias(f"m{p}_avg_price_over_days"),
        )
    ])
    daily = _m12_measures(tagged).groupBy(*keys).agg(
        F.first("category_name").alias("category_name"), F.first("subcategory_name").alias("subcategory_name"),
        *_discount_aggs(),
    )
    orders = _avg_discount(daily).withColumn("mode_rental_plan", _most_ordered(F.lit(1)))
    return orders.select(
        *keys, "category_name", "subcategory_name", *SKU_KPI_COLUMNS, "mode_rental_plan"
    ).join(plan_kpis, keys, "full")
