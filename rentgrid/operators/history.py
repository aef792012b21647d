"""Daily price history: long-form snapshot lines and trailing price anchors.

Snapshots hold one row per day, store and product with six price cells. The
anchors (lowest, median and highest prices over a trailing window) feed the
discount checks. All of them group by store and product, so the snapshot table
is partitioned once on ``product_sku`` and every later step reuses that layout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.config import HIGHEST_PRICE_DAYS, LOWEST_PRICE_DAYS, PLANS
from rentgrid.functions.cells import blank_to_null, discount_band, discount_pct, price_parts
from rentgrid.session import distinct_in_tasks, task_count

SNAPSHOT_KEYS = ("snapshot_date", "store_parent", "product_sku")
PRICE_COLUMNS = tuple(f"m{p}_price" for p in PLANS)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def snapshot_tasks(snapshots: DataFrame) -> int:
    """Tasks for snapshot rows, each of which becomes a line for every plan and up to two report periods."""
    return task_count(snapshots, lines=2 * len(PLANS))


def distinct_snapshots(snapshots: DataFrame, tasks: int | None = None, by=("product_sku",)) -> DataFrame:
    """Snapshot rows with exact copies removed, hash-partitioned by product, or ``by`` other columns."""
    cols = [*SNAPSHOT_KEYS, *PRICE_COLUMNS]
    return distinct_in_tasks(snapshots.select(*cols), tasks or snapshot_tasks(snapshots), by, cols)


def unpivot_snapshot_cells(snapshots: DataFrame, keep=()) -> DataFrame:
    """One row per snapshot row and plan with the trimmed cell and its parsed prices."""
    plans = F.array(*[
        F.struct(F.lit(p).alias("plan"), blank_to_null(F.col(f"m{p}_price")).alias("cell")) for p in PLANS
    ])
    lines = snapshots.select(*SNAPSHOT_KEYS, *keep, F.inline(plans))
    parts = price_parts(F.col("cell"))
    return lines.withColumns({
        "active": parts["active"],
        "high": parts["high"],
        "is_discount": parts["is_discount"],
    })


def with_discount(lines: DataFrame) -> DataFrame:
    a, h, d = F.col("active"), F.col("high"), F.col("is_discount")
    return lines.withColumns({"discount_pct": discount_pct(a, h, d), "discount_band": discount_band(a, h, d)})


def snapshot_price_lines(snapshots: DataFrame) -> DataFrame:
    """Long-form daily prices: active, high, discount percent and discount band per plan."""
    lines = with_discount(unpivot_snapshot_cells(distinct_snapshots(snapshots)))
    return lines.select(
        *SNAPSHOT_KEYS, "plan", "cell", "active", "high", "is_discount", "discount_pct", "discount_band"
    )


def _window(snapshots: DataFrame, as_of, days: int) -> DataFrame:
    """Snapshots in ``(as_of - days, as_of]``; the date filter reaches the Parquet scan."""
    end = as_date(as_of)
    start = end - dt.timedelta(days=days)
    return snapshots.where((F.col("snapshot_date") > F.lit(start)) & (F.col("snapshot_date") <= F.lit(end)))


def lowest_prices(snapshots: DataFrame, as_of, days: int = LOWEST_PRICE_DAYS) -> DataFrame:
    """Lowest active and lowest high price per store, product and plan over the trailing window.

    Minima do not change with exact copies, so no de-duplication is needed.
    """
    lines = unpivot_snapshot_cells(_window(snapshots, as_of, days)).where(F.col("active").isNotNull())
    return lines.groupBy("store_parent", "product_sku", "plan").agg(
        F.min("active").alias("min_active"), F.min("high").alias("min_high")
    )


def price_history_extremes(snapshots: DataFrame, as_of, low_days: int = LOWEST_PRICE_DAYS,
                           high_days: int = HIGHEST_PRICE_DAYS) -> DataFrame:
    """The trailing lows plus the highest high price of the longer window, in one scan."""
    end = as_date(as_of)
    low_start = end - dt.timedelta(days=low_days)
    lines = unpivot_snapshot_cells(_window(snapshots, as_of, high_days))
    recent = (F.col("snapshot_date") > F.lit(low_start)) & F.col("active").isNotNull()
    agg = lines.groupBy("store_parent", "product_sku", "plan").agg(
        F.min(F.when(recent, F.col("active"))).alias("min_active"),
        F.min(F.when(recent, F.col("high"))).alias("min_high"),
        F.max("high").alias("max_high_60d"),
        F.count_if(recent).alias("_n_recent"),
    )
    return agg.where(F.col("_n_recent") > 0).drop("_n_recent")


def median_high(snapshots: DataFrame, as_of, days: int = LOWEST_PRICE_DAYS) -> DataFrame:
    """Exact median high price per store, product and plan over the trailing window.

    Copies would shift a median, so the window's rows are de-duplicated first;
    the product partitioning serves both the de-duplication and the grouping.
    """
    recent = distinct_snapshots(_window(snapshots, as_of, days))
    lines = unpivot_snapshot_cells(recent).where(F.col("high").isNotNull())
    return lines.groupBy("store_parent", "product_sku", "plan").agg(
        F.median(F.col("high").cast("double")).alias("median_high")
    )


def trailing_anchors(snapshots: DataFrame, as_of, days: int = LOWEST_PRICE_DAYS) -> DataFrame:
    """Lowest active, lowest high and median high price per store, product and plan over the
    trailing window, from one scan and one aggregation.

    Equal to :func:`lowest_prices` and :func:`median_high` side by side: a cell
    parses to both prices or to neither, so both exist for the same keys, and
    copies (removed first) change neither minimum.
    """
    recent = distinct_snapshots(_window(snapshots, as_of, days))
    lines = unpivot_snapshot_cells(recent).where(F.col("active").isNotNull())
    return lines.groupBy("store_parent", "product_sku", "plan").agg(
        F.min("active").alias("min_active"),
        F.min("high").alias("min_high"),
        F.median(F.col("high").cast("double")).alias("median_high"),
    )


def discount_history_audit(snapshots: DataFrame, days: int = LOWEST_PRICE_DAYS) -> DataFrame:
    """Verdict on every discount that went live: does it undercut recent prices?

    A discount goes live when its cell differs from the store's cell before it. After a regular price
    the struck-through price may not exceed the lowest active one of the ``days`` days before; after
    another discount the active price has to fall. Copies of a row change nothing.
    """
    lines = unpivot_snapshot_cells(distinct_snapshots(snapshots)).where(F.col("active").isNotNull())
    key = ["store_parent", "product_sku", "plan"]
    # Both windows count days by the same number, so the lines are sorted once.
    lines = lines.withColumn("day", F.unix_date("snapshot_date"))
    in_order = Window.partitionBy(*key).orderBy("day", "cell")
    recent = Window.partitionBy(*key).orderBy("day").rangeBetween(-days, -1)
    discounted = F.col("high") > F.col("active")
    before = F.lag(F.struct("cell", "active", discounted.alias("discounted"))).over(in_order)
    judged = lines.withColumn("before", before).withColumn("min_active", F.min("active").over(recent))
    verdict = (
        F.when(F.col("before.discounted"), F.when(F.col("active") < F.col("before.active"), "ok").otherwise("not_below_old_low"))
        .when(F.col("min_active").isNull(), "no_history")
        .when(F.col("high") <= F.col("min_active"), "ok").otherwise("high_above_30d_low")
    )
    live = judged.where(discounted & (F.col("before").isNull() | (F.col("before.cell") != F.col("cell"))))
    return live.select(*key, "snapshot_date", "cell", "active", "high", "min_active", verdict.alias("verdict"))
