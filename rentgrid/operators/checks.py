"""Validation checks on price requests and price lines.

Every check returns findings with one schema: ``row_id, sku, store, plan, rule,
severity``. Checks never raise; the publishing step decides what blocks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.config import (
    CHARM_CENTS,
    MARGIN_COLUMNS,
    MINIMUM_PRICE,
    PARTNERS,
    PLANS,
    RRP_BANDS,
    SKU_MARKER,
    STORES,
)
from rentgrid.operators.requests import expand_plan_rules

FINDING_SCHEMA = "row_id bigint, sku string, store string, plan int, rule string, severity string"
FINDING_COLUMNS = ("row_id", "sku", "store", "plan", "rule", "severity")


def finding(rule: Column | str, severity: str, store: Column | None = None, plan: Column | None = None) -> list[Column]:
    """Projection onto the findings schema for a frame holding ``row_id`` and ``sku``."""
    return [
        F.col("row_id").cast("bigint").alias("row_id"),
        F.col("sku").alias("sku"),
        (store if store is not None else F.lit(None)).cast("string").alias("store"),
        (plan if plan is not None else F.lit(None)).cast("int").alias("plan"),
        (F.lit(rule) if isinstance(rule, str) else rule).alias("rule"),
        F.lit(severity).alias("severity"),
    ]


def empty_findings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FINDING_SCHEMA)


def union_findings(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


# What fails, the rule's name and its severity.
Rule = tuple[Column, str, str]


def _rule_rows(df: DataFrame, rules: list[Rule], store: Column | None = None, plan: Column | None = None) -> DataFrame:
    """One finding per row and failed rule, from one pass over ``df``."""
    failed = F.array_compact(F.array(*[
        F.when(test, F.struct(F.lit(rule).alias("rule"), F.lit(severity).alias("severity"))) for test, rule, severity in rules]))
    columns = finding("", "", store, plan)[:4]
    return df.select(*columns, F.inline(failed))


# Request-level checks -------------------------------------------------------

def required_fields(clean: DataFrame) -> DataFrame:
    """Errors for fields a price change needs: SKU with its marker, taxonomy, bulky 0/1, RRP."""
    sku, rrp, bulky = F.col("sku"), F.col("rrp"), F.col("bulky")
    checks = [
        (sku.isNull() | ~sku.contains(SKU_MARKER), "sku_missing", "error"),
        (F.col("category").isNull(), "category_missing", "error"),
        (F.col("subcategory").isNull(), "subcategory_missing", "error"),
        (bulky.isNull() | ~bulky.isin(0, 1), "bulky_invalid", "error"),
        (rrp.isNull() | (rrp == 0), "rrp_missing", "error"),
    ]
    return _rule_rows(clean, checks)


def taxonomy(spark: SparkSession, clean: DataFrame, rules: DataFrame) -> DataFrame:
    """Errors for categories and subcategories the plan rules do not know, tested separately."""
    cats = rules.select(F.lower(F.trim("category")).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    subs = rules.select(F.lower(F.trim("subcategory")).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    cats = cats.withColumn("_cat_known", F.lit(True))
    subs = subs.withColumn("_sub_known", F.lit(True))
    rows = clean.where(F.col("category").isNotNull() | F.col("subcategory").isNotNull())
    rows = rows.withColumn("_c", F.lower(F.trim("category"))).withColumn("_s", F.lower(F.trim("subcategory")))
    rows = rows.join(cats, rows["_c"] == cats["_v"], "left").drop("_v")
    rows = rows.join(subs, rows["_s"] == subs["_v"], "left").drop("_v")
    checks = [
        (F.col("_cat_known").isNull(), "unknown_category", "error"),
        (F.col("_sub_known").isNull(), "unknown_subcategory", "error"),
    ]
    return _rule_rows(rows, checks)


def unknown_targets(targets: DataFrame, partners: tuple[str, ...] = PARTNERS) -> DataFrame:
    """Errors for store tokens that are not store codes and partner names not on the list."""
    is_partner = F.col("partner_name").isNotNull()
    store_bad = targets.where(~is_partner & (F.col("store").isNull() | ~F.col("store").isin(*STORES)))
    partner_bad = targets.where(is_partner & ~F.trim("partner_name").isin(*partners))
    return store_bad.select(*finding("unknown_store", "error", store=F.col("store"))).unionByName(
        partner_bad.select(*finding("unknown_partner", "error"))
    )


def missing_rules(spark: SparkSession, targets: DataFrame, rules: DataFrame) -> DataFrame:
    """Warnings for request-store pairs that no plan rule covers and that would drop out."""
    expanded = expand_plan_rules(spark, rules).select("category", "subcategory", "store", "bulky")
    known = targets.where(
        F.col("store").isin(*STORES) & F.col("category").isNotNull() & F.col("subcategory").isNotNull()
    )
    missing = known.join(expanded, ["category", "subcategory", "store", "bulky"], "left_anti")
    return missing.select(*finding("no_plan_rule", "warning", store=F.col("store")))


def change_tags(clean: DataFrame) -> DataFrame:
    """One warning per SKU that has a request without a price-change tag."""
    untagged = clean.where(F.col("price_change_tag").isNull())
    per_sku = untagged.groupBy("sku").agg(F.min("row_id").alias("row_id"))
    return per_sku.select(*finding("missing_tag", "warning"))


def margin_columns(spark: SparkSession, requests: DataFrame) -> DataFrame:
    """A warning for each margin column the request sheet lacks (a schema test)."""
    missing = [c for c in MARGIN_COLUMNS if c not in requests.columns]
    rows = [(None, None, None, None, f"missing_margin_column:{c}", "warning") for c in missing]
    return spark.createDataFrame(rows, FINDING_SCHEMA)


# Line-level checks ----------------------------------------------------------
#
# The rules of one kind of row are kept as lists, so that a whole review tests all of them in one
# pass while each check can still be run alone.

def _line_rows(lines: DataFrame, rules: list[Rule]) -> DataFrame:
    return _rule_rows(lines, rules, F.col("store"), F.col("plan"))


def _missing_price_rules() -> list[Rule]:
    return [(F.col("allowed") & F.col("active").isNull(), "missing_price", "warning")]


def _discount_cell_rules() -> list[Rule]:
    shown = F.col("allowed") & F.col("is_discount")
    return [
        (shown & (F.col("active") > F.col("high")), "active_above_high", "error"),
        (shown & (F.col("active") == F.col("high")), "active_equals_high", "error"),
    ]


def _rrp_band_rules() -> list[Rule]:
    rrp = F.col("rrp").cast("decimal(18,6)")
    low = F.lit(None).cast("decimal(10,4)")
    high = F.lit(None).cast("decimal(10,4)")
    for p, (lo, hi) in RRP_BANDS.items():
        low = F.when(F.col("plan") == p, F.lit(lo).cast("decimal(10,4)")).otherwise(low)
        high = F.when(F.col("plan") == p, F.lit(hi).cast("decimal(10,4)")).otherwise(high)
    signed = F.col("active") * F.signum(rrp).cast("int")
    return [
        ((rrp != 0) & (signed <= F.abs(rrp) * low), "rrp_too_cheap", "warning"),
        ((rrp != 0) & (signed >= F.abs(rrp) * high), "rrp_too_dear", "warning"),
    ]


def _charm_rules() -> list[Rule]:
    return [((F.col("active") % 1) != F.lit(CHARM_CENTS), "not_charm", "warning")]


def _minimum_rules(floor=MINIMUM_PRICE) -> list[Rule]:
    return [(F.col("active") < F.lit(floor), "below_minimum", "warning")]


def missing_prices(lines: DataFrame) -> DataFrame:
    """Warnings where an allowed plan has no usable price, which takes it off sale."""
    return _line_rows(lines, _missing_price_rules())


def discount_cells(lines: DataFrame) -> DataFrame:
    """Errors where a discounted cell's active price is not below its high price."""
    return _line_rows(lines, _discount_cell_rules())


def rrp_band(lines: DataFrame) -> DataFrame:
    """Warnings for active prices at or beyond the plan's share-of-RRP band, in exact decimal."""
    return _line_rows(lines, _rrp_band_rules())


def charm_prices(lines: DataFrame) -> DataFrame:
    """Warnings for active prices whose cents are not exactly .90."""
    return _line_rows(lines, _charm_rules())


def minimum_prices(lines: DataFrame, floor=MINIMUM_PRICE) -> DataFrame:
    """Warnings for active prices under the minimum monthly price."""
    return _line_rows(lines, _minimum_rules(floor))


def all_line_checks(lines: DataFrame) -> DataFrame:
    """All checks of single price lines in one pass."""
    return _line_rows(lines, [
        *_missing_price_rules(), *_discount_cell_rules(), *_rrp_band_rules(), *_charm_rules(), *_minimum_rules()])


def _pair_rows(arrayed: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rules on each plan beside the next shorter one, from the line array (no shuffle)."""
    pairs = F.array(*[
        F.struct(F.col("lines")[i - 1].alias("short"), F.col("lines")[i].alias("long"))
        for i in range(1, len(PLANS))
    ])
    rows = arrayed.select("row_id", "sku", "store", F.inline(pairs))
    return _rule_rows(rows, rules, F.col("store"), F.col("long.plan"))


def _active_hierarchy_rules() -> list[Rule]:
    short, long = F.col("short.active"), F.col("long.active")
    return [(long > short, "active_hierarchy", "error"), (long == short, "active_hierarchy_equal", "warning")]


def _high_hierarchy_rules() -> list[Rule]:
    short, long, shown = F.col("short.high"), F.col("long.high"), F.col("short.is_discount")
    return [(shown & (long > short), "high_hierarchy", "error"), (shown & (long == short), "high_hierarchy_equal", "warning")]


def active_hierarchy(arrayed: DataFrame) -> DataFrame:
    """Longer plans must be cheaper: error when dearer than the next shorter plan, warning when equal."""
    return _pair_rows(arrayed, _active_hierarchy_rules())


def high_hierarchy(arrayed: DataFrame) -> DataFrame:
    """The same on high prices, where the shorter plan is discounted."""
    return _pair_rows(arrayed, _high_hierarchy_rules())


def all_hierarchy_checks(arrayed: DataFrame) -> DataFrame:
    """Both hierarchy checks in one pass."""
    return _pair_rows(arrayed, [*_active_hierarchy_rules(), *_high_hierarchy_rules()])


def bulky_premium(arrayed: DataFrame) -> DataFrame:
    """Warnings for bulky items whose 1-month price is under three times the 3-month price."""
    one, three = F.col("lines")[0], F.col("lines")[1]
    bad = arrayed.where((F.col("bulky") == 1) & (one["active"] < F.lit(3) * three["active"]))
    return bad.select(*finding("bulky_premium", "warning", F.col("store"), F.lit(1)))


def discount_coverage(arrayed: DataFrame) -> DataFrame:
    """Errors when some, but not all, allowed plans of a request and store are discounted."""
    allowed = F.filter("lines", lambda x: x["allowed"])
    d = F.size(F.filter(allowed, lambda x: x["is_discount"]))
    a = F.size(allowed)
    bad = arrayed.where((d > 0) & (d < a))
    return bad.select(*finding("partial_discount", "error", F.col("store")))


# Checks against price history ----------------------------------------------

def _history_join(lines: DataFrame, history: DataFrame) -> DataFrame:
    h = history.withColumnRenamed("store_parent", "store").withColumnRenamed("product_sku", "sku")
    return lines.join(h.withColumn("_has_history", F.lit(True)), ["store", "sku", "plan"], "left")


def _discounts_with_history(lines: DataFrame, history: DataFrame) -> DataFrame:
    return _history_join(lines.where(F.col("allowed") & F.col("is_discount")), history)


def _median_rules() -> list[Rule]:
    return [
        (F.col("high").cast("double") > F.col("median_high"), "above_median_high", "error"),
        (F.col("_has_history").isNull(), "no_median_high", "warning"),
    ]


def _lowest_rules() -> list[Rule]:
    above = F.col("high") > F.col("min_active")
    return [
        (above, "high_above_lowest_active", "warning"),
        (above & (F.col("high") == F.col("min_high")), "high_equals_lowest_high", "warning"),
        (F.col("_has_history").isNull(), "no_history", "warning"),
    ]


def median_anchor(lines: DataFrame, medians: DataFrame) -> DataFrame:
    """Discounted lines whose high price exceeds the 30-day median high price (every line checked)."""
    return _line_rows(_discounts_with_history(lines, medians), _median_rules())


def lowest_anchor(lines: DataFrame, lowest: DataFrame) -> DataFrame:
    """Discounted lines whose high price exceeds the lowest active price of the last 30 days."""
    return _line_rows(_discounts_with_history(lines, lowest), _lowest_rules())


def all_anchor_checks(lines: DataFrame, anchors: DataFrame) -> DataFrame:
    """Both checks against recent prices, from one join to the trailing anchors."""
    return _line_rows(_discounts_with_history(lines, anchors), [*_median_rules(), *_lowest_rules()])


def classify_discounts(lines: DataFrame, lowest: DataFrame) -> DataFrame:
    """Verdict per priced line: a new discount must undercut the old price or the 30-day low."""
    d = _history_join(lines.where(F.col("allowed") & F.col("active").isNotNull()), lowest)
    already = F.col("old_high") > F.col("old_low")
    verdict = (
        F.when(already, F.when(F.col("active") < F.col("old_low"), "ok").otherwise("not_below_old_low"))
        .when(F.col("is_discount") & F.col("_has_history").isNull(), "no_history")
        .when(F.col("is_discount"), F.when(F.col("high") <= F.col("min_active"), "ok").otherwise("high_above_30d_low"))
        .otherwise("not_discounted")
    )
    return d.select(
        F.col("row_id").cast("bigint"), "sku", "store", F.col("plan").cast("int"), verdict.alias("verdict")
    )
