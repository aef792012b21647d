"""Price-change requests: cleaning, store targets, plan rules and price lines.

A request row names a product, its taxonomy and six price cells, and targets
either a list of stores or one partner. ``price_lines`` turns requests into one
row per request, store and plan: the table every repricing check reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.config import PARTNER_STORE_MARKERS, PLANS, STORE_GROUPS
from rentgrid.functions.cells import (
    allowed_plans,
    blank_to_null,
    integer_text,
    plain_number,
    price_parts,
)

PLAN_COLUMNS = tuple(f"plan{p}" for p in PLANS)

CLEAN_COLUMNS = (
    "row_id", "sku", "category", "subcategory", "bulky", "store_code",
    "partner_name", "rrp", *PLAN_COLUMNS, "price_change_tag",
)


def clean_requests(raw: DataFrame) -> DataFrame:
    """Typed, trimmed requests: blank text is null, taxonomy lower-cased.

    ``bulky`` becomes an int when it is integer text, ``rrp`` a decimal when it
    is a plain dot-decimal number; every other column is kept. Text columns
    beyond the listed ones are trimmed too.
    """
    out = []
    for field in raw.schema.fields:
        name = field.name
        c = F.col(name)
        if name == "bulky":
            out.append(integer_text(c).alias(name))
        elif name == "rrp":
            out.append(plain_number(c, "decimal(12,2)").alias(name))
        elif name in ("category", "subcategory"):
            out.append(F.lower(blank_to_null(c)).alias(name))
        elif field.dataType.typeName() == "string":
            out.append(blank_to_null(c).alias(name))
        else:
            out.append(c)
    return raw.select(*out)


def clean_request_view(clean: DataFrame) -> DataFrame:
    """The published columns of the cleaned requests."""
    return clean.select(*CLEAN_COLUMNS)


def store_tokens(store_code):
    """Distinct lower-cased store tokens of a store list, business aliases resolved."""
    tokens = F.array_distinct(
        F.regexp_extract_all(F.lower(store_code), F.lit(r"([a-z0-9_]+)"), 1)
    )
    resolved = F.transform(
        tokens,
        lambda t: F.when(t == "b2b_de", F.lit("business"))
        .when(t.startswith("b2b_"), F.concat(F.lit("business_"), F.substring(t, 5, 1 << 20)))
        .otherwise(t),
    )
    return F.array_distinct(resolved)


def expand_stores(clean: DataFrame) -> DataFrame:
    """One row per store request and target store, in token order (``store_pos``).

    A request whose list holds no token keeps one row with a null store so the
    target check can report it.
    """
    store_rows = clean.where(F.col("partner_name").isNull())
    return store_rows.select(
        "*", F.posexplode_outer(store_tokens(F.col("store_code"))).alias("store_pos", "store")
    )


def partner_store(partner_name):
    """Business store a partner is priced under: the first marker found in its name."""
    name = F.replace(F.lower(partner_name), F.lit(" "), F.lit("_"))
    expr = F.lit("business")
    for marker, store in reversed(PARTNER_STORE_MARKERS):
        expr = F.when(name.contains(marker), F.lit(store)).otherwise(expr)
    return expr


def assign_partner_store(clean: DataFrame) -> DataFrame:
    """Partner requests with the business store code each is priced under."""
    return clean.where(F.col("partner_name").isNotNull()).select(
        "*", F.lit(0).alias("store_pos"), partner_store(F.col("partner_name")).alias("store")
    )


def request_targets(clean: DataFrame) -> DataFrame:
    """Store rows and partner rows together, each with its target store."""
    return expand_stores(clean).unionByName(assign_partner_store(clean))


def expand_plan_rules(spark: SparkSession, rules: DataFrame) -> DataFrame:
    """One row per rule key and store: the union of the plans its rules allow.

    Rule text is trimmed and lower-cased; a store group maps to each of its
    stores; repeated rules collapse, and two rules for one key allow the
    plans of either.
    """
    groups = spark.createDataFrame(
        [(g, s) for g, stores in STORE_GROUPS.items() for s in stores], "store_group string, store string"
    )
    norm = rules.select(
        F.lower(F.trim("category")).alias("category"),
        F.lower(F.trim("subcategory")).alias("subcategory"),
        F.col("bulky").cast("int").alias("bulky"),
        F.lower(F.trim("duration_plan_leader")).alias("store_group"),
        allowed_plans(F.col("duration_plan")).alias("plans"),
    )
    expanded = norm.join(F.broadcast(groups), "store_group")
    return expanded.groupBy("category", "subcategory", "store", "bulky").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("plans")))).alias("allowed_plans")
    )


def attach_plan_rules(spark: SparkSession, targets: DataFrame, rules: DataFrame) -> DataFrame:
    """Inner join of request targets to the expanded plan rules."""
    expanded = expand_plan_rules(spark, rules)
    return targets.join(expanded, ["category", "subcategory", "store", "bulky"], "inner")


def with_line_array(ruled: DataFrame) -> DataFrame:
    """Add ``lines``: the six parsed plans of a request-store row, shortest first.

    Keeping the plans of one row together lets checks compare adjacent plans
    without a shuffle. A plan the rule does not allow keeps its cell text but
    no price.
    """
    def one(p: int):
        parts = price_parts(F.col(f"plan{p}"))
        allowed = F.coalesce(F.array_contains("allowed_plans", F.lit(p)), F.lit(False))
        return F.struct(
            F.lit(p).alias("plan"),
            blank_to_null(F.col(f"plan{p}")).alias("cell"),
            allowed.alias("allowed"),
            F.when(allowed, parts["active"]).alias("active"),
            F.when(allowed, parts["high"]).alias("high"),
            parts["is_discount"].alias("is_discount"),
            _optional(ruled, f"old_low_plan{p}").alias("old_low"),
            _optional(ruled, f"old_high_plan{p}").alias("old_high"),
        )
    return ruled.withColumn("lines", F.array(*[one(p) for p in PLANS]))


def _optional(df: DataFrame, name: str):
    if name in df.columns:
        return F.col(name).cast("decimal(12,2)")
    return F.lit(None).cast("decimal(12,2)")


def unpivot_prices(arrayed: DataFrame) -> DataFrame:
    """Six rows per request and store with the parsed cell and RRP ratios."""
    lines = arrayed.select("*", F.inline("lines")).drop("lines")
    rrp = F.col("rrp")
    return lines.withColumns({
        "active_ratio": F.try_divide(F.col("active"), rrp).cast("double"),
        "high_ratio": F.try_divide(F.col("high"), rrp).cast("double"),
        "discount_ratio": F.try_divide(F.col("high") - F.col("active"), F.col("high")).cast("double"),
    })


def ruled_requests(spark: SparkSession, requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Request-store rows that have a plan rule, with the line array attached."""
    clean = clean_requests(requests)
    return with_line_array(attach_plan_rules(spark, request_targets(clean), rules))


def price_lines_full(spark: SparkSession, requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Price lines with every request attribute kept, for the checks and the upload."""
    return unpivot_prices(ruled_requests(spark, requests, rules))


PRICE_LINE_COLUMNS = (
    "row_id", "sku", "store", "plan", "cell", "allowed", "active", "high",
    "is_discount", "rrp", "active_ratio", "high_ratio", "discount_ratio",
)


def price_lines(spark: SparkSession, requests: DataFrame, rules: DataFrame) -> DataFrame:
    """The published long form of the requests: one row per request, store and plan."""
    return price_lines_full(spark, requests, rules).select(*PRICE_LINE_COLUMNS)


def unpriced_requests(clean: DataFrame) -> DataFrame:
    """Requests with all six cells blank; publishing them would take the product off sale."""
    return clean.where(F.coalesce(*[F.col(c) for c in PLAN_COLUMNS]).isNull()).select("row_id", "sku")
