"""Price intake: turn a new-product margin sheet or approved optimiser recommendations into a batch
of price requests for the repricing job.

Each flow first gives requests of its own and its findings; :func:`request_layout` then adds what a
request sheet has besides. Every step is a projection, or a join or aggregation on the SKU.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.config import (
    BUSINESS_SKU_MARKER,
    GROSS_MARGIN_LOW,
    GROSS_MARGIN_MINIMUM,
    PLANS,
    PURCHASE_SHARE_FLOOR_PCT,
)
from rentgrid.functions.cells import PRICE_TYPE, integer_text, plain_number, price_cell
from rentgrid.functions.schedule import sku_tokens
from rentgrid.operators.batches import sequence_numbers

PLAN_CELLS = tuple(f"plan{p}" for p in PLANS)
REQUEST_COLUMNS = ("sku", "category", "subcategory", "bulky", "store_code", "newness", "rrp", *PLAN_CELLS)


def sheet_price(text: Column, dtype: str = PRICE_TYPE) -> Column:
    """A dot-decimal amount with or without € or $. Other text, such as ``€1,299``, is null."""
    return plain_number(F.regexp_replace(text, "[€$]", ""), dtype)


def sheet_percent(text: Column) -> Column:
    """A dot-decimal percentage with or without a percent sign at its end, else null."""
    return plain_number(F.regexp_replace(F.trim(text), r"\s*%$", ""), "double")


def wanted_skus(requested: DataFrame) -> DataFrame:
    """Each SKU of the typed request lines (``skus``) and how often it is named."""
    return requested.select(F.explode(sku_tokens(F.col("skus"))).alias("sku")).groupBy("sku").agg(F.count("*").alias("times"))


def requested_rows(sheet: DataFrame, requested: DataFrame, catalog: DataFrame) -> DataFrame:
    """The margin-sheet rows that are asked for, with ``flag``: their bulky flag, if need be from
    the catalog's size listing, and ``imputed``."""
    sizes = catalog.select(F.col("product_sku").alias("sku"), F.lower(F.trim("size")).alias("size"))
    rows = sheet.join(wanted_skus(requested), "sku", "left_semi").join(sizes, "sku", "left")
    own = integer_text(F.col("bulky"))
    listed = F.when(F.col("size") == "bulky", 1).otherwise(0)
    return rows.withColumns({"imputed": own.isNull(), "flag": F.coalesce(own, listed)})


def derive_store_list(markets: Column, sku: Column) -> Column:
    """Store list for a market list such as ``DE+AT+B2B``.

    A lone ``B2B`` is the German business store; beside other markets it says nothing. A business
    SKU also goes to the business store of each market that is not one itself.
    """
    tokens = F.transform(F.split(markets, r"\+"), lambda t: F.trim(t))
    business = F.coalesce(sku.contains(BUSINESS_SKU_MARKER), F.lit(False))

    def stores(t: Column) -> Column:
        return F.when(business & ~F.upper(t).startswith("B2B_"), F.array(t, F.concat(F.lit("b2b_"), t))).otherwise(F.array(t))

    named = F.filter(tokens, lambda t: (t != "") & (F.upper(t) != "B2B"))
    only_business = (F.size(named) == 0) & F.exists(tokens, lambda t: F.upper(t) == "B2B")
    return F.when(only_business, "b2b_de").when(markets.isNotNull(), F.array_join(F.flatten(F.transform(named, stores)), "+"))


def new_sku_requests(rows: DataFrame) -> DataFrame:
    """Price requests for the rows of :func:`requested_rows`."""
    none = F.lit(None).cast(PRICE_TYPE)
    return rows.select(
        "sku", F.col("category_level_1").alias("category"), F.col("category_level_2").alias("subcategory"), F.col("flag").alias("bulky"),
        derive_store_list(F.col("internationals"), F.col("sku")).alias("store_code"), F.lit("NEW").alias("newness"),
        plain_number(F.col("rrp"), "double").alias("rrp"),
        *[price_cell(sheet_price(F.col(f"new_price_{p}")), none).alias(f"plan{p}") for p in PLANS],
    )


def new_sku_summary(sheet: DataFrame) -> DataFrame:
    """Price, purchase-price share and gross margin of every sheet row and plan, for review."""
    plans = F.array(*[
        F.struct(F.lit(p).alias("plan"), sheet_price(F.col(f"new_price_{p}")).alias("price"), sheet_percent(F.col(f"pp_pct_{p}")).alias("pp_pct"),
                 sheet_percent(F.col(f"margin_pct_{p}")).alias("margin_pct")) for p in PLANS])
    return sheet.select("sku", "name", "category_level_1", "category_level_2", sheet_price(F.col("avg_pp")).alias("purchase_price"), F.inline(plans))


def _found(test: Column, rule: str, observed: Column, severity: str = "warning", plan: int | None = None) -> Column:
    fields = F.struct(F.lit(plan).cast("int").alias("plan"), F.lit(rule).alias("rule"), F.lit(severity).alias("severity"), observed.cast("double").alias("observed"))
    return F.when(test, fields)


def _findings(rows: DataFrame, flow: str, tests: list[Column]) -> DataFrame:
    return rows.select(F.lit(flow).alias("flow"), "sku", F.inline(F.array_compact(F.array(*tests))))


def new_sku_findings(sheet: DataFrame, requested: DataFrame, rows: DataFrame) -> DataFrame:
    """What is wrong or doubtful about the requested SKUs and their sheet rows, one row each."""
    none, flag = F.lit(None), F.col("flag")
    known = sheet.select("sku").distinct().withColumn("known", F.lit(True))
    asked = wanted_skus(requested).join(known, "sku", "left")
    tests = [_found(F.col("imputed"), "bulky_imputed", flag), _found(~F.col("imputed") & ~flag.isin(0, 1), "bulky_invalid", flag, "error")]
    least, low = 100 * GROSS_MARGIN_MINIMUM, 100 * GROSS_MARGIN_LOW
    for p in PLANS:
        margin, share = sheet_percent(F.col(f"margin_pct_{p}")), sheet_percent(F.col(f"pp_pct_{p}"))
        tests += [
            _found(margin < least, "margin_below_minimum", margin, plan=p),
            _found((margin >= least) & (margin < low), "margin_low", margin, plan=p),
            _found(share < PURCHASE_SHARE_FLOOR_PCT[p], "purchase_share_low", share, plan=p),
        ]
    return _findings(asked, "new_sku", [
        _found(F.col("known").isNull(), "sku_absent", none, "error"), _found(F.col("times") > 1, "sku_repeated", F.col("times")),
    ]).unionByName(_findings(rows, "new_sku", tests))


def approved_recommendations(recommendations: DataFrame, catalog: DataFrame, consensus: DataFrame) -> DataFrame:
    """Approved recommendations with the catalog's attributes, plan cells and resolved RRP.

    The RRP is the lowest of the market's, the retailer's and the own list price, else the purchase
    price, else null.
    """
    market = consensus.groupBy(F.col("product_code").alias("sku")).agg(F.min("final_price").alias("market_rrp"))
    listed = catalog.select(F.col("product_sku").alias("sku"), "category_name", "subcategory_name", "stores", "bo_rrp", "purchase_price")
    approved = recommendations.where(F.col("to_upload") == "Yes").withColumnRenamed("product_sku", "sku")
    rows = approved.join(listed, "sku", "left").join(market, "sku", "left")
    lowest = F.least("market_rrp", F.col("retailer_price").cast("double"), F.col("bo_rrp").cast("double"))
    cells = {f"plan{p}": price_cell(F.col(f"low_{p}"), F.col(f"high_{p}")) for p in PLANS}
    return rows.withColumns({"rrp": F.coalesce(lowest, F.col("purchase_price").cast("double")), **cells})


def has_price() -> Column:
    return F.coalesce(*PLAN_CELLS).isNotNull()


def recommendation_requests(rows: DataFrame, run_ts) -> DataFrame:
    """Price requests for the approved rows that have a price; the tag names the run's time."""
    tag = F.concat(F.lit("recommended "), F.date_format(F.lit(run_ts).cast("timestamp"), "yyyy-MM-dd HH:mm"))
    return rows.where(has_price()).select(
        "sku", F.col("category_name").alias("category"), F.col("subcategory_name").alias("subcategory"), F.lit(0).alias("bulky"),
        F.col("stores").alias("store_code"), F.coalesce("rrp", F.lit(-1.0)).alias("rrp"), *PLAN_CELLS, tag.alias("price_change_tag"))


def recommendation_findings(rows: DataFrame) -> DataFrame:
    """Approved products without any price, and those whose RRP could not be resolved."""
    none = F.lit(None)
    return _findings(rows, "recommendation", [_found(~has_price(), "unpriced_approval", none), _found(F.col("rrp").isNull(), "rrp_unresolved", none)])


def request_layout(requests: DataFrame) -> DataFrame:
    """Intake requests as rows of a request sheet, numbered by SKU, without old prices."""
    rows = sequence_numbers(requests, ["sku"], name="row_id")
    text = {c: F.col(c).cast("string") for c in ("bulky", "rrp")}
    missing = {c: F.lit(None).cast("string") for c in ("partner_name", "months_old", "newness", "price_change_tag") if c not in requests.columns}
    old = {f"old_{side}_plan{p}": F.lit(None).cast("decimal(12,2)") for side in ("low", "high") for p in PLANS}
    return rows.withColumns({"row_id": F.col("row_id").cast("bigint"), **text, **missing, **old}).withColumnRenamed("newness", "new")
