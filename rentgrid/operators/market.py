"""Market prices from competitor offers.

Landed offer pages are JSON documents listing products, each with a summary
object keyed by competitor site. Pages flatten to one offer per crawl day,
product and site; estimates group by crawl day and product, so the offers are
shuffled once on those keys and every estimate shares that exchange.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.config import RETAILER_PATTERNS, TOP_SITE_DEVIATION, TOP_SITES
from rentgrid.functions.cells import plain_number, round_half_up
from rentgrid.session import cut_lineage

EM_DASH = "—"

PAGE_SCHEMA = (
    "struct<nextURL:string, results:array<struct<"
    "id:bigint, name:string, product_code:string, barcode:string, cost:double, tags:string, "
    "my_position:bigint, brand:struct<id:bigint, name:string>, category:struct<id:bigint, name:string>, "
    "summary:map<string, struct<price:double, stock:boolean>>>>>"
)

OFFER_KEYS = ("crawl_date", "product_code")


#: Ids of repeated pages sent to every executor; beyond that number they are joined by a shuffle.
BROADCAST_PAGES = 1 << 20


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Pages with a repeated (crawl day, body) kept once, as after a retried fetch: the first by id.

    Only ids and SHA-256 digests are shuffled to find the repeated pages; then these few ids are left
    out of the scan, and no page body moves. Page ids are unique.
    """
    digests = pages.select("page_id", "crawl_date", F.sha2("body", 256).alias("_digest"))
    copies = Window.partitionBy("crawl_date", "_digest").orderBy("page_id")
    repeated = cut_lineage(digests.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") > 1).select("page_id"))
    few = repeated.count() <= BROADCAST_PAGES
    return pages.join(F.broadcast(repeated) if few else repeated, "page_id", "left_anti")


def parse_products(pages: DataFrame) -> DataFrame:
    """One row per product element of each page, with its position for ordering."""
    parsed = pages.select(
        "page_id", "crawl_date", F.from_json("body", PAGE_SCHEMA).alias("_doc")
    )
    return parsed.select("page_id", "crawl_date", F.posexplode("_doc.results").alias("product_pos", "p"))


def read_offer_pages(pages: DataFrame) -> DataFrame:
    """Landed pages as one row per crawled product."""
    products = parse_products(distinct_pages(pages))
    return products.select(
        "crawl_date",
        F.col("p.id").alias("product_id"),
        F.col("p.name").alias("name"),
        F.col("p.product_code").alias("product_code"),
        F.col("p.barcode").alias("barcode"),
        F.col("p.cost").alias("cost"),
        F.col("p.tags").alias("tags"),
        F.col("p.brand.id").alias("brand_id"),
        F.col("p.brand.name").alias("brand_name"),
        F.col("p.category.id").alias("category_id"),
        F.col("p.category.name").alias("category_name"),
        F.size(F.map_keys("p.summary")).cast("int").alias("n_site_keys"),
    )


def site_name(key: Column) -> Column:
    """Site of a summary key: the text before the last em dash, trimmed (the whole key without one)."""
    cut = F.regexp_extract(key, r"^(.*)" + EM_DASH, 1)
    return F.trim(F.when(key.contains(EM_DASH), cut).otherwise(key))


def site_rows(products: DataFrame) -> DataFrame:
    """One row per product and summary key, in key order."""
    keyed = products.select(
        "page_id", "crawl_date", "product_pos",
        F.col("p.product_code").alias("product_code"),
        F.col("p.name").alias("name"),
        F.col("p.brand.name").alias("brand_name"),
        F.col("p.category.name").alias("category_name"),
        F.posexplode(F.map_entries("p.summary")).alias("key_pos", "entry"),
    )
    return keyed.select(
        "crawl_date", "product_code", "name", "brand_name", "category_name",
        site_name(F.col("entry.key")).alias("site"),
        F.col("entry.value.price").alias("price"),
        F.col("entry.value.stock").alias("stock"),
        F.struct("page_id", "product_pos", "key_pos").alias("_order"),
    ).where(F.col("product_code").isNotNull() & F.col("site").isNotNull())


def collapse_sites(rows: DataFrame) -> DataFrame:
    """One offer per crawl day, product and site: the last non-null price and stock in key order."""
    order = F.col("_order")
    return rows.groupBy("crawl_date", "product_code", "site").agg(
        F.max_by("name", order).alias("name"),
        F.max_by("brand_name", order).alias("brand_name"),
        F.max_by("category_name", order).alias("category_name"),
        F.max_by("price", F.when(F.col("price").isNotNull(), order)).alias("price"),
        F.max_by("stock", F.when(F.col("stock").isNotNull(), order)).alias("stock"),
    ).select("crawl_date", "product_code", "name", "brand_name", "category_name", "site", "price", "stock")


def flatten_offers(pages: DataFrame) -> DataFrame:
    """Offers per crawl day, product and competitor site, with price and stock."""
    return collapse_sites(site_rows(parse_products(distinct_pages(pages))))


def in_stock(offers: DataFrame) -> DataFrame:
    return offers.where(F.col("stock") & F.col("price").isNotNull())


def trust_lookup(site_trust: DataFrame) -> DataFrame:
    """Trust per normalised (category, site); a repeated key keeps its smallest non-null trust."""
    return site_trust.select(
        F.lower(F.trim("category")).alias("_cat"),
        F.lower(F.trim("link_only")).alias("_site"),
        F.col("trust").cast("int").alias("trust"),
    ).groupBy("_cat", "_site").agg(F.min("trust").alias("trust"))


def inhouse_prices(catalog: DataFrame) -> DataFrame:
    """Own market price per product, when the sheet text is a plain number."""
    return catalog.select(
        F.col("product_sku").alias("product_code"),
        plain_number(F.col("market_price"), "double").alias("inhouse_price"),
    )


def trusted_offers(offers: DataFrame, site_trust: DataFrame, catalog: DataFrame) -> DataFrame:
    """In-stock offers with the in-house market price and the category's trust in the site.

    Offers of a category that the trust table does not list are dropped;
    a site without a trust value gets 1.
    """
    trust = trust_lookup(site_trust)
    cats = trust.select("_cat").distinct()
    o = in_stock(offers).withColumn("_cat", F.lower(F.trim("category_name"))).withColumn(
        "_site", F.lower(F.trim("site")))
    o = o.join(cats, "_cat", "left_semi")
    o = o.join(trust, ["_cat", "_site"], "left")
    o = o.join(inhouse_prices(catalog), "product_code", "left")
    return o.select(
        "crawl_date", "product_code", "name", "brand_name", "category_name", "site", "price",
        "inhouse_price", F.coalesce(F.col("trust"), F.lit(1)).cast("int").alias("trust"),
    )


# Estimates ------------------------------------------------------------------

def offer_stats(offers: DataFrame) -> DataFrame:
    """Median, mean and site count of prices per product and crawl day (zero prices count)."""
    return offers.groupBy(*OFFER_KEYS).agg(
        F.first("category_name").alias("category_name"),
        F.median("price").alias("median_price"),
        F.avg("price").alias("mean_price"),
        F.count(F.lit(1)).alias("number_sites"),
    )


def trust_weighted_price(offers: DataFrame) -> DataFrame:
    """sum(trust x price) / sum(trust) per product and crawl day; zero prices count."""
    return offers.groupBy(*OFFER_KEYS).agg(
        F.try_divide(F.sum(F.col("trust") * F.col("price")), F.sum("trust")).alias("wavg_price"),
        F.sum("trust").cast("bigint").alias("trust_sum"),
    )


def geometric_price(offers: DataFrame) -> DataFrame:
    """Geometric mean of positive prices, rounded half up to cents."""
    positive = F.col("price") > 0
    return offers.groupBy(*OFFER_KEYS).agg(
        round_half_up(F.exp(F.avg(F.when(positive, F.ln("price"))))).alias("gmean_price")
    )


def reliability_score(offers: DataFrame) -> DataFrame:
    """Product trust sum over the mean trust of its category's offers that day."""
    per_product = offers.groupBy(*OFFER_KEYS).agg(
        F.first("category_name").alias("category_name"), F.sum("trust").cast("bigint").alias("trust_sum")
    )
    per_category = offers.groupBy("crawl_date", "category_name").agg(F.avg("trust").alias("category_mean"))
    j = per_product.join(per_category, ["crawl_date", "category_name"], "left")
    return j.select(
        *OFFER_KEYS, "category_name", "trust_sum", "category_mean",
        round_half_up(F.col("trust_sum") / F.col("category_mean")).alias("reliability_score"),
    )


QUANTILES = (0.0, 0.25, 0.5, 0.75, 1.0)


def weighted_quartiles(offers: DataFrame) -> DataFrame:
    """Minimum, quartiles and maximum of positive prices, each offer counted ``trust`` times."""
    q = offers.where(F.col("price") > 0).groupBy(*OFFER_KEYS).agg(
        F.percentile(F.col("price"), list(QUANTILES), F.col("trust").cast("long")).alias("_q")
    )
    return q.select(*OFFER_KEYS, *[F.col("_q")[i].alias(n) for i, n in enumerate(("q0", "q25", "q50", "q75", "q100"))])


def tightest_range(quartiles: DataFrame) -> DataFrame:
    """The narrowest of the four quartile ranges, the lower one on ties.

    Widths are compared at 1e-6, so two ranges that are equal up to
    floating-point noise of the interpolation count as a tie.
    """
    bounds = ["q0", "q25", "q50", "q75", "q100"]
    ranges = F.array(*[
        F.struct(F.round(F.col(hi) - F.col(lo), 6).alias("width"), F.lit(i).alias("i"),
                 F.col(lo).alias("lo"), F.col(hi).alias("hi"))
        for i, (lo, hi) in enumerate(zip(bounds, bounds[1:]))
    ])
    best = F.array_min(ranges)
    return quartiles.select(*OFFER_KEYS, best["lo"].alias("range_lo"), best["hi"].alias("range_hi"))


def ideal_price(offers: DataFrame, quartiles: DataFrame | None = None) -> DataFrame:
    """Mean price inside the tightest quartile range, and whether the in-house price is inside."""
    if quartiles is None:
        quartiles = weighted_quartiles(offers)
    ranges = tightest_range(quartiles)
    j = offers.join(ranges, list(OFFER_KEYS), "inner")
    inside = (F.col("price") >= F.col("range_lo")) & (F.col("price") <= F.col("range_hi"))
    agg = j.groupBy(*OFFER_KEYS).agg(
        F.first("range_lo").alias("range_lo"),
        F.first("range_hi").alias("range_hi"),
        F.avg(F.when(inside, F.col("price"))).alias("_ideal"),
        F.first("inhouse_price", ignorenulls=True).alias("_inhouse"),
    )
    inh = F.col("_inhouse")
    return agg.select(
        *OFFER_KEYS, "range_lo", "range_hi",
        round_half_up(F.col("_ideal")).alias("ideal_price"),
        F.when(inh.isNotNull(), (inh >= F.col("range_lo")) & (inh <= F.col("range_hi"))).alias("inhouse_inside"),
    )


def named_site_prices(offers: DataFrame, retailers: tuple[str, str] = RETAILER_PATTERNS) -> DataFrame:
    """Lowest in-stock price at the brand's own site and at two named retailers."""
    o = in_stock(offers)
    site = F.lower(F.col("site"))
    brand = F.lower(F.replace(F.col("brand_name"), F.lit(" "), F.lit("")))
    return o.groupBy(*OFFER_KEYS).agg(
        F.min(F.when(brand.isNotNull() & site.contains(brand), F.col("price"))).alias("brand_price"),
        F.min(F.when(site.contains(retailers[0].lower()), F.col("price"))).alias("retailer1_price"),
        F.min(F.when(site.contains(retailers[1].lower()), F.col("price"))).alias("retailer2_price"),
    )


def latest_day(df: DataFrame, column: str = "crawl_date") -> DataFrame:
    """One-row frame holding the newest date of ``column``."""
    return df.agg(F.max(column).alias("_day"))


def site_frequency(offers: DataFrame) -> DataFrame:
    """Offer count per category and site over one day's offers, zero-filled.

    The zero rows pair each category with every site of that day, built as an
    equi-join on the day of each category with the day's site list.
    """
    counts = offers.groupBy("crawl_date", "category_name", "site").agg(F.count(F.lit(1)).alias("n_offers"))
    sites = offers.select("crawl_date", "site").distinct()
    cats = offers.select("crawl_date", "category_name").distinct()
    grid = cats.join(sites, "crawl_date")
    j = grid.join(counts, ["crawl_date", "category_name", "site"], "left")
    return j.select("category_name", "site", F.coalesce("n_offers", F.lit(0)).cast("bigint").alias("n_offers"))


def top_sites(frequency: DataFrame, k: int = TOP_SITES, group: tuple[str, ...] = ("category_name",)) -> DataFrame:
    """The ``k`` most frequent sites per category (count > 0), ties by site name."""
    w = Window.partitionBy(*group).orderBy(F.desc("n_offers"), F.asc("site"))
    return frequency.where(F.col("n_offers") > 0).withColumn("_rank", F.row_number().over(w)).where(
        F.col("_rank") <= k).drop("_rank")


def top_site_prices(offers: DataFrame, k: int = TOP_SITES, deviation: float = TOP_SITE_DEVIATION, by_day: bool = False) -> DataFrame:
    """Mean price, preferring the category's top sites when their mean is ``deviation`` or more off.

    With ``by_day``, sites are ranked and prices averaged for each crawl day on its own. Only sites
    with offers can be among the top, so the zero-filled frequency table is not needed.
    """
    day = ("crawl_date",) if by_day else ()
    group = (*day, "category_name")
    frequency = offers.groupBy(*group, "site").agg(F.count(F.lit(1)).alias("n_offers"))
    tops = top_sites(frequency, k, group).select(*group, "site", F.lit(True).alias("_top"))
    j = offers.join(tops, [*group, "site"], "left")
    top = F.col("_top").isNotNull()
    agg = j.groupBy(*day, "product_code").agg(
        F.avg("price").alias("mean_price"),
        F.avg(F.when(top, F.col("price"))).alias("top_mean"),
        F.count_if(top).alias("top_count"),
    )
    use_top = (F.col("top_count") > 0) & (F.abs(F.col("top_mean") - F.col("mean_price")) >= F.lit(deviation) * F.col("mean_price"))
    return agg.select(
        *day, "product_code", "mean_price", "top_mean", "top_count",
        F.when(use_top, F.col("top_mean")).otherwise(F.col("mean_price")).alias("final_price"),
    )


def offers_of_day(offers: DataFrame, day=None) -> DataFrame:
    """Offers of one crawl day; the newest day when ``day`` is None."""
    if day is not None:
        return offers.where(F.col("crawl_date") == F.lit(day))
    newest = latest_day(offers).withColumnRenamed("_day", "crawl_date")
    return offers.join(F.broadcast(newest), "crawl_date", "left_semi")


def market_estimates(inliers: DataFrame, in_stock_offers: DataFrame) -> DataFrame:
    """The stored daily market row per product: counts, trust, eight estimates and reliability.

    Every per-product estimate comes from one aggregation over the inliers, so
    the offers are shuffled once on (crawl day, product). A product's group
    holds at most one offer per site, which bounds the price list the ideal
    price is taken from. The category's mean trust comes from the per-product
    sums (one row per category and day, broadcast back). The brand and retailer
    prices use all in-stock offers, as outlier removal would hide the very
    prices they report.
    """
    price, trust = F.col("price"), F.col("trust")
    positive = price > 0
    per_product = inliers.groupBy(*OFFER_KEYS).agg(
        F.min("category_name").alias("category_name"),
        F.min("name").alias("name"),
        F.min("brand_name").alias("brand_name"),
        F.min("inhouse_price").alias("inhouse_market_price"),
        F.median(price).alias("median_price"),
        F.avg(price).alias("mean_price"),
        F.count(F.lit(1)).alias("number_sites"),
        F.try_divide(F.sum(trust * price), F.sum(trust)).alias("wavg_price"),
        F.sum(trust).cast("bigint").alias("trust_sum"),
        F.exp(F.avg(F.when(positive, F.ln(price)))).alias("_gmean"),
        F.percentile(F.when(positive, price), list(QUANTILES), trust.cast("long")).alias("_q"),
        F.collect_list(price).alias("_prices"),
    )
    bounds = ["q0", "q25", "q50", "q75", "q100"]
    with_q = per_product.withColumns({n: F.col("_q")[i] for i, n in enumerate(bounds)})
    best = F.array_min(F.array(*[
        F.struct(F.round(F.col(hi) - F.col(lo), 6).alias("width"), F.lit(i).alias("i"),
                 F.col(lo).alias("lo"), F.col(hi).alias("hi"))
        for i, (lo, hi) in enumerate(zip(bounds, bounds[1:]))
    ]))
    ranged = with_q.withColumns({"range_lo": best["lo"], "range_hi": best["hi"]})
    inside = F.filter("_prices", lambda p: (p >= F.col("range_lo")) & (p <= F.col("range_hi")))
    ideal = F.when(F.size(inside) > 0, F.aggregate(inside, F.lit(0.0), lambda acc, p: acc + p) / F.size(inside))
    estimates = ranged.withColumn("_ideal", ideal)

    categories = inliers.groupBy("crawl_date", "category_name").agg(F.avg(trust).alias("category_mean"))
    categories = categories
    j = estimates.join(categories, ["crawl_date", "category_name"], "left")
    j = j.join(named_site_prices(in_stock_offers), list(OFFER_KEYS), "left")
    return j.select(
        "product_code", "name", "brand_name", "category_name",
        F.col("inhouse_market_price").cast("decimal(12,2)").alias("inhouse_market_price"),
        F.col("number_sites").cast("bigint"), "trust_sum", "crawl_date",
        round_half_up(F.col("category_mean")).alias("category_mean_rank"),
        round_half_up(F.col("trust_sum") / F.col("category_mean")).alias("reliability_score"),
        round_half_up(F.col("median_price")).alias("median_price"),
        round_half_up(F.col("mean_price")).alias("mean_price"),
        round_half_up(F.col("wavg_price")).alias("wavg_price"),
        round_half_up(F.col("_gmean")).alias("gmean_price"),
        "range_lo", "range_hi",
        round_half_up(F.col("_ideal")).alias("ideal_price"),
        "brand_price", "retailer1_price", "retailer2_price",
    )
