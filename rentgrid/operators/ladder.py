"""Price ladders for new products.

A scenario is a segment (category and brand) at one market price. For every
scenario and plan the job costs the rental, bounds the price as shares of the
market price, snaps the bounds to the permitted price points, keeps the points
that reach the best attainable margin tier and then picks six prices that sit
nearest the ideal shares under the plan-order constraints
``p1 > p3 > p6 > p12``, ``p12 > p18`` and ``p12 > p24``.

The search never builds the six-way product of candidates. The objective is a
sum and the constraints form a tree around the 12-month plan, so one fold over
a scenario's points, from the highest price down, carries the best choice for
each set of plans priced so far. Ties are broken towards the lowest prices (p24
first, then p18, p12, p6, p3, p1).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.config import (
    FINANCED_SHARE,
    IMPAIRMENT_RATE,
    INTEREST_MONTHS_OFFSET,
    INTEREST_RATE,
    LADDER_FLOOR_PRICE,
    LADDER_SHARES,
    LADDER_WEIGHTS,
    MARGIN_TIERS,
    MARKET_PRICE_GRID,
    NET_MARGIN_BASE,
    PLANS,
)
from rentgrid.operators.nearest import place_among
from rentgrid.session import cut_lineage

SEGMENT_KEYS = ("cat_brand", "category", "sub_category", "brand")
SCENARIO = (*SEGMENT_KEYS, "mkt_price")
# A loss is decided per segment key, sub-category and market price, whatever category or brand a row names.
LOSS_KEYS = ("cat_brand", "sub_category", "mkt_price")
MONEY = "decimal(12,2)"
#: A share of a market price before it is snapped: exact, so that a bound on a point stays on it.
EXACT_PRICE = "decimal(24,7)"
DISTANCE = "decimal(24,8)"


def market_price_grid() -> list[int]:
    """Market prices of the scenario grid, ascending."""
    out: list[int] = []
    for first, last, step in MARKET_PRICE_GRID:
        out.extend(range(first, last + 1, step))
    return out


def _per_plan(values: dict[int, str], dtype: str = "decimal(10,5)") -> Column:
    expr = F.lit(None).cast(dtype)
    for p, v in values.items():
        expr = F.when(F.col("plan") == p, F.lit(v).cast(dtype)).otherwise(expr)
    return expr


def scenario_costs(segments: DataFrame, insurance: DataFrame) -> DataFrame:
    """Cost of renting out a product per segment, market price and plan.

    Operating cost once, plus insurance, depreciation, interest and impairment
    for each month of the plan. A market price outside every insurance band of
    the category gives no row; a missing depreciation period or operating cost
    gives a null cost with status ``invalid_input``.
    """
    seg = segments.select(
        F.regexp_replace(F.trim("cat_brand"), r'^"+|"+$', "").alias("cat_brand"),
        "category", "sub_category", "brand",
        F.col("depreciation_months").cast("int").alias("depreciation_months"),
        F.col("op_costs_eur").cast("double").alias("op_costs_eur"),
    )
    grid = seg.select(
        "*",
        F.explode(F.array(*[F.lit(m) for m in market_price_grid()])).alias("mkt_price"),
    ).select("*", F.explode(F.array(*[F.lit(p) for p in PLANS])).alias("plan"))
    bands = insurance.select(
            F.col("category").alias("_ins_category"),
            F.col("price_from").cast("double").alias("price_from"),
            F.col("price_to").cast("double").alias("price_to"),
            F.col("value").cast("double").alias("insurance"),
        )
    j = grid.join(
        bands,
        (grid["category"] == bands["_ins_category"])
        & (bands["price_from"] <= grid["mkt_price"]) & (grid["mkt_price"] < bands["price_to"]),
        "inner",
    )
    m = F.col("mkt_price").cast("double")
    n = F.col("plan").cast("double")
    d = F.col("depreciation_months").cast("double")
    interest = m * (float(INTEREST_RATE) / 12) * float(FINANCED_SHARE) * (1 - F.lit(INTEREST_MONTHS_OFFSET) / d) * n
    cost = (
        F.col("op_costs_eur") + F.col("insurance") * n + m / d * n + interest
        + m * (float(IMPAIRMENT_RATE) / 12) * n
    )
    valid = F.col("depreciation_months").isNotNull() & (F.col("depreciation_months") != 0) & F.col("op_costs_eur").isNotNull()
    return j.select(
        *SEGMENT_KEYS, F.col("mkt_price").cast("int"), F.col("plan").cast("int"),
        F.when(valid, cost).alias("total_cost"),
        F.when(valid, F.lit("ok")).otherwise(F.lit("invalid_input")).alias("status"),
    )


def snap_bounds(costs: DataFrame, points: DataFrame) -> DataFrame:
    """Lower, ideal, upper and maximum price per scenario and plan, snapped to the permitted ``points``.

    The maximum snaps down (never below the floor price); lower and ideal snap
    up, capped at the maximum; upper snaps down and is clamped between lower
    and maximum. The bounds depend only on the market price and the plan, so
    they are snapped once per (market price, plan) pair of the grid, by one
    ordered merge with the points, and joined back to every segment.
    """
    m = F.col("mkt_price").cast("decimal(12,2)")
    shares = [F.struct(F.lit(k).alias("bound"), (m * _per_plan(v)).cast(EXACT_PRICE).alias("at")) for k, v in LADDER_SHARES.items()]
    wanted = cut_lineage(costs.select("mkt_price", "plan").distinct()).select("mkt_price", "plan", F.inline(F.array(*shares)))
    placed = place_among(wanted.select("at"), points.select(F.col("price").cast(MONEY).cast(EXACT_PRICE)))

    def snapped(bound: str, side: str) -> Column:
        return F.max(F.when(F.col("bound") == bound, F.col(side))).cast(MONEY).alias(bound)

    grid = wanted.join(placed, "at", "left").groupBy("mkt_price", "plan").agg(
        snapped("maximum", "below"), snapped("lower", "above"), snapped("ideal", "above"), snapped("upper", "below"))
    floor = F.lit(LADDER_FLOOR_PRICE).cast(MONEY)
    grid = grid.withColumn("p_max", F.greatest("maximum", floor))
    grid = grid.withColumns({f"p_{k}": F.least(k, "p_max") for k in ("lower", "ideal")})
    grid = grid.withColumn("p_upper", F.least(F.greatest("upper", floor, "p_lower"), "p_max"))
    # At most one row for each market price of the grid and plan, however many segments there are.
    return costs.join(F.broadcast(grid), ["mkt_price", "plan"], "inner").select(*costs.columns, "p_lower", "p_ideal", "p_upper", "p_max")


def price_ranges(bounds: DataFrame, points: DataFrame) -> DataFrame:
    """The permitted ``points`` from the lower bound to the maximum, as ``space``, per market price and plan."""
    # The ranges are a small fixed set, one for each market price of the grid and plan, so each point is held against all.
    grid = F.broadcast(bounds.select("mkt_price", "plan", "p_lower", "p_max").distinct())
    prices = points.select(F.col("price").cast(MONEY).alias("price")).distinct()
    inside = prices.join(grid, F.col("price").between(F.col("p_lower"), F.col("p_max")))
    return inside.groupBy("mkt_price", "plan").agg(F.sort_array(F.collect_list("price")).alias("space"))


def net_margin(cost: Column, price: Column, plan: Column) -> Column:
    """Share of revenue left after cost and payment fees: 0.957 - cost / (price x plan)."""
    return F.lit(float(NET_MARGIN_BASE)) - cost / (price.cast("double") * plan)


def fallback_flags(bounds: DataFrame) -> DataFrame:
    """Per scenario: whether a short plan (1 to 12 months) loses money even at its maximum price."""
    ok = bounds.where(F.col("status") == "ok")
    m = net_margin(F.col("total_cost"), F.col("p_max"), F.col("plan"))
    short = F.col("plan").isin(1, 3, 6, 12)
    return ok.groupBy(*LOSS_KEYS).agg(F.bool_or(short & (m < 0)).alias("falls_back"))


def loss_fallback(bounds: DataFrame) -> DataFrame:
    """Scenarios that lose money at their maximum prices: every plan takes its maximum."""
    flags = fallback_flags(bounds).where("falls_back")
    j = bounds.where(F.col("status") == "ok").join(flags, list(LOSS_KEYS), "left_semi")
    return j.select(
        *SCENARIO, "plan", F.col("p_max").alias("price"),
        _per_plan(LADDER_SHARES["maximum"]).cast("double").alias("share"),
        net_margin(F.col("total_cost"), F.col("p_max"), F.col("plan")).alias("margin"),
    )


def margin_candidates(bounds: DataFrame, points: DataFrame) -> DataFrame:
    """Permitted ``points`` from the lower bound to the maximum that reach the best attainable margin tier.

    Scenarios that fall back are left out. When no tier is reached, only the
    highest point of the range is a candidate.
    """
    flags = fallback_flags(bounds).where(~F.col("falls_back"))
    ok = bounds.where(F.col("status") == "ok").join(flags, list(LOSS_KEYS), "left_semi")
    ok = ok.join(price_ranges(bounds, points), ["mkt_price", "plan"])
    cost, plan = F.col("total_cost"), F.col("plan").cast("double")
    scored = F.transform("space", lambda p: F.struct(p.alias("price"), (F.lit(float(NET_MARGIN_BASE)) - cost / (p.cast("double") * plan)).alias("margin")))
    tiers = F.array(*[F.lit(float(t)) for t in MARGIN_TIERS])
    reached = F.filter(tiers, lambda t: F.exists(F.col("_scored"), lambda s: s["margin"] >= t))
    out = ok.withColumn("_scored", scored).withColumn("tier", F.get(reached, 0))
    picked = F.when(
        F.col("tier").isNotNull(), F.filter("_scored", lambda s: s["margin"] >= F.col("tier"))
    ).otherwise(F.filter("_scored", lambda s: s["price"] == F.array_max("space")))
    return out.select(
        *SCENARIO, "plan", "tier", F.inline(picked)
    ).select(*SCENARIO, "plan", F.col("price").cast(MONEY).alias("price"), "margin", "tier")


def _distance(candidates: DataFrame) -> DataFrame:
    """Weighted distance of each candidate price to its plan's ideal share, exact in decimal."""
    m = F.col("mkt_price").cast("decimal(12,2)")
    ideal = m * _per_plan(LADDER_SHARES["ideal"])
    weight = _per_plan({p: str(w) for p, w in LADDER_WEIGHTS.items()}, "decimal(10,0)")
    return candidates.withColumn("dist", (weight * F.abs(F.col("price") - ideal)).cast(DISTANCE))


#: Plans chosen so far and the plans that may follow at a lower price. The 18- and the 24-month
#: plan only have to stay below the 12-month plan, so either may come first, or both at one price.
_STEPS: dict[tuple[int, ...], tuple[tuple[int, ...], ...]] = {
    (1,): ((),),
    (3, 1): ((1,),),
    (6, 3, 1): ((3, 1),),
    (12, 6, 3, 1): ((6, 3, 1),),
    (18, 12, 6, 3, 1): ((12, 6, 3, 1),),
    (24, 12, 6, 3, 1): ((12, 6, 3, 1),),
    (24, 18, 12, 6, 3, 1): ((18, 12, 6, 3, 1), (24, 12, 6, 3, 1), (12, 6, 3, 1)),
}


def _state_name(plans: tuple[int, ...]) -> str:
    return "_".join(f"p{p}" for p in plans)


def _extended(state: Column, point: Column, before: tuple[int, ...], after: tuple[int, ...]) -> Column:
    """The best choice for the plans ``after`` whose new plans take the price of ``point``; null if there is none."""
    new = [p for p in after if p not in before]
    cost = sum((point[f"d{p}"] for p in new[1:]), point[f"d{new[0]}"])
    best = state[_state_name(before)] if before else None
    cost = cost + best["c"] if before else cost
    prices = [(point["price"] if p in new else best[f"p{p}"]).alias(f"p{p}") for p in after]
    return F.when(cost.isNotNull(), F.struct(cost.cast(DISTANCE).alias("c"), *prices))


def best_ladder(candidates: DataFrame) -> DataFrame:
    """Six prices per scenario minimising the weighted distance to the ideal shares.

    Returns one row per feasible scenario with ``price_{n}m`` columns and the
    objective; scenarios with no feasible combination are absent. The points of a
    scenario are brought together once and folded from the highest price down.
    """
    distance = {p: F.min(F.when(F.col("plan") == p, F.col("dist"))).alias(f"d{p}") for p in PLANS}
    # Rows stay where the first grouping puts them: the second has the same scenario among its keys.
    points = _distance(candidates).repartition(*SCENARIO).groupBy(*SCENARIO, "price").agg(*distance.values())
    scenarios = points.groupBy(*SCENARIO).agg(
        F.sort_array(F.collect_list(F.struct(F.col("price").cast(MONEY).alias("price"), *[f"d{p}" for p in PLANS])), asc=False).alias("points"))

    def empty(plans: tuple[int, ...]) -> Column:
        fields = ", ".join([f"c: {DISTANCE}", *[f"p{p}: {MONEY}" for p in plans]])
        return F.lit(None).cast(f"struct<{fields}>").alias(_state_name(plans))

    def step(state: Column, point: Column) -> Column:
        # All choices extend those of higher prices, so prices fall strictly from plan to plan.
        return F.struct(*[
            F.least(state[_state_name(plans)], *[_extended(state, point, before, plans) for before in befores]).alias(_state_name(plans))
            for plans, befores in _STEPS.items()])

    full = (24, 18, 12, 6, 3, 1)
    best = F.aggregate("points", F.struct(*[empty(plans) for plans in _STEPS]), step)[_state_name(full)]
    return scenarios.select(*SCENARIO, best.alias("_best")).where(F.col("_best").isNotNull()).select(
        *SCENARIO, *[F.col(f"_best.p{p}").alias(f"price_{p}m") for p in PLANS], F.col("_best.c").alias("objective"))


def fit_price_ladders(bounds: DataFrame, points: DataFrame) -> DataFrame:
    """One row per segment and market price: six prices, their shares of market price and margins.

    ``status`` is ``ok``, ``fallback`` (loss even at maximum prices),
    ``infeasible`` (no ordered combination) or ``invalid_input``.
    """
    flags = fallback_flags(bounds)
    scen = bounds.groupBy(*SCENARIO).agg(
        F.max(F.when(F.col("status") != "ok", 1)).alias("_invalid"),
        *[F.first(F.when(F.col("plan") == p, F.col("total_cost")), ignorenulls=True).alias(f"cost_{p}m") for p in PLANS],
        *[F.first(F.when(F.col("plan") == p, F.col("p_max")), ignorenulls=True).alias(f"max_{p}m") for p in PLANS],
    ).join(flags, list(LOSS_KEYS), "left")
    solved = best_ladder(margin_candidates(bounds, points))
    j = scen.join(solved, list(SCENARIO), "left")
    fallback = F.coalesce(F.col("falls_back"), F.lit(False))
    status = (
        F.when(F.col("_invalid").isNotNull(), "invalid_input")
        .when(fallback, "fallback")
        .when(F.col("objective").isNull(), "infeasible")
        .otherwise("ok")
    )
    j = j.withColumn("status", status)
    cols = []
    for p in PLANS:
        price = F.when(F.col("status") == "fallback", F.col(f"max_{p}m")).when(
            F.col("status") == "ok", F.col(f"price_{p}m"))
        cols.append(price.cast(MONEY).alias(f"price_{p}m"))
    out = j.select(*SCENARIO, "status", *[F.col(f"cost_{p}m") for p in PLANS], *cols)
    m = F.col("mkt_price").cast("double")
    max_share = {p: float(v) for p, v in LADDER_SHARES["maximum"].items()}
    shares = [
        F.when(F.col("status") == "fallback", F.lit(max_share[p]))
        .otherwise(F.col(f"price_{p}m").cast("double") / m).alias(f"pp_{p}m") for p in PLANS
    ]
    margins = [net_margin(F.col(f"cost_{p}m"), F.col(f"price_{p}m"), F.lit(float(p))).alias(f"margin_{p}m") for p in PLANS]
    return out.select(
        "sub_category", "category", "brand", "cat_brand", "mkt_price",
        *[F.col(f"price_{p}m") for p in PLANS], *shares, *margins, "status",
    )
