"""Price-ladder jobs for new products over the stored cost tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentgrid.operators import ladder as ld
from rentgrid.session import cut_lineage
from rentgrid.sources import sinks
from rentgrid.sources.tables import Tables


def _bounds(spark, data_dir):
    t = Tables(spark, data_dir)
    costs = ld.scenario_costs(t.ladder_segments, t.insurance_bands)
    return ld.snap_bounds(costs, t.ladder_points), t.ladder_points


def run_ladder_scenario_costs(spark, data_dir):
    t = Tables(spark, data_dir)
    return ld.scenario_costs(t.ladder_segments, t.insurance_bands)


def run_ladder_price_bounds(spark, data_dir):
    bounds, _ = _bounds(spark, data_dir)
    return bounds.select("cat_brand", "sub_category", "mkt_price", "plan", "p_lower", "p_ideal", "p_upper", "p_max")


def run_loss_fallback_ladders(spark, data_dir):
    bounds, _ = _bounds(spark, data_dir)
    return ld.loss_fallback(bounds).drop("category", "brand")


def run_margin_candidates(spark, data_dir):
    bounds, points = _bounds(spark, data_dir)
    return ld.margin_candidates(bounds, points)


def run_best_ladder(spark, data_dir):
    bounds, points = _bounds(spark, data_dir)
    return ld.best_ladder(ld.margin_candidates(bounds, points))


def fit_price_ladders(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One ladder per segment and market price; published to ``out_path`` when given."""
    bounds, points = _bounds(spark, data_dir)
    result = ld.fit_price_ladders(cut_lineage(bounds), points)
    if out_path is not None:
        sinks.write_report(result, out_path, fmt="csv", order=["cat_brand", "sub_category", "mkt_price"])
    return result


def run_fit_price_ladders(spark, data_dir):
    return fit_price_ladders(spark, data_dir)
