"""Repricing jobs: validate a batch of price requests and lay out its upload.

The store job prices requests that target store lists; the partner job prices
requests that target one partner each, under the business store derived from
the partner name. Both compute one set of price lines and derive every check,
review table and upload row from it. Publishing is a separate step that refuses
to write while an error exists or a warning is not acknowledged.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.config import (
    MARGIN_COLUMNS,
    PARTNERS,
    PLANS,
    PRICE_HISTORY_DAY,
    UPLOAD_BATCH_ROWS,
    UPLOAD_BATCH_STEP_SECONDS,
    UPLOAD_STORE_ORDER,
)
from rentgrid.operators import checks, history, review
from rentgrid.operators import requests as rq
from rentgrid.operators.batches import assign_batches, schedule_batches, sequence_numbers
from rentgrid.operators.exclusions import campaign_conflicts, exclude_ab_targets
from rentgrid.operators.warning_log import warning_log_lines
from rentgrid.session import cut_lineage, output_folder
from rentgrid.sources import sinks
from rentgrid.sources.releases import Release
from rentgrid.sources.tables import Tables

#: Findings that are always listed but keep a batch from being published only if asked for.
OPTIONAL_RULES = ("partial_discount", "bulky_premium")


@dataclass
class RepriceResult:
    """Everything one repricing run produces; nothing is written until :func:`publish`.

    ``counts``, ``store_matrix`` and ``statistics`` are the tables to look at before an upload.
    """

    lines: DataFrame
    findings: DataFrame
    summary: DataFrame
    upload: DataFrame
    requests: DataFrame
    counts: DataFrame
    store_matrix: DataFrame
    statistics: DataFrame


def batch_findings(spark: SparkSession, raw: DataFrame, clean: DataFrame, targets: DataFrame, arrayed: DataFrame,
                   rules: DataFrame, snapshots: DataFrame | None, as_of=PRICE_HISTORY_DAY,
                   partners: tuple[str, ...] = PARTNERS) -> DataFrame:
    """The findings of all checks in one table.

    Without ``snapshots`` the checks against recent prices are left out. Both of them use one join to
    the trailing anchors, built only for products that have a line to check.
    """
    lines = rq.unpivot_prices(arrayed)
    parts = [
        checks.required_fields(clean),
        checks.taxonomy(spark, clean, rules),
        checks.unknown_targets(targets, partners),
        checks.missing_rules(spark, targets, rules),
        checks.change_tags(clean),
        checks.margin_columns(spark, raw),
        checks.all_line_checks(lines),
        checks.all_hierarchy_checks(arrayed),
        checks.bulky_premium(arrayed),
        checks.discount_coverage(arrayed),
    ]
    if snapshots is not None:
        priced = lines.where("is_discount").select(F.col("sku").alias("product_sku")).distinct()
        recent = history.trailing_anchors(snapshots.join(priced, "product_sku", "left_semi"), as_of)
        parts.append(checks.all_anchor_checks(lines, recent))
    return checks.union_findings(parts)


def upload_rows(arrayed: DataFrame, partners: bool, start=None) -> DataFrame:
    """Upload layout: one row per request and store, cells of disallowed plans blanked,
    numbered by store and request (partners: by request), cut into batches of 100 and scheduled 10 s apart."""
    cells = {
        f"plan{p}": F.when(F.array_contains("allowed_plans", F.lit(p)), F.col(f"lines")[i]["cell"])
        for i, p in enumerate(PLANS)
    }
    base = arrayed.select(
        "row_id", "sku", "store", "partner_name", F.col("new").alias("newness") if "new" in arrayed.columns
        else F.lit(None).cast("string").alias("newness"),
        *[v.alias(k) for k, v in cells.items()], "price_change_tag",
        *[F.col(c) for c in MARGIN_COLUMNS if c in arrayed.columns],
    )
    place = F.array_position(F.array(*[F.lit(s) for s in UPLOAD_STORE_ORDER]), F.col("store"))
    order = ["row_id"] if partners else [place, "row_id"]
    numbered = sequence_numbers(base, order)
    batched = assign_batches(numbered, "position", UPLOAD_BATCH_ROWS, first=0)
    scheduled = schedule_batches(batched, start, UPLOAD_BATCH_STEP_SECONDS)
    return scheduled.withColumnRenamed("store", "store_code")


def reprice(spark: SparkSession, requests: DataFrame, rules: DataFrame, snapshots: DataFrame | None,
            catalog: DataFrame, partners: bool = False, as_of=PRICE_HISTORY_DAY, start=None,
            partner_names: tuple[str, ...] = PARTNERS, ab_groups: DataFrame | None = None, campaigns: DataFrame | None = None,
            campaign_action: str = "remove") -> RepriceResult:
    """Validate and lay out one batch of price requests for store or partner targets.

    Without ``snapshots`` (new products have no price history) the checks
    against recent prices are left out. Requests without any price are reported
    and not uploaded; their targets are checked all the same. SKUs in the target group of ``ab_groups`` are
    held back; SKUs in live ``campaigns`` are removed, kept or cancel the
    batch (``campaign_action``); both are reported as ``info`` findings.
    """
    held_back = []
    if ab_groups is not None:
        requests, held = exclude_ab_targets(requests, ab_groups)
        held_back.append(held.select(*checks.finding("ab_test_target", "info")))
    if campaigns is not None:
        requests, conflicts = campaign_conflicts(requests, campaigns, campaign_action)
        held_back.append(conflicts.select(*checks.finding(f"campaign_{campaign_action}", "info")))
    raw = requests
    clean = rq.clean_requests(requests)
    clean = clean.where(F.col("partner_name").isNotNull() if partners else F.col("partner_name").isNull())
    targets = rq.assign_partner_store(clean) if partners else rq.expand_stores(clean)
    # Every check and the upload read the request-store rows; they are written once.
    arrayed = cut_lineage(rq.with_line_array(rq.attach_plan_rules(spark, targets, rules)))
    findings = batch_findings(spark, raw, clean, targets, arrayed, rules, snapshots, as_of, partner_names)
    unpriced = rq.unpriced_requests(clean).select(*checks.finding("unpriced_request", "warning"))
    findings = checks.union_findings([findings, unpriced, *held_back])
    summary = review.summarize_findings(findings, catalog)
    offered = arrayed.where(F.coalesce(*[F.col(c) for c in rq.PLAN_COLUMNS]).isNotNull())
    if partners:
        offered = offered.where(F.trim("partner_name").isin(*partner_names))
    lines = rq.unpivot_prices(offered)
    return RepriceResult(lines=lines, findings=findings, summary=summary,
                         upload=upload_rows(offered, partners, start), requests=clean,
                         counts=review.upload_summary(offered), store_matrix=review.sku_store_matrix(lines),
                         statistics=review.price_stats(lines))


STORE_UPLOAD_COLUMNS = (
    "row_id", "sku", "store_code", "newness", *[f"plan{p}" for p in PLANS], "price_change_tag", "batch", "scheduled_for",
)
PARTNER_UPLOAD_COLUMNS = (
    "row_id", "sku", "partner_name", "store_code", *[f"plan{p}" for p in PLANS], "price_change_tag", "batch",
    "scheduled_for",
)


class PublishRefused(RuntimeError):
    """Publishing was refused because of errors or unacknowledged warnings."""


def publish(result: RepriceResult, out_dir: str, run_id: str, user: str, logged_at, label: str,
            acknowledge_warnings: bool = False, switched_on: tuple[str, ...] = ()) -> None:
    """Publish upload batch files and the audit tables of one run, all or none.

    Refuses, writing nothing, while any error exists or warnings are not
    acknowledged. Findings of ``OPTIONAL_RULES`` count only if their rule is
    ``switched_on``. Readers follow the manifest in ``out_dir``: a run that
    breaks stays invisible, and a rerun with the same ``run_id`` replaces it.
    """
    silent = [rule for rule in OPTIONAL_RULES if rule not in switched_on]
    counted = result.findings.where(~F.col("rule").isin(silent))
    counts = {r["severity"]: r["n"] for r in counted.groupBy("severity").agg(F.count(F.lit(1)).alias("n")).collect()}
    if counts.get("error", 0):
        raise PublishRefused(f"{counts['error']} error findings; nothing written")
    if counts.get("warning", 0) and not acknowledge_warnings:
        raise PublishRefused(f"{counts['warning']} warnings not acknowledged; nothing written")
    upload = result.upload
    with Release(upload.sparkSession, out_dir, run_id) as run:
        sinks.write_upload_batches(upload.drop(*MARGIN_COLUMNS), run.folder("uploads"), label)
        run.write("price_changes", sinks.price_change_rows(upload, run_id, user, logged_at))
        run.write("margins", sinks.margin_rows(upload, run_id, user, logged_at))
        run.write("warnings", sinks.warning_rows(result.findings, run_id, user, logged_at, acknowledge_warnings))


# Jobs over the stored tables ------------------------------------------------

def run_clean_price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.clean_request_view(rq.clean_requests(Tables(spark, data_dir).price_requests))


def run_expand_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = rq.clean_requests(Tables(spark, data_dir).price_requests)
    return rq.expand_stores(clean).select("row_id", "sku", "store")


def run_assign_partner_store(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = rq.clean_requests(Tables(spark, data_dir).price_requests)
    return rq.assign_partner_store(clean).select("row_id", "sku", "partner_name", "store")


def run_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rq.price_lines(spark, t.price_requests, t.plan_rules)


def run_unpriced_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.unpriced_requests(rq.clean_requests(Tables(spark, data_dir).price_requests))


def _all_lines(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    clean = rq.clean_requests(t.price_requests)
    targets = rq.request_targets(clean)
    arrayed = rq.with_line_array(rq.attach_plan_rules(spark, targets, t.plan_rules))
    return t, clean, targets, arrayed, rq.unpivot_prices(arrayed)


def run_required_field_findings(spark, data_dir):
    return checks.required_fields(rq.clean_requests(Tables(spark, data_dir).price_requests))


def run_taxonomy_findings(spark, data_dir):
    t = Tables(spark, data_dir)
    return checks.taxonomy(spark, rq.clean_requests(t.price_requests), t.plan_rules)


def run_unknown_target_findings(spark, data_dir):
    clean = rq.clean_requests(Tables(spark, data_dir).price_requests)
    return checks.unknown_targets(rq.request_targets(clean))


def run_missing_rule_findings(spark, data_dir):
    t = Tables(spark, data_dir)
    targets = rq.request_targets(rq.clean_requests(t.price_requests))
    return checks.missing_rules(spark, targets, t.plan_rules)


def run_missing_price_findings(spark, data_dir):
    return checks.missing_prices(_all_lines(spark, data_dir)[4])


def run_discount_cell_findings(spark, data_dir):
    return checks.discount_cells(_all_lines(spark, data_dir)[4])


def run_active_hierarchy_findings(spark, data_dir):
    return checks.active_hierarchy(_all_lines(spark, data_dir)[3])


def run_high_hierarchy_findings(spark, data_dir):
    return checks.high_hierarchy(_all_lines(spark, data_dir)[3])


def run_rrp_band_findings(spark, data_dir):
    return checks.rrp_band(_all_lines(spark, data_dir)[4])


def run_charm_price_findings(spark, data_dir):
    return checks.charm_prices(_all_lines(spark, data_dir)[4])


def run_minimum_price_findings(spark, data_dir):
    return checks.minimum_prices(_all_lines(spark, data_dir)[4])


def run_change_tag_findings(spark, data_dir):
    return checks.change_tags(rq.clean_requests(Tables(spark, data_dir).price_requests))


def run_bulky_premium_findings(spark, data_dir):
    return checks.bulky_premium(_all_lines(spark, data_dir)[3])


def run_margin_column_findings(spark, data_dir):
    return checks.margin_columns(spark, Tables(spark, data_dir).price_requests)


def run_discount_coverage_findings(spark, data_dir):
    return checks.discount_coverage(_all_lines(spark, data_dir)[3])


def run_median_anchor_findings(spark, data_dir):
    t, _, _, _, lines = _all_lines(spark, data_dir)
    snaps = t.price_snapshots
    return checks.median_anchor(lines, history.median_high(snaps, PRICE_HISTORY_DAY))


def run_lowest_anchor_findings(spark, data_dir):
    t, _, _, _, lines = _all_lines(spark, data_dir)
    snaps = t.price_snapshots
    return checks.lowest_anchor(lines, history.lowest_prices(snaps, PRICE_HISTORY_DAY))


def run_discount_classification(spark, data_dir):
    t, _, _, _, lines = _all_lines(spark, data_dir)
    snaps = t.price_snapshots
    return checks.classify_discounts(lines, history.lowest_prices(snaps, PRICE_HISTORY_DAY))


def all_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every finding of store and partner requests: the union of all checks."""
    t, clean, targets, arrayed, _ = _all_lines(spark, data_dir)
    return batch_findings(spark, t.price_requests, clean, targets, cut_lineage(arrayed), t.plan_rules, t.price_snapshots)


def run_findings_summary(spark, data_dir):
    return review.summarize_findings(all_findings(spark, data_dir), Tables(spark, data_dir).product_catalog)


def run_upload_summary(spark, data_dir):
    t = Tables(spark, data_dir)
    return review.upload_summary(rq.ruled_requests(spark, t.price_requests, t.plan_rules))


def run_sku_store_matrix(spark, data_dir):
    return review.sku_store_matrix(run_price_lines(spark, data_dir))


def run_price_stats(spark, data_dir):
    return review.price_stats(run_price_lines(spark, data_dir))


def _reprice_tables(spark, data_dir, partners: bool, start=None) -> RepriceResult:
    t = Tables(spark, data_dir)
    return reprice(spark, t.price_requests, t.plan_rules, t.price_snapshots, t.product_catalog,
                   partners=partners, start=start)


def reprice_and_publish(spark: SparkSession, data_dir: str, partners: bool, out_dir: str | None = None,
                        run_id: str = "run", user: str = "pricing", logged_at=None, start=None,
                        acknowledge_warnings: bool = False) -> tuple[RepriceResult, bool]:
    """Reprice the stored request sheet, store the run's findings table and try to publish.

    The findings are always written (a folder for each run id, replaced on a
    rerun). Publishing writes batch files and audit rows only when no error
    exists and warnings are acknowledged; the flag says whether it did.
    """
    out_dir = out_dir or output_folder(spark, data_dir, "partner_prices" if partners else "store_prices")
    result = _reprice_tables(spark, data_dir, partners=partners, start=start)
    # Later steps read the stored findings instead of running every check again.
    sinks.write_run(result.findings, f"{out_dir}/findings", run_id)
    stored = sinks.read_run(spark, f"{out_dir}/findings", run_id, result.findings.schema)
    result = replace(result, findings=stored, summary=review.summarize_findings(stored, Tables(spark, data_dir).product_catalog))
    try:
        publish(result, out_dir, run_id, user, logged_at, label=f"{run_id}-{user}",
                acknowledge_warnings=acknowledge_warnings)
        return result, True
    except PublishRefused:
        return result, False


def run_reprice_store_prices(spark, data_dir):
    result, _ = reprice_and_publish(spark, data_dir, partners=False)
    return result.upload.select(*STORE_UPLOAD_COLUMNS)


def run_reprice_partner_prices(spark, data_dir):
    result, _ = reprice_and_publish(spark, data_dir, partners=True)
    return result.upload.select(*PARTNER_UPLOAD_COLUMNS)


def _audit(spark: SparkSession, data_dir: str, rows_of, name: str, run_id: str, user: str, logged_at, start, out_path: str | None) -> DataFrame:
    """Store audit rows of both repricing jobs' uploads as one run and return them as stored."""
    t = Tables(spark, data_dir)
    store, partner = (
        reprice(spark, t.price_requests, t.plan_rules, None, t.product_catalog, partners=p, start=start).upload for p in (False, True))
    rows = rows_of(store.withColumn("partner_name", F.lit(None).cast("string")), run_id, user, logged_at)
    rows = rows.unionByName(rows_of(partner, run_id, user, logged_at))
    path = out_path or output_folder(spark, data_dir, f"audit/{name}")
    sinks.write_run(rows, path, run_id)
    return sinks.read_run(spark, path, run_id, rows.schema)


def price_change_log(spark, data_dir, run_id: str = "run", user: str = "pricing", logged_at=None, start=None,
                     out_path: str | None = None) -> DataFrame:
    """Audit rows of every price change that both repricing jobs upload; a rerun replaces its run."""
    return _audit(spark, data_dir, sinks.price_change_rows, "price_changes", run_id, user, logged_at, start, out_path)


def margin_change_log(spark, data_dir, run_id: str = "run", user: str = "pricing", logged_at=None, start=None,
                      out_path: str | None = None) -> DataFrame:
    """The expected margins behind the same price changes; a rerun replaces its run."""
    return _audit(spark, data_dir, sinks.margin_rows, "margins", run_id, user, logged_at, start, out_path)


def run_price_change_log(spark, data_dir):
    return price_change_log(spark, data_dir)


def run_margin_change_log(spark, data_dir):
    return margin_change_log(spark, data_dir)


def run_warning_log_lines(spark, data_dir):
    """Logged warnings by line, with the SKUs and stores that each names."""
    return warning_log_lines(Tables(spark, data_dir).warning_log)


def impute_bulky(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fill a missing bulky flag from the product's size listing (exact SKU match)."""
    sizes = catalog.select(F.col("product_sku").alias("_sku"), F.lower(F.trim("size")).alias("_size"))
    j = clean.join(sizes, clean["sku"] == sizes["_sku"], "left")
    imputed = F.col("bulky").isNull()
    bulky = F.when(imputed, F.when(F.col("_size") == "bulky", 1).otherwise(0)).otherwise(F.col("bulky"))
    return j.select(
        "row_id", "sku", bulky.cast("int").alias("bulky"), imputed.alias("imputed"),
        bulky.isin(0, 1).alias("bulky_valid"),
    )


def run_impute_bulky_flags(spark, data_dir):
    t = Tables(spark, data_dir)
    return impute_bulky(rq.clean_requests(t.price_requests), t.product_catalog)
