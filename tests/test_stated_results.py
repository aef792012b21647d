"""Small made-up inputs with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rentgrid.operators import history, kpi, market
from rentgrid.operators import intake as it
from rentgrid.operators.quantiles import exact_quantiles
from rentgrid.operators.warning_log import warning_log_lines
from rentgrid.plans import intake, kpi_report, market_prices

PLANS = (1, 3, 6, 12, 18, 24)
DAY = dt.date(2026, 11, 30)


def snapshots(spark, rows):
    """Rows of (days before the last one, product, 12-month cell) in store ``de``."""
    schema = "snapshot_date date, store_parent string, product_sku string, " + ", ".join(f"m{p}_price string" for p in PLANS)
    return spark.createDataFrame([(DAY - dt.timedelta(days=back), "de", sku, None, None, None, cell, None, None) for back, sku, cell in rows], schema)


def test_discounts_that_went_live_are_judged(spark):
    rows = [(40, "A", "50"), (10, "A", "40,50"), (10, "A", "40,50"), (9, "A", "40,50"), (5, "A", "38,50"), (4, "A", "39,50")]
    rows += [(20, "B", "50"), (3, "B", "40,55"), (0, "C", "1,2"), (50, "D", "9"), (0, "D", "5,9")]
    found = history.discount_history_audit(snapshots(spark, rows)).collect()
    verdicts = {(r.product_sku, (DAY - r.snapshot_date).days): (r.min_active, r.verdict) for r in found}
    fifty = Decimal(50)
    assert verdicts == {
        ("A", 10): (fifty, "ok"), ("A", 5): (Decimal(40), "ok"), ("A", 4): (Decimal(38), "not_below_old_low"),
        ("B", 3): (fifty, "high_above_30d_low"), ("C", 0): (None, "no_history"), ("D", 0): (None, "no_history"),
    }


def test_price_deltas_between_periods(spark):
    rows = [(back, "A", "50" if back >= 7 else "47.5") for back in range(14)] + [(back, "N", "10") for back in range(3)]
    tagged = kpi.tag_periods(snapshots(spark, rows).withColumns({c: F.lit(None).cast("bigint") for c in kpi.ORDER_COLUMNS}), DAY + dt.timedelta(days=1))
    found = {r.product_sku: r for r in kpi.price_period_deltas(kpi.price_sessions(tagged)).where("window = '7'").collect()}
    a, n = found["A"], found["N"]
    assert (a.plan, a.delta_avg_price_over_days, a.pct_delta_avg_price_over_days, a.delta_coeff, a.pct_delta_coeff) == (12, -2.5, -5.0, 0.0, None)
    assert (n.delta_avg_price_over_days, n.delta_coeff) == (None, None)


def test_report_has_every_level_and_deltas(spark, sf0001):
    rows = kpi_report.run_kpi_report(spark, sf0001)
    assert {r.level for r in rows.select("level").distinct().collect()} == {"sku", "subcategory", "category"}
    same = rows.where("level = 'sku' and period = 'cur7'").select("store_parent", "product_sku", "delta_m12_orders", "pct_delta_m12_orders")
    direct = kpi_report.run_kpi_period_deltas(spark, sf0001).where("window = '7'").select(*same.columns)
    assert same.exceptAll(direct).count() == 0 and direct.exceptAll(same).count() == 0
    assert rows.where("delta_m12_avg_price_over_days is not null").count() > 0


def test_orders_are_filtered_at_the_scan(spark, sf0001):
    plan = kpi_report.run_sku_discount_kpis(spark, sf0001)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(created_date" in plan
    plan = kpi_report.run_time_weighted_price(spark, sf0001)._jdf.queryExecution().toString()
    assert "subscriptions" not in plan


def test_market_estimates_of_four_offers(spark):
    offers = spark.createDataFrame(
        [(DAY, "P", "Name", "Brand", "Cat", f"site{k}", float(price), 120.0, trust, True) for k, (price, trust) in enumerate([(100, 1), (110, 3), (112, 2), (150, 1)])],
        "crawl_date date, product_code string, name string, brand_name string, category_name string, site string, price double, inhouse_price double, trust int, stock boolean")
    row = market.market_estimates(offers, offers).first()
    assert (row.median_price, row.mean_price, row.wavg_price, row.gmean_price, row.ideal_price) == (111, 118, 114.86, 116.59, 110)
    assert (row.number_sites, row.trust_sum, row.category_mean_rank, row.reliability_score) == (4, 7, 1.75, 4)


def test_stored_market_days_stay_apart(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        source = spark.read.parquet(f"{folder}/market_history.parquet").distinct().count()
        assert market_prices.run_store_market_history(spark, folder).count() == source
    assert market_prices.run_market_estimates_from_offers(spark, sf0001).groupBy("crawl_date", "product_code").count().where("count > 1").count() == 0


def test_warning_lines_follow_their_heading(spark):
    text = "Prices too low: \n'GRB07P1', de GRB\n\nat GRB1-x!, GRB2\nxGRB3 business_at\n"
    rows = [(1, None, None, None, text), (2, None, None, None, None), (3, None, None, None, "")]
    found = warning_log_lines(spark.createDataFrame(rows, "message_id long, logged_at timestamp, user_name string, module string, message string"))
    assert sorted((r.message_id, r.line, r.product_sku, r.store_code, r.warning) for r in found.collect()) == [
        (1, 1, "", "", "Prices too low: "), (1, 2, "GRB07P1", "de", "Prices too low: GRB07P1, de GRB"), (1, 3, "", "", ""),
        (1, 4, "GRB1-x GRB2", "at", "at GRB1-x!, GRB2"), (1, 5, "", "business_at", "xGRB3 business_at"), (1, 6, "", "", ""), (3, 1, "", "", ""),
    ]


def margin_sheet(spark, rows):
    base = {"sku": None, "name": "n", "brand": "b", "category_level_1": "c", "category_level_2": "s", "bulky": "0", "avg_pp": "€100", "rrp": "799", "internationals": "DE+AT+B2B"}
    base |= {f"{c}_{p}": v for p in PLANS for c, v in (("new_price", "€39.90"), ("pp_pct", "11"), ("margin_pct", "25%"))}
    return spark.createDataFrame([tuple({**base, **r}.values()) for r in rows], ", ".join(f"{c} string" for c in base))


def test_new_products_become_requests_and_findings(spark):
    sheet = margin_sheet(spark, [
        {"sku": "GRB1", "bulky": None, "new_price_3": "€1,299", "new_price_6": "$40.00", "margin_pct_1": "14.9%", "margin_pct_3": "15", "margin_pct_6": "#N/A", "pp_pct_1": "10.99"},
        {"sku": "GR2", "bulky": "2", "rrp": "7,5"}, {"sku": "GR3"},
    ])
    requested = spark.createDataFrame([(1, "GRB1, GR2\tGRB1"), (2, None), (3, " "), (4, "gone,")], "line_id long, skus string")
    catalog = spark.createDataFrame([("GRB1", " bulky ")], "product_sku string, size string")
    rows = it.requested_rows(sheet, requested, catalog)
    found = {r.sku: r for r in it.new_sku_requests(rows).collect()}
    assert set(found) == {"GRB1", "GR2"}
    one, two = found["GRB1"], found["GR2"]
    assert (one.bulky, one.store_code, one.newness, one.rrp, one.plan1, one.plan3, one.plan6) == (1, "DE+b2b_DE+AT+b2b_AT", "NEW", 799.0, "39.9", None, "40")
    assert (two.bulky, two.store_code, two.rrp) == (2, "DE+AT", None)
    findings = {(r.sku, r.plan, r.rule, r.severity, r.observed) for r in it.new_sku_findings(sheet, requested, rows).collect()}
    assert findings == {
        ("gone", None, "sku_absent", "error", None), ("GRB1", None, "sku_repeated", "warning", 2.0), ("GRB1", None, "bulky_imputed", "warning", 1.0),
        ("GRB1", 1, "margin_below_minimum", "warning", 14.9), ("GRB1", 3, "margin_low", "warning", 15.0), ("GRB1", 1, "purchase_share_low", "warning", 10.99),
        ("GR2", None, "bulky_invalid", "error", 2.0),
    }


def test_store_lists_of_markets(spark):
    rows = [("DE+AT+B2B", "GRB01P1"), ("B2B", "GRA01P1"), ("DE+NL", "GRA01P2"), ("US+B2B_US", "GRB01P3"), (None, "GRB1")]
    df = spark.createDataFrame(rows, "markets string, sku string")
    got = [r[0] for r in df.select(it.derive_store_list(F.col("markets"), F.col("sku"))).collect()]
    assert got == ["DE+b2b_DE+AT+b2b_AT", "b2b_de", "DE+NL", "US+b2b_US+B2B_US", None]


def test_recommendations_take_the_lowest_known_rrp(spark):
    money = ", ".join(f"low_{p} decimal(12,2), high_{p} decimal(12,2)" for p in PLANS)
    low = [Decimal("39.90"), Decimal("50.00")] * 6
    rows = [("A", *low, "Yes", Decimal(500)), ("B", *low, "Yes", None), ("C", *[None] * 12, "Yes", None), ("D", *low, "yes", None), ("E", *low, "Yes", None)]
    recommendations = spark.createDataFrame(rows, f"product_sku string, {money}, to_upload string, retailer_price decimal(12,2)")
    catalog = spark.createDataFrame([("A", "c", "s", "DE+AT", 600.0, 1.0), ("B", "c", "s", "DE", None, 90.0)], "product_sku string, category_name string, subcategory_name string, stores string, bo_rrp double, purchase_price double")
    consensus = spark.createDataFrame([("A", 450.0), ("A", 480.0)], "product_code string, final_price double")
    approved = it.approved_recommendations(recommendations, catalog, consensus)
    found = {r.sku: (r.rrp, r.plan1, r.store_code, r.bulky) for r in it.recommendation_requests(approved, dt.datetime(2026, 12, 1)).collect()}
    assert found == {"A": (450.0, "39.9,50", "DE+AT", 0), "B": (90.0, "39.9,50", "DE", 0), "E": (-1.0, "39.9,50", None, 0)}
    assert {(r.sku, r.rule) for r in it.recommendation_findings(approved).collect()} == {("C", "unpriced_approval"), ("C", "rrp_unresolved"), ("E", "rrp_unresolved")}


@pytest.mark.parametrize("run", [intake.run_price_new_skus, intake.run_apply_recommendations, intake.run_intake_findings, intake.run_recommendation_requests])
def test_intake_jobs_run_on_stored_tables(spark, sf0001, odd_dir, run):
    assert run(spark, sf0001).count() > 0
    run(spark, odd_dir).count()


def test_quantiles_of_even_and_repeated_values(spark):
    rows = [("a", 0.0), ("a", 10.0), (None, 1.0), (None, 2.0), (None, 2.0), (None, 7.0), ("b", None)]
    found = {r.k: (r.q25, r.q50) for r in exact_quantiles(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", {"q25": 0.25, "q50": 0.5}).collect()}
    assert found == {"a": (2.5, 5.0), None: (1.75, 2.0)}
