"""Business constants of rental pricing.

Every threshold lives here so that a job can take a different value as a
parameter without touching the logic.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

# Rental plans (terms in months), shortest first.
PLANS: tuple[int, ...] = (1, 3, 6, 12, 18, 24)

# Store codes a price can be published to.
STORES: tuple[str, ...] = (
    "de", "at", "nl", "es", "us",
    "business", "business_at", "business_nl", "business_es", "business_us",
)

# Stores in the order in which their price changes are uploaded.
UPLOAD_STORE_ORDER: tuple[str, ...] = (
    "de", "at", "nl", "es", "us",
    "business_us", "business", "business_at", "business_nl", "business_es",
)

# Day that price history checks look back from, and the end (exclusive) of the current report periods,
# unless a job is given others.
PRICE_HISTORY_DAY = dt.date(2026, 11, 30)
REPORT_END = dt.date(2026, 12, 1)

# Store groups named by the plan rules and the stores each one covers.
STORE_GROUPS: dict[str, tuple[str, ...]] = {
    "de": ("de", "at", "nl", "es"),
    "us": ("us",),
    "business": ("business", "business_at", "business_nl", "business_es", "business_us"),
}

# Partner names accepted by the partner repricing job.
PARTNERS: tuple[str, ...] = (
    "Partner Retail DE", "Partner Retail AT", "Partner Retail NL",
    "Partner Retail ES", "Partner Retail US",
    "Partner Market DE", "Partner Market AT",
)

# Partner-name markers, searched in this order, and the business store each picks.
PARTNER_STORE_MARKERS: tuple[tuple[str, str], ...] = (
    ("_es", "business_es"),
    ("_nl", "business_nl"),
    ("_at", "business_at"),
    ("_us", "business_us"),
)

SKU_MARKER = "GR"
BUSINESS_SKU_MARKER = "GRB"
MINIMUM_PRICE = Decimal("4")
CHARM_CENTS = Decimal("0.90")

# Share-of-RRP band per plan: (low, high). A price at or beyond a bound fails.
RRP_BANDS: dict[int, tuple[str, str]] = {
    1: ("0.06", "0.20"),
    3: ("0.05", "0.12"),
    6: ("0.04", "0.08"),
    12: ("0.035", "0.075"),
    18: ("0.03", "0.06"),
    24: ("0.025", "0.05"),
}

# Price as a percent of purchase price, per plan: the lowest acceptable value.
PURCHASE_SHARE_FLOOR_PCT: dict[int, float] = {1: 11, 3: 8, 6: 6, 12: 4.8, 18: 4.5, 24: 4}

# Gross margin thresholds of the new-product sheet.
GROSS_MARGIN_MINIMUM = 0.15
GROSS_MARGIN_LOW = 0.20

# Discount bands in percent: a discount maps to the smallest band at or above it.
DISCOUNT_BANDS: tuple[int, ...] = (0, 5, 10, 15, 20, 25, 30, 50, 100)

# Upload batching.
UPLOAD_BATCH_ROWS = 100
UPLOAD_BATCH_STEP_SECONDS = 10
PARTNER_BATCH_ROWS = 24
PARTNER_BATCH_STEP_SECONDS = 60
PARTNER_START_DELAY_SECONDS = 90

# Price history windows in days.
LOWEST_PRICE_DAYS = 30
HIGHEST_PRICE_DAYS = 60

# Market prices.
RELIABILITY_FLOOR = 2.7
MARKET_LOOKBACK_DAYS = 30
RETAILER_PATTERNS: tuple[str, str] = ("amazon", "mediamarkt")
OUTLIER_TREES = 50
OUTLIER_CONTAMINATION = 0.25
TOP_SITES = 10
TOP_SITE_DEVIATION = 0.10

# Stock review: largest radius of a cluster, and days of orders that count as demand.
BIRCH_THRESHOLD = 2.0
STOCK_DEMAND_DAYS = 28
STOCK_FEATURES: tuple[str, ...] = (
    "months_of_stock", "avg_days_in_stock", "incoming_qty",
    "created_subs_last_4weeks", "stock_on_hand",
)
NO_DEMAND_MONTHS = 100.0

# Price ladders for new products.
LADDER_SHARES: dict[str, dict[int, str]] = {
    "lower": {1: "0.107", 3: "0.078", 6: "0.058", 12: "0.049", 18: "0.043", 24: "0.038"},
    "ideal": {1: "0.108", 3: "0.08", 6: "0.062", 12: "0.051", 18: "0.046", 24: "0.039"},
    "upper": {1: "0.135", 3: "0.095", 6: "0.085", 12: "0.065", 18: "0.051", 24: "0.0405"},
    "maximum": {1: "0.3", 3: "0.16", 6: "0.12", 12: "0.068", 18: "0.051", 24: "0.0405"},
}
LADDER_WEIGHTS: dict[int, int] = {1: 200, 3: 200, 6: 300, 12: 500, 18: 10, 24: 5}
MARGIN_TIERS: tuple[str, ...] = ("0.20", "0.15", "0.10", "0.05", "0.01")
NET_MARGIN_BASE = "0.957"
LADDER_FLOOR_PRICE = Decimal("3.90")
# Market-price grid: (first, last, step), inclusive.
MARKET_PRICE_GRID: tuple[tuple[int, int, int], ...] = (
    (100, 190, 10), (200, 280, 20), (300, 675, 25), (700, 4000, 50),
)
# Cost model: yearly interest rate, financed share and the impairment rate.
INTEREST_RATE = "0.06"
FINANCED_SHARE = "0.95"
INTEREST_MONTHS_OFFSET = 6
IMPAIRMENT_RATE = "0.0525"

# KPI report periods: name, days back from the end to the period's end, and length.
KPI_PERIODS: tuple[tuple[str, int, int], ...] = (
    ("cur7", 0, 7), ("prev7", 7, 7), ("cur28", 0, 28), ("prev28", 28, 28),
)
PERIOD_PAIRS: tuple[tuple[str, str, str], ...] = (("7", "cur7", "prev7"), ("28", "cur28", "prev28"))

MARGIN_COLUMNS: tuple[str, ...] = tuple(f"m{p}_margin" for p in PLANS) + ("combined_margin",)

# Text that reads as a plain decimal number, with a dot as decimal separator.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
