"""Column functions on price cells and plain-text numbers.

A price cell is text: ``"39.9"`` is an active price, ``"39.9,49.9"`` an active
price with a struck-through high price. Cells are parsed at scale 6 so that a
check such as "ends in .90" sees the digits as typed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentgrid.config import DISCOUNT_BANDS, NUMBER_PATTERN

PRICE_TYPE = "decimal(18,6)"


def blank_to_null(c: Column) -> Column:
    """Trimmed text, with blank text as null."""
    t = F.trim(c)
    return F.when(t != "", t)


def is_number(text: Column) -> Column:
    return text.rlike(NUMBER_PATTERN)


def plain_number(text: Column, dtype: str = PRICE_TYPE) -> Column:
    """The value of a plain dot-decimal number in ``text`` (trimmed), else null."""
    t = F.trim(text)
    return F.when(is_number(t), t.try_cast(dtype))


def integer_text(text: Column) -> Column:
    """An int when the trimmed text is an integer, else null."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def price_parts(cell: Column) -> Column:
    """Parse a cell into ``struct<active, high, is_discount>``.

    One number gives active = high; ``a,h`` gives both; anything else nulls and
    no discount.
    """
    t = blank_to_null(cell)
    first = F.trim(F.split_part(t, F.lit(","), F.lit(1)))
    second = F.trim(F.split_part(t, F.lit(","), F.lit(2)))
    n_commas = F.length(t) - F.length(F.replace(t, F.lit(","), F.lit("")))
    single = (n_commas == 0) & is_number(t)
    pair = (n_commas == 1) & is_number(first) & is_number(second)
    active = F.when(single, t.try_cast(PRICE_TYPE)).when(pair, first.try_cast(PRICE_TYPE))
    high = F.when(single, t.try_cast(PRICE_TYPE)).when(pair, second.try_cast(PRICE_TYPE))
    return F.struct(
        active.alias("active"),
        high.alias("high"),
        F.coalesce(pair, F.lit(False)).alias("is_discount"),
    )


def price_cell(low: Column, high: Column) -> Column:
    """Inverse of :func:`price_parts`: ``low`` alone when equal or high is missing, else ``low,high``.

    Null whenever ``low`` is null, so a lone high price never becomes the selling price.
    """
    lo = _plain_text(low)
    hi = _plain_text(high)
    return F.when(low.isNull(), F.lit(None).cast("string")).when(
        high.isNull() | (low == high), lo
    ).otherwise(F.concat_ws(",", lo, hi))


def _plain_text(x: Column) -> Column:
    """Decimal text without trailing zeros: 39.90 -> '39.9', 40.00 -> '40'."""
    s = x.cast("string")
    return F.when(
        s.contains("."), F.regexp_replace(F.regexp_replace(s, r"0+$", ""), r"\.$", "")
    ).otherwise(s)


def discount_pct(active: Column, high: Column, is_discount: Column) -> Column:
    """Percent off the high price as a double; 0 without a discount; null without a price.

    Computed as ``100 x (high - active) / high`` from the exact decimal difference.
    """
    exact = (F.lit(100) * (high - active)).cast("double") / high.cast("double")
    return (
        F.when(active.isNull(), F.lit(None).cast("double"))
        .when(is_discount & (high > 0), exact)
        .otherwise(F.lit(0.0))
    )


def discount_band(active: Column, high: Column, is_discount: Column) -> Column:
    """Smallest discount band at or above the discount, compared exactly in decimal; null above 100."""
    off = F.lit(100) * (high - active)
    expr = F.lit(None).cast("int")
    for band in reversed(DISCOUNT_BANDS):
        expr = F.when(off <= F.lit(band) * high, F.lit(band)).otherwise(expr)
    return (
        F.when(active.isNull(), F.lit(None).cast("int"))
        .when(is_discount & (high > 0), expr)
        .otherwise(F.lit(0))
    )


def allowed_plans(text: Column) -> Column:
    """Plans named in a rule's plan list such as ``(1,3,6,12)``, as ``array<int>``."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"(\d+)"), 1), lambda x: x.cast("int"))


def round_half_up(x: Column, digits: int = 2) -> Column:
    """Round a double half up through decimal; a value within 1e-8 of the midpoint counts as on it."""
    return F.round(F.round(x.cast("decimal(38,12)"), 8) + F.lit("0.00000001").cast("decimal(9,8)") * F.signum(x).cast("int"), digits).cast("double")
