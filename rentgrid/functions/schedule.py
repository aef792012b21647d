"""Column functions for upload schedules, report periods and typed SKU lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone the schedule times are typed in.
SCHEDULE_ZONE = "Europe/Berlin"
# How schedule times are typed: two-digit year, month, day, then hours and minutes.
SCHEDULE_PATTERN = "yy-MM-dd:HH.mm"


def schedule_time(text: Column, zone: str = SCHEDULE_ZONE) -> Column:
    """The UTC instant of a typed local time such as ``26-12-01:08.30``.

    Null when the text does not parse, when the local time is skipped by a
    daylight-saving change, or when it occurs twice (the hour after a change
    back), so an upload is never scheduled at a guessed instant.
    """
    local = F.try_to_timestamp(F.trim(text), F.lit(SCHEDULE_PATTERN))
    utc = F.to_utc_timestamp(local, zone)
    back = F.from_utc_timestamp(utc, zone)
    hour = F.expr("INTERVAL 1 HOUR")
    repeated = (F.from_utc_timestamp(utc + hour, zone) == local) | (F.from_utc_timestamp(utc - hour, zone) == local)
    return F.when((back == local) & ~repeated, utc)


def schedule_text(utc: Column) -> Column:
    """A UTC instant as the upload tool expects it: ``yyyy-MM-ddTHH:mm:ss.SSSZ``."""
    return F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def period_bounds(as_of: dt.date, days: int, back: int = 0) -> dict[str, object]:
    """Start (inclusive) and end (exclusive) of the period of ``days`` days that ends
    ``back`` days before ``as_of``, with labels that spell out the month."""
    end = as_of - dt.timedelta(days=back)
    start = end - dt.timedelta(days=days)
    return {"start": start, "end": end, "start_label": start.strftime("%Y-%B-%d"),
            "end_label": end.strftime("%Y-%B-%d")}


def period_labels(start: Column, end: Column) -> Column:
    """``yyyy-MMMM-dd to yyyy-MMMM-dd`` labels of date columns."""
    return F.concat_ws(" to ", F.date_format(start, "yyyy-MMMM-dd"), F.date_format(end, "yyyy-MMMM-dd"))


def sku_tokens(text: Column) -> Column:
    """The SKUs of a typed list: split on commas and whitespace, blanks removed."""
    return F.filter(F.split(F.trim(text), r"[,\s]+"), lambda t: t != "")
