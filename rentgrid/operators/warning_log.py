"""Warning messages split into lines with the SKUs and store codes they name.

A line that names neither is a heading and belongs before the lines after it in the same message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.config import BUSINESS_SKU_MARKER, STORES

WORD = r"[\p{L}\p{N}_]"
#: From the marker to the next white space, without trailing punctuation.
SKU_IN_TEXT = rf"(?<!{WORD})({BUSINESS_SKU_MARKER}\S*{WORD})"
STORE_IN_TEXT = rf"(?<!{WORD})(" + "|".join(sorted(STORES, key=len, reverse=True)) + rf")(?!{WORD})"


def warning_log_lines(messages: DataFrame) -> DataFrame:
    """One row per message and line, with the line's SKUs and stores and the heading in front of it.

    Lines count from 1, empty ones included; a null message has none. Single quotes are removed.
    """
    text = F.replace(F.col("message"), F.lit("'"), F.lit(""))
    lines = messages.where(F.col("message").isNotNull()).select(
        "message_id", "logged_at", "user_name", "module", F.posexplode(F.split(text, "\n")).alias("place", "text"))
    found = lines.withColumns({
        "product_sku": F.array_join(F.regexp_extract_all("text", F.lit(SKU_IN_TEXT), 1), " "),
        "store_code": F.array_join(F.regexp_extract_all("text", F.lit(STORE_IN_TEXT), 1), " "),
    })
    is_heading = (F.col("product_sku") == "") & (F.col("store_code") == "")
    earlier = Window.partitionBy("message_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    heading = F.last(F.when(is_heading, F.col("text")), ignorenulls=True).over(earlier)
    warning = F.when(is_heading, F.col("text")).otherwise(F.concat(F.coalesce(heading, F.lit("")), F.col("text")))
    return found.select(
        "message_id", (F.col("place") + 1).alias("line"), "logged_at", "user_name", "module", "product_sku", "store_code",
        warning.alias("warning"))
