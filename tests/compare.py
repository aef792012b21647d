"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from rentgrid.sources.tables import TABLES, table_path


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (float, decimal.Decimal)):
        x = float(v)
        return 0.0 if abs(x) < 1e-9 else float(f"{x:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_counter(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(spark_df, con, sql: str, digits: int = 9) -> tuple[bool, str]:
    """True when both sides hold the same rows (numbers to ``digits`` significant digits)."""
    cols = spark_df.columns
    rel = con.sql(sql)
    duck_cols = rel.columns
    missing = [c for c in cols if c not in duck_cols]
    if missing:
        return False, f"columns missing in SQL result: {missing}"
    quoted = ", ".join(f'"{c}"' for c in cols)
    duck_rows = con.sql(f"SELECT {quoted} FROM ({sql})").fetchall()
    spark_rows = [tuple(r) for r in spark_df.collect()]
    a, b = rows_counter(spark_rows, digits), rows_counter(duck_rows, digits)
    if a == b or _close_rows(spark_rows, duck_rows):
        return True, f"{len(spark_rows)} rows equal"
    only_spark = list((a - b).elements())[:5]
    only_duck = list((b - a).elements())[:5]
    return False, (f"spark {len(spark_rows)} rows, sql {len(duck_rows)} rows; "
                   f"only in spark: {only_spark}; only in sql: {only_duck}")


def _sort_key(row):
    return tuple((v is None, str(_norm(v, 6))) for v in row)


def _close(x, y) -> bool:
    if isinstance(x, (float, decimal.Decimal)) and isinstance(y, (float, decimal.Decimal)):
        fx, fy = float(x), float(y)
        if math.isnan(fx) or math.isnan(fy):
            return math.isnan(fx) and math.isnan(fy)
        return math.isclose(fx, fy, rel_tol=1e-9, abs_tol=1e-9)
    return _norm(x, 12) == _norm(y, 12)


def _close_rows(left, right) -> bool:
    """Equal as multisets when numbers may differ by floating-point summation order (1e-9)."""
    if len(left) != len(right):
        return False
    for x, y in zip(sorted(left, key=_sort_key), sorted(right, key=_sort_key)):
        if len(x) != len(y) or not all(_close(a, b) for a, b in zip(x, y)):
            return False
    return True
