"""Compare a Spark result with expected-result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return ("n", format(v.normalize(), "f"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        if v == int(v) and abs(v) < 1e15:
            return ("n", str(int(v)))
        return ("f", f"{v:.9g}")
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    return ("s", str(v))


def duckdb_rows(sql: str, root: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, sql_rows) -> None:
    left, right = normalised(spark_rows), normalised(sql_rows)
    if left != right:
        only_left = list((left - right).items())[:5]
        only_right = list((right - left).items())[:5]
        raise AssertionError(
            f"{sum(left.values())} Spark rows vs {sum(right.values())} SQL rows; "
            f"only in Spark: {only_left}; only in SQL: {only_right}")


def assert_matches_sql(df, sql: str, root: str, tables: list[str]) -> None:
    assert_same_rows([tuple(r) for r in df.collect()], duckdb_rows(sql, root, tables))
