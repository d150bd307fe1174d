"""Compare a Spark result with DuckDB running a query's reference SQL."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "rateflow" / "plans" / "sql"

TABLES = ["reviews", "review_manifest", "stop_words", "tuning_grid"]


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6) + 0.0
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_multiset(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def duckdb_rows(tables_dir: Path, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = tables_dir / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def assert_same_rows(spark_rows, sql_rows) -> None:
    left = rows_multiset(spark_rows)
    right = rows_multiset(sql_rows)
    if left != right:
        only_spark = list((left - right).items())[:5]
        only_sql = list((right - left).items())[:5]
        raise AssertionError(
            f"results differ: {sum(left.values())} vs {sum(right.values())} rows; "
            f"only in Spark: {only_spark}; only in SQL: {only_sql}"
        )
