"""Every job that has reference SQL returns the same rows as DuckDB running it.

Runs over the small scale factor and over the deliberately dirty copy of the
tables (nulls, repeated rows, repeated keys).
"""

import pytest

from rateflow.plans import evaluation, features, ingest, profile, text
from tests.oracle import SQL_DIR, assert_same_rows, duckdb_rows, sql_for

PLAN_MODULES = [ingest, profile, text, evaluation, features]


def plan_for(name):
    for module in PLAN_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if any(hasattr(m, p.stem) for m in PLAN_MODULES))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, data_root, name, tables):
    tables_dir = data_root / tables
    result = plan_for(name)(spark, str(tables_dir)).collect()
    assert_same_rows(result, duckdb_rows(tables_dir, sql_for(name)))
