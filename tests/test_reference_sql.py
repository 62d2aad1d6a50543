"""Every query with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import importlib

import pytest

from skein.plans.reference_sql import reference_sql, reference_sql_names
from tests.compare import duckdb_rows, normalized, spark_rows

PLAN_MODULES = ("corpus", "numbers", "grades", "pairs", "traffic")
TABLE_QUERIES = {
    "parse_integers": "parse_integers_table",
    "parse_scores": "parse_scores_table",
    "parse_int_pairs": "parse_int_pairs_table",
    "parse_traffic_log": "parse_traffic_log_table",
}


def plan_function(name: str):
    attr = TABLE_QUERIES.get(name, name)
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"skein.plans.{module}")
        if hasattr(mod, attr):
            return getattr(mod, attr)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, data_dir, name, folder):
    tables = data_dir / folder
    got_cols, got = spark_rows(plan_function(name)(spark, str(tables)))
    want_cols, want = duckdb_rows(tables, reference_sql(name))
    assert got_cols == want_cols
    assert len(got) == len(want)
    assert normalized(got) == normalized(want)
