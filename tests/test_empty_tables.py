"""Every table query runs on empty tables and returns an empty or one-row result."""

from __future__ import annotations

import pytest

from skein.plans import corpus, grades, numbers, pairs, traffic

MODULES = (corpus, numbers, grades, pairs, traffic)
NAMES = sorted(
    name
    for m in MODULES
    for name, fn in vars(m).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == m.__name__
)
ONE_ROW = {"approx_distinct_words", "approx_flow_quantiles", "number_quantiles", "traffic_quantiles"}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-tables")
    for name in ("corpus_lines", "number_lines", "grade_lines", "intpair_lines", "intake_lines"):
        spark.createDataFrame([], "path string, offset bigint, line string").write.parquet(str(folder / f"{name}.parquet"))
    spark.createDataFrame([], "path string, offset bigint, line string, landed_at timestamp").write.parquet(
        str(folder / "flow_log.parquet")
    )
    return str(folder)


@pytest.mark.parametrize("name", NAMES)
def test_query_on_empty_tables(spark, empty_tables, name):
    fn = next(getattr(m, name) for m in MODULES if hasattr(m, name))
    assert fn(spark, empty_tables).count() == (1 if name in ONE_ROW else 0)
