"""Plan-level properties that keep the queries scalable.

* No row-at-a-time Python UDF anywhere; vectorized Python only where Spark has
  no built-in (Unicode folding).
* No window without PARTITION BY except over a top-k result of at most k rows.
* Scans read only the columns a query needs.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skein.plans import corpus, grades, numbers, pairs, traffic

MODULES = (corpus, numbers, grades, pairs, traffic)
QUERIES = {
    name: fn
    for m in MODULES
    for name, fn in vars(m).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == m.__name__
}
VECTORIZED_PYTHON = {
    "normalized_word_count", "normalized_distinct_lines", "ambiguous_names", "spelling_suggestions", "pseudonymized_flow_log"
}
TOP_K = {"top_words", "top_students"}


@pytest.fixture()
def saved_plans(monkeypatch, spark) -> list[list[dict]]:
    """The plan of every frame that a query saves on its way; its result only shows a scan of the saved rows."""
    plans: list[list[dict]] = []
    frame = type(spark.range(0))
    checkpoint = frame.checkpoint

    def recorded(df, eager=True):
        plans.append(plan_nodes(df))
        return checkpoint(df, eager)

    monkeypatch.setattr(frame, "checkpoint", recorded)
    return plans


def plan_nodes(df) -> list[dict]:
    return json.loads(df._jdf.queryExecution().optimizedPlan().toJSON())


def node_class(node: dict) -> str:
    return node["class"].rsplit(".", 1)[-1]


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_is_scalable(spark, data_dir, saved_plans, name):
    df = QUERIES[name](spark, str(data_dir / "sf0.001"))
    nodes = [node for plan in [*saved_plans, plan_nodes(df)] for node in plan]
    classes = {node_class(n) for n in nodes}
    assert "BatchEvalPython" not in classes
    python_nodes = classes & {"ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"}
    if name not in VECTORIZED_PYTHON:
        assert not python_nodes
    for n in nodes:
        if node_class(n) == "Window" and name not in TOP_K:
            assert n["partitionSpec"], f"{name} has a window without PARTITION BY"


def test_plans_before_a_checkpoint_are_seen(spark, saved_plans):
    numbered = spark.range(5).withColumn("n", F.row_number().over(Window.orderBy("id"))).checkpoint()
    assert "Window" not in {node_class(n) for n in plan_nodes(numbered)}
    assert any(node_class(n) == "Window" and not n["partitionSpec"] for n in saved_plans[0])


@pytest.mark.parametrize("name", ["word_count", "traffic_totals", "average_scores", "hourly_traffic"])
def test_scan_reads_only_needed_columns(spark, data_dir, name):
    df = QUERIES[name](spark, str(data_dir / "sf0.001"))
    physical = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in physical or "struct<line:string>" in physical
