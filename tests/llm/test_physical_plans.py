"""Check the physical plan properties that operators need to scale to a large corpus."""

import re

import pytest

from ebbwatch.llm import queries

PYTHON_OPERATOR_PATTERN = "Python|Pandas|Arrow"
CROSS_JOIN_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin"


@pytest.fixture
def plans_of(spark, small_dir, capsys, monkeypatch):
    """Return a function that captures a query's physical plans: one per checkpoint, then the final plan."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return df

    def capture_plans(query):
        record_plan(query(spark, small_dir))
        return plans

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    return capture_plans


@pytest.mark.parametrize(
    "query",
    [queries.url_verdicts, queries.benchmark_leaks, queries.personal_data_spans],
)
def test_sql_operators_avoid_python_udfs_cross_joins_and_final_shuffle(plans_of, query):
    plans = plans_of(query)
    assert not re.search(
        f"{PYTHON_OPERATOR_PATTERN}|{CROSS_JOIN_PATTERN}", "".join(plans)
    )
    assert not re.search(r"\bExchange", plans[-1])


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_grades])
def test_classifiers_score_each_text_once_without_a_shuffle(plans_of, query):
    plan = plans_of(query)[-1]
    assert (
        len(re.findall("ArrowEvalPython|MapInArrow", plan)) == 1
        and "Exchange" not in plan
    )
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
