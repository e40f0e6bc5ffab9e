"""Physical plan checks: pruning, pushdown, no Python in the hot path."""

import pytest

from rowsmith.plans import access, purchases, scores, sites, tokens


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    tokens.top_tokens, access.parse_access_log, access.salted_client_traffic,
    access.hourly_client_traffic, scores.class_top_students, scores.senior_high_totals_math_veto,
    purchases.top_rows_per_id, sites.route_outcome_counts,
])
def test_no_python_evaluation(spark, sf01, query):
    plan = _plan(query(spark, sf01))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan


def test_scan_is_pruned_and_filtered(spark, sf01):
    plan = _plan(scores.class12_female_high_totals(spark, sf01))
    assert "PushedFilters: [IsNotNull(class_id), IsNotNull(sex), EqualTo(class_id,12)" in plan
    assert "ReadSchema: struct<class_id:int,name:string,sex:string,score:int>" in plan


def test_counts_aggregate_before_the_shuffle(spark, sf01):
    plan = _plan(tokens.top_tokens(spark, sf01))
    assert "partial_count" in plan
