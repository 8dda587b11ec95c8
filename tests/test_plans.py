"""Physical plan checks: pushdown, pruning, broadcast of dimension joins, no Python."""

import gzip

import pandas as pd
from matchpulse.operators.messages import decoded_messages, unpack
from matchpulse.plans import stats


def _executed(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def test_flagship_plan(spark, data_root):
    df = stats.match_stats_stream(spark, data_root)
    plan = _executed(df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "EvalPython" not in plan
    assert "EqualTo(category,Football)" in plan
    assert "full_tweet" not in plan.split("ReadSchema: struct<")[1].split(">")[0]
