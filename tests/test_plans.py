"""Physical plans: column pruning, pushed filters, broadcast lookups, one fact scan per report."""
from __future__ import annotations

import io
from contextlib import redirect_stdout

from ridegrid.plans import reports


def plan_of(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_summary_reads_three_columns_with_pushed_filters(spark, sf_mid):
    plan = plan_of(reports.borough_summary(spark, sf_mid))
    assert "ReadSchema: struct<PULocationID:bigint,DOLocationID:bigint,base_passenger_fare:double>" in plan
    assert "PushedFilters: [IsNotNull(PULocationID), IsNotNull(DOLocationID), IsNotNull(base_passenger_fare), GreaterThan(base_passenger_fare,0.0)]" in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    # Map-side partial aggregation of the trips by pickup id, before any shuffle.
    assert "Functions [2]: [partial_count(1), partial_sum(base_passenger_fare" in plan


def test_top_n_uses_a_group_limit(spark, sf_mid):
    plan = plan_of(reports.top_zones(spark, sf_mid))
    assert "WindowGroupLimit" in plan
