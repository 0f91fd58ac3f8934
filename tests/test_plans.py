"""Physical plans: lookups are hash joins, top-k is limited per partition, filters reach the scan."""

import pytest

from audienceflow.operators import activity, campaigns, cities, stateful


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [cities.match_alias_job, cities.match_prefix_job,
                                 cities.resolve_city_job, cities.classify_requests_job])
def test_city_lookups_use_hash_joins(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("job", [campaigns.next_deliveries_job, activity.top_senders_daily_job])
def test_top_k_per_group_is_limited_before_the_shuffle(spark, sf0001, job):
    assert "WindowGroupLimit" in _plan(job(spark, sf0001))


def test_message_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(stateful.rate_limit_job(spark, sf0001))
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,message)" in plan
    scan = [line for line in plan.splitlines() if "updates.parquet" in line][0]
    assert "ReadSchema: struct<event_id:bigint,ts:timestamp,tg_id:bigint,kind:string,text:string>" in scan


def test_no_window_over_a_whole_user(spark, sf0001):
    # Windows keyed by user run over (user, hour slice) rows, or over one
    # summary row per slice ordered by slice; never over a user's raw rows alone.
    plan = _plan(activity.username_changes_job(spark, sf0001))
    per_user = [line for line in plan.splitlines()
                if "Window [" in line and "windowspecdefinition(tg_id" in line]
    assert per_user
    assert all("_bucket" in line for line in per_user)
