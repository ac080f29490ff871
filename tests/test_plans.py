"""Physical plans: column pruning and filter pushdown reach the scans, and no Python runs per row."""

import re

import pytest

from playstar.operators import star
from playstar.plans import reports
from playstar.session import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_join_reads_only_needed_columns(spark, sf0001):
    events, songs = read_table(spark, sf0001, "listen_log"), read_table(spark, sf0001, "song_meta")
    plan = _plan(star.songplay_pairs(events, songs))
    assert "PushedFilters: [IsNotNull(artist)]" in plan
    assert "PushedFilters: [IsNotNull(artist_name)]" in plan
    assert "ReadSchema: struct<artist:string,location:string,sessionId:int,ts:timestamp_ntz,userAgent:string,userId:int>" in plan
    assert "ReadSchema: struct<artist_id:string,artist_name:string,song_id:string>" in plan
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("job", [reports.top_artists, reports.plays_by_state,
                                 reports.latest_user_profile, reports.session_summary,
                                 reports.fact_songplays_strict_match],
                         ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_no_python_in_star_plans(spark, sf0001):
    events, songs = read_table(spark, sf0001, "listen_log"), read_table(spark, sf0001, "song_meta")
    for name in ("users", "time", "artists", "songs"):
        plan = _plan(star.STAR_BUILDERS[name](events, songs))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_user_filter_is_pushed(spark, sf0001):
    plan = _plan(star.dim_users(read_table(spark, sf0001, "listen_log")))
    assert "PushedFilters: [IsNotNull(userId)]" in plan
    assert "ReadSchema: struct<firstName:string,gender:string,lastName:string,level:string,userId:int>" in plan


def test_latest_profile_aggregates_partially(spark, sf0001):
    plan = _plan(reports.latest_user_profile(spark, sf0001))
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + plan.count("SortAggregate") >= 2
    assert "Window" not in plan
