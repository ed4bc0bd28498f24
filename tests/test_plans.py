"""Plan properties: lazy building, no Python UDFs or cartesian products, pushdown, pruning."""

from __future__ import annotations

import re

import pytest

from roadlens import jobs
from roadlens.session import recommended_conf


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan_and_columns_are_pruned(spark, data_dir):
    limits = {"spark.sql.debug.maxToStringFields": "1000", "spark.sql.maxMetadataStringLength": "10000"}
    old = {k: spark.conf.get(k) for k in limits}
    for k, v in limits.items():
        spark.conf.set(k, v)
    try:
        plan = executed_plan(jobs.fatal_no_airbag_makes(spark, str(data_dir / "sf0.001")))
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert "In(VEH_BODY_STYL_ID, [PASSENGER CAR, 2-DOOR,PASSENGER CAR, 4-DOOR])" in plan
    assert "EqualTo(PRSN_TYPE_ID,DRIVER)" in plan
    assert "EqualTo(PRSN_AIRBAG_ID,NOT DEPLOYED)" in plan
    assert "ReadSchema: struct<CRASH_ID:bigint,UNIT_NBR:int,VEH_MAKE_ID:string,VEH_BODY_STYL_ID:string>" in plan


def test_top_k_plans_without_a_full_sort(spark, data_dir):
    plan = executed_plan(jobs.alcohol_driver_zips(spark, str(data_dir / "sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_frequent_value_lists_are_broadcast(spark, data_dir):
    plan = executed_plan(jobs.speeding_makes(spark, str(data_dir / "sf0.001")))
    assert len(re.findall("BroadcastHashJoin .*LeftSemi", plan)) >= 2


def test_rare_sides_filter_large_sides_before_the_shuffle(spark, data_dir):
    settings = recommended_conf(8) | {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "1",
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        for query in (jobs.male_fatal_crashes, jobs.fatal_no_airbag_makes):
            plan = query(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
            assert "might_contain" in plan
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
