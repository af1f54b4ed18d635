"""Properties that keep jobs in proportion to their tables: what is shuffled, and in which form."""

import glob

import numpy as np
from pyspark.sql import functions as F
from shoplens.plans.reports import action_totals
from shoplens.sources.tables import read_table
from shoplens.streaming.tables import record_once


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_batch_writes_one_file_for_a_day(spark, tmp_path):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        rows = spark.range(2000).select("id", F.date_add(F.lit("2026-03-01"), (F.col("id") % 5).cast("int")).alias("d"))
        new, days = record_once(rows, F.col("d"), 0, str(tmp_path / "rows"))
        assert new.count() == 2000 and len(days) == 5
    finally:
        spark.conf.set(key, before)
    assert len(glob.glob(str(tmp_path / "rows/day=*/batch=0/*.parquet"))) == 5


def test_a_longer_action_log_takes_more_tasks(spark, small):
    tasks = -(-read_table(spark, small, "shop_actions").count() // 50)
    assert tasks > 8
    plan = optimized(action_totals(spark, small, task_rows=50))
    assert [line.endswith(f", {tasks}") for line in plan.splitlines() if "RepartitionByExpression" in line] == [True, True]
