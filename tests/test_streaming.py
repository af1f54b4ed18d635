"""Streaming ingest: the result over a stream equals the batch result, however the input is
split into files, and a restart over the same progress neither loses nor repeats rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens.operators.logs import parse_start_logs
from shoplens.plans.shop import product_feature_table
from shoplens.sources.tables import read_table
from shoplens.streaming.devices import (FRAUD_ALERTS_STREAM_SQL, SIGNUP_FIRST_START_SQL,
                                        fraud_alerts_stream, signup_first_start)
from shoplens.streaming.ingest import product_counts_stream, start_log_stream
from shoplens.streaming.sessions import DEVICE_SESSIONS_STREAM_SQL, device_sessions_stream
from shoplens.streaming.tables import merge_by_key, merged_table
from tests.compare import assert_matches


def split_copy(spark, base, name, parts, folder):
    """Copy a table into a folder of ``parts`` files, with one part written twice."""
    table = os.path.join(folder, f"{name}.parquet")
    df = read_table(spark, base, name)
    df.repartition(parts).write.mode("overwrite").parquet(table)
    df.limit(50).write.mode("append").parquet(table)
    return table


def test_product_counts_stream_equals_batch_and_survives_restart(spark, small):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    split_copy(spark, small, "shop_actions", 4, folder)
    out = tempfile.mkdtemp(prefix="stream-out-")
    got = product_counts_stream(spark, folder, out_dir=out, max_files_per_trigger=1)
    want = product_feature_table(read_table(spark, small, "shop_actions"),
                                 read_table(spark, small, "products"),
                                 read_table(spark, small, "product_comments")).select(*got.columns)
    assert sorted(got.collect()) == sorted(want.collect())
    # a new file with repeated actions arrives; the restarted stream counts nothing twice
    read_table(spark, small, "shop_actions").limit(200).write.mode("append").parquet(
        os.path.join(folder, "shop_actions.parquet"))
    again = product_counts_stream(spark, folder, out_dir=out, max_files_per_trigger=1)
    assert sorted(again.collect()) == sorted(want.collect())


def test_start_log_stream_distinct_lines_once(spark, small):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    split_copy(spark, small, "start_logs", 3, folder)
    out = tempfile.mkdtemp(prefix="stream-out-")
    got = start_log_stream(spark, folder, out_dir=out, max_files_per_trigger=1)
    keys = ["dt", "ingest_time", "line"]
    want = read_table(spark, small, "start_logs").select(*keys).distinct()
    assert got.count() == want.count() == got.select(*keys).distinct().count()
    again = start_log_stream(spark, folder, out_dir=out)
    assert again.count() == want.count()
    assert again.where(F.col("uid").isNull()).count() == 0


@pytest.mark.parametrize("job,tables,sql", [
    (device_sessions_stream, ["start_logs"], DEVICE_SESSIONS_STREAM_SQL),
    (fraud_alerts_stream, ["start_logs", "device_signups"], FRAUD_ALERTS_STREAM_SQL),
    (signup_first_start, ["start_logs", "device_signups"], SIGNUP_FIRST_START_SQL)],
    ids=["sessions", "alerts", "first starts"])
def test_result_does_not_depend_on_files_order_or_restarts(spark, odd, job, tables, sql):
    folder, later = tempfile.mkdtemp(prefix="stream-in-"), {}
    for name in tables:
        part = F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(5)), F.lit(3))
        rows = read_table(spark, odd, name).withColumn("part", part).checkpoint()
        path = os.path.join(folder, f"{name}.parquet")
        # new sign-ups are known from the beginning, the other tables grow between two runs
        first = rows if job is fraud_alerts_stream and name == "device_signups" else rows.where("part > 0")
        first.drop("part").repartition(3).write.parquet(path)
        later[path] = rows.where("part < 2").drop("part")
    out = tempfile.mkdtemp(prefix="stream-out-")
    job(spark, folder, out_dir=out, max_files_per_trigger=2)
    for path, rows in later.items():
        if not (job is fraud_alerts_stream and "signups" in path):
            rows.coalesce(1).write.mode("append").parquet(path)
    assert_matches(job(spark, folder, out_dir=out, max_files_per_trigger=1), odd, sql)


def test_late_starts_are_kept_apart(spark, odd):
    out = tempfile.mkdtemp(prefix="stream-out-")
    counted = device_sessions_stream(spark, odd, out_dir=out).agg(F.sum("n_starts")).first()[0]
    late = spark.read.parquet(os.path.join(out, "late")).count()
    lines = parse_start_logs(read_table(spark, odd, "start_logs")).where("length(uid) >= 15")
    assert late > 0 and counted + late == lines.select("dt", "ingest_time", "line").distinct().count()


def test_merged_table_survives_a_repeated_batch(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="merge-"), "table")

    def add(rows, batch):
        merge_by_key(spark.createDataFrame(rows, "k int, n bigint"), batch, path, ["k"],
                     lambda both: both.groupBy("k").agg(F.sum("n").alias("n")), buckets=3)

    add([(i, 1) for i in range(20)], 0)
    for _ in range(2):
        add([(3, 5), (None, 7)], 1)
    add([], 2)
    for _ in range(3):
        add([(3, 10), (4, 1)], 3)
    want = {i: 1 for i in range(20)} | {3: 16, 4: 2, None: 7}
    got = merged_table(spark, path, "k int, n bigint").collect()
    assert len(got) == len(want) and {r.k: r.n for r in got} == want
    assert len([f for f in os.listdir(path) if f.startswith("part=")]) <= 6
