"""Inputs that are rare in the tables but must not change, lose or stop anything."""

import datetime as dt
import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from shoplens.operators.cells import current_cells, multi_get, read_cells, write_cells
from shoplens.operators.components import dbscan
from shoplens.operators.logs import parse_contact_logs
from shoplens.plans import devices, shop
from shoplens.plans.series import robust_pca
from shoplens.sources.tables import read_table
from shoplens.streaming import ingest


def test_product_features_keep_the_other_cells(spark, small, tmp_path):
    table = str(tmp_path / "cells")
    other = spark.createDataFrame([("x_1_2", "f", "note", dt.datetime(2026, 1, 1), "kept")],
                                  "rowkey string, family string, qualifier string, version timestamp, value string")
    write_cells(other, table)
    views = []
    for _ in range(2):
        shop.product_features(spark, small, str(tmp_path / "out"), cell_table=table)
        views.append({(r.rowkey, r.family, r.qualifier, r.value) for r in current_cells(read_cells(spark, table)).collect()})
    assert views[0] == views[1] and ("x_1_2", "f", "note", "kept") in views[0] and len(views[0]) > 100


def test_rejected_actions_include_other_days(spark, small, tmp_path):
    kept = shop.action_etl(spark, small, "2026-03-05", "2026-03-08", str(tmp_path))
    rejected = spark.read.parquet(str(tmp_path / "quarantine"))
    assert kept.count() + rejected.count() == read_table(spark, small, "shop_actions").count()
    assert rejected.where("reason = 'day range'").count() > 0


def test_sample_does_not_depend_on_file_splits(spark, small):
    first = sorted(map(str, shop.sample_actions(spark, small).collect()))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert sorted(map(str, shop.sample_actions(spark, small).collect())) == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_detail_files_are_ordered(spark, data_root, tmp_path):
    devices.ip_collisions(spark, os.path.join(data_root, "sf0.1"), str(tmp_path))
    files = glob.glob(os.path.join(tmp_path, "detail", "channel=*", "part-*"))
    assert files
    for f in files:
        counts = [int(line.split("~")[1]) for line in open(f)]
        assert counts == sorted(counts, reverse=True)


def test_contact_upload_with_a_repeated_name(spark):
    # made-up phone book that lists the same name twice
    one = '{"sis":[{"nm":[{"ifi":"%s","ift":{"cti":1}}]}]}'
    line = 'uid~u1\x1fflumedesds~{"contactInfo":[{"Ann":%s,"Ann":%s}]}' % (one % "13900000001", one % "13900000002")
    row = parse_contact_logs(spark.createDataFrame([("20260301", line)], "dt string, line string")).first()
    assert row.valid_json and [e.phone for e in row.entries] == ["13900000002"]


@pytest.mark.parametrize("name,job", [("start_logs", ingest.start_log_stream), ("shop_actions", ingest.product_counts_stream)])
def test_streams_without_rows_give_empty_tables(spark, small, tmp_path, name, job):
    read_table(spark, small, name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert job(spark, str(tmp_path)).count() == 0


def test_one_key_requested_very_often(spark):
    cells = spark.createDataFrame([("k", "f", "q", dt.datetime(2026, 1, 1), "v")],
                                  "rowkey string, family string, qualifier string, version timestamp, value string")
    assert multi_get(cells, spark.range(300_000).select(F.lit("k").alias("rowkey"))).count() == 300_000


def test_points_at_one_place_count_as_neighbours(spark):
    pairs = spark.createDataFrame([("a", "b"), ("b", "c")], "id_a string, id_b string")
    sizes = spark.createDataFrame([("a", 1), ("b", 3), ("c", 1), ("d", 4), ("e", 1)], "id string, n int")
    got = sorted(map(tuple, dbscan(pairs, 3, sizes=sizes).collect()))
    assert got == [("a", "a", True), ("b", "a", True), ("c", "a", True), ("d", "d", True)]


def test_surges_stand_out_from_noise():
    rng = np.random.default_rng(4)
    week = np.sin(np.arange(7))[:, None] * np.ones((1, 8))
    calm = week + 0.3 * rng.standard_normal((7, 8))
    low, sparse, noise = robust_pca(calm)
    assert not (sparse > 0).any() and np.allclose(low + sparse + noise, calm)
    calm[3, 5] += 6
    assert np.argwhere(robust_pca(calm)[1] > 0).tolist() == [[3, 5]]
    assert not robust_pca(np.zeros((7, 3)))[1].any()
