"""Text readers and writers on small made-up files."""

import os
import tempfile


def write_text(lines):
    folder = tempfile.mkdtemp(prefix="fmt-")
    path = os.path.join(folder, "part.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return folder


def test_action_days_rerun_replaces_only_those_days(spark, small):
    from shoplens.plans.shop import action_etl
    from shoplens.sources.tables import read_days
    out = tempfile.mkdtemp(prefix="etl-")
    full = action_etl(spark, small, out_dir=out)
    before = {r.dt: r.n for r in full.groupBy("dt").count().withColumnRenamed("count", "n").collect()}
    action_etl(spark, small, start_day="2026-04-10", end_day="2026-04-12", out_dir=out)
    schema = ("uid bigint, item_id bigint, action_time timestamp, model_id int, act_type int, "
              "cate int, brand int, dt date")
    after = read_days(spark, os.path.join(out, "actions"), schema, "2026-03-01", "2026-04-30")
    counts = {r.dt: r.n for r in after.groupBy("dt").count().withColumnRenamed("count", "n").collect()}
    assert counts == before
    some = read_days(spark, os.path.join(out, "actions"), schema, "2026-04-10", "2026-04-12")
    assert {str(r.dt) for r in some.select("dt").distinct().collect()} <= {"2026-04-10", "2026-04-11", "2026-04-12"}
    assert spark.read.parquet(os.path.join(out, "quarantine")).where("reason = ''").count() == 0
