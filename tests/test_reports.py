"""Reports whose results are estimates, or whose parser runs inside SQL."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.operators.logs import parse_contact_logs
from shoplens.operators.relational import multiset_changes
from shoplens.plans import reports, usage
from shoplens.plans.devices import contact_triples
from shoplens.sources.tables import read_table
from tests.compare import duck


@pytest.mark.parametrize("folder,share", [("small", 1e-4), ("medium", 1e-4), ("medium", 2e-3), ("odd", 1e-3)])
def test_heavy_pairs_keep_their_error_bounds(spark, request, folder, share):
    base = request.getfixturevalue(folder)
    _, rows = duck(base, f"select {reports.UID_SQL} as uid, item_id from shop_actions where item_id is not null and uid is not null")
    exact = Counter(r for r in rows if r[0] is not None)
    limit = share * sum(exact.values())
    got = {(r.uid, r.item_id): r.n_estimate for r in reports.heavy_pairs_approx(spark, base, share).collect()}
    assert got and {p for p, n in exact.items() if n >= limit} <= set(got)
    assert all(exact[p] >= limit / 2 and abs(n - exact[p]) <= limit / 2 for p, n in got.items())


def test_heavy_pairs_with_more_pairs_than_places(spark, tmp_path):
    rows = spark.range(300_000).select(
        F.when(F.col("id") % 20 == 0, F.col("id") % 3).otherwise(F.col("id")).cast("string").alias("uid"),
        F.lit(1).cast("bigint").alias("item_id"), F.lit("").alias("action_time"), F.lit("").alias("model_id"),
        *[F.lit(1).alias(c) for c in ("act_type", "cate", "brand")])
    rows.write.parquet(str(tmp_path / "shop_actions.parquet"))
    got = {r.uid: r.n_estimate for r in reports.heavy_pairs_approx(spark, str(tmp_path), 0.01).collect()}
    assert set(got) == {0, 1, 2} and all(abs(n - 5000) <= 1500 for n in got.values())


@pytest.mark.parametrize("days", [("20260401", "20260430"), ("20260315", "20260315"), ("20250101", "20991231")])
def test_delay_quantiles_are_within_a_hundredth(spark, medium, days, tmp_path):
    _, rows = duck(medium, reports.START_DELAYS_SQL.replace("20260401", days[0]).replace("20260430", days[1]))
    delays = {}
    for channel, delay in rows:
        delays.setdefault(channel, []).append(delay)
    got = reports.start_delay_quantiles(spark, medium, *days, out_dir=str(tmp_path)).collect()
    assert {r.channel: r.n for r in got} == {c: len(d) for c, d in delays.items()}
    for r in got:
        d = delays[r.channel]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x < v for x in d) / len(d) <= q + 0.01 and sum(x <= v for x in d) / len(d) >= q - 0.01


def test_delay_summaries_of_old_days_are_not_built_again(spark, small, tmp_path):
    logs = read_table(spark, small, "start_logs")
    path = str(tmp_path / "start_logs.parquet")
    logs.where("dt < '20260410'").write.parquet(path)
    out = str(tmp_path / "out")
    reports.start_delay_quantiles(spark, str(tmp_path), out_dir=out).count()
    before = {f for f in os.listdir(os.path.join(out, "summaries")) if f.startswith("dt=")}
    logs.where("dt >= '20260410'").write.mode("append").parquet(path)
    whole = reports.start_delay_quantiles(spark, str(tmp_path), out_dir=out)
    assert sorted(whole.collect()) == sorted(reports.start_delay_quantiles(spark, small).collect())
    for day in before:
        assert len([f for f in os.listdir(os.path.join(out, "summaries", day)) if f.endswith(".parquet")]) == 1


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_contact_report_equals_the_parsed_uploads(spark, request, folder):
    base = request.getfixturevalue(folder)
    want = {}
    for r in parse_contact_logs(read_table(spark, base, "contact_logs")).collect():
        c, devices = want.setdefault((r.dt, r.channel), (Counter(), set()))
        c["lines"] += 1
        if not r.uid or not r.valid_json:
            c["rejected"] += 1
            continue
        devices.add(r.uid)
        for e in r.entries:
            digits = bool(e.phone) and e.phone.isascii() and e.phone.isdigit() and len(e.phone) in (11, 13)
            c["normal" if digits else "exceptional" if e.phone else "skipped"] += 1
    got = reports.contact_upload_report(spark, base).collect()
    assert {tuple(r) for r in got} == {
        (*k, c["lines"], c["rejected"], len(d), c["normal"] + c["exceptional"] + c["skipped"], c["normal"],
         c["exceptional"], c["skipped"]) for k, (c, d) in want.items()} and len(got) == len(want)


def test_contact_report_does_not_join_the_log_with_its_entries(spark, small):
    plan = reports.contact_upload_report(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1  # the two groupings; the entries come out of their line


def test_contact_parser_can_be_called_from_sql(spark, odd):
    reports.register_contact_functions(spark)
    got = spark.sql("""select distinct log_value(line, 'uid') as uid, replace(name, '~', '') as name, phone
                       from {logs}, lateral contact_entries(line)
                       where kind = 'normal' and log_value(line, 'uid') <> ''""",
                    logs=read_table(spark, odd, "contact_logs"))
    assert sorted(got.collect()) == sorted(contact_triples(spark, odd).collect())


def test_multiset_changes_count_repeated_rows(spark):
    old = spark.createDataFrame([(1, 5), (1, 5), (1, 6), (2, 7), (None, 1), (4, None), (5, 1)], "k int, v int")
    new = spark.createDataFrame([(1, 5), (1, 6), (3, 7), (3, 7), (None, 1), (4, None), (4, None), (5, 2)], "k int, v int")
    want = {(1, 5, 2, 1, "changed"), (2, 7, 1, 0, "removed"), (3, 7, 0, 2, "added"), (4, None, 1, 2, "changed"),
            (5, 1, 1, 0, "changed"), (5, 2, 0, 1, "changed")}
    assert {tuple(r) for r in multiset_changes(old, new, ["k"]).collect()} == want
    swapped = {(k, v, b, a, {"added": "removed", "removed": "added"}.get(c, c)) for k, v, a, b, c in want}
    assert {tuple(r) for r in multiset_changes(new, old, ["k"]).collect()} == swapped
    assert multiset_changes(old, old, ["k"]).count() == 0


def test_no_filter_leaves_the_attribute_documents(spark, small):
    kept = usage.attribute_filters(spark, small, min_mean_use=0, stop_apps=()).drop("mean_use")
    assert sorted(kept.collect()) == sorted(usage.attribute_documents(spark, small).drop("split").collect())
