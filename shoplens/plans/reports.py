"""Reports over the whole logs: action totals on every level, unusually frequent pairs, changes between
snapshots, delays of start logs, quality of contact uploads, and how good past picks were."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import as_date, day_key, parse_day_prefix
from shoplens.operators.actions import ACTION_CODES, action_counts, minute_distinct, safe_rate, usable_actions
from shoplens.operators.logs import parse_start_logs
from shoplens.operators.relational import multiset_changes
from shoplens.plans.devices import START_PARSED_SQL
from shoplens.plans.outputs import run_dir, sub
from shoplens.plans.shop import COUNTS_SQL, DAY_PREFIX_SQL, MODEL_SQL, TS_SQL, UID_SQL, latest_picks
from shoplens.session import path_exists
from shoplens.sources.tables import read_table

# --- action totals ------------------------------------------------------------------------------


def action_totals(spark: SparkSession, base: str, task_rows: int = 200_000) -> DataFrame:
    """Action counters and distinct shoppers by day, category and brand, with all their subtotals.

    Actions are first reduced to one row for each shopper and group. These rows are dealt by shopper, so
    each level's groups of a shopper meet in one task and shoppers are counted by adding up. There is a
    task for every ``task_rows`` actions at most: a longer log takes more tasks, not larger ones.
    ``all_days``, ``all_cates`` and ``all_brands`` tell a total from a group whose value is null."""
    levels = ["day", "cate", "brand"]
    log = read_table(spark, base, "shop_actions")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(log.count() / task_rows))
    actions = minute_distinct(log, tasks).withColumn("day", F.to_date("minute"))
    by_shopper = (actions.groupBy(*levels, "uid").agg(*action_counts(F.col("act_type")))
                  .repartition(tasks, "uid"))
    groups = F.array(*[F.struct(
        *[F.when(F.lit(c not in summed), F.col(c)).alias(c) for c in levels],
        *[F.lit(c in summed).alias(f"all_{c}s") for c in levels])
        for n in range(len(levels) + 1) for summed in itertools.combinations(levels, n)])
    keys = [*levels, *[f"all_{c}s" for c in levels]]
    sums = [F.sum(c).alias(c) for c in ACTION_CODES]
    return (by_shopper.select("uid", *ACTION_CODES, F.explode(groups).alias("g")).select("uid", *ACTION_CODES, "g.*")
            .groupBy("uid", *keys).agg(*sums)
            .groupBy(*keys).agg(*sums, F.count("*").alias("shoppers")))


ACTION_TOTALS_SQL = f"""
with a as (select distinct {UID_SQL} as uid, item_id, date_trunc('minute', {TS_SQL}) as minute,
                  {MODEL_SQL} as model_id, act_type, cate, brand
           from shop_actions where item_id is not null and {UID_SQL} is not null),
d as (select *, cast(minute as date) as day from a)
select day, cate, brand, grouping(day) = 1 as all_days, grouping(cate) = 1 as all_cates,
       grouping(brand) = 1 as all_brands, {COUNTS_SQL}, count(distinct uid) as shoppers
from d group by cube (day, cate, brand)
"""


# --- frequent pairs -----------------------------------------------------------------------------

def heavy_pairs_approx(spark: SparkSession, base: str, share: float = 0.0001) -> DataFrame:
    """Shopper-item pairs that make up ``share`` of all actions or more, with about how often they occur.

    Every task keeps a frequency sketch of fixed size, and sketches are merged in two steps. A sketch
    counts a pair too high by at most a quarter of ``share``, whatever the rows and their order: no
    pair above the share is missed, and none below three quarters of it is reported."""
    actions = usable_actions(read_table(spark, base, "shop_actions"))
    # a sketch of m places errs by at most 3.5 / m of its rows; three quarters of the places are used
    tracked = math.ceil(0.75 * 3.5 / (share / 4))
    pairs = actions.select(F.concat_ws(":", "uid_n", "item_id").alias("pair"),
                           F.pmod(F.spark_partition_id(), F.lit(64)).alias("part"))
    parts = pairs.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(pair, {tracked})").alias("sketch"),
                                      F.count("*").alias("n"))
    whole = parts.agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("n").alias("n"))
    found = whole.where("n > 0").select("n", F.explode(F.expr(
        f"approx_top_k_estimate(sketch, {min(tracked, math.ceil(2 / share))})")).alias("top"))
    ids = F.split("top.item", ":")
    return found.where(F.col("top.count") >= share * F.col("n")).select(
        ids[0].cast("bigint").alias("uid"), ids[1].cast("bigint").alias("item_id"),
        F.col("top.count").alias("n_estimate"))


# --- changes between snapshots ------------------------------------------------------------------

def comment_changes(spark: SparkSession, base: str, old_day: str = "20260420",
                    new_day: str = "20260427") -> DataFrame:
    """What was added, removed or changed between the comment snapshots of two days."""
    comments = read_table(spark, base, "product_comments").withColumn("day", day_key(parse_day_prefix(F.col("dt"))))
    values = ["comment_num", "has_bad", "bad_rate"]
    old, new = (comments.where(F.col("day") == d).select("item_id", *values) for d in (old_day, new_day))
    return multiset_changes(old, new, ["item_id"])


COMMENT_CHANGES_SQL = f"""
with c as (select *, strftime({DAY_PREFIX_SQL.format(c='dt')}, '%Y%m%d') as day from product_comments),
v as (select item_id, comment_num, has_bad, bad_rate, count(*) filter (where day = '20260420') as n_old,
             count(*) filter (where day = '20260427') as n_new
      from c where day in ('20260420', '20260427') group by all),
w as (select *, sum(n_old) over (partition by item_id) as i_old, sum(n_new) over (partition by item_id) as i_new from v)
select item_id, comment_num, has_bad, bad_rate, n_old, n_new,
       case when i_old = 0 then 'added' when i_new = 0 then 'removed' else 'changed' end as change
from w where n_old <> n_new
"""


# --- delays of start logs -----------------------------------------------------------------------

DELAY_SCHEMA = "channel string, n bigint, sketch binary, dt string"


def add_delay_summaries(spark: SparkSession, base: str, path: str, size: int = 4096) -> None:
    """Add a summary for each channel and received day that the table at ``path`` does not have yet.

    A summary holds the number of lines and a quantile sketch of the seconds between the client time
    of a start and its arrival. Days that have one are not read again."""
    logs = read_table(spark, base, "start_logs")
    if path_exists(spark, path):
        done = spark.read.schema(DELAY_SCHEMA).parquet(path).select("dt").distinct()
        logs = logs.where(~F.col("dt").isin([r.dt for r in done.collect()]))
    delay = (F.unix_micros("ingest_time") - F.unix_micros("ctm")) / 1e6
    (parse_start_logs(logs).where("ctm is not null").groupBy("dt", "channel")
     .agg(F.count("*").alias("n"), F.kll_sketch_agg_double(delay, F.lit(size)).alias("sketch"))
     .write.mode("append").partitionBy("dt").parquet(path))


def start_delay_quantiles(spark: SparkSession, base: str, first_day: str = "20260401",
                          last_day: str = "20260430", out_dir: str | None = None) -> DataFrame:
    """Per channel, how late its start logs of a range of days arrived: median, 90 % and 99 %.

    The answer comes from the daily summaries alone, which are brought up to date first. With their
    size, the rank of a quantile is off by about a thousandth of the lines."""
    path = sub(run_dir(spark, out_dir, "start_delay_quantiles"), "summaries")
    add_delay_summaries(spark, base, path)
    days = spark.read.schema(DELAY_SCHEMA).parquet(path).where(F.col("dt").between(first_day, last_day))
    whole = days.groupBy("channel").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    levels = F.array(*[F.lit(q) for q in (0.5, 0.9, 0.99)])
    return (whole.withColumn("q", F.kll_sketch_get_quantile_double("sketch", levels))
            .select("channel", "n", *[F.col("q")[i].alias(f"p{p}") for i, p in enumerate((50, 90, 99))]))


# --- quality of contact uploads -----------------------------------------------------------------

def _children(variant: str) -> str:
    """SQL for the ``key`` and ``value`` of everything directly inside a variant; an array has no keys."""
    return (f"coalesce(map_entries(try_variant_get({variant}, '$', 'map<string, variant>')), transform("
            f"try_variant_get({variant}, '$', 'array<variant>'), v -> struct(string(null) as key, v as value)), array())")


def _inside(variant: str, name: str) -> str:
    return _children(f"try_variant_get({variant}, '$.{name}', 'variant')")


#: SQL functions for contact uploads. Each can stand in any statement: ``contact_list`` gives the
#: phone-book entries of a log line as an array, ``contact_entries`` as a table for a lateral join.
#: Spark joins the table back to the log by its lines, so statements over many lines explode the array.
CONTACT_FUNCTIONS = [r'''
create or replace temporary function log_value(line string, name string) returns string
return regexp_extract(line, concat('(?s)^.*(?:^|\\x1f)(?i:', name, ')~([^\\x1f]+)'), 1)
''', rf'''
create or replace temporary function contact_list(line string)
returns array<struct<name string, phone string, kind string>>
return transform(transform(
  flatten(transform({_inside(r"try_parse_json(regexp_extract(line, '(?s)^.*(?:^|\\x1f)(?i:flumedesds)~([^\\x1f]+)', 1))", "contactInfo")},
    info -> flatten(transform({_children("info.value")},
      by_name -> flatten(transform({_inside("by_name.value", "sis")},
        sis -> transform({_inside("sis.value", "nm")},
          entry -> struct(by_name.key as name, entry.value as value)))))))),
  e -> struct(e.name as name, regexp_replace(trim(
    case when schema_of_variant(try_variant_get(e.value, '$.ifi', 'variant')) = 'STRING'
         then try_variant_get(e.value, '$.ifi', 'string') end), r"(?U)[\s+\-~,']", '') as phone)),
  e -> struct(e.name as name, e.phone as phone,
              case when e.phone rlike '^([0-9]{{11}}|[0-9]{{13}})\\z' then 'normal'
                   when e.phone <> '' then 'exceptional' else 'skipped' end as kind))
''', '''
create or replace temporary function contact_entries(line string)
returns table (name string, phone string, kind string)
return select e.name, e.phone, e.kind
from (select contact_list(contact_entries.line) as entries) lateral view explode(entries) as e
''']

CONTACT_UPLOAD_REPORT = """
with uploads as (
  select dt, line, log_value(line, 'df') as channel, log_value(line, 'uid') as uid,
         log_value(line, 'uid') <> '' and try_parse_json(log_value(line, 'flumedesds')) is not null as readable
  from {logs}),
per_line as (
  select dt, channel, count(*) as n_lines, count_if(not readable) as n_rejected,
         count(distinct case when readable then uid end) as n_devices
  from uploads group by dt, channel),
per_entry as (
  select dt, channel, count(*) as n_entries, count_if(kind = 'normal') as n_normal,
         count_if(kind = 'exceptional') as n_exceptional, count_if(kind = 'skipped') as n_skipped
  from (select dt, channel, contact_list(line) as entries from uploads where readable)
       lateral view inline(entries) as name, phone, kind
  group by dt, channel)
select dt, channel, n_lines, n_rejected, n_devices, coalesce(n_entries, 0) as n_entries,
       coalesce(n_normal, 0) as n_normal, coalesce(n_exceptional, 0) as n_exceptional,
       coalesce(n_skipped, 0) as n_skipped
from per_line left join per_entry using (dt, channel)
"""


def register_contact_functions(spark: SparkSession) -> None:
    """Make ``log_value``, ``contact_list`` and ``contact_entries`` known to the SQL statements of this session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # a phone book may repeat a name
    for statement in CONTACT_FUNCTIONS:
        spark.sql(statement)


def contact_upload_report(spark: SparkSession, base: str) -> DataFrame:
    """Per received day and channel: uploads, unreadable ones, devices, and entries by kind."""
    register_contact_functions(spark)
    return spark.sql(CONTACT_UPLOAD_REPORT, logs=read_table(spark, base, "contact_logs"))


# --- past picks ---------------------------------------------------------------------------------

def pick_backtest(spark: SparkSession, base: str, first_day: str = "2026-03-03", last_day: str = "2026-04-30",
                  category: int = 8, days_before: int = 2) -> DataFrame:
    """For every day, how many of the picks from the days before it were bought on the day.

    Every action counts for the days that follow it, so all days are tested in one pass, and no pick
    knows of actions on its day or later."""
    actions = usable_actions(read_table(spark, base, "shop_actions")).where(
        (F.col("cate") == category) & F.col("ts").isNotNull())
    actions = actions.join(read_table(spark, base, "products").select("item_id"), "item_id", "left_semi")
    following = F.sequence(F.date_add("day", 1), F.date_add("day", days_before))
    tested = F.col("day").between(as_date(first_day), as_date(last_day))
    seen = actions.where(F.col("act_type").isin(1, 6)).withColumn("day", F.explode(following)).where(tested)
    picks = latest_picks(seen, ["day"]).select("day", "uid", F.col("item_id").alias("picked"))
    bought = actions.where((F.col("act_type") == 4) & tested).groupBy("day", F.col("uid_n").alias("uid"), "item_id") \
        .agg(F.lit(1).alias("n"))
    # one row for each day and shopper: a pick, purchases or both
    buyers = bought.groupBy("day", "uid").agg(F.count("*").alias("items"))
    hits = picks.join(bought, (picks.day == bought.day) & (picks.uid == bought.uid) & (picks.picked == bought.item_id),
                      "left_semi").select("day", "uid", F.lit(1).alias("hit"))
    both = picks.join(buyers, ["day", "uid"], "full").join(hits, ["day", "uid"], "left")
    counts = both.groupBy("day").agg(
        F.count("picked").alias("n_picks"), F.count("items").alias("n_buyers"),
        F.count_if(F.col("picked").isNotNull() & F.col("items").isNotNull()).alias("n_buyers_picked"),
        F.count("hit").alias("n_hits"))
    days = spark.range(1).select(F.explode(F.sequence(as_date(first_day), as_date(last_day))).alias("day"))
    filled = days.join(counts, "day", "left").fillna(0)
    return filled.select("*", safe_rate("n_hits", "n_picks").alias("precision"),
                         safe_rate("n_hits", "n_buyers").alias("recall"))


PICK_BACKTEST_SQL = f"""
with a as (select {UID_SQL} as uid, item_id, {TS_SQL} as ts, act_type from shop_actions
           where cate = 8 and item_id in (select item_id from products)),
u as (select *, cast(ts as date) as day from a where uid is not null and ts is not null),
d as (select cast(unnest(generate_series(date '2026-03-03', date '2026-04-30', interval 1 day)) as date) as day),
i as (select d.day, uid, item_id, max(ts) as last_time, count(*) as n
      from d join u on u.day between d.day - 2 and d.day - 1 and act_type in (1, 6) group by all),
p as (select day, uid, arg_max(item_id, struct_pack(t := last_time, n := n, i := -item_id)) as item_id
      from i group by day, uid),
b as (select distinct day, uid, item_id from u where act_type = 4),
n as (select d.day, (select count(*) from p where p.day = d.day) as n_picks,
             (select count(distinct uid) from b where b.day = d.day) as n_buyers,
             (select count(distinct b.uid) from b join p on p.day = b.day and p.uid = b.uid where b.day = d.day) as n_buyers_picked,
             (select count(*) from b join p on p.day = b.day and p.uid = b.uid and p.item_id = b.item_id
              where b.day = d.day) as n_hits from d)
select *, case when n_picks = 0 then 0 else n_hits / n_picks end as precision,
       case when n_buyers = 0 then 0 else n_hits / n_buyers end as recall from n
"""


START_DELAYS_SQL = f"""
select channel, epoch_us(ingest_time - ctm) / 1e6 as delay from ({START_PARSED_SQL})
where ctm is not null and dt between '20260401' and '20260430'
"""
