"""Shop-behaviour jobs: action cleaning, product/brand/shopper features, training pairs.

Each job takes ``(spark, base, ...)`` where ``base`` is the folder holding the tables, and
returns a DataFrame. Jobs that persist results also take ``out_dir``. The SQL constants beside
the jobs state the same results for an independent engine (DuckDB) over the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import as_date, day_key, format_decimal, parse_day_prefix
from shoplens.operators.actions import (action_counts, minute_distinct, safe_rate,
                                        time_text_within, usable_actions, with_action_columns)
from shoplens.operators.cells import cells_from_columns, write_cells
from shoplens.plans.outputs import run_dir, sub, write_parquet
from shoplens.sources.tables import read_table

# --- SQL fragments shared by the equivalent DuckDB statements below ------------------------
UID_SQL = ("(case when regexp_full_match(uid, '-?[0-9]+(\\.[0-9]+)?') "
           "then cast(regexp_extract(uid, '^(-?[0-9]+)', 1) as bigint) end)")
TS_SQL = "try_strptime(action_time, '%Y-%m-%d %H:%M:%S')"
MODEL_SQL = "coalesce(try_cast(trim(model_id) as int), -999)"
DAY_PREFIX_SQL = ("(case when regexp_full_match(substr({c}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                  "then cast(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') as date) end)")
COUNTS_SQL = ("count(*) filter (where act_type = 1) as browse, "
              "count(*) filter (where act_type = 2) as add_cart, "
              "count(*) filter (where act_type = 3) as remove_cart, "
              "count(*) filter (where act_type = 4) as buy, "
              "count(*) filter (where act_type = 5) as focus, "
              "count(*) filter (where act_type = 6) as click")


def _rate_sql(n: str, d: str) -> str:
    return f"case when {d} = 0 then 0.0 else {n} / {d} end"


# --- minute de-duplication ------------------------------------------------------------------

def minute_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """Identical actions within one minute collapse to one row (typed, numeric uid)."""
    return minute_distinct(read_table(spark, base, "shop_actions"))


MINUTE_DEDUPE_SQL = f"""
select distinct {UID_SQL} as uid, item_id, date_trunc('minute', {TS_SQL}) as minute,
       {MODEL_SQL} as model_id, act_type, cate, brand
from shop_actions where item_id is not null and {UID_SQL} is not null
"""


# --- product features (flagship) ------------------------------------------------------------

def latest_comments(comments: DataFrame) -> DataFrame:
    """Per item, the snapshot with the latest valid yyyy-MM-dd date (first ten characters);
    ties take the larger comment_num, then the larger bad_rate. A max over a struct is
    combined map-side, so an item with many snapshots is not gathered into one task."""
    day = parse_day_prefix(F.col("dt"))
    return (comments.where(day.isNotNull())
            .groupBy("item_id")
            .agg(F.max(F.struct(day.alias("day"), "comment_num", "bad_rate", "has_bad")).alias("c"))
            .select("item_id", "c.comment_num", "c.has_bad", "c.bad_rate"))


def product_feature_table(actions: DataFrame, products: DataFrame,
                          comments: DataFrame) -> DataFrame:
    """Counters of minute-distinct actions per (item_id, cate, brand), buy rates, attributes
    and latest comment snapshot.

    Plan: scan -> distinct (shuffle on the whole tuple) -> partial/final aggregate (shuffle
    on item_id, cate, brand) -> two left joins whose build sides are one row per item; Spark
    broadcasts them only while their measured size is under the broadcast threshold.
    """
    counts = (minute_distinct(actions).groupBy("item_id", "cate", "brand")
              .agg(*action_counts(F.col("act_type"))))
    rates = counts.select(
        "*",
        safe_rate("buy", "browse").alias("browse_rate"),
        safe_rate("buy", "add_cart").alias("add_cart_rate"),
        safe_rate("buy", "focus").alias("focus_rate"),
        safe_rate("buy", "click").alias("click_rate"))
    attrs = products.select("item_id", "attr1", "attr2", "attr3")
    return (rates.join(attrs, "item_id", "left")
            .join(latest_comments(comments), "item_id", "left")
            .select("item_id", "cate", "brand", "browse", "add_cart", "remove_cart", "buy", "focus",
                    "click", "browse_rate", "add_cart_rate", "focus_rate", "click_rate",
                    "attr1", "attr2", "attr3", "comment_num", "has_bad", "bad_rate"))


def product_feature_cells(features: DataFrame, version) -> DataFrame:
    """Cell writes of the feature rows: row key 'item_cate_brand', family 'f'; rates as
    display text with at most three fraction digits; attribute and comment cells only where
    the product or comment was found (null values write nothing)."""
    rowkey = F.concat_ws("_", "item_id", "cate", "brand")
    cols = {c: F.col(c) for c in ["item_id", "cate", "brand", "browse", "add_cart", "remove_cart",
                                   "buy", "focus", "click"]}
    for rate in ["browse_rate", "add_cart_rate", "focus_rate", "click_rate"]:
        cols[rate] = format_decimal(F.col(rate), 3)
    for c in ["attr1", "attr2", "attr3", "comment_num", "has_bad", "bad_rate"]:
        cols[c] = F.col(c)
    return cells_from_columns(features, rowkey, "f", cols, version)


def product_features(spark: SparkSession, base: str, out_dir: str | None = None,
                     cell_table: str | None = None) -> DataFrame:
    """Per-product behaviour features; written as a Parquet table and upserted into the
    product feature cell table (``cell_table``, default a folder of the run).

    The upsert appends new cell versions: a reader takes the latest one, cells of other rows
    stay, and a second run changes no value."""
    out = run_dir(spark, out_dir, "product_features")
    features = product_feature_table(read_table(spark, base, "shop_actions"),
                                     read_table(spark, base, "products"),
                                     read_table(spark, base, "product_comments"))
    saved = write_parquet(features, sub(out, "features"))
    write_cells(product_feature_cells(saved, F.current_timestamp()),
                cell_table or sub(out, "cells"), mode="append")
    return saved


PRODUCT_FEATURES_SQL = f"""
with a as (
  select distinct {UID_SQL} as uid, item_id, date_trunc('minute', {TS_SQL}) as minute,
         {MODEL_SQL} as model_id, act_type, cate, brand
  from shop_actions where item_id is not null and {UID_SQL} is not null),
k as (
  select item_id, cate, brand, {COUNTS_SQL} from a group by item_id, cate, brand),
cm as (
  select item_id, arg_max(struct_pack(comment_num := comment_num, has_bad := has_bad,
                                      bad_rate := bad_rate),
                          struct_pack(d := {DAY_PREFIX_SQL.format(c='dt')}, n := comment_num,
                                      r := bad_rate, h := has_bad)) as s
  from product_comments where {DAY_PREFIX_SQL.format(c='dt')} is not null group by item_id)
select k.item_id, k.cate, k.brand, browse, add_cart, remove_cart, buy, focus, click,
       {_rate_sql('buy', 'browse')} as browse_rate, {_rate_sql('buy', 'add_cart')} as add_cart_rate,
       {_rate_sql('buy', 'focus')} as focus_rate, {_rate_sql('buy', 'click')} as click_rate,
       p.attr1, p.attr2, p.attr3, cm.s.comment_num as comment_num, cm.s.has_bad as has_bad,
       cm.s.bad_rate as bad_rate
from k left join products p on k.item_id = p.item_id left join cm on k.item_id = cm.item_id
"""


# --- brand features ---------------------------------------------------------------------------

def brand_features(spark: SparkSession, base: str) -> DataFrame:
    """Per brand: counters of every action type over all rows and the buy conversion rates."""
    counts = (read_table(spark, base, "shop_actions").groupBy("brand")
              .agg(*action_counts(F.col("act_type"))))
    return counts.select("*", safe_rate("buy", "browse").alias("browse_rate"),
                         safe_rate("buy", "add_cart").alias("cart_rate"),
                         safe_rate("buy", "focus").alias("focus_rate"),
                         safe_rate("buy", "click").alias("click_rate"))


BRAND_FEATURES_SQL = f"""
select brand, browse, add_cart, remove_cart, buy, focus, click,
       {_rate_sql('buy', 'browse')} as browse_rate, {_rate_sql('buy', 'add_cart')} as cart_rate,
       {_rate_sql('buy', 'focus')} as focus_rate, {_rate_sql('buy', 'click')} as click_rate
from (select brand, {COUNTS_SQL} from shop_actions group by brand)
"""


# --- action ETL -----------------------------------------------------------------------------

ACTION_START = "2026-03-01"
ACTION_END = "2026-04-30"


def action_etl(spark: SparkSession, base: str, start_day: str = ACTION_START,
               end_day: str = ACTION_END, out_dir: str | None = None) -> DataFrame:
    """Typed action rows written as one folder per action day of [start_day, end_day].

    Rows that fail a check (time not exactly yyyy-MM-dd HH:mm:ss, uid not a number, no item,
    a day outside the range) go to a quarantine folder with a reason. Days are written with dynamic partition overwrite, so rerunning a range replaces
    only those days' folders.
    """
    out = run_dir(spark, out_dir, "action_etl")
    a = with_action_columns(read_table(spark, base, "shop_actions"))
    lo, hi = as_date(start_day), as_date(end_day)
    reason = (F.when(F.length("action_time") != 19, "time length")
              .when(F.col("ts").isNull(), "time format")
              .when(F.col("uid_n").isNull(), "uid")
              .when(F.col("item_id").isNull(), "item_id")
              .when(~F.col("day").between(lo, hi), "day range"))
    a = a.withColumn("reason", F.coalesce(reason, F.lit("")))
    kept = (a.where(F.col("reason") == "")
            .select(F.col("uid_n").alias("uid"), "item_id", F.col("ts").alias("action_time"),
                    F.col("model_n").alias("model_id"), "act_type", "cate", "brand",
                    F.col("day").alias("dt")))
    rejected = a.where(F.col("reason") != "").select(
        "uid", "item_id", "action_time", "model_id", "act_type", "cate", "brand", "reason")
    rejected.write.mode("overwrite").parquet(sub(out, "quarantine"))
    # each day is spread over several writer tasks (a day is a large slice at scale)
    days = (dt.date.fromisoformat(end_day) - dt.date.fromisoformat(start_day)).days + 1
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_day = max(1, tasks // max(days, 1))
    salt = F.pmod(F.xxhash64(*kept.columns), F.lit(per_day))
    (kept.repartition(tasks, "dt", salt).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(sub(out, "actions")))
    back = (spark.read.schema(kept.schema).parquet(sub(out, "actions"))
            .where(F.col("dt").between(lo, hi)))
    return back.select(*kept.columns)


ACTION_ETL_SQL = f"""
select {UID_SQL} as uid, item_id, {TS_SQL} as action_time, {MODEL_SQL} as model_id, act_type,
       cate, brand, cast({TS_SQL} as date) as dt
from shop_actions
where length(action_time) = 19 and {TS_SQL} is not null and {UID_SQL} is not null
  and item_id is not null and cast({TS_SQL} as date) between date '{ACTION_START}' and date '{ACTION_END}'
"""


# --- comment ETL ----------------------------------------------------------------------------

def comment_etl(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Comment snapshots with a normalised day key and a known-product flag; writes the raw
    output (all rows) and the valid output (known products)."""
    out = run_dir(spark, out_dir, "comment_etl")
    comments = read_table(spark, base, "product_comments")
    known = read_table(spark, base, "products").select("item_id", F.lit(True).alias("known"))
    rows = (comments.join(known, "item_id", "left")
            .select(day_key(parse_day_prefix(F.col("dt"))).alias("day"), "item_id", "comment_num",
                    "has_bad", "bad_rate", F.coalesce("known", F.lit(False)).alias("in_products")))
    saved = write_parquet(rows, sub(out, "raw"))
    saved.where("in_products").write.mode("overwrite").parquet(sub(out, "valid"))
    return saved


COMMENT_ETL_SQL = f"""
select coalesce(strftime({DAY_PREFIX_SQL.format(c='c.dt')}, '%Y%m%d'), '') as day, c.item_id,
       comment_num, has_bad, bad_rate, p.item_id is not null as in_products
from product_comments c left join products p on c.item_id = p.item_id
"""


# --- shopper ETL ----------------------------------------------------------------------------

def age_level(age) -> F.Column:
    """-1 for a two-character age text, else by its first two characters 15..56 -> 0..5;
    anything else (also shorter texts) -2."""
    head = F.substring(age, 1, 2)
    level = F.when(F.length(age) == 2, -1)
    for code, value in [("15", 0), ("16", 1), ("26", 2), ("36", 3), ("46", 4), ("56", 5)]:
        level = level.when(head == code, value)
    return level.otherwise(-2)


def clean_shoppers(shoppers: DataFrame) -> DataFrame:
    """Shoppers without NULL placeholders, with age level and registration date."""
    not_null = ~((F.upper("age") == "NULL") | (F.upper("sex") == "NULL")
                 | (F.upper("reg_date") == "NULL"))
    return (shoppers.where(not_null)
            .select("uid", age_level(F.col("age")).alias("age_level"), "sex", "user_level",
                    parse_day_prefix(F.col("reg_date")).alias("reg")))


def shopper_etl(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned shoppers: NULL placeholders dropped, age bucketed, registration day normalised."""
    s = clean_shoppers(read_table(spark, base, "shoppers"))
    return s.select("uid", "age_level", "sex", "user_level", day_key(F.col("reg")).alias("reg_day"))


AGE_LEVEL_SQL = ("(case when length(age) = 2 then -1 when substr(age, 1, 2) = '15' then 0 "
                 "when substr(age, 1, 2) = '16' then 1 when substr(age, 1, 2) = '26' then 2 "
                 "when substr(age, 1, 2) = '36' then 3 when substr(age, 1, 2) = '46' then 4 "
                 "when substr(age, 1, 2) = '56' then 5 else -2 end)")
CLEAN_SHOPPERS_SQL = f"""
select uid, {AGE_LEVEL_SQL} as age_level, sex, user_level, {DAY_PREFIX_SQL.format(c='reg_date')} as reg
from shoppers where upper(age) <> 'NULL' and upper(sex) <> 'NULL' and upper(reg_date) <> 'NULL'
"""
SHOPPER_ETL_SQL = f"""
select uid, age_level, sex, user_level, coalesce(strftime(reg, '%Y%m%d'), '') as reg_day
from ({CLEAN_SHOPPERS_SQL})
"""


# --- coverage counts ------------------------------------------------------------------------

def coverage_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct shoppers, products, commented and acted-on items and users, and how many of
    them are known. Each count is a distinct-key aggregation; membership is a semi join."""
    shoppers = read_table(spark, base, "shoppers").select("uid").distinct()
    products = read_table(spark, base, "products").select("item_id").distinct()
    commented = read_table(spark, base, "product_comments").select("item_id").distinct()
    acts = with_action_columns(read_table(spark, base, "shop_actions"))
    items = acts.where(F.col("item_id").isNotNull()).select("item_id").distinct()
    users = acts.where(F.col("uid_n").isNotNull()).select(F.col("uid_n").alias("uid")).distinct()

    def n(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count("*").alias(name))

    parts = [n(shoppers, "n_shoppers"), n(products, "n_products"), n(commented, "n_commented"),
             n(commented.join(products, "item_id", "left_semi"), "n_commented_known"),
             n(items, "n_action_items"),
             n(items.join(products, "item_id", "left_semi"), "n_action_items_known"),
             n(users, "n_action_users"),
             n(users.join(shoppers, "uid", "left_semi"), "n_action_users_known")]
    names = [p.columns[0] for p in parts]
    stacked = parts[0].select(F.lit(names[0]).alias("k"), F.col(names[0]).alias("v"))
    for p, name in zip(parts[1:], names[1:]):
        stacked = stacked.unionByName(p.select(F.lit(name).alias("k"), F.col(name).alias("v")))
    return stacked.groupBy().pivot("k", names).agg(F.first("v")).select(*names)


COVERAGE_COUNTS_SQL = f"""
select (select count(distinct uid) from shoppers) as n_shoppers,
       (select count(distinct item_id) from products) as n_products,
       (select count(distinct item_id) from product_comments) as n_commented,
       (select count(distinct item_id) from product_comments
         where item_id in (select item_id from products)) as n_commented_known,
       (select count(distinct item_id) from shop_actions) as n_action_items,
       (select count(distinct item_id) from shop_actions
         where item_id in (select item_id from products)) as n_action_items_known,
       (select count(distinct {UID_SQL}) from shop_actions) as n_action_users,
       (select count(distinct {UID_SQL}) from shop_actions
         where {UID_SQL} in (select uid from shoppers)) as n_action_users_known
"""


# --- rule pick --------------------------------------------------------------------------------

def latest_picks(actions: DataFrame, groups: list[str]) -> DataFrame:
    """``(*groups, uid, item_id, last_time, n)``: within each group, the item that a shopper used most
    recently; ties go to the more frequent, then the smaller item.

    Both steps are reductions (max over a struct), combined map-side; no window sort."""
    per_item = actions.groupBy(*groups, "uid_n", "item_id").agg(F.max("ts").alias("last_time"),
                                                                F.count("*").alias("n"))
    best = per_item.groupBy(*groups, "uid_n").agg(
        F.max(F.struct("last_time", "n", (-F.col("item_id")).alias("neg_item"))).alias("b"))
    return best.select(*groups, F.col("uid_n").alias("uid"), (-F.col("b.neg_item")).alias("item_id"),
                       F.col("b.last_time").alias("last_time"), F.col("b.n").alias("n"))


def rule_pick(spark: SparkSession, base: str, category: int = 8, start_day: str | None = None,
              end_day: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Per shopper, the known product of ``category`` browsed or clicked most recently; ties
    go to the more frequent, then the smaller item. Writes ``uid,item_id`` lines to one file."""
    out = run_dir(spark, out_dir, "rule_pick")
    raw = read_table(spark, base, "shop_actions").where(time_text_within(start_day, end_day))
    a = usable_actions(raw)
    a = a.where((F.col("cate") == category) & F.col("act_type").isin(1, 6) & F.col("ts").isNotNull())
    if start_day:
        a = a.where(F.col("day") >= as_date(start_day))
    if end_day:
        a = a.where(F.col("day") <= as_date(end_day))
    a = a.join(read_table(spark, base, "products").select("item_id"), "item_id", "left_semi")
    saved = write_parquet(latest_picks(a, []), sub(out, "picks"))
    (saved.select(F.concat_ws(",", "uid", "item_id").alias("value")).repartition(1)
     .write.mode("overwrite").text(sub(out, "lines")))
    return saved


RULE_PICK_SQL = f"""
with a as (
  select {UID_SQL} as uid, item_id, {TS_SQL} as ts from shop_actions
  where cate = 8 and act_type in (1, 6) and item_id in (select item_id from products)
    and {UID_SQL} is not null and {TS_SQL} is not null),
p as (select uid, item_id, max(ts) as last_time, count(*) as n from a group by uid, item_id)
select uid, arg_max(item_id, struct_pack(t := last_time, n := n, i := -item_id)) as item_id,
       max(last_time) as last_time,
       arg_max(n, struct_pack(t := last_time, n := n, i := -item_id)) as n
from p group by uid
"""


# --- shopper features ---------------------------------------------------------------------------

def user_features(spark: SparkSession, base: str, ref_day: str = "2026-04-30",
                  window_days: int = 7) -> DataFrame:
    """Per cleaned shopper: profile, counters of each action type in the window ending at
    ``ref_day``, most browsed category, buy rates and distinct bought categories and brands.
    Shoppers without actions keep zero counters."""
    ref = as_date(ref_day)
    shoppers = clean_shoppers(read_table(spark, base, "shoppers"))
    last = dt.date.fromisoformat(ref_day)
    raw = read_table(spark, base, "shop_actions").where(
        time_text_within(last - dt.timedelta(days=window_days - 1), last))
    a = with_action_columns(raw).where(
        F.col("uid_n").isNotNull()
        & F.col("day").between(F.date_sub(ref, window_days - 1), ref))
    a = a.join(shoppers.select(F.col("uid").alias("uid_n")), "uid_n", "left_semi")
    # distinct bought categories and brands as small per-shopper sets: one shuffle, no
    # expansion of every row per distinct column
    counts = a.groupBy("uid_n").agg(
        *action_counts(F.col("act_type"), "n_"),
        F.size(F.collect_set(F.when(F.col("act_type") == 4, F.col("cate")))).cast("bigint").alias("n_cates"),
        F.size(F.collect_set(F.when(F.col("act_type") == 4, F.col("brand")))).cast("bigint").alias("n_brands"))
    counts = counts.withColumnRenamed("n_add_cart", "n_cart").withColumnRenamed(
        "n_remove_cart", "n_remove")
    top = (a.where(F.col("act_type") == 1).groupBy("uid_n", "cate").agg(F.count("*").alias("k"))
           .groupBy("uid_n").agg(F.max(F.struct("k", (-F.col("cate")).alias("neg"))).alias("t"))
           .select("uid_n", (-F.col("t.neg")).alias("top_cate")))
    zero = F.lit(0).cast("bigint")
    joined = (shoppers.join(counts.withColumnRenamed("uid_n", "uid"), "uid", "left")
              .join(top.withColumnRenamed("uid_n", "uid"), "uid", "left"))
    for c in ["n_browse", "n_cart", "n_remove", "n_buy", "n_focus", "n_click", "n_cates", "n_brands"]:
        joined = joined.withColumn(c, F.coalesce(F.col(c), zero))
    return joined.select(
        "uid", "age_level", "sex", "user_level",
        F.datediff(ref, F.col("reg")).alias("tenure_days"),
        "n_browse", "n_cart", "n_remove", "n_buy", "n_focus", "n_click", "top_cate",
        safe_rate("n_buy", "n_browse").alias("browse_rate"),
        safe_rate("n_buy", "n_cart").alias("cart_rate"),
        safe_rate("n_buy", "n_focus").alias("focus_rate"),
        safe_rate("n_buy", "n_click").alias("click_rate"),
        "n_cates", "n_brands")


USER_FEATURES_SQL = f"""
with s as ({CLEAN_SHOPPERS_SQL}),
a as (select {UID_SQL} as uid, act_type, cate, brand from shop_actions
      where cast({TS_SQL} as date) between date '2026-04-24' and date '2026-04-30'),
c as (select uid, count(*) filter (where act_type = 1) as n_browse,
             count(*) filter (where act_type = 2) as n_cart,
             count(*) filter (where act_type = 3) as n_remove,
             count(*) filter (where act_type = 4) as n_buy,
             count(*) filter (where act_type = 5) as n_focus,
             count(*) filter (where act_type = 6) as n_click,
             count(distinct case when act_type = 4 then cate end) as n_cates,
             count(distinct case when act_type = 4 then brand end) as n_brands
      from a where uid is not null group by uid),
t as (select uid, arg_max(cate, struct_pack(k := k, neg := -cate)) as top_cate
      from (select uid, cate, count(*) as k from a where act_type = 1 and uid is not null
            group by uid, cate) group by uid),
j as (select s.*, coalesce(n_browse, 0) as n_browse, coalesce(n_cart, 0) as n_cart,
             coalesce(n_remove, 0) as n_remove, coalesce(n_buy, 0) as n_buy,
             coalesce(n_focus, 0) as n_focus, coalesce(n_click, 0) as n_click, t.top_cate,
             coalesce(n_cates, 0) as n_cates, coalesce(n_brands, 0) as n_brands
      from s left join c on s.uid = c.uid left join t on s.uid = t.uid)
select uid, age_level, sex, user_level, cast(date_diff('day', reg, date '2026-04-30') as int) as tenure_days,
       n_browse, n_cart, n_remove, n_buy, n_focus, n_click, top_cate,
       {_rate_sql('n_buy', 'n_browse')} as browse_rate, {_rate_sql('n_buy', 'n_cart')} as cart_rate,
       {_rate_sql('n_buy', 'n_focus')} as focus_rate, {_rate_sql('n_buy', 'n_click')} as click_rate,
       n_cates, n_brands
from j
"""


def recency_features(spark: SparkSession, base: str, ref_day: str = "2026-05-01") -> DataFrame:
    """Per shopper with actions before ``ref_day``: whole days since the last buy and since
    the last add-to-cart (null when none)."""
    ref = as_date(ref_day)
    raw = read_table(spark, base, "shop_actions").where(F.col("action_time") < F.lit(ref_day))
    a = with_action_columns(raw).where(F.col("uid_n").isNotNull() & (F.col("day") < ref))
    agg = a.groupBy("uid_n").agg(F.max(F.when(F.col("act_type") == 4, F.col("day"))).alias("b"),
                                 F.max(F.when(F.col("act_type") == 2, F.col("day"))).alias("c"))
    return agg.select(F.col("uid_n").alias("uid"), F.datediff(ref, "b").alias("days_since_buy"),
                      F.datediff(ref, "c").alias("days_since_cart"))


RECENCY_FEATURES_SQL = f"""
select uid, cast(date_diff('day', max(case when act_type = 4 then d end), date '2026-05-01') as int)
         as days_since_buy,
       cast(date_diff('day', max(case when act_type = 2 then d end), date '2026-05-01') as int)
         as days_since_cart
from (select {UID_SQL} as uid, act_type, cast({TS_SQL} as date) as d from shop_actions)
where uid is not null and d < date '2026-05-01' group by uid
"""


def label_pairs(spark: SparkSession, base: str, label_day: str = "2026-04-15") -> DataFrame:
    """Next-day purchase training pairs: shopper-item pairs bought on ``label_day`` (label 1)
    or active (cart, remove, focus, click) in the six days before without a buy that day (0).
    One aggregation over the seven-day slice; the time filter prunes the scan first."""
    d = as_date(label_day)
    day = dt.date.fromisoformat(label_day)
    raw = read_table(spark, base, "shop_actions").where(
        time_text_within(day - dt.timedelta(days=6), day))
    a = usable_actions(raw).where(F.col("day").between(F.date_sub(d, 6), d))
    agg = a.groupBy("uid_n", "item_id").agg(
        F.max((F.col("act_type") == 4) & (F.col("day") == d)).alias("pos"),
        F.max(F.col("act_type").isin(2, 3, 5, 6) & (F.col("day") < d)).alias("neg"))
    return agg.where("pos or neg").select(F.col("uid_n").alias("uid"), "item_id",
                                          d.alias("day"), F.col("pos").cast("int").alias("label"))


LABEL_PAIRS_SQL = f"""
select uid, item_id, date '2026-04-15' as day, cast(bool_or(act_type = 4 and d = date '2026-04-15') as int) as label
from (select {UID_SQL} as uid, item_id, act_type, cast({TS_SQL} as date) as d from shop_actions
      where item_id is not null) a
where uid is not null and d between date '2026-04-09' and date '2026-04-15'
group by uid, item_id
having bool_or(act_type = 4 and d = date '2026-04-15')
    or bool_or(act_type in (2, 3, 5, 6) and d < date '2026-04-15')
"""


def exclude_done_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Shopper-item pairs with browse, cart, focus or click activity, minus pairs already
    bought or removed from cart. One grouped pass instead of a distinct plus an anti join."""
    a = usable_actions(read_table(spark, base, "shop_actions"))
    agg = a.groupBy("uid_n", "item_id").agg(
        F.max(F.col("act_type").isin(1, 2, 5, 6)).alias("cand"),
        F.max(F.col("act_type").isin(3, 4)).alias("done"))
    return agg.where("cand and not done").select(F.col("uid_n").alias("uid"), "item_id")


EXCLUDE_DONE_PAIRS_SQL = f"""
select uid, item_id from (select {UID_SQL} as uid, item_id, act_type from shop_actions
                          where item_id is not null)
where uid is not null group by uid, item_id
having bool_or(act_type in (1, 2, 5, 6)) and not bool_or(act_type in (3, 4))
"""


def repeat_actions(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The ``top`` (shopper, item, action, minute) groups repeated most often.

    Counting is a partially aggregated reduction; only the winning groups' time texts are
    gathered afterwards, by joining the small top list back to the actions.
    """
    a = with_action_columns(read_table(spark, base, "shop_actions")).where(
        F.col("uid_n").isNotNull() & F.col("ts").isNotNull())
    keys = ["uid_n", "item_id", "act_type", "minute"]
    counts = a.groupBy(*keys).agg(F.count("*").alias("n"))
    order = [F.desc("n"), *[F.asc_nulls_first(k) for k in keys]]
    # the winning groups are at most ``top`` rows: written once, then joined back
    best = write_parquet(counts.orderBy(*order).limit(top), run_dir(spark, None, "repeat_actions"))
    cond = [a[k].eqNullSafe(best[k]) for k in keys]
    times = (a.join(F.broadcast(best), cond, "left_semi").groupBy(*keys)
             .agg(F.concat_ws(",", F.array_sort(F.collect_list("action_time"))).alias("times")))
    ranked = best.join(times, [best[k].eqNullSafe(times[k]) for k in keys]).select(
        *[best[k] for k in keys], "n", "times")
    from pyspark.sql.window import Window
    w = Window.orderBy(*order)
    return ranked.select(F.row_number().over(w).alias("rank"), F.col("uid_n").alias("uid"),
                         "item_id", "act_type", "minute", "n", "times")


REPEAT_ACTIONS_SQL = f"""
select row_number() over (order by n desc, uid, item_id nulls first, act_type, minute) as rank,
       uid, item_id, act_type, minute, n, times
from (select {UID_SQL} as uid, item_id, act_type, date_trunc('minute', {TS_SQL}) as minute,
             count(*) as n, string_agg(action_time, ',' order by action_time) as times
      from shop_actions where {UID_SQL} is not null and {TS_SQL} is not null
      group by all)
order by n desc, uid, item_id nulls first, act_type, minute limit 10
"""


# --- date helpers as a job -----------------------------------------------------------------

def date_normalize(spark: SparkSession, base: str, end_day: str = "2026-04-30") -> DataFrame:
    """Per distinct action time text: timestamp, day key ('19990101' when unparsable), digit
    stamp, epoch milliseconds, minute and whole days to ``end_day``."""
    from shoplens.functions import digits_stamp, epoch_millis, parse_time
    t = read_table(spark, base, "shop_actions").select("action_time").distinct()
    ts = parse_time(F.col("action_time"))
    return t.select("action_time", ts.alias("ts"), day_key(ts, "19990101").alias("day"),
                    digits_stamp(F.col("action_time")).alias("digits"),
                    epoch_millis(ts).alias("epoch_ms"), F.date_trunc("minute", ts).alias("minute"),
                    F.datediff(as_date(end_day), F.to_date(ts)).alias("days_to_end"))


DATE_NORMALIZE_SQL = f"""
select action_time, {TS_SQL} as ts, coalesce(strftime({TS_SQL}, '%Y%m%d'), '19990101') as day,
       substr(regexp_replace(action_time, '[-:. ]', '', 'g'), 1, 14) as digits,
       epoch_ms({TS_SQL}) as epoch_ms, date_trunc('minute', {TS_SQL}) as minute,
       cast(date_diff('day', cast({TS_SQL} as date), date '2026-04-30') as int) as days_to_end
from (select distinct action_time from shop_actions)
"""


def day_sequence(spark: SparkSession, base: str, ref_day: str = "2026-04-30",
                 last_n: int = 7) -> DataFrame:
    """Every day of each shopper's active period (first to last action day, inclusive), and
    whether it lies in the ``last_n`` days before ``ref_day``."""
    from shoplens.functions import day_range
    ref = as_date(ref_day)
    a = with_action_columns(read_table(spark, base, "shop_actions")).where(
        F.col("uid_n").isNotNull() & F.col("ts").isNotNull())
    span = a.groupBy("uid_n").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = span.select(F.col("uid_n").alias("uid"),
                       F.explode(day_range(F.col("first"), F.col("last"))).alias("day"))
    return days.withColumn("in_last_7", F.col("day").between(F.date_sub(ref, last_n),
                                                             F.date_sub(ref, 1)))


DAY_SEQUENCE_SQL = f"""
select uid, cast(d as date) as day, cast(d as date) between date '2026-04-23' and date '2026-04-29' as in_last_7
from (select uid, unnest(generate_series(min(day), max(day), interval 1 day)) as d
      from (select {UID_SQL} as uid, cast({TS_SQL} as date) as day from shop_actions)
      where uid is not null and day is not null group by uid)
"""


def format_ratio_text(spark: SparkSession, base: str) -> DataFrame:
    """Per item: buys over browses as a double and as display text (at most three fraction
    digits, half-even on the binary value, grouping commas; '0' without browses)."""
    c = read_table(spark, base, "shop_actions").groupBy("item_id").agg(
        F.count_if(F.col("act_type") == 4).alias("buy"),
        F.count_if(F.col("act_type") == 1).alias("browse"))
    ratio = safe_rate("buy", "browse")
    return c.select("item_id", "buy", "browse", ratio.alias("ratio"),
                    F.when(F.col("browse") == 0, F.lit("0"))
                    .otherwise(format_decimal(ratio, 3)).alias("text"))


# --- product and shopper distributions ------------------------------------------------------

def product_attr_counts(spark: SparkSession, base: str) -> DataFrame:
    """Value frequencies of brand, attr1..attr3 and their combination, plus the number of
    products with all three attributes known. One scan; the rows are unpivoted with an
    array explode and counted in one aggregation."""
    p = read_table(spark, base, "products")
    pairs = F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(name).cast("string").alias("value"))
                      for name in ["brand", "attr1", "attr2", "attr3"]],
                    F.struct(F.lit("combo").alias("attribute"),
                             F.concat_ws(":", "attr1", "attr2", "attr3").alias("value")))
    counts = (p.select(F.explode(pairs).alias("p")).groupBy("p.attribute", "p.value")
              .agg(F.count("*").alias("n")))
    complete = p.agg(F.count_if((F.col("attr1") > 0) & (F.col("attr2") > 0) & (F.col("attr3") > 0))
                     .alias("n")).select(F.lit("complete").alias("attribute"),
                                         F.lit("all").alias("value"), "n")
    return counts.unionByName(complete)


PRODUCT_ATTR_COUNTS_SQL = """
select 'brand' as attribute, cast(brand as varchar) as value, count(*) as n from products group by all
union all select 'attr1', cast(attr1 as varchar), count(*) from products group by all
union all select 'attr2', cast(attr2 as varchar), count(*) from products group by all
union all select 'attr3', cast(attr3 as varchar), count(*) from products group by all
union all select 'combo', concat_ws(':', attr1, attr2, attr3), count(*) from products group by all
union all select 'complete', 'all', count(*) filter (where attr1 > 0 and attr2 > 0 and attr3 > 0) from products
"""


def shopper_crosstabs(spark: SparkSession, base: str, ref_day: str = "2026-04-30") -> DataFrame:
    """Two-way counts of cleaned shoppers: age level x sex, user level x age level, user
    level x sex and registration bucket (180-day steps, capped at 10) x user level."""
    s = clean_shoppers(read_table(spark, base, "shoppers"))
    days = F.datediff(as_date(ref_day), F.col("reg"))
    bucket = F.when(days.isNotNull(), F.least(F.floor(days / 180), F.lit(10)))
    s = s.withColumn("reg_bucket", bucket)
    pairs = F.array(*[F.struct(F.lit(name).alias("pair"), F.col(a).cast("string").alias("a"),
                               F.col(b).cast("string").alias("b"))
                      for name, a, b in [("age_sex", "age_level", "sex"),
                                         ("level_age", "user_level", "age_level"),
                                         ("level_sex", "user_level", "sex"),
                                         ("reg_level", "reg_bucket", "user_level")]])
    return (s.select(F.explode(pairs).alias("p")).groupBy("p.pair", "p.a", "p.b")
            .agg(F.count("*").alias("n")))


SHOPPER_CROSSTABS_SQL = f"""
with s as (select *, case when reg is not null
                     then least(floor(date_diff('day', reg, date '2026-04-30') / 180), 10) end as rb
           from ({CLEAN_SHOPPERS_SQL}))
select 'age_sex' as pair, cast(age_level as varchar) as a, sex as b, count(*) as n from s group by all
union all select 'level_age', cast(user_level as varchar), cast(age_level as varchar), count(*) from s group by all
union all select 'level_sex', cast(user_level as varchar), sex, count(*) from s group by all
union all select 'reg_level', cast(cast(rb as bigint) as varchar), cast(user_level as varchar), count(*) from s group by all
"""


# --- approximate reach and sampling -------------------------------------------------------

def item_reach_approx(spark: SparkSession, base: str, lg_k: int = 12) -> DataFrame:
    """Distinct shoppers per item from one HyperLogLog sketch per item: fixed-size state,
    combined map-side, so a hot item costs no more than any other. Sketches of few shoppers hold
    them one by one and count them exactly but for a hash collision."""
    a = usable_actions(read_table(spark, base, "shop_actions"))
    return a.groupBy("item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("uid_n", lg_k)).alias("reach"))


def sample_actions(spark: SparkSession, base: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Bernoulli sample of the action log: each row kept independently with ``fraction``, by a
    hash of the seed and the row's place in its file. The same seed gives the same rows, however
    the files are split among tasks."""
    actions = read_table(spark, base, "shop_actions")
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    steps = 1 << 30
    return actions.where(F.pmod(place, F.lit(steps)) < F.lit(int(fraction * steps))).select(
        *actions.columns)
