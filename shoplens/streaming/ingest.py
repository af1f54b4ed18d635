"""Incremental jobs on Structured Streaming.

Both jobs read new files of a table as they arrive (declared schema, file source) and make
every micro-batch idempotent, so a batch that is replayed after a failure or a restart
neither loses nor repeats rows: progress lives in the stream checkpoint, and each batch is
merged into its output by keys, never appended blindly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.actions import action_counts, minute_distinct
from shoplens.operators.logs import parse_start_logs
from shoplens.plans.devices import START_PARSED_SQL
from shoplens.plans.outputs import run_dir, sub
from shoplens.plans.shop import COUNTS_SQL, MODEL_SQL, TS_SQL, UID_SQL
from shoplens.session import path_exists
from shoplens.streaming.tables import (merge_by_key, merged_table, read_table_stream, record_once,
                                       run_to_end, table_or_empty)


# --- start logs -------------------------------------------------------------------------------

START_TABLE_COLUMNS = ["dt", "ingest_time", "line", "uid", "imei", "channel", "imsi", "caller",
                       "ip", "ctm"]


def merge_start_batch(batch: DataFrame, table: str) -> None:
    """Append the batch's distinct lines that the table does not hold yet. Only the day
    partitions the batch touches are read for the comparison."""
    spark = batch.sparkSession
    distinct = fresh = batch.dropDuplicates(["dt", "ingest_time", "line"]).persist()
    days = [r.dt for r in fresh.select("dt").distinct().collect()]
    if not days:
        return
    if path_exists(spark, table):
        held = (spark.read.schema(", ".join(f"{c} {t}" for c, t in [
            ("dt", "string"), ("ingest_time", "timestamp"), ("line", "string")]))
                .parquet(table).where(F.col("dt").isin(days)).select("dt", "ingest_time", "line"))
        fresh = fresh.join(held, ["dt", "ingest_time", "line"], "left_anti")
    parsed = parse_start_logs(fresh).select(*START_TABLE_COLUMNS)
    parsed.write.mode("append").partitionBy("dt").parquet(table)
    distinct.unpersist()


def start_log_stream(spark: SparkSession, base: str, out_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest start logs into a day-partitioned typed table, each distinct line once; returns
    the table. Rerunning with the same ``out_dir`` resumes from the stream checkpoint."""
    out = run_dir(spark, out_dir, "start_log_stream")
    table = sub(out, "table")
    stream = read_table_stream(spark, base, "start_logs", max_files_per_trigger)
    run_to_end(stream, lambda df, _epoch: merge_start_batch(df, table), sub(out, "checkpoint"))
    schema = ("uid string, imei string, channel string, imsi string, caller string, ip string, "
              "ctm timestamp, ingest_time timestamp, line string, dt string")
    return table_or_empty(spark, table, schema).select(*START_TABLE_COLUMNS)


# --- product counters -------------------------------------------------------------------------

COUNTERS = ["browse", "add_cart", "remove_cart", "buy", "focus", "click"]
COUNTER_SCHEMA = "item_id bigint, cate int, brand int, " + ", ".join(f"{c} bigint" for c in COUNTERS)


def merge_action_batch(batch: DataFrame, batch_id: int, tuples: str, counters: str) -> None:
    """Count the batch's distinct actions that no earlier batch had, and add them to the counters of
    their products."""
    actions = minute_distinct(batch)
    new, _ = record_once(actions, F.col("minute"), batch_id, tuples)
    keys = ["item_id", "cate", "brand"]
    added = new.groupBy(*keys).agg(*action_counts(F.col("act_type")))
    merge_by_key(added, batch_id, counters, keys, lambda rows: rows.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in COUNTERS]))


def product_counts_stream(spark: SparkSession, base: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-product counters of minute-distinct actions, kept current from the action log read as a
    stream: a table with one row for each product, of which a batch rewrites what it changes."""
    out = run_dir(spark, out_dir, "product_counts_stream")
    tuples, counters = sub(out, "tuples"), sub(out, "counters")
    stream = read_table_stream(spark, base, "shop_actions", max_files_per_trigger)
    run_to_end(stream, lambda df, epoch: merge_action_batch(df, epoch, tuples, counters), sub(out, "checkpoint"))
    return merged_table(spark, counters, COUNTER_SCHEMA)


START_LOG_STREAM_SQL = f"""
select distinct dt, ingest_time, line, uid, imei, channel, imsi, caller, ip, ctm from ({START_PARSED_SQL})
"""
PRODUCT_COUNTS_STREAM_SQL = f"""
select item_id, cate, brand, {COUNTS_SQL}
from (select distinct {UID_SQL} as uid, item_id, date_trunc('minute', {TS_SQL}) as minute,
             {MODEL_SQL} as model_id, act_type, cate, brand
      from shop_actions where item_id is not null and {UID_SQL} is not null)
group by item_id, cate, brand
"""
