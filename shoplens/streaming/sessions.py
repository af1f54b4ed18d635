"""App sessions of devices, kept current while the start logs stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.operators.logs import parse_start_logs
from shoplens.plans.devices import START_PARSED_SQL
from shoplens.plans.outputs import run_dir, sub
from shoplens.streaming.tables import read_table_stream, record_once, run_to_end, table_or_empty

PIECE_SCHEMA = "uid string, first timestamp, last timestamp, n_starts bigint, day string"


def session_pieces(starts: DataFrame, gap_minutes: int) -> DataFrame:
    """``(uid, first, last, n_starts, day)``: the sessions within each day of ``starts (uid, ctm, day)``.

    Spark joins windows that touch, and a start exactly one gap after the last opens a new session,
    so windows are a microsecond shorter than the gap."""
    gap = f"{gap_minutes * 60_000_000 - 1} microseconds"
    return (starts.groupBy("uid", "day", F.session_window("ctm", gap))
            .agg(F.min("ctm").alias("first"), F.max("ctm").alias("last"), F.count("*").alias("n_starts"))
            .select("uid", "first", "last", "n_starts", "day"))


def whole_sessions(pieces: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessions from their pieces: those that midnight has cut are joined again."""
    by_uid = Window.partitionBy("uid").orderBy("first")
    opens = F.col("first") >= F.lag("last").over(by_uid) + F.expr(f"interval {gap_minutes} minutes")
    numbered = pieces.withColumn("opens", F.coalesce(opens.cast("int"), F.lit(1)))
    return (numbered.withColumn("session", F.sum("opens").over(by_uid)).groupBy("uid", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 F.sum("n_starts").alias("n_starts")).drop("session"))


def merge_session_batch(batch: DataFrame, batch_id: int, out: str, gap_minutes: int, late_hours: int) -> None:
    """Record the batch's new starts, and build the sessions of the days they fall on once more."""
    parsed = parse_start_logs(batch).where(F.length("uid") >= 15)
    # the digest stands for the whole line, so that a line delivered again is known
    rows = parsed.select("uid", "ctm", "ingest_time", F.sha2(F.concat_ws("\n", "dt", "line"), 256).alias("digest"))
    delay = F.unix_micros("ingest_time") - F.unix_micros("ctm")
    counts = F.coalesce(delay.between(0, late_hours * 3_600_000_000), F.lit(False))
    record_once(rows.where(~counts), F.col("ingest_time"), batch_id, sub(out, "late"))
    _, days = record_once(rows.where(counts), F.col("ctm"), batch_id, sub(out, "starts"))
    if days:
        starts = batch.sparkSession.read.parquet(sub(out, "starts")).select(
            "uid", "ctm", F.col("day").cast("string").alias("day")).where(F.col("day").isin(days))
        (session_pieces(starts, gap_minutes).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(sub(out, "pieces")))


def device_sessions_stream(spark: SparkSession, base: str, gap_minutes: int = 30, late_hours: int = 72,
                           out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions of each device: starts less than ``gap_minutes`` apart belong together.

    A start may arrive up to ``late_hours`` after its client time and still joins its session; all
    others, also those from the future or without a time, go to the ``late`` table. This is decided
    line by line, not by what has been read before, so sessions do not depend on how the log is cut
    into files. A batch reads and rewrites only the days of its starts. Rerunning with the same
    ``out_dir`` goes on where the stream stopped."""
    out = run_dir(spark, out_dir, "device_sessions_stream")
    stream = read_table_stream(spark, base, "start_logs", max_files_per_trigger)
    run_to_end(stream, lambda df, epoch: merge_session_batch(df, epoch, out, gap_minutes, late_hours),
               sub(out, "checkpoint"))
    return whole_sessions(table_or_empty(spark, sub(out, "pieces"), PIECE_SCHEMA), gap_minutes)


DEVICE_SESSIONS_STREAM_SQL = f"""
with s as (select uid, ctm from (select distinct dt, ingest_time, line, uid, ctm from ({START_PARSED_SQL}))
           where length(uid) >= 15 and ctm between ingest_time - interval 72 hours and ingest_time),
o as (select *, case when ctm - lag(ctm) over w < interval 30 minutes then 0 else 1 end as opens
      from s window w as (partition by uid order by ctm)),
n as (select *, sum(opens) over (partition by uid order by ctm rows unbounded preceding) as session from o)
select uid, min(ctm) as session_start, max(ctm) as session_end, count(*) as n_starts from n group by uid, session
"""
