"""Tables that streams read and keep: new files of a source, rows recorded once, rows kept by key.

Every write belongs to a micro-batch and replaces what an earlier attempt at the same batch wrote, so
a batch that is repeated after a failure neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import path_exists
from shoplens.sources.tables import SCHEMAS, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def read_table_stream(spark: SparkSession, base: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as a stream of its files: a table folder is watched for new files; a
    single-file table is read through its folder with a file-name filter."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               mode: str = "append") -> None:
    """Hand every micro-batch of the files that are there now to ``handler``; progress is kept in
    the ``checkpoint`` folder."""
    query = (stream.writeStream.outputMode(mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``; an empty one if no batch has written any row yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def record_once(rows: DataFrame, day: Column, batch_id: int, path: str) -> tuple[DataFrame, list[str]]:
    """Add the distinct ``rows`` that no earlier batch recorded to the table at ``path``.

    The table is stored by ``day`` and batch. Only the days of the batch are read, and rows are
    compared by all their columns, so no key gathers in one task. Returns the rows recorded in this
    batch, and the days that it touches."""
    spark = rows.sparkSession
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", day string, batch bigint"
    dealt = rows.dropDuplicates().withColumn("day", F.coalesce(F.date_format(day, "yyyyMMdd"), F.lit("none")))
    dealt = dealt.persist()
    days = [r.day for r in dealt.select("day").distinct().collect()]
    new = dealt
    if path_exists(spark, path):
        held = spark.read.schema(schema).parquet(path).where(F.col("day").isin(days) & (F.col("batch") != batch_id))
        new = dealt.join(held, [dealt[c].eqNullSafe(held[c]) for c in dealt.columns], "left_anti")
    if days:
        # gathered by day first: else every task would write a file for every day
        (new.withColumn("batch", F.lit(batch_id).cast("bigint")).hint("rebalance", "day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(path))
    dealt.unpersist()
    recorded = table_or_empty(spark, path, schema)
    return recorded.where(F.col("day").isin(days) & (F.col("batch") == batch_id)), days


def _newest_parts(table: DataFrame, before: int | None = None) -> dict[int, int]:
    """The part with the newest version of each bucket, or the newest one from before a batch."""
    versions = table.groupBy("part").agg(F.max("batch").alias("batch"))
    if before is not None:
        versions = versions.where(F.col("batch") < before)
    newest: dict[int, tuple[int, int]] = {}
    for r in versions.collect():
        newest[r.part // 2] = max(newest.get(r.part // 2, (-1, -1)), (r.batch, r.part))
    return {bucket: part for bucket, (_, part) in newest.items()}


def merge_by_key(changes: DataFrame, batch_id: int, path: str, keys: list[str],
                 combine: Callable[[DataFrame], DataFrame], buckets: int = 16) -> None:
    """Bring the table at ``path``, one row for each key, up to date with the rows of ``changes``.

    ``combine`` makes one row for each key of the kept rows and the changes together. Keys are dealt
    into ``buckets``, and only those with changes are written again. Each bucket has two places and
    uses them in turn: the version before this batch stays until the next one is whole."""
    spark = changes.sparkSession
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    changes = changes.withColumn("bucket", bucket).persist()
    touched = [r.bucket for r in changes.select("bucket").distinct().collect()]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in changes.drop("bucket").schema)
    kept = table_or_empty(spark, path, schema + ", batch bigint, part int")
    parts = _newest_parts(kept, before=batch_id)
    before = kept.where(F.col("part").isin([parts[b] for b in touched if b in parts])).drop("batch", "part")
    merged = combine(before.unionByName(changes.drop("bucket"))).withColumn("bucket", bucket)
    if touched:
        used = F.create_map(*[F.lit(x) for b in touched for x in (b, parts.get(b, 2 * b + 1) ^ 1)])
        (merged.withColumn("batch", F.lit(batch_id).cast("bigint")).withColumn("part", used[F.col("bucket")])
         .drop("bucket").hint("rebalance", "part").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path))
    changes.unpersist()


def merged_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that :func:`merge_by_key` keeps at ``path``, one for each key."""
    table = table_or_empty(spark, path, schema + ", batch bigint, part int")
    return table.where(F.col("part").isin(list(_newest_parts(table).values()))).drop("batch", "part")
