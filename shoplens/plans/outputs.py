"""Where jobs write their outputs, and how a written result is handed back.

Every job that must persist something takes an ``out_dir``. Without one, it writes under a
fresh run folder inside the session's checkpoint folder (``spark.checkpoint.dir``), which on
a cluster is shared storage. Returning the re-read table instead of the original plan cuts
the lineage: callers that act on the result do not recompute the job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import scratch_dir


def run_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir if out_dir else scratch_dir(spark, name)


def sub(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back with the same schema."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
