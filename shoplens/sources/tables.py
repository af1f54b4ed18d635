"""Readers for the service's Parquet tables, each with a declared schema.

Declaring the schema keeps the read independent of file footers and lets the Parquet
scan prune columns and push filters down; every job reads only what it selects.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "shop_actions": "uid string, item_id bigint, action_time string, model_id string, "
                    "act_type int, cate int, brand int",
    "products": "item_id bigint, attr1 int, attr2 int, attr3 int, cate int, brand int",
    "product_comments": "dt string, item_id bigint, comment_num int, has_bad int, bad_rate double",
    "shoppers": "uid bigint, age string, sex string, user_level int, reg_date string",
    "start_logs": "dt string, ingest_time timestamp, line string",
    "contact_logs": "dt string, line string",
    "app_usage": "uid string, imei string, dt string, col_days int, pkg string, dec string, "
                 "bin string, app_name string",
    "device_signups": "uid string, biz_id string, os string, channel string, "
                      "app_version string, dt string",
    "app_catalog": "pkg string, app_name string, app_type string, tag string",
    "device_labels": "imei string, sex string",
    "search_log": "uid string, imei string, query string, pkg string, dt string",
    "doc_ratings": "dt string, uid string, doc_id string, score double",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def read_days(spark: SparkSession, path: str, schema: str, first_day: str, last_day: str,
              day_column: str = "dt") -> DataFrame:
    """Rows of a day-partitioned table for the inclusive day range; the range is a filter on
    the partition column, so only those day folders are listed and read."""
    df = spark.read.schema(schema).parquet(path)
    return df.where(F.col(day_column).between(F.lit(first_day).cast("date"),
                                              F.lit(last_day).cast("date")))
