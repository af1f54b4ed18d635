"""File-format jobs over the service tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans.outputs import run_dir, sub
from shoplens.sinks.text import write_delimited
from shoplens.sources.tables import read_table

PRODUCT_COLUMNS = ["item_id", "attr1", "attr2", "attr3", "cate", "brand"]


def delimited_write(spark: SparkSession, base: str, sep: str = "~", files: int = 4,
                    out_dir: str | None = None) -> DataFrame:
    """Products as delimited text in exactly ``files`` files (nulls empty); returns the lines
    read back from the written folder."""
    from shoplens.sources.text import read_lines
    out = run_dir(spark, out_dir, "delimited_write")
    write_delimited(read_table(spark, base, "products"), sub(out, "products"), PRODUCT_COLUMNS,
                    sep, files)
    return read_lines(spark, sub(out, "products")).withColumnRenamed("value", "line")


DELIMITED_WRITE_SQL = """
select concat_ws('~', coalesce(cast(item_id as varchar), ''), coalesce(cast(attr1 as varchar), ''),
                 coalesce(cast(attr2 as varchar), ''), coalesce(cast(attr3 as varchar), ''),
                 coalesce(cast(cate as varchar), ''), coalesce(cast(brand as varchar), '')) as line
from products
"""
