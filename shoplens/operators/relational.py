"""Generic relational building blocks: dense ids, latest record per key, top-k per key,
groups of keys sharing a value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def row_positions(df: DataFrame, order: list[Column | str], pos_col: str = "pos",
                  partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of every row in the total order ``order`` (include a unique
    column last so that ties are broken the same way on every run).

    Distributed: rows are range-partitioned by ``order`` and checkpointed (so the ranges stay
    fixed), numbered inside each range, and shifted by the sizes of the ranges before it.
    Only one count per range reaches the driver; no task sees more than its range.
    """
    spark = df.sparkSession
    cols = [F.col(o) if isinstance(o, str) else o for o in order]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    from shoplens.session import checkpoint_dir
    checkpoint_dir(spark)
    ranged = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_part", F.spark_partition_id())).checkpoint(eager=True)
    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_size"))
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part"))
                                     - F.col("_size")).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*cols)) - 1
    return (ranged.withColumn("_local", local)
            .join(F.broadcast(offsets), "_part")
            .withColumn(pos_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))


def dense_index(values: DataFrame, col: str, index_col: str = "index",
                partitions: int | None = None) -> DataFrame:
    """Map each distinct non-null value of ``col`` to its 0-based rank in ascending order."""
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    return row_positions(distinct, [col], index_col, partitions).select(col, index_col)


def top_k_per_key(df: DataFrame, key: str, order: list[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within ``key`` by ``order``; Spark plans a per-group limit before the
    shuffle, so only k candidates per key and partition move."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def shared_value_groups(pairs: DataFrame, group_keys: list[str], member: str,
                        min_members: int = 2, sep: str = ":") -> DataFrame:
    """Groups of ``group_keys`` with their distinct ``member`` count and sorted member list,
    kept when at least ``min_members``. Pairs are de-duplicated first (shuffle on the full
    tuple); the member list of a group is its required output."""
    distinct = pairs.select(*group_keys, member).distinct()
    return (distinct.groupBy(*group_keys)
            .agg(F.count("*").alias("n_uids"),
                 F.concat_ws(sep, F.array_sort(F.collect_list(member))).alias("uids"))
            .where(F.col("n_uids") >= min_members))


def multiset_changes(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """The rows of two tables of the same columns that do not occur equally often in both.

    ``n_old`` and ``n_new`` count them; ``change`` tells whether the row's ``key`` is only in ``new``
    (added), only in ``old`` (removed) or in both (changed). Nulls are equal to each other. Rows are
    counted before they are shuffled, and only one row for each version meets the others of its key."""
    side = lambda df, is_new: df.withColumn("_new", F.lit(is_new))
    versions = side(old, False).unionByName(side(new, True)).groupBy(*old.columns).agg(
        F.count_if(~F.col("_new")).alias("n_old"), F.count_if("_new").alias("n_new"))
    of_key = Window.partitionBy(*key)
    change = (F.when(F.sum("n_old").over(of_key) == 0, "added")
              .when(F.sum("n_new").over(of_key) == 0, "removed").otherwise("changed"))
    return versions.withColumn("change", change).where("n_old <> n_new")
