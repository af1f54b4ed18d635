"""Typed views of the raw shop action log, shared by the shop jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import decimal_to_bigint, int_or_default, parse_time

# act_type codes of the action log, in code order 1..6
ACTION_CODES = {"browse": 1, "add_cart": 2, "remove_cart": 3, "buy": 4, "focus": 5, "click": 6}


def with_action_columns(actions: DataFrame) -> DataFrame:
    """Add ``uid_n`` (uid text as bigint), ``model_n`` (-999 when empty), ``ts`` (null when the
    time does not parse as yyyy-MM-dd HH:mm:ss), ``minute`` and ``day``."""
    ts = parse_time(F.col("action_time"))
    return (actions
            .withColumn("uid_n", decimal_to_bigint(F.col("uid")))
            .withColumn("model_n", int_or_default(F.col("model_id"), -999))
            .withColumn("ts", ts)
            .withColumn("minute", F.date_trunc("minute", ts))
            .withColumn("day", F.to_date(ts)))


def usable_actions(actions: DataFrame) -> DataFrame:
    """Actions with a numeric uid and a known item, typed as in :func:`with_action_columns`."""
    return with_action_columns(actions).where(F.col("uid_n").isNotNull()
                                              & F.col("item_id").isNotNull())


def minute_distinct(actions: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per distinct (uid, item_id, minute, model_id, act_type, cate, brand).

    Identical actions inside one minute collapse; null minutes compare equal. The shuffle
    is keyed by the whole tuple, so a hot item spreads over many tasks: ``partitions`` of them,
    or as many as the session's setting says.
    """
    typed = usable_actions(actions).select(
        F.col("uid_n").alias("uid"), "item_id", "minute",
        F.col("model_n").alias("model_id"), "act_type", "cate", "brand")
    return (typed.repartition(partitions, *typed.columns) if partitions else typed).dropDuplicates()


def action_counts(act_type: Column, prefix: str = "") -> list[Column]:
    """One counter per action type (browse..click); other codes count nowhere."""
    return [F.count_if(act_type == code).alias(prefix + name) for name, code in ACTION_CODES.items()]


def safe_rate(n: str, d: str) -> Column:
    """n / d as an unrounded double, 0 when d is 0."""
    return F.when(F.col(d) == 0, F.lit(0.0)).otherwise(F.col(n) / F.col(d))


def time_text_within(first_day, last_day) -> Column:
    """Pre-filter on the raw action time text for a day window [first_day, last_day].

    A time that parses as yyyy-MM-dd HH:mm:ss starts with its day, so texts outside this
    range can never pass the parsed-day condition; unlike the parsed value, a plain string
    range reaches the Parquet scan and skips row groups by their statistics.
    """
    cond = F.lit(True)
    if first_day is not None:
        cond = cond & (F.col("action_time") >= F.lit(str(first_day)))
    if last_day is not None:
        cond = cond & (F.col("action_time") < F.lit(str(last_day) + "\uffff"))
    return cond
