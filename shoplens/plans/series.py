"""Daily series of product activity: gap filling, whole-cycle trimming, packed text lines and
surge detection by robust PCA."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.functions import day_range, parse_time
from shoplens.sources.tables import read_table


def daily_item_counts(actions: DataFrame) -> DataFrame:
    """(item_id, day, value): rows per item and day among rows with a parsable time."""
    ts = parse_time(F.col("action_time"))
    return (actions.where(F.col("item_id").isNotNull() & ts.isNotNull())
            .groupBy("item_id", F.to_date(ts).alias("day"))
            .agg(F.count("*").cast("double").alias("value")))


def fill_gaps(daily: DataFrame, key: str, cycle: int = 7, mean: float = 5.0) -> DataFrame:
    """Series with at least 3 x ``cycle`` present days and a mean over present days of at
    least ``mean``, every day from first to last filled (value 0, filled = true)."""
    stats = (daily.groupBy(key).agg(F.count("*").alias("n"), F.avg("value").alias("m"),
                                    F.min("day").alias("first"), F.max("day").alias("last"))
             .where((F.col("n") >= 3 * cycle) & (F.col("m") >= mean)))
    days = stats.select(key, F.explode(day_range(F.col("first"), F.col("last"))).alias("day"))
    return (days.join(daily, [key, "day"], "left")
            .select(key, "day", F.coalesce("value", F.lit(0.0)).alias("value"),
                    F.col("value").isNull().alias("filled")))


def whole_cycles(filled: DataFrame, key: str, cycle: int = 7) -> DataFrame:
    """The first floor(n / cycle) x cycle days of each series (the newest remainder is cut),
    with day position, cycle number and column inside the cycle. Each window partition is
    one series (bounded by its number of days)."""
    w = Window.partitionBy(key).orderBy("day")
    n = F.count("*").over(Window.partitionBy(key))
    pos = F.row_number().over(w) - 1
    return (filled.select("*", pos.alias("pos"), n.alias("_n"))
            .where(F.col("pos") < F.floor(F.col("_n") / cycle) * cycle)
            .select(key, "day", "value", F.col("pos").cast("int").alias("pos"),
                    (F.col("pos") / cycle).cast("int").alias("cycle_no"),
                    (F.col("pos") % cycle).cast("int").alias("col")))


def series_fill_gaps(spark: SparkSession, base: str, cycle: int = 7, mean: float = 5.0) -> DataFrame:
    """Daily action counts per item, filtered by length and mean, gaps filled with zero."""
    return fill_gaps(daily_item_counts(read_table(spark, base, "shop_actions")), "item_id",
                     cycle, mean)


SERIES_FILL_GAPS_SQL = """
with d as (select item_id, cast(try_strptime(action_time, '%Y-%m-%d %H:%M:%S') as date) as day,
                  cast(count(*) as double) as value
           from shop_actions where item_id is not null and try_strptime(action_time, '%Y-%m-%d %H:%M:%S') is not null
           group by all),
s as (select item_id, min(day) as f, max(day) as l from d group by item_id
      having count(*) >= 21 and avg(value) >= 5.0),
g as (select item_id, cast(unnest(generate_series(f, l, interval 1 day)) as date) as day from s)
select g.item_id, g.day, coalesce(d.value, 0.0) as value, d.value is null as filled
from g left join d on g.item_id = d.item_id and g.day = d.day
"""


def series_whole_cycles(spark: SparkSession, base: str, cycle: int = 7, mean: float = 5.0) -> DataFrame:
    """Filled daily series trimmed to whole cycles, newest remainder cut."""
    return whole_cycles(series_fill_gaps(spark, base, cycle, mean), "item_id", cycle)


SERIES_WHOLE_CYCLES_SQL = f"""
select item_id, day, value, cast(pos as int) as pos, cast(pos // 7 as int) as cycle_no, cast(pos % 7 as int) as col
from (select *, row_number() over (partition by item_id order by day) - 1 as pos,
             count(*) over (partition by item_id) as n from ({SERIES_FILL_GAPS_SQL}))
where pos < (n // 7) * 7
"""


def pack_series(daily: DataFrame, key: str) -> DataFrame:
    """One text line per series: 'key,yyyyMMdd~v#yyyyMMdd~v...' in day order."""
    pairs = F.array_sort(F.collect_list(F.struct("day", "value")))
    return (daily.groupBy(key).agg(pairs.alias("p"))
            .select(F.concat(F.col(key).cast("string"), F.lit(","), F.concat_ws("#", F.transform(
                "p", lambda x: F.concat(F.date_format(x["day"], "yyyyMMdd"), F.lit("~"),
                                        x["value"].cast("string"))))).alias("value")))


def parse_series(lines: DataFrame, col: str = "value") -> DataFrame:
    """Packed series lines to long rows (group_id, day, value); malformed pairs are dropped."""
    head = F.substring_index(F.col(col), ",", 1)
    rest = F.expr(f"substr({col}, instr({col}, ',') + 1)")
    pairs = lines.select(head.alias("group_id"), F.explode(F.split(rest, "#")).alias("p"))
    day = F.try_to_date(F.substring_index("p", "~", 1), "yyyyMMdd")
    value = F.expr("try_cast(substr(p, instr(p, '~') + 1) as double)")
    return (pairs.where(F.instr("p", "~") > 0)
            .select("group_id", day.alias("day"), value.alias("value"))
            .where(F.col("day").isNotNull() & F.col("value").isNotNull()))


# --- surge detection --------------------------------------------------------------------------

def robust_pca(m: np.ndarray, max_iter: int = 300, tol: float = 1e-6):
    """``m`` as low rank + sparse + noise, by stable principal component pursuit (Zhou et al.,
    2010): the two parts are shrunk in turn, each by the most that noise alone would reach.

    The noise level is taken from the differences between neighbouring cycles (columns), by
    their median, which a few spikes do not move."""
    steps = np.diff(m, axis=1)
    sigma = 1.4826 * np.median(np.abs(steps - np.median(steps))) / np.sqrt(2) if steps.size else 0.0
    sigma = max(sigma, 1e-6 * np.abs(m).max(initial=0.0))
    rank_level = sigma * (np.sqrt(m.shape[0]) + np.sqrt(m.shape[1]))
    entry_level = sigma * (np.sqrt(2 * np.log(max(m.size, 2))) + 2)
    low, sparse = np.zeros_like(m), np.zeros_like(m)
    for _ in range(max_iter):
        u, s, vt = np.linalg.svd(m - sparse, full_matrices=False)
        new_low = (u * np.maximum(s - rank_level, 0)) @ vt
        rest = m - new_low
        new_sparse = np.sign(rest) * np.maximum(np.abs(rest) - entry_level, 0)
        change = np.abs(new_low - low).max() + np.abs(new_sparse - sparse).max()
        low, sparse = new_low, new_sparse
        if change < tol:
            break
    return low, sparse, m - low - sparse


def _flatten(a: np.ndarray) -> np.ndarray:
    """Cycle matrix (one column per cycle) back to day order."""
    return a.T.reshape(-1)


def _surge_group(cycle: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        v = pdf["value"].to_numpy(dtype=float)
        sd = v.std()
        t = (v - v.mean()) / sd if sd > 0 else np.zeros_like(v)
        mat = t.reshape(-1, cycle).T  # one column per cycle
        low, sparse, noise = robust_pca(mat)
        s = _flatten(sparse)
        return pd.DataFrame({"item_id": pdf["item_id"].to_numpy(), "day": pdf["day"].to_numpy(),
                             "value": v, "transformed": t, "low_rank": _flatten(low), "sparse": s,
                             "noise": _flatten(noise), "surge": np.repeat(bool((s > 0).any()), len(v))})
    return run


def series_surge(spark: SparkSession, base: str, cycle: int = 7, mean: float = 5.0) -> DataFrame:
    """Robust-PCA surge detection on each item's whole-cycle daily series: the standardised
    series is split into low-rank, sparse and noise parts; an item surges when any sparse
    entry is positive. One group per item (bounded by its number of days)."""
    trimmed = series_whole_cycles(spark, base, cycle, mean).select("item_id", "day", "value")
    schema = ("item_id bigint, day date, value double, transformed double, low_rank double, "
              "sparse double, noise double, surge boolean")
    return trimmed.groupBy("item_id").applyInPandas(_surge_group(cycle), schema)
