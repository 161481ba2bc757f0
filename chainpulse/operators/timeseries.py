"""Time-series features over bucketed series.

A series is one row per bucket that has data (never gap-filled), ordered by its
time column; "n-row" frames count rows, so a missing bucket stretches them.
Every operator takes ``by`` series keys: windows are partitioned by them, so
several series (symbols, chains) spread across tasks and never mix. Windows
always run after aggregation, on at most one row per bucket and series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainpulse.functions import pct_change, rounded, safe_divide


def series_window(order: str, by: Sequence[str] = ()):
    w = Window.orderBy(order)
    return Window.partitionBy(*by).orderBy(order) if by else w


def trailing(order: str, n: int, by: Sequence[str] = ()):
    """The current row and up to n - 1 earlier rows."""
    return series_window(order, by).rowsBetween(1 - n, Window.currentRow)


def forward(order: str, n: int, by: Sequence[str] = ()):
    """The next n rows, excluding the current one."""
    return series_window(order, by).rowsBetween(1, n)


def lag_changes(df: DataFrame, col: str, lags: Sequence[int] = (1, 7), order: str = "date",
                by: Sequence[str] = ()) -> DataFrame:
    """``lag_k``, ``change_k`` = value - lag and unrounded ``pct_change_k``."""
    w = series_window(order, by)
    out = df
    for k in lags:
        lag = F.lag(col, k).over(w)
        out = out.withColumns({
            f"lag_{k}": lag,
            f"change_{k}": F.col(col) - lag,
            f"pct_change_{k}": pct_change(F.col(col), lag),
        })
    return out


def rolling_stats(df: DataFrame, col: str, means: Sequence[int] = (3, 7, 14, 30),
                  stds: Sequence[int] = (7,), order: str = "date", by: Sequence[str] = (),
                  prefix: str | None = None, places: int | None = None) -> DataFrame:
    """Trailing means and sample deviations; partial frames at the start.

    Names are ``{prefix}_{n}d_avg`` / ``{prefix}_{n}d_std`` when a prefix is
    given, else ``mean_{n}`` / ``std_{n}``.
    """
    def name(kind: str, n: int) -> str:
        if prefix is None:
            return f"{'mean' if kind == 'avg' else 'std'}_{n}"
        return f"{prefix}_{n}d_{kind}"

    def fmt(c: Column) -> Column:
        return rounded(c, places) if places is not None else c

    cols = {name("avg", n): fmt(F.avg(col).over(trailing(order, n, by))) for n in means}
    cols.update({name("std", n): fmt(F.stddev_samp(col).over(trailing(order, n, by)))
                 for n in stds})
    return df.withColumns(cols)


def calendar_features(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Calendar parts: Sunday = 1 day of week, ISO week, weekend flag."""
    d = F.col(date_col)
    dow = F.dayofweek(d)
    return df.withColumns({
        "day_of_week": dow,
        "day_of_month": F.dayofmonth(d),
        "week_of_year": F.weekofyear(d),
        "month": F.month(d),
        "is_weekend": dow.isin(1, 7),
    })


def daily_features_basic(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """7-row mean (whole number), previous day, percent change and a rise-only
    anomaly flag: the count is above 1.3 times its 7-row mean."""
    w = series_window("date", by)
    avg7 = rounded(F.avg("tx_count").over(trailing("date", 7, by)), 0)
    lag1 = F.lag("tx_count", 1).over(w)
    out = daily.withColumns({"tx_count_7d_avg": avg7, "tx_count_lag_1": lag1})
    out = out.withColumns({
        "tx_count_daily_change_pct": rounded(pct_change("tx_count", "tx_count_lag_1"), 2),
        "is_anomaly": F.coalesce(F.col("tx_count") > 1.3 * F.col("tx_count_7d_avg"),
                                 F.lit(False)),
    })
    return out.select(*by, "date", "tx_count", "tx_count_7d_avg", "tx_count_lag_1",
                      "tx_count_daily_change_pct", "is_anomaly")


DAILY_FEATURE_COLUMNS = [
    "date", "tx_count", "tx_count_lag_1", "tx_count_lag_7", "tx_count_change_1d",
    "tx_count_change_7d", "tx_count_3d_avg", "tx_count_7d_avg", "tx_count_14d_avg",
    "tx_count_30d_avg", "tx_count_7d_std", "tx_count_daily_change_pct",
    "tx_count_7d_change_pct", "tx_count_vs_7d_avg_ratio", "tx_count_7d_zscore",
    "is_high_spike", "is_low_drop", "is_anomaly", "day_of_week", "day_of_month",
    "week_of_year", "month", "is_weekend",
]


def _zscore_from_rounded(x: str, avg: str, std: str) -> Column:
    return rounded(safe_divide(F.col(x) - F.col(avg), F.col(std)), 2)


def daily_features(daily: DataFrame, extra_measures: Sequence[str] = (),
                   by: Sequence[str] = ()) -> DataFrame:
    """Full daily activity features of ``tx_count``.

    Lags 1 and 7, changes and percent changes, trailing 3/7/14/30-row means
    and 7-row deviation (2 places), ratio to the 7-row mean (4 places) and
    z-score (2 places) from the already rounded mean and deviation, spike,
    drop and anomaly flags, calendar parts. Each of ``extra_measures`` gets
    its own trailing means, deviation and z-score; the flags stay on
    ``tx_count``.
    """
    w = series_window("date", by)
    x = F.col("tx_count")
    out = daily.withColumns({
        "tx_count_lag_1": F.lag("tx_count", 1).over(w),
        "tx_count_lag_7": F.lag("tx_count", 7).over(w),
    })
    out = rolling_stats(out, "tx_count", order="date", by=by, prefix="tx_count", places=2)
    for m in extra_measures:
        out = rolling_stats(out, m, order="date", by=by, prefix=m, places=2)
    out = out.withColumns({
        "tx_count_change_1d": x - F.col("tx_count_lag_1"),
        "tx_count_change_7d": x - F.col("tx_count_lag_7"),
        "tx_count_daily_change_pct": rounded(pct_change(x, F.col("tx_count_lag_1")), 2),
        "tx_count_7d_change_pct": rounded(pct_change(x, F.col("tx_count_lag_7")), 2),
        "tx_count_vs_7d_avg_ratio": rounded(safe_divide(x, F.col("tx_count_7d_avg")), 4),
        "tx_count_7d_zscore": _zscore_from_rounded("tx_count", "tx_count_7d_avg",
                                                   "tx_count_7d_std"),
        **{f"{m}_7d_zscore": _zscore_from_rounded(m, f"{m}_7d_avg", f"{m}_7d_std")
           for m in extra_measures},
    })
    out = out.withColumns({
        "is_high_spike": F.coalesce(F.col("tx_count_vs_7d_avg_ratio") > 1.3, F.lit(False)),
        "is_low_drop": F.coalesce(F.col("tx_count_vs_7d_avg_ratio") < 0.7, F.lit(False)),
        "is_anomaly": F.coalesce(F.abs("tx_count_7d_zscore") > 2, F.lit(False)),
    })
    out = calendar_features(out, "date")
    extra_cols = [f"{m}_{s}" for m in extra_measures
                  for s in ("3d_avg", "7d_avg", "14d_avg", "30d_avg", "7d_std", "7d_zscore")]
    return out.select(*by, *DAILY_FEATURE_COLUMNS, *extra_cols)


def daily_features_multi(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Full daily features plus rolling statistics of total fee and input value."""
    return daily_features(daily, ("total_fee", "total_input_value"), by)


def rolling_zscore(df: DataFrame, col: str, n: int = 24, order: str = "hour_bucket",
                   by: Sequence[str] = ()) -> DataFrame:
    """``{col}_24h_avg``, ``_24h_std`` (sample) and ``_24h_zscore`` over n rows.

    The z-score is 0.0 when the deviation is NULL (a single row) or 0.
    """
    w = trailing(order, n, by)
    avg, std = F.avg(col).over(w), F.stddev_samp(col).over(w)
    a, s = f"{col}_24h_avg", f"{col}_24h_std"
    out = df.withColumns({a: avg, s: std})
    z = F.when(F.col(s).isNull() | (F.col(s) == 0), F.lit(0.0)).otherwise(
        (F.col(col) - F.col(a)) / F.col(s))
    return out.withColumn(f"{col}_24h_zscore", z)


ZSCORE_MEASURES = ("tx_count", "total_fee", "total_input_value")


def hourly_features(hourly: DataFrame, z: float = 2.0, order: str = "hour_bucket",
                    by: Sequence[str] = ()) -> DataFrame:
    """Rolling z-scores of three measures and the hourly anomaly flag.

    ``is_anomaly`` uses three-valued OR: true when any |z| exceeds ``z``, false
    when none does and all three are known, NULL otherwise.
    """
    out = hourly
    for m in ZSCORE_MEASURES:
        out = rolling_zscore(out, m, 24, order, by)
    flag = None
    for m in ZSCORE_MEASURES:
        cond = F.abs(F.col(f"{m}_24h_zscore")) > z
        flag = cond if flag is None else (flag | cond)
    return out.withColumn("is_anomaly", flag)


def profile_series(df: DataFrame, time_col: str = "hour_bucket",
                   rates: dict[str, str] | None = None) -> DataFrame:
    """One row: row count, first and last time, and the mean of each rate column."""
    rates = rates or {}
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.min(time_col).alias(f"min_{time_col.split('_')[0]}"),
                  F.max(time_col).alias(f"max_{time_col.split('_')[0]}"),
                  *[F.avg(c).cast("double").alias(name) for name, c in rates.items()])


def quantile_threshold(df: DataFrame, col: str, q: float = 0.75,
                       relative_error: float = 0.001) -> DataFrame:
    """One-row DataFrame with ``threshold``, the q-quantile of non-NULL values.

    ``relative_error=0`` gives the exact discrete quantile (the smallest value
    with at least q of the values at or below it); otherwise Spark's
    approximate percentile with accuracy 1/relative_error. No values gives NULL.

    The exact form keeps a count per distinct value in one buffer, which suits
    an aggregated series (one row per hour); ``exact_quantile`` does without it.
    """
    c = F.col(col)
    if relative_error == 0:
        exact = F.expr(f"percentile_disc({float(q)}) WITHIN GROUP (ORDER BY `{col}`)")
        return df.agg(exact.cast("double").alias("threshold"))
    accuracy = int(round(1 / relative_error))
    return df.agg(F.percentile_approx(c, q, accuracy).cast("double").alias("threshold"))


def exact_quantile(df: DataFrame, col: str, q: float = 0.75, few: int = 1_000_000) -> DataFrame:
    """The result of ``quantile_threshold`` with no relative error, for any number of values.

    Approximate quantiles bracket the wanted rank, and one count tells which side
    of the bracket, or which part inside it, holds the rank. Only that part is
    looked at again, until it has at most ``few`` values, which are then sorted.
    The bracket's own values drop out each time, so equal values cannot stall it.
    """
    values = df.select(F.col(col).cast("double").alias("threshold")).where("threshold IS NOT NULL")
    v, n = F.col("threshold"), values.count()
    if n == 0:
        return df.sparkSession.createDataFrame([(None,)], "threshold double")
    # The first rank whose share of all values reaches q; exact in decimal, as q is written.
    rank = max(math.ceil(Fraction(str(q)) * n), 1)
    while n > few:
        near = [min(max((rank + side * n / 1000) / n, 0), 1) for side in (-1, 1)]
        low, high = values.select(F.percentile_approx("threshold", near, 10_000)).first()[0]
        parts = [v < low, v == low, (v > low) & (v < high), (v == high) & (v > low), v > high]
        for part, size in zip(parts, values.agg(*[F.count_if(part) for part in parts]).first()):
            if rank <= size:
                break
            rank -= size
        values, n = values.where(part), size
        if part is parts[1] or part is parts[3]:
            return df.sparkSession.createDataFrame([(low if part is parts[1] else high,)], "threshold double")
    return values.orderBy("threshold").offset(rank - 1).limit(1)


def grouped_quantiles(df: DataFrame, keys: Sequence[str], value: str, weight: str,
                      percents: Sequence[int]) -> DataFrame:
    """Exact weighted quantiles of each group, in columns ``p10``, ``p50`` and so on:
    the smallest value up to which at least so many hundredths of the weight lie.

    Values are first summed in steps of about one percent of their size. The few
    sums of a group show which steps hold the quantiles, and only values of these
    steps are sorted, so no task orders a whole group. ``df`` is read twice; keys
    and values have no NULLs, weights are whole numbers above 0.
    """
    v = F.col(value)
    cut = df.select(*keys, v.alias("value"), F.col(weight).alias("weight"),
                    (F.signum(v) * F.floor(F.log1p(F.abs(v)) * 100)).cast("long").alias("step"))
    sums = cut.groupBy(*keys, "step").agg(F.sum("weight").alias("held"))
    upto, reached = F.sum("held").over(series_window("step", keys)), F.col("total") * F.col("percent")
    wanted = (sums.select(*keys, "step", "held", (upto - F.col("held")).alias("below"),
                          F.sum("held").over(Window.partitionBy(*keys)).alias("total"))
              .withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
              .where((F.col("below") * 100 < reached) & ((F.col("below") + F.col("held")) * 100 >= reached)))
    same = cut.join(wanted.drop("held"), [*keys, "step"]).groupBy(*keys, "percent", "value").agg(
        F.sum("weight").alias("held"), F.first("below").alias("below"), F.first("total").alias("total"))
    upto = F.sum("held").over(series_window("value", [*keys, "percent"]))
    return (same.withColumn("upto", upto).where((F.col("below") + F.col("upto")) * 100 >= reached)
            .groupBy(*keys).agg(*[F.min(F.when(F.col("percent") == p, F.col("value"))).alias(f"p{p}") for p in percents]))


def correlation(a: Column, b: Column) -> Column:
    """Pearson correlation of the rows where both are known; NULL if either side
    doesn't vary by more than rounding."""
    both = a.isNotNull() & b.isNotNull()
    spread = [F.max(F.when(both, c)) - F.min(F.when(both, c)) for c in (a, b)]
    size = [F.max(F.abs(F.when(both, c))) for c in (a, b)]
    varies = [s > F.lit(1e-12) * F.greatest(n, F.lit(1e-3)) for s, n in zip(spread, size)]
    return F.when(varies[0] & varies[1], F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr(a, b))))


def realized_volatility(df: DataFrame, returns: str = "market_return_1h", horizon: int = 24,
                        order: str = "hour_bucket", by: Sequence[str] = (),
                        name: str = "realized_volatility_24h", ahead: bool = True) -> DataFrame:
    """Square root of the summed squared returns over ``horizon`` rows.

    ``ahead=True`` uses rows t+1..t+horizon (the forward label); ``ahead=False``
    uses rows t-horizon+1..t (the trailing estimate). NULL unless all rows
    exist and are non-NULL.
    """
    w = forward(order, horizon, by) if ahead else trailing(order, horizon, by)
    r = F.col(returns)
    total = F.sum(r * r).over(w)
    count = F.count(r).over(w)
    return df.withColumn(name, F.when(count == horizon, F.sqrt(total)))


def chronological_split(df: DataFrame, fraction: float = 0.8, gap: int = 0,
                        order: str = "hour_bucket", by: Sequence[str] = ()) -> DataFrame:
    """Add ``split``: the first floor(fraction * n) rows by time are 'train'.

    ``gap`` rows after the training block are removed so that forward labels
    of training rows cannot see test prices. Input is one row per bucket of an
    aggregated series, so the ordering window holds at most one row per hour.
    """
    w_all = Window.partitionBy(*by) if by else Window.partitionBy()
    rn = F.row_number().over(series_window(order, by))
    n = F.count(F.lit(1)).over(w_all)
    cut = F.floor(n * F.lit(fraction))
    out = df.withColumns({"_rn": rn, "_cut": cut})
    out = out.withColumn("split", F.when(F.col("_rn") <= F.col("_cut"), F.lit("train"))
                         .when(F.col("_rn") > F.col("_cut") + gap, F.lit("test")))
    return out.where(F.col("split").isNotNull()).drop("_rn", "_cut")
