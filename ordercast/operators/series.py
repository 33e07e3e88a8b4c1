"""Weekly demand series: selection, regularisation and diagnostics.

Every operator takes ``key`` (``category_id`` by default) and handles all
series in one plan: statistics are grouped aggregates, and per-row tests
(z-scores, quartile fences, halves) use windows partitioned by the series
key, so the grouped aggregate that follows needs no second shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercast.functions.expressions import money_sum
from ordercast.functions.stats import student_two_sided_p

def latest_as_of(lookups: DataFrame, observations: DataFrame, at: str, time: str, value: str,
                 key: str = "category_id", within_days: int | None = None) -> DataFrame:
    """Add to each lookup the latest non-null observation of its key at or before its time ``at``.

    Adds ``value`` and ``observed_at``, both NULL where there is none, or none from the last
    ``within_days`` days.  Lookups and observations are merged into one ordered window per key,
    which carries the last value forward, so series may have gaps and no pairs are formed.
    """
    known = observations.where(F.col(value).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(time).alias("_at"), F.lit(0).alias("_asks"),
        F.struct(F.col(value).alias("value"), F.col(time).alias("at")).alias("_seen"),
        F.lit(None).cast(lookups.schema).alias("_lookup"))
    asked = lookups.select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_asks"),
        F.lit(None).cast(known.schema["_seen"].dataType).alias("_seen"),
        F.struct(*lookups.columns).alias("_lookup"))
    so_far = (Window.partitionBy("_key").orderBy("_at", "_asks")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (known.unionByName(asked)
             .withColumn("_seen", F.last("_seen", ignorenulls=True).over(so_far)).where("_asks = 1"))
    fresh = F.col("_at").isNotNull()
    if within_days is not None:
        fresh &= F.col("_seen.at") >= F.col("_at") - F.make_dt_interval(days=F.lit(within_days))
    return found.select("_lookup.*", F.when(fresh, F.col("_seen.value")).alias(value),
                        F.when(fresh, F.col("_seen.at")).alias("observed_at"))


VALUE_COLUMNS = ("units_sold", "orders", "net_sales")


def weekly_demand(agg_weekly: DataFrame, categories: list[int] | None = None) -> DataFrame:
    """Weekly demand per category from the weekly aggregate, optionally for chosen ids."""
    df = agg_weekly
    if categories is not None:
        df = df.where(F.col("category_id").isin(list(categories)))
    return df.select("order_week", "category_id", "units_sold", "orders", "net_sales")


def weekly_demand_by_product(fct: DataFrame) -> DataFrame:
    """Weekly demand per product: units, distinct orders and net sales."""
    return (fct.where(F.col("product_id").isNotNull())
            .groupBy("order_week", "product_id")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units_sold"),
                 F.count_distinct("order_id").alias("orders"),
                 money_sum("net_sales").cast("double").alias("net_sales")))


def top_series(weekly: DataFrame, k: int = 5, key: str = "category_id",
               measure: str = "net_sales") -> DataFrame:
    """Rows of the k series with the highest total ``measure``; ties break on the key.

    The k winning keys are a bounded set, so they are broadcast to the semi join.
    """
    totals = weekly.groupBy(key).agg(money_sum(measure).alias("_total"))
    winners = (totals.orderBy(F.col("_total").desc_nulls_last(), F.col(key).asc_nulls_last())
               .limit(k).select(key))
    return weekly.join(F.broadcast(winners), key, "left_semi").select(*weekly.columns)


def fill_weekly_gaps(weekly: DataFrame, key: str = "category_id", time: str = "order_week",
                     values: tuple[str, ...] = VALUE_COLUMNS) -> DataFrame:
    """Put each series on its own 7-day grid, from its first to its last week.

    Repeated weeks are summed first (NULLs ignored; all NULL gives 0).  Absent
    grid weeks get 0 for every value; rows off the grid (another weekday)
    drop out.  Applying it twice changes nothing.
    """
    present = [v for v in values if v in weekly.columns]
    merged = (weekly.where(F.col(key).isNotNull() & F.col(time).isNotNull())
              .groupBy(key, time)
              .agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(v) for v in present]))
    spans = merged.groupBy(key).agg(F.min(time).alias("_first"), F.max(time).alias("_last"))
    grid = spans.select(key, F.explode(F.sequence(
        "_first", "_last", F.expr("INTERVAL 7 DAYS"))).alias(time))
    types = dict(weekly.dtypes)
    filled = grid.join(merged, [key, time], "left")
    return filled.select(time, key, *[
        F.coalesce(F.col(v), F.lit(0)).cast(types[v]).alias(v) for v in present])


def series_profile(series: DataFrame, key: str = "category_id", value: str = "units_sold",
                   time: str = "order_week", k: float = 3.0, min_n: int = 20) -> DataFrame:
    """Every diagnostic statistic of every series in one grouped pass.

    Window columns (population spread, quartiles, position) are computed per
    series first; the grouped aggregate that follows reuses that partitioning.
    """
    v = F.col(value)
    whole = Window.partitionBy(key)
    ordered = Window.partitionBy(key).orderBy(time)
    rows = (series.where(v.isNotNull()).select(
        key, v.alias("v"),
        F.avg(v).over(whole).alias("_mean"),
        F.stddev_pop(v).over(whole).alias("_sd_pop"),
        F.percentile(v, F.lit(0.25)).over(whole).alias("_q1"),
        F.percentile(v, F.lit(0.75)).over(whole).alias("_q3"),
        F.row_number().over(ordered).alias("_pos"),
        F.count(F.lit(1)).over(whole).alias("_n")))
    x = F.col("v")
    iqr = F.col("_q3") - F.col("_q1")
    z_out = (F.col("_sd_pop") > 0) & (F.abs((x - F.col("_mean")) / F.col("_sd_pop")) > k)
    iqr_out = (x < F.col("_q1") - 1.5 * iqr) | (x > F.col("_q3") + 1.5 * iqr)
    first = F.col("_pos") <= F.floor(F.col("_n") / 2)
    g = rows.groupBy(key).agg(
        F.count(x).alias("n_weeks"),
        F.avg(x).alias("mean"),
        F.median(x).alias("median"),
        F.stddev_samp(x).alias("std"),
        F.min(x).cast("double").alias("min"),
        F.max(x).cast("double").alias("max"),
        F.count_if(x == 0).alias("zero_weeks"),
        F.count_if(z_out).alias("z_outliers"),
        F.count_if(iqr_out).alias("iqr_outliers"),
        F.avg(F.when(first, x)).alias("_m1"),
        F.avg(F.when(~first, x)).alias("_m2"),
        F.var_samp(F.when(first, x)).alias("_v1"),
        F.var_samp(F.when(~first, x)).alias("_v2"),
        F.count_if(first).alias("_n1"),
        F.count_if(~first).alias("_n2"))
    n = F.col("n_weeks")
    m1, m2, v1, v2 = F.col("_m1"), F.col("_m2"), F.col("_v1"), F.col("_v2")
    se2 = v1 / F.col("_n1") + v2 / F.col("_n2")
    t = (m2 - m1) / F.sqrt(se2)
    dof = se2 * se2 / ((v1 / F.col("_n1")) ** 2 / (F.col("_n1") - 1)
                       + (v2 / F.col("_n2")) ** 2 / (F.col("_n2") - 1))
    p = (F.when(se2 == 0, F.when(m1 != m2, F.lit(0.0)))
         .otherwise(student_two_sided_p(t, dof)))
    enough = n >= min_n
    mean, std = F.col("mean"), F.col("std")
    cv = F.when(std.isNull(), F.lit(None)).when(mean == 0, F.lit(float("inf"))).otherwise(std / mean)
    return g.select(
        key, "n_weeks", "mean", "median", "std", "min", "max", "zero_weeks",
        (F.col("zero_weeks") * 100.0 / n).alias("zero_pct"),
        cv.cast("double").alias("cv"),
        "z_outliers", "iqr_outliers",
        (F.col("iqr_outliers") * 100.0 / n).alias("iqr_outlier_pct"),
        F.when(enough, m1).alias("first_half_mean"),
        F.when(enough, m2).alias("second_half_mean"),
        F.when(enough, F.try_divide((m2 - m1) * 100, F.nullif(m1, F.lit(0.0))))
        .cast("double").alias("shift_pct"),
        F.when(enough, p).cast("double").alias("p_value"))


def series_stats(series: DataFrame, key: str = "category_id", value: str = "units_sold") -> DataFrame:
    """Length, mean, median, sample std, range and zero weeks of each series."""
    return series_profile(series, key, value).select(
        key, "n_weeks", "mean", "median", "std", "min", "max", "zero_weeks", "zero_pct")


def coefficient_of_variation(series: DataFrame, key: str = "category_id",
                             value: str = "units_sold") -> DataFrame:
    """Sample std over mean; infinity at a zero mean; NULL below two values."""
    return series_profile(series, key, value).select(key, "cv")


def outlier_counts(series: DataFrame, key: str = "category_id", value: str = "units_sold",
                   k: float = 3.0) -> DataFrame:
    """Values beyond k population standard deviations, and beyond 1.5 IQR of a quartile."""
    return series_profile(series, key, value, k=k).select(
        key, "z_outliers", "iqr_outliers", "iqr_outlier_pct")


def structural_break(series: DataFrame, key: str = "category_id", value: str = "units_sold",
                     min_n: int = 20) -> DataFrame:
    """Level shift between the halves of each series, with a two-sided Welch test."""
    return series_profile(series, key, value, min_n=min_n).select(
        key, "first_half_mean", "second_half_mean", "shift_pct", "p_value")


# Diagnosis labels, in the order they are joined.
LABELS = ["SMALL_BASELINE", "HIGH_VOLATILITY", "MANY_OUTLIERS", "STRUCTURAL_BREAK",
          "INTERMITTENT_DEMAND"]


def diagnose(series: DataFrame, key: str = "category_id", value: str = "units_sold",
             small: float = 50, volatile: float = 1.0, outlier_pct: float = 10,
             shift: float = 50, alpha: float = 0.05, intermittent: float = 20) -> DataFrame:
    """One row per series with every statistic and its comma-joined diagnosis labels.

    A test on a NULL value fails; with no label the diagnosis is 'BENIGN'.
    """
    prof = series_profile(series, key, value)
    tests = [
        F.col("mean") < small,
        F.col("cv") > volatile,
        F.col("iqr_outlier_pct") > outlier_pct,
        (F.abs(F.col("shift_pct")) > shift) & (F.col("p_value") < alpha),
        F.col("zero_pct") > intermittent,
    ]
    labels = F.concat_ws(",", *[F.when(F.coalesce(t, F.lit(False)), F.lit(name))
                                for t, name in zip(tests, LABELS)])
    return prof.select(
        key, "n_weeks", "mean", "median", "std", "min", "max", "zero_weeks", "zero_pct", "cv",
        "z_outliers", "iqr_outliers", "iqr_outlier_pct",
        F.col("first_half_mean").alias("struct_first_half_mean"),
        F.col("second_half_mean").alias("struct_second_half_mean"),
        F.col("shift_pct").alias("struct_shift_pct"),
        F.col("p_value").alias("struct_p_value"),
        F.when(labels == "", F.lit("BENIGN")).otherwise(labels).alias("diagnoses"))
