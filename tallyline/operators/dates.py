"""Date operators: date ranges, trailing windows and date-to-period matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyline.functions.money import zero_if_null
from tallyline.operators.firsts import ROW_ORDER_COLUMN
from tallyline.operators.lookup import lookup


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per day from `start` to `end`, inclusive, in a column named `date`."""
    return F.explode(F.sequence(start, end)).alias("date")


def fill_missing_dates(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add a zero-filled row for each missing day between a key's first and last `date`."""
    day_before_next = F.date_sub(
        F.lead("date").over(Window.partitionBy(*keys).orderBy("date")), 1
    )
    date_ranges = daily.withColumn(
        "_until", F.coalesce(day_before_next, "date")
    ).withColumnRenamed("date", "_from")
    measures = [name for name in daily.columns if name not in (*keys, "date")]
    filled_measures = [
        zero_if_null(F.expr(f"IF(date = _from, {name}, NULL)")).alias(name)
        for name in measures
    ]
    return date_ranges.select("*", explode_date_range("_from", "_until")).select(
        *keys, "date", *filled_measures
    )


def trailing_days_window(
    keys: Sequence[str], days: int, *, day: str = "date", ending: int = 0
) -> WindowSpec:
    """Return a window of `days` calendar days ending `ending` days after the row's date. Expects daily grain."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(day))
        .rangeBetween(ending - days + 1, ending)
    )


def filter_valid_periods(periods: DataFrame) -> DataFrame:
    """Keep periods that cover at least one day: both bounds are non-null and in order."""
    return periods.filter("start_date <= end_date")


def explode_period_dates(periods: DataFrame) -> DataFrame:
    """Return one row per `date` covered by any period, with `in_period` set to true."""
    return (
        filter_valid_periods(periods)
        .select(
            explode_date_range("start_date", "end_date"), F.lit(True).alias("in_period")
        )
        .distinct()
    )


def tag_period(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Add `period`, a struct of the first row in `periods` that covers the row's `date`, or null.

    A range join would run as a nested loop join. Instead, periods are bucketed by each month they
    overlap, and each row is checked only against the periods in its month.
    """
    months = F.sequence(
        F.trunc("start_date", "month"), "end_date", F.expr("INTERVAL 1 MONTH")
    )
    period = F.struct(
        ROW_ORDER_COLUMN,
        *(name for name in periods.columns if name != ROW_ORDER_COLUMN),
    )
    periods_by_month = (
        filter_valid_periods(periods)
        .select(F.explode(months).alias("_month"), period.alias("_period"))
        .groupBy("_month")
        .agg(F.sort_array(F.collect_list("_period")).alias("_periods"))
    )
    joined = lookup(
        df.withColumn("_month", F.trunc("date", "month")), periods_by_month, "_month"
    )
    first_match = F.expr(
        "get(filter(_periods, p -> date BETWEEN p.start_date AND p.end_date), 0)"
    )
    return joined.withColumn("period", first_match).drop("_month", "_periods")
