"""A forecast of each route's daily bookings for the coming week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, expr, size

from seatledger.functions.temporal import (
    TimestampLike,
    to_calendar_date,
    timestamp_literal,
)
from seatledger.schemas import ROUTE_KEY


def forecast_route_demand(
    bookings: DataFrame, first_day: TimestampLike, lookback_weeks: int | None = None
) -> DataFrame:
    """Forecast daily bookings for the seven days from ``first_day``, for each route with history.

    Routes follow a weekly schedule, so each forecast is the mean for the same weekday over all
    earlier weeks in which the route had bookings, or over the last ``lookback_weeks`` of them.
    With more than two weeks, the highest and lowest counts are trimmed so that a one-off spike does
    not skew the forecast. ``actual`` is included for comparison only.
    """
    start_date = to_calendar_date(timestamp_literal(first_day))
    daily_counts_df = (
        bookings.select(
            *ROUTE_KEY,
            datediff(to_calendar_date(col("travel_date")), start_date).alias("day"),
        )
        .filter("day < 7")
        .groupBy(*ROUTE_KEY, "day")
        .count()
    )
    weeks_back = expr("array_sort(collect_set(if(day < 0, int(ceil(-day / 7)), NULL)))")
    route_history_df = daily_counts_df.groupBy(*ROUTE_KEY).agg(
        expr("map_from_entries(collect_list(struct(day, count))) AS by_day"),
        (
            F.slice(weeks_back, 1, lookback_weeks) if lookback_weeks else weeks_back
        ).alias("weeks_back"),
    )
    weekday_counts_sql = (
        "transform(weeks_back, back -> coalesce(by_day[day - 7 * back], 0))"
    )
    return (
        route_history_df.withColumn("weeks", size("weeks_back"))
        .filter("weeks > 0")
        .selectExpr("*", "explode(sequence(0, 6)) AS day")
        .selectExpr("*", f"array_sort({weekday_counts_sql}) AS past")
        .selectExpr("*", "if(weeks > 2, slice(past, 2, weeks - 2), past) AS typical")
        .select(
            *ROUTE_KEY,
            date_add(start_date, col("day")).alias("travel_day"),
            expr("coalesce(by_day[day], 0) AS actual"),
            expr(
                "aggregate(typical, 0D, (total, n) -> total + n) / size(typical) AS forecast"
            ),
        )
    )
