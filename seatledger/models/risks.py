"""Risk models. Each trains on travel before a cutoff and scores travel at or after it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, extract, lit, struct, when

from seatledger.cabins import STANDARD_LAYOUT, Layout
from seatledger.functions.temporal import (
    TimestampLike,
    timestamp_literal,
    time_since_midnight,
)
from seatledger.models.logistic import MAX_WEIGHT_PER_GROUP, fit_logistic_regression
from seatledger.operators.allocation import (
    BY_BOOKING_TIME,
    find_first_unfulfilled_bookings,
)
from seatledger.operators.joins import lookup_join
from seatledger.operators.reports import flag_no_shows
from seatledger.schemas import FLIGHT_KEY, ROUTE_KEY
from seatledger.sources.scratch import materialize

_NO_SHOW_FEATURES = {
    "in_first": "int(class <=> 'first')",
    "in_business": "int(class <=> 'business')",
    "age_unknown": "int(age IS NULL)",
    "age_decade": "least(greatest(age, 0), 90) div 10",
    "party_unknown": "int(npass IS NULL)",
    "party": "ln(least(greatest(npass, 1), 8))",
    "booked_late": "int(coalesce(booking_hour >= 21, false))",
}
_UNSEATED_FEATURES = {
    "slot_unknown": "int(slot_demand IS NULL)",
    "slot_demand": "round(coalesce(slot_demand, weekday_demand, route_demand, 0) * 4)",
    "route_unknown": "int(route_demand IS NULL)",
    "route_demand": "round(coalesce(route_demand, 0) * 2)",
    "booking_hour": "booking_hour",
    "early_hour": "ln(booking_hour + 1)",
    "party": "floor(log2(npass))",
}


def _with_booking_hour(df: DataFrame) -> DataFrame:
    time_of_day = time_since_midnight(col("booking_time"))
    return df.withColumn("booking_hour", extract(lit("HOUR"), time_of_day))


def predict_no_show_risk(
    reservations: DataFrame,
    passenger: DataFrame,
    check_in: DataFrame,
    cutoff: TimestampLike,
    max_weight_per_booking: float = MAX_WEIGHT_PER_GROUP,
) -> DataFrame:
    """Predict the no-show probability of each sold seat from its cabin and booking features.

    A booking's seats with the same features and label count as at most ``max_weight_per_booking``
    examples.
    """
    booking_features_df = _with_booking_hour(passenger).select(
        "passenger_id", "age", "npass", "booking_hour"
    )
    seats_df = flag_no_shows(reservations, check_in).join(
        booking_features_df, "passenger_id", "left"
    )
    is_before_cutoff = col("travel_date") < timestamp_literal(cutoff)
    seats_df = materialize(seats_df.drop("flight_id", "seat_num"))
    risk = fit_logistic_regression(
        seats_df.filter(is_before_cutoff),
        "no_show",
        _NO_SHOW_FEATURES,
        ["passenger_id"],
        max_weight_per_booking,
    )
    return seats_df.filter(~is_before_cutoff).select(
        "res_id", "no_show", risk.alias("risk")
    )


def _with_leave_one_out_demand(flights: DataFrame) -> DataFrame:
    """Return each flight's leave-one-out mean ``past_demand`` at slot, weekday and route level.

    A flight's own demand is excluded to avoid target leakage, as it is unavailable for future
    flights. A route has at most one slot per minute of the week, which bounds each window.
    """
    slot_key = [*ROUTE_KEY, "weekday", "departure"]
    keys_by_level = {"slot": slot_key, "weekday": slot_key[:-1], "route": slot_key[:-2]}
    demand_stats = struct(
        F.sum("past_demand").alias("total"), count("past_demand").alias("known")
    )
    slot_stats_df = (
        flights.groupBy(slot_key)
        .agg(demand_stats.alias("past"))
        .repartition(*ROUTE_KEY)
    )
    for level, partition_cols in keys_by_level.items():
        slot_stats_df = slot_stats_df.withColumns(
            {
                f"{level}_{measure}": F.sum(f"past.{measure}").over(
                    Window.partitionBy(partition_cols)
                )
                for measure in ("total", "known")
            }
        )
    return lookup_join(flights, slot_stats_df, slot_key).selectExpr(
        *FLIGHT_KEY,
        *(
            f"""try_divide(
                {level}_total - coalesce(past_demand, 0),
                {level}_known - int(past_demand IS NOT NULL)) AS {level}_demand"""
            for level in keys_by_level
        ),
    )


def predict_unseated_risk(
    bookings: DataFrame,
    cutoff: TimestampLike,
    layout: Layout = STANDARD_LAYOUT,
    max_weight_per_flight: float = MAX_WEIGHT_PER_GROUP,
) -> DataFrame:
    """Predict the probability that each booking is allocated fewer seats than requested.

    The features are party size, booking time, and historical demand for flights on the same route,
    on the same weekday, and at the same time of day. A flight's bookings with the same features
    and label count as at most ``max_weight_per_flight`` examples.
    """
    is_before_cutoff = col("travel_date") < timestamp_literal(cutoff)
    requests_df = materialize(
        bookings.filter("npass > 0").select(*FLIGHT_KEY, *BY_BOOKING_TIME, "npass")
    )
    flights_df = (
        requests_df.groupBy(*FLIGHT_KEY)
        .agg(expr(f"ln(sum(least(npass, {layout.capacity}))) AS demand"))
        .select(
            *FLIGHT_KEY,
            when(is_before_cutoff, col("demand")).alias("past_demand"),
            expr("weekday(date(travel_date)) AS weekday"),
            expr("hour(travel_date) * 60 + minute(travel_date) AS departure"),
        )
    )
    booking_order = struct(*BY_BOOKING_TIME)
    first_unfulfilled_df = find_first_unfulfilled_bookings(requests_df, layout).select(
        *FLIGHT_KEY, booking_order.alias("first_short")
    )
    flights_df = materialize(
        _with_leave_one_out_demand(flights_df).join(
            first_unfulfilled_df, list(FLIGHT_KEY), "left"
        )
    )
    examples_df = _with_booking_hour(
        requests_df.join(flights_df, list(FLIGHT_KEY))
    ).withColumn("is_short", (booking_order >= col("first_short")).eqNullSafe(True))

    fits_aircraft = col("npass") <= layout.capacity
    train_df = examples_df.filter(is_before_cutoff & fits_aircraft)
    predicted_risk = fit_logistic_regression(
        train_df, "is_short", _UNSEATED_FEATURES, FLIGHT_KEY, max_weight_per_flight
    )
    risk = when(fits_aircraft, predicted_risk).otherwise(1.0)
    return examples_df.filter(~is_before_cutoff).select(
        "row_ord", "is_short", risk.alias("risk")
    )
