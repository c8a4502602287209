"""Queries for sketch-based approximations, forecasts and risk scores."""

from pyspark.sql import DataFrame, SparkSession

from seatledger.models import demand, risks
from seatledger.operators import sketches
from seatledger.queries import inputs
from seatledger.sources.dataset import read_table, read_tables

# Train/test split: models train on travel before this date and score travel on or after it.
CUTOFF_DATE = "2100-01-25"


def approx_route_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct travellers requesting each route."""
    return sketches.estimate_route_travellers(
        read_table(spark, data_dir, "booking_requests")
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each column in the wide table."""
    return sketches.estimate_column_cardinality(
        read_table(spark, data_dir, "wide_seats")
    )


def approx_check_in_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate check-in lead time quantiles per cabin."""
    return sketches.estimate_check_in_lead_quantiles(
        read_table(spark, data_dir, "check_in")
    )


def approx_heavy_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter flights that each account for at least 0.2% of all bookings."""
    return sketches.find_heavy_hitter_flights(
        inputs.bookings(spark, data_dir), share=0.002
    )


def route_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one week of daily bookings per route from the preceding weeks."""
    return demand.forecast_route_demand(inputs.bookings(spark, data_dir), CUTOFF_DATE)


def unseated_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a request will not be allocated all its seats."""
    return risks.predict_unseated_risk(inputs.bookings(spark, data_dir), CUTOFF_DATE)


def no_show_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a sold seat will have no check-in."""
    tables = read_tables(spark, data_dir, "reservations", "passenger", "check_in")
    return risks.predict_no_show_risk(*tables, CUTOFF_DATE)
