"""Tests for approximate aggregates against exact results, and models against holdout data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from seatledger.models.demand import forecast_route_demand
from seatledger.models.logistic import fit_logistic_regression
from seatledger.models.risks import predict_no_show_risk, predict_unseated_risk
from seatledger.queries import audits_sql, estimates, inputs, seating_sql
from seatledger.queries.bookings_sql import WITH_BOOKINGS
from seatledger.queries.estimates import CUTOFF_DATE
from seatledger.sources.dataset import read_tables
from tests.brute_force import area_under_roc
from tests.helpers import assert_rows, collect_records


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_route_travellers_within_tolerance(spark, dataset):
    exact = dataset.sql("""SELECT source, dest, count(*) AS requests,
            count(DISTINCT (firstname, lastname, address)) AS travellers
        FROM booking_requests WHERE source || dest || firstname || lastname || address IS NOT NULL
        GROUP BY ALL""")
    result = estimates.approx_route_travellers(spark, dataset.folder)
    assert_rows(result.drop("travellers"), exact)
    expected = {(row["source"], row["dest"]): row["travellers"] for row in exact}
    assert all(
        is_within_tolerance(r["travellers"], expected[r["source"], r["dest"]])
        for r in collect_records(result)
    )


def test_approx_column_cardinality_within_tolerance(spark, dataset, many_partitions):
    exact = {row["column_name"]: row for row in dataset.sql(audits_sql.DATASET_PROFILE)}
    result = collect_records(estimates.approx_column_cardinality(spark, dataset.folder))
    assert sorted(row["column_name"] for row in result) == sorted(exact)
    for row in result:
        expected = exact[row["column_name"]]
        assert row["filled_rows"] == expected["n_rows"] - expected["null_rows"]
        assert is_within_tolerance(row["distinct_values"], expected["distinct_values"])


def test_approx_check_in_quantiles_within_tolerance(spark, dataset):
    classes = dataset.sql(
        """SELECT class, list(floor(epoch(travel_date - check_in_date))) AS leads FROM check_in
        WHERE travel_date - check_in_date IS NOT NULL GROUP BY class"""
    )
    leads_by_class = {row["class"]: row["leads"] for row in classes}
    result = collect_records(estimates.approx_check_in_quantiles(spark, dataset.folder))
    assert len(result) == 4 * len(leads_by_class)
    for row in result:
        leads, lead = leads_by_class[row["class"]], row["lead_seconds"]
        assert row["n_rows"] == len(leads) and lead in leads
        assert (
            100 * sum(other <= lead for other in leads) / len(leads) >= row["pct"] - 0.5
        )
        assert (
            100 * sum(other < lead for other in leads) / len(leads) <= row["pct"] + 0.5
        )


def test_heavy_hitter_flights_match_exact_counts(spark, dataset, many_partitions):
    exact = dataset.sql(
        f"""{WITH_BOOKINGS} SELECT source, dest, travel_date, count(*) AS bookings FROM bookings
        GROUP BY ALL HAVING 500 * count(*) >= (SELECT count(*) FROM bookings)"""
    )
    assert_rows(estimates.approx_heavy_flights(spark, dataset.folder), exact)


def test_forecast_outperforms_route_daily_average_baseline(spark, sample):
    days = sample.sql(
        f"""{WITH_BOOKINGS}, past AS (FROM bookings WHERE travel_date < '{CUTOFF_DATE}')
        SELECT *, (
            SELECT count(*) FROM bookings b
            WHERE (b.source, b.dest, b.travel_date::DATE) = (r.source, r.dest, travel_day)
        ) AS actual
        FROM (
            SELECT source, dest, DATE '{CUTOFF_DATE}' + unnest(range(7))::INT AS travel_day,
                count(*) / (SELECT count(DISTINCT travel_date::DATE) FROM past) AS average
            FROM past GROUP BY source, dest
        ) r"""
    )
    result = estimates.route_demand_forecast(spark, sample.folder)
    assert_rows(result.drop("forecast"), days)
    error = sum(abs(row["forecast"] - row["actual"]) for row in collect_records(result))
    assert error <= 0.4 * sum(abs(day["average"] - day["actual"]) for day in days)


def test_forecast_has_no_leakage_from_holdout_week(spark, awkward):
    bookings = inputs.bookings(spark, awkward.folder)
    expected_df = forecast_route_demand(
        bookings.filter(col("travel_date") < CUTOFF_DATE), CUTOFF_DATE
    )
    assert_rows(
        forecast_route_demand(bookings, CUTOFF_DATE).drop("actual"),
        collect_records(expected_df),
    )


def test_forecast_uses_full_history_unless_lookback_is_set(spark):
    bookings = spark.range(1, 13).selectExpr(
        "'EWR' AS source",
        "'LAX' AS dest",
        f"TIMESTAMP_NTZ '{CUTOFF_DATE}' - make_dt_interval(int(7 * id)) AS travel_date",
        "explode(sequence(1, if(id > 5, 6, 1)))",
    )
    for weeks, expected in ((None, 4.0), (5, 1.0)):
        forecast = (
            forecast_route_demand(bookings, CUTOFF_DATE, weeks)
            .orderBy("travel_day")
            .first()
        )
        assert forecast.forecast == expected


def test_logistic_regression_caps_group_weight(spark):
    train_df = spark.range(100).selectExpr("true AS outcome", "1 AS party")
    for max_weight, expected in ((8, 9 / 10), (float("inf"), 101 / 102)):
        probability = fit_logistic_regression(
            train_df, "outcome", {"one": "1"}, ["party"], max_weight
        )
        assert train_df.select(probability).first()[0] == pytest.approx(expected)


def test_unseated_risk_meets_auc_threshold_on_holdout(spark, sample):
    outcomes = sample.sql(
        f"""SELECT row_ord, granted < npass AS is_short FROM ({seating_sql.SEATS_GRANTED})
        WHERE npass > 0 AND travel_date >= '{CUTOFF_DATE}'"""
    )
    result = estimates.unseated_risk_model(spark, sample.folder)
    assert_rows(result.drop("risk"), outcomes)
    assert area_under_roc(result.select("risk", "is_short").collect()) >= 0.85


def test_unseated_risk_has_no_leakage_from_other_future_bookings(spark, awkward):
    bookings = inputs.bookings(spark, awkward.folder)
    subset_df = bookings.filter(
        (col("travel_date") < CUTOFF_DATE) | (col("firstname") == "Ada")
    )
    risks = dict(
        predict_unseated_risk(bookings, CUTOFF_DATE).select("row_ord", "risk").collect()
    )
    subset_risks = dict(
        predict_unseated_risk(subset_df, CUTOFF_DATE)
        .select("row_ord", "risk")
        .collect()
    )
    assert 0 < len(subset_risks) < len(risks)
    assert all(0 <= risk <= 1 for risk in risks.values())
    assert subset_risks == pytest.approx(
        {row_ord: risks[row_ord] for row_ord in subset_risks}, abs=1e-6
    )


def test_no_show_risk_meets_auc_threshold_on_holdout(spark, sample):
    outcomes = sample.sql(f"""SELECT res_id, count(check_in_id) = 0 AS no_show
        FROM reservations r LEFT JOIN check_in USING (flight_id, passenger_id, seat_num)
        WHERE flight_id || passenger_id || seat_num IS NOT NULL AND r.travel_date >= '{CUTOFF_DATE}'
        GROUP BY res_id""")
    result = estimates.no_show_model(spark, sample.folder)
    assert_rows(result.drop("risk"), outcomes)
    assert area_under_roc(result.select("risk", "no_show").collect()) >= 0.65


def test_no_show_model_is_robust_to_oversized_booking(spark, sample):
    reservations, passenger, check_ins = read_tables(
        spark, sample.folder, "reservations", "passenger", "check_in"
    )
    low_risk_id = (
        passenger.filter("age > 65 AND npass > 4").agg(F.min("passenger_id")).first()[0]
    )
    no_shows = spark.range(-6_000, 0).selectExpr(
        "id",
        "'F0'",
        f"{low_risk_id}L",
        "'economy'",
        "TIMESTAMP_NTZ '2100-01-01'",
        "'E1'",
    )
    result = predict_no_show_risk(
        reservations.union(no_shows), passenger, check_ins, CUTOFF_DATE
    )
    assert area_under_roc(result.select("risk", "no_show").collect()) >= 0.65


@pytest.mark.parametrize(
    "cutoff", [CUTOFF_DATE, "1900-01-01"], ids=["odd rows", "nothing to learn"]
)
def test_no_show_risk_is_always_a_probability(spark, awkward, cutoff):
    tables = read_tables(spark, awkward.folder, "reservations", "passenger", "check_in")
    risks = [
        row["risk"] for row in collect_records(predict_no_show_risk(*tables, cutoff))
    ]
    assert risks and all(0 <= risk <= 1 for risk in risks)
