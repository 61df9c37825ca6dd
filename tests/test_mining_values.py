"""Demand and season models on rows whose results can be worked out by hand. All rows are made up."""

import pytest

from salesmart.plans import demand, seasons
from salesmart.plans.employees import StaffSources, employee_geography
from tests.extracts import money, ts

LINE = ("order_date timestamp_ntz, product_quantity long, product_listprice decimal(19,4), product_sk long, "
        "employee_employeeid long, customer_id string")
PREDICTED = "product_sk long, order_month int, product_quantity long, is_test boolean, predicted_quantity double"


def test_monthly_features_pool_years_and_leave_out_incomplete_lines(spark):
    rows = [(ts(2021, 3, 1), 2, money(5), 1, 1, "a"), (ts(2022, 3, 9), 3, money(1), 1, 1, "a"), (ts(2022, 4, 9), 1, money(1), 1, 1, "a")]
    for column in range(6):  # one line for each column that may be missing
        rows.append(tuple(None if i == column else v for i, v in enumerate(rows[0])))
    found = demand.monthly_product_features(spark.createDataFrame(rows, LINE)).collect()
    assert {tuple(r) for r in found} == {(1, 3, 5, money("13.0000")), (1, 4, 1, money("1.0000"))}


def test_correlation_of_a_constant_column_is_null(spark):
    rows = spark.createDataFrame([(7, 1, 1, money(4)), (7, 2, 2, money(2)), (7, 3, 3, money(0))],
                                 "product_sk long, order_month int, product_quantity long, total_price decimal(38,4)")
    found = {r.feature: r.correlation for r in demand.target_correlation(rows).collect()}
    assert found["product_sk"] is None
    assert (found["order_month"], found["product_quantity"], found["total_price"]) == pytest.approx((1, 1, -1))


def test_error_and_r_squared_of_given_predictions(spark):
    rows = [(1, 1, 2, True, 3.0), (1, 2, 4, True, 4.0), (1, 3, 6, True, 4.0), (1, 4, 100, False, 0.0)]
    [r] = demand.regression_metrics(spark.createDataFrame(rows, PREDICTED)).collect()
    # Squared errors 1, 0 and 4; squared distances from the mean 4, 0 and 4.
    assert (r.mse, r.r2, r.test_rows) == pytest.approx((5 / 3, 1 - 5 / 8, 3))


def test_the_chart_shows_the_five_smallest_keys(spark):
    rows = spark.createDataFrame([(sk, 1, sk * 10, False, float(sk)) for sk in (9, 2, 7, 4, 3, 8, 5)], PREDICTED)
    found = {tuple(r) for r in demand.actual_vs_predicted(rows, rows).collect()}
    assert found == {(sk, 1, sk * 10, float(sk)) for sk in (2, 3, 4, 5, 7)}


def test_season_predictions_and_their_matrix(spark):
    train = [(n, season, code, weight, False) for n, (season, code, weight) in enumerate([(1, 0, 9), (1, 1, 2), (2, 0, 9), (3, 1, 9), (4, 1, 9)])]
    test = [(10, 1, 0, 1, True), (11, 1, 1, 5, True), (12, 4, 1, 1, True), (13, 4, 1, 1, True)]
    split = spark.createDataFrame(train + test, "order_id long, season int, category_code int, weight long, is_test boolean")
    predictions = seasons.category_predictions(seasons.fit_season_tree(split), split)
    assert {tuple(r) for r in predictions.collect()} == {(10, 1, 0, 0), (11, 1, 1, 0), (12, 4, 1, 1), (13, 4, 1, 1)}
    matrix = {(r.actual_code, r.predicted_code): r.rows for r in seasons.confusion_matrix(spark, predictions).collect()}
    assert matrix == {(0, 0): 1, (0, 1): 0, (1, 0): 1, (1, 1): 2}


def test_staff_without_a_known_address_or_state_drop_out(spark):
    day = ts(1990, 1, 1)

    def table(rows, ddl):
        return spark.createDataFrame(rows, ddl)

    src = StaffSources(
        table([(1, "Quay", "AA", day, "F", day), (2, "Quay", "ZZ", day, "F", day)],
              "emp_ID long, city string, state string, start_date timestamp_ntz, sex string, birth_date timestamp_ntz"),
        table([("AA", "Avalonia")], "state_id string, country string"),
        table([(n, "Clerk", day, "M", day) for n in (5, 6, 7, 8)],
              "BusinessEntityID long, JobTitle string, BirthDate timestamp_ntz, Gender string, HireDate timestamp_ntz"),
        table([(5, 50), (6, 60), (7, 99)], "BusinessEntityID long, AddressID long"),
        table([(50, "Port", "P1"), (60, "Port", "P9")], "AddressID long, City string, StateProvinceID string"),
        table([("P1", "BR")], "StateProvinceID string, CountryRegionCode string"),
        table([], "EmployeeID long, Title string, HireDate timestamp_ntz, City string, Region string, Country string, BirthDate timestamp_ntz"))
    assert {(r.source, r.employeeid, r.city, r.country) for r in employee_geography(src).collect()} == {
        ("AC", 1, "Quay", "Avalonia"), ("AW", 5, "Port", "BR")}
