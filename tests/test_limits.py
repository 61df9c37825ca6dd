"""Rows that are refused, tiny splits, and counts beyond a bigint's square."""

import datetime as dt

import pytest

from salesmart.operators.sampling import flag_test_rows
from salesmart.plans.baskets import association_rules
from salesmart.plans.customers import CUSTOMER_COLUMNS, one_customer_per_key, refused_customers
from salesmart.plans.employees import EMPLOYEE_COLUMNS, accepted_employees, refused_employees
from salesmart.plans.segments import segment


def test_every_employee_is_accepted_or_refused(spark):
    day = dt.date(2020, 1, 1)
    types = ", ".join(f"{c} {'bigint' if c.endswith('employeeid') else 'date' if c.endswith('date') else 'string'}" for c in EMPLOYEE_COLUMNS)
    made_up = [(1, day, day), (None, day, day), (2, None, day), (3, day, None)]
    rows = [tuple({"employee_employeeid": i, "employee_hiredate": h, "employee_birthdate": b, "employee_source": "NW"}.get(c)
                  for c in EMPLOYEE_COLUMNS) for i, h, b in made_up]
    staff = spark.createDataFrame(rows, types)
    assert accepted_employees(staff).count() == 1
    assert sorted(r.reason for r in refused_employees(staff).collect()) == [
        "missing_birth_date", "missing_employee_id", "missing_hire_date"]


def test_customers_without_an_id_are_refused(spark):
    rows = [tuple({"customer_id": i, "customer_source": "AC"}.get(c) for c in CUSTOMER_COLUMNS) for i in ("7", None)]
    customers = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS))
    assert one_customer_per_key(customers).count() == 1
    assert [r.reason for r in refused_customers(customers).collect()] == ["missing_customer_id"]


@pytest.mark.parametrize("n", [2, 3, 5, 10])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_no_side_of_a_small_split_is_empty(spark, n, seed):
    flags = {r.is_test for r in flag_test_rows(spark.range(n), ["id"], seed, 0.2).collect()}
    assert flags == {True, False}


def test_rules_over_a_trillion_baskets(spark):
    n = 10**12
    sets = spark.createDataFrame([(["a"], n // 2, 0.5), (["b"], n // 2, 0.5), (["a", "b"], n // 3, 1 / 3)],
                                 "items array<string>, baskets bigint, support double")
    rules = association_rules(sets, n).collect()
    assert len(rules) == 2
    assert rules[0].confidence == pytest.approx(2 / 3) and rules[0].lift == pytest.approx(4 / 3)


def test_segments_converge_after_a_short_first_fit(spark):
    points = spark.range(400).selectExpr("id", "cast(pow(id, 1.5) as double) x", "cast(id % 7 as double) y")
    found = segment(points, ["x", "y"], k=5, passes=1)
    for r in found.assignments.collect():
        far = [(r.x - a) ** 2 + (r.y - b) ** 2 for a, b in found.centres]
        assert far[r.cluster] <= min(far) * (1 + 1e-6)
