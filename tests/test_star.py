"""The star schema: customers and staff, late master data, and reports by customer and salesperson.

All rows below are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import forecast, people
from salesmart.plans.star import StarWarehouse
from salesmart.session import new_run_dir
from salesmart.sources.extracts import Extracts
from tests.extracts import money, ts, write_extract
from tests.oracle import data_dir, normalised

PLACE = (9, "Old Road 1", "Quay", "111", "QQ", None)
NEAR = (3, "Low Street 2", "Avel", "222", "AA", "AV")


@pytest.fixture(scope="module")
def made_up(spark):
    day = ts(1990, 1, 1)
    orders = [(200, " abcde", 1, ts(2023, 1, 5), day, None, 1, money(1), "s", "c", "n"),
              (201, "ABCDE ", 1, ts(2023, 8, 5), day, None, 1, money(1), "s", "c", "n"),
              (202, "GONE", 2, ts(2022, 3, 5), day, None, 1, money(1), "s", "c", "n"),
              (203, None, 1, ts(2023, 3, 5), day, None, 1, money(1), "s", "c", "n"),
              (204, "ABCDE", 1, ts(2023, 1, 9), day, None, 1, money(1), "s", "c", "n")]
    return write_extract(spark, {
        "nw_orders": orders,
        "nw_order_details": [(200, 1, money(3), 5, 0.0), (200, 2, money(2), None, 0.0), (201, 1, money(3), 1, 0.0), (202, 1, money(4), 2, 0.0),
                             (203, 1, money(3), 7, 0.0)],
        "aw_order_header": [(100, 1, ts(2023, 5, 1), ts(2023, 5, 9), None, 5, True, 7, 11, 1, money(1), None, ts(2023, 5, 2))],
        "aw_order_detail": [(100, 1, None, 2, 1, 1, money(10), money(0), ts(2023, 5, 1))],
        "aw_customer": [(7, None, 70, "Made-up Store", 11), (8, 12, None, None, None), (9, 13, None, None, None), (10, None, None, None, None)],
        "aw_person": [(11, True, "Seller", "F", day, day, ["9", "10"], [PLACE, NEAR]), (12, False, None, None, None, None, [], [NEAR]),
                      (13, False, None, None, None, None, None, None), (14, True, "", "M", day, None, ["1"], [NEAR]),
                      (15, True, "Clerk", "M", day, day, ["1"], [PLACE])],
        "flat_customer": [("ABCDE", "NW", "First", "a", "b", "c", "d", "1"), ("abcde", "NW", "Second", "a", "b", "c", "d", "1")],
        "flat_employee": [(1, "NW", "Boss", None, day, day, "", "", "Land"), (2, "NW", "Aide", None, None, day, "x", "y", "Land"),
                          (1, "AC", None, "F", day, day, "x", "QQ", None)],
    })


def test_one_row_for_each_customer_on_file(spark, made_up):
    found = {(r.customer_source, r.customer_id): tuple(r)[1:6] for r in people.customers_on_file(Extracts(spark, made_up)).collect()}
    none = (None,) * 5
    assert found == {("NW", "ABCDE"): ("First", "a", "b", "c", "1"), ("AW", "7"): ("Made-up Store", "Low Street 2", "Avel", "222", "10"),
                     ("AW", "8"): none, ("AW", "9"): none, ("AW", "10"): none}


def test_staff_without_a_date_or_country_are_refused(spark, made_up):
    staff = people.staff_on_file(Extracts(spark, made_up))
    assert {(r.employee_source, r.employee_employeeid, r.employee_title, r.employee_city, r.employee_country) for r in people.accepted_staff(staff).collect()} == {
        ("AW", 11, "Seller", "Avel", "AV"), ("NW", 1, "Boss", None, "Land")}
    assert {tuple(r) for r in people.refused_staff(staff).collect()} == {
        ("AW", 14, "missing_hire_date"), ("AW", 15, "missing_country"), ("NW", 2, "missing_birth_date"), ("AC", 1, "missing_country")}


def test_sales_go_to_customers_however_their_id_is_typed(spark, made_up):
    found = {(r.source, r.customer_id): (r.company_name, r.orders, r.units, float(r.revenue)) for r in jobs.customer_sales_job(spark, made_up).collect()}
    assert found == {("NW", "ABCDE"): ("First", 3, 6, 18.0), ("NW", "GONE"): (None, 1, 2, 8.0), ("AW", "7"): ("Made-up Store", 1, 2, 20.0),
                     ("AW", "8"): (None, 0, 0, 0.0), ("AW", "9"): (None, 0, 0, 0.0), ("AW", "10"): (None, 0, 0, 0.0)}


def test_cohorts_follow_customers_through_quarters(spark, made_up):
    found = {(r.source, str(r.cohort), r.quarters_later): (r.customers, r.retention, float(r.revenue)) for r in jobs.customer_cohorts_job(spark, made_up).collect()}
    assert found == {("NW", "2023-01-01", 0): (1, 1.0, 15.0), ("NW", "2023-01-01", 2): (1, 1.0, 3.0), ("NW", "2022-01-01", 0): (1, 1.0, 8.0),
                     ("AW", "2023-04-01", 0): (1, 1.0, 20.0)}


def test_a_second_load_stores_nothing_and_counts_the_same(spark):
    rows = {(r.run, r.table_name): (r.inserted, r.skipped, r.rejected) for r in jobs.load_star_warehouse_job(spark, data_dir("odd")).collect()}
    assert {name for _, name in rows} == {"product", "customer", "employee", "date_table", "order_details"}
    for (run, name), (inserted, skipped, rejected) in rows.items():
        first = rows[1, name]
        assert (inserted, skipped, rejected) == (first if run == 1 else (0, first[0], first[2]))
        assert first[0] > 0 and first[1] == 0


def test_late_master_data_gives_the_same_warehouse_as_one_load(spark):
    source = data_dir("sf0.001")
    late = jobs.late_master_data_job(spark, source)
    wh = StarWarehouse(spark, source, new_run_dir(spark, "test-star"))
    wh.load()
    once = wh.table("order_details")
    for table, name in {"product": "product_name", "customer": "customer_company_name", "employee": "employee_country"}.items():
        once = once.join(wh.table(table).select(f"{table}_sk", name), f"{table}_sk", "left")
    once = once.withColumnRenamed("customer_company_name", "company_name")
    plain = [c for c in late.columns if not c.endswith("_sk")]
    keyed = [F.col(c).isNull().alias(c) for c in ("product_sk", "customer_sk", "employee_sk")]
    assert normalised(late.select(*plain, *keyed).collect()) == normalised(once.select(*plain, *keyed).collect())
    assert sorted(r[0] for r in late.select("order_details_sk").collect()) == list(range(1, once.count() + 1))
    assert late.filter("source = 'NW' and order_date < '2023-01-01' and product_sk is not null").count() > 0


def test_a_small_load_reads_no_part_of_the_fact_that_it_does_not_concern(spark, made_up, monkeypatch):
    source, root = data_dir("sf0.001"), new_run_dir(spark, "test-small")
    StarWarehouse(spark, source, root).load()
    src = Extracts(spark, source)
    highest = src.nw_orders.agg(F.max("OrderID")).first()[0]
    new = src.nw_orders.limit(3).withColumn("OrderID", F.lit(highest) + F.monotonically_increasing_id() % 3 + 1)
    empty = {name: getattr(src, name).limit(0) for name in ("aw_order_header", "aw_order_detail", "ac_sales_order", "ac_sales_order_item")}
    wh = StarWarehouse(spark, source, root, tables={"nw_orders": new, **empty})
    old = set(wh.store.parts("order_details"))
    read = []
    for method in ("read", "read_part"):
        kept = getattr(wh.store, method)
        monkeypatch.setattr(wh.store, method, lambda name, part=None, kept=kept: read.append((name, part)) or kept(name, part))
    counts = {c.table_name: c for c in wh.load()}
    assert counts["order_details"].inserted >= 1 and set(wh.store.parts("order_details")) > old
    parts = {p for name, part in read if name in ("order_lines", "order_details") for p in (part if isinstance(part, list) else [part])}
    assert None not in parts and not parts & old


def test_later_sales_change_no_forecast(spark):
    rows = [("NW", p, year * 12 + m, 10 * p + year - 2020 + m) for p in (1, 2, 3) for year in (2021, 2022, 2023) for m in range(12)]
    later = [("NW", 1, 2024 * 12 + 3, 500), ("NW", 8, 2024 * 12, 9), ("AC", 1, 2024 * 12, 9)]
    columns = "source string, productid long, month int, quantity long"
    one, two = (forecast.demand_forecast(spark.createDataFrame(r, columns), 2024).collect() for r in (rows, rows + later))
    assert len(one) == len(two) == 36
    assert {(r.productid, r.month): r.forecast_quantity for r in one} == {(r.productid, r.month): r.forecast_quantity for r in two}
    assert {(r.productid, r.month): r.actual_quantity for r in two if r.actual_quantity} == {(1, 4): 500}
    assert all(r.forecast_quantity >= 0 and r.last_year_quantity == 10 * r.productid + 3 + r.month - 1 for r in two)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecasts_beat_last_years_figures(spark, scale):
    error = jobs.demand_forecast_job(spark, data_dir(scale)).agg(F.sum(F.abs(F.col("forecast_quantity") - F.col("actual_quantity"))),
                                                                F.sum(F.abs(F.col("last_year_quantity") - F.col("actual_quantity")))).first()
    assert error[0] < error[1]
