"""Orders, products and derived tables that later deliveries change. All rows written here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import baskets, demand, history, refresh, retention, segments
from salesmart.plans.warehouse import Warehouse
from salesmart.session import new_run_dir
from salesmart.sources.extracts import Extracts
from salesmart.sources.store import unrevised
from tests.extracts import money, ts
from tests.oracle import data_dir, normalised

LINE = ("order_id long, product_quantity long, product_listprice decimal(19,4), order_date timestamp_ntz, shipping_date timestamp_ntz, "
        "product_productid long, employee_employeeid long, customer_id string, source string")


def line(order, quantity, source="NW", day=ts(2022, 1, 1), product=1, customer="A"):
    return order, quantity, money(2), day, None, product, None, customer, source


def test_a_product_that_returns_begins_a_new_version(spark):
    tables = history.product_versions(spark, new_run_dir(spark, "test-versions"))
    days = [dt.date(2020, 1, 1), dt.date(2021, 1, 1), dt.date(2022, 1, 1)]
    for day, rows in zip(days, [[(1, "a", 3), (2, None, None)], [(2, None, None)], [(1, "a", 3), (2, None, 4)]]):
        products = spark.createDataFrame([("NW", i, n, money(p)) for i, n, p in rows], "source string, productid long, product_name string, listprice decimal(19,4)")
        history.deliver_products(tables, products, day)
    history.date_lines(tables, spark.createDataFrame(
        [line(1, 5, day=ts(2020, 12, 31, 23)), line(2, 7, day=ts(2021, 1, 1)), line(3, 1, day=ts(2022, 1, 1)), line(4, 9, day=ts(2021, 5, 1), product=2)], LINE))
    found = {(r.productid, r.valid_from, r.valid_to, r.units, int(r.list_value)) for r in history.sales_by_version(tables).collect()}
    assert found == {(1, days[0], days[1], 5, 15), (1, days[2], None, 1, 3), (2, days[0], days[2], 9, 0), (2, days[2], None, 0, 0)}


def test_refreshed_tables_equal_a_rebuild_and_read_no_old_part(spark, monkeypatch):
    source, root = data_dir("sf0.001"), new_run_dir(spark, "test-refresh")
    src, read = Extracts(spark, source), []
    for recent in (False, True):
        tables = {"nw_orders": src.nw_orders.filter((F.col("OrderDate") >= "2023-01-01") == recent),
                  "aw_order_header": src.aw_order_header.filter((F.col("OrderDate") >= "2023-01-01") == recent)}
        wh = Warehouse(spark, source, root, tables=tables)
        wh.load()
        old = set(wh.store.parts("customer_features_by_part"))
        kept = wh.store.read_part
        monkeypatch.setattr(wh.store, "read_part", lambda name, part, kept=kept: read.append((name, part)) or kept(name, part))
        found, lines = refresh.refresh_derived_tables(wh), wh.table("order_details")
        assert not {part for name, part in read if name == "order_details"} & old
        read.clear()
        rebuilt = {"customer_features": segments.customer_features(lines), "monthly_product_features": demand.monthly_product_features(lines),
                   "order_baskets": baskets.order_baskets(lines, wh.table("product"))}
        for name, table in rebuilt.items():
            assert normalised(found[name].select(*table.columns).collect()) == normalised(table.collect())


def test_late_products_leave_what_customers_spent_as_it_is(spark):
    source, root = data_dir("sf0.001"), new_run_dir(spark, "test-late-products")
    src = Extracts(spark, source)
    for products in (src.nw_products.limit(0), src.nw_products):
        wh = Warehouse(spark, source, root, tables={"nw_products": products})
        wh.load()
        found = refresh.refresh_derived_tables(wh)
    parts = wh.store.parts("order_details")
    assert any(part != unrevised(part) for part in parts) and wh.store.parts("order_baskets_by_part") == parts
    assert wh.store.parts("customer_features_by_part") == [unrevised(part) for part in parts]
    lines = wh.table("order_details")
    for name, table in {"customer_features": segments.customer_features(lines), "order_baskets": baskets.order_baskets(lines, wh.table("product"))}.items():
        assert normalised(found[name].select(*table.columns).collect()) == normalised(table.collect())


def test_later_sales_change_no_probability(spark):
    rows = [("NW", str(c), 2020 * 4 + q, 1) for c in range(1, 9) for q in range(0, 16, c)]
    later = [("NW", "1", 2024 * 4, 5), ("NW", "2", 2024 * 4 + 1, 5), ("NW", "new", 2024 * 4, 1)]
    columns = "source string, customer_id string, quarter int, orders long"
    one, two = ({r.customer_id: (r.probability, r.ordered_again) for r in retention.returning_customers(spark.createDataFrame(r, columns), 2024, 1).collect()}
                for r in (rows, rows + later))
    assert {c: p for c, (p, _) in one.items()} == {c: p for c, (p, _) in two.items()} and len(one) == 8
    assert [c for c, (_, again) in two.items() if again] == ["1"] and one["1"][0] > one["4"][0]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_probabilities_tell_more_than_the_average(spark, scale):
    again = F.col("ordered_again").cast("int")
    r = jobs.returning_customers_job(spark, data_dir(scale)).agg(F.avg(F.pow(F.col("probability") - again, F.lit(2))).alias("error"), F.avg(again).alias("share")).first()
    assert r.error <= 0.75 * r.share * (1 - r.share)
