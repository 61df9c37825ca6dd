"""A warehouse that is loaded more than once, and read as it stands."""

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans.warehouse import Warehouse
from salesmart.session import new_run_dir
from salesmart.sources.extracts import read_source
from tests.oracle import data_dir, normalised


@pytest.fixture(scope="module")
def loads(spark):
    """The state after a load without product 1 and with half of the AW orders, and the warehouse after a full second load."""
    source, root = data_dir("sf0.001"), new_run_dir(spark, "test-late")
    products = read_source(spark, source, "aw_product").filter("ProductID <> 1")
    headers = read_source(spark, source, "aw_order_header").filter("SalesOrderID % 2 = 0")
    first = Warehouse(spark, source, root, tables={"aw_product": products, "aw_order_header": headers})
    first.load()
    before = {r.order_details_sk: r.product_sk for r in first.table("order_details").collect()}
    features = jobs.customer_features_job(spark, root).collect()
    second = Warehouse(spark, source, root)
    second.load()
    return before, features, second


def test_lines_get_the_key_of_a_product_that_arrives_later(loads):
    before, _, warehouse = loads
    after = {r.order_details_sk: r.product_sk for r in warehouse.table("order_details").collect()}
    assert sorted(after) == list(range(1, len(after) + 1)) and len(after) > len(before)
    assert any(sk is None for sk in before.values())
    assert all(after[line] == sk for line, sk in before.items() if sk is not None)
    lines = warehouse.table("order_details").filter("source = 'AW' and product_productid = 1")
    assert lines.count() > 0 and lines.filter("product_sk is null").isEmpty()


def test_dates_of_both_loads_are_there(loads):
    warehouse = loads[2]
    seen = warehouse.table("order_details").select(
        F.explode(F.array(F.to_date("order_date"), F.to_date("shipping_date"))).alias("d"))
    wanted = {r.d for r in seen.distinct().collect()} - {None}
    stored = [r[0] for r in warehouse.table("date_table").select(F.col("DATE_date").cast("date")).collect()]
    assert set(stored) == wanted and len(stored) == len(wanted)


def test_another_load_changes_nothing(loads):
    warehouse = loads[2]
    rows = normalised(warehouse.table("order_details").collect())
    assert [c.inserted for c in warehouse.load()] == [0, 0, 0, 0]
    assert normalised(warehouse.table("order_details").collect()) == rows


def test_derived_tables_follow_the_fact(spark, loads):
    _, features, warehouse = loads
    now = jobs.customer_features_job(spark, warehouse.store.root).collect()
    fresh = jobs.S.customer_features(warehouse.table("order_details")).collect()
    assert normalised(now) == normalised(fresh) != normalised(features)


def test_reports_read_a_stored_warehouse_as_it_stands(spark, loads):
    warehouse = loads[2]
    parts = warehouse.store.parts("order_details")
    report = jobs.top_products_job(spark, warehouse.store.root).collect()
    assert normalised(report) == normalised(jobs.top_products_job(spark, data_dir("sf0.001")).collect())
    assert warehouse.store.parts("order_details") == parts


def test_the_stream_counts_lines_of_revised_parts_once(spark, loads):
    root = loads[2].store.root
    assert normalised(jobs.stream_top_products_job(spark, root).collect()) == normalised(jobs.top_products_job(spark, root).collect())
