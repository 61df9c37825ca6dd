"""Hand-written rows for the cases the extracts rarely or never show.

All names, ids and dates below are made up for the tests.
"""

import math

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.functions.dates import month_to_season, parse_export_timestamp
from salesmart.functions.labels import category_code, clean_category
from salesmart.plans import baskets as B
from salesmart.plans.warehouse import Warehouse
from salesmart.session import new_run_dir
from tests.extracts import money, ts, write_extract


@pytest.fixture(scope="module")
def edge_dir(spark):
    return write_extract(spark, {
        "aw_subcategory": [(1, 1, "Road", "Bikes", ts(2020, 1, 1)), (2, None, "Lost", None, ts(2020, 1, 1))],
        "aw_product": [
            (1, "bolt", "B-1", "Red", money(1), money(2), 1, ts(2020, 1, 1), None),      # stock at two places
            (2, "nut", "N-2", None, money(1), money(3), None, ts(2020, 1, 1), None),     # no subcategory, no stock
            (3, "cog", "C-3", None, money(1), money(4), 2, ts(2020, 1, 1), None),        # category unknown
            (4, "pin", "P-4", None, money(1), money(5), 99, ts(2020, 1, 1), None),       # subcategory not on file
            (5, None, "X-5", None, money(1), money(5), 1, ts(2020, 1, 1), None),         # refused: no name
        ],
        "aw_inventory": [(1, 1, "A", 1, 10, ts(2020, 1, 1)), (1, 2, "B", 1, 5, ts(2020, 1, 1))],
        "aw_order_header": [
            (100, 1, ts(2023, 5, 1), ts(2023, 5, 9), None, 5, True, 7, None, 1, money(1), None, ts(2023, 5, 2)),
            (101, 1, ts(2022, 5, 1), ts(2022, 5, 9), ts(2022, 5, 3), 5, False, 7, 3, 1, money(1), None,
             ts(2022, 5, 2)),
        ],
        "aw_order_detail": [
            (100, 1, None, 2, 1, 1, money(10), money(0), ts(2023, 5, 1)),
            (100, 2, None, 3, 1, 1, money(20), money(0), ts(2023, 5, 1)),
            (101, 3, None, 4, 2, 1, money(30), money(0), ts(2022, 5, 1)),
            (999, 4, None, 4, 2, 1, money(30), money(0), ts(2022, 5, 1)),               # no header
        ],
        "nw_categories": [(1, "Beverages", "drinks")],
        "nw_products": [(1, "tea", 1, 1, "box", money(2), 7, 0, False),                 # same id as AW bolt
                        (2, "cola", 1, 42, "can", money(1), None, 0, False)],           # refused: no stock
        "nw_orders": [(200, "ABCDE", 1, ts(2023, 1, 1), ts(2023, 2, 1), None, 1, money(1), "s", "c", "n"),
                      (201, "ABCDE", 1, ts(2023, 1, 1), ts(2023, 2, 1), None, 1, money(1), "s", "c", "n"),
                      (202, "ABCDE", 1, None, ts(2023, 2, 1), None, 1, money(1), "s", "c", "n")],
        "nw_order_details": [(200, 1, money(3), 5, 0.0)],
        "ac_product": [(300, "cap", "d", "M", None, 5, money(9), "Clothing"),
                       (301, "hat", "d", "M", None, 5, money(9), " Clothing")],
        "ac_sales_order": [(400, 1, "16-Mar-2021 12:00:00 PM", "r", "E", 1),
                           (401, 1, "31-Feb-2021 12:00:00 AM", "r", "E", 1),
                           (402, 1, "16-mar-2021 12:00:00 AM", "r", "E", 1),
                           (403, 1, "01-Apr-2021 12:00:00 AM", "r", "E", 1)],              # no items
        "ac_sales_order_item": [(400, 1, 300, 2, None), (401, 1, 300, 1, "01-Mar-2021 12:00:00 AM"),
                                (402, 1, 301, 1, "n/a"), (400, 2, 999, 1, None)],
    })


def by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_aw_product_hierarchy_and_stock(spark, edge_dir):
    rows = by(jobs.product_hierarchy_stock_job(spark, edge_dir), "productid")
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1]["quantity"] == 15 and rows[1]["category"] == "Bikes" and rows[1]["subcategory"] == "Road"
    assert rows[2]["quantity"] == 0 and rows[2]["category"] is None
    assert rows[3]["subcategory"] is None and rows[3]["category"] is None
    assert rows[4]["subcategory"] is None


def test_refused_products_have_reasons(spark, edge_dir):
    got = {(r.source, r.productid, r.reason) for r in jobs.quarantine_products_job(spark, edge_dir).collect()}
    assert got == {("AW", 5, "missing_attribute"), ("NW", 2, "missing_stock")}


def test_export_dates(spark, edge_dir):
    lines = jobs.order_lines_ac_job(spark, edge_dir).collect()
    assert [(r.order_id, r.order_date.hour, r.shipping_date) for r in lines] == [(400, 12, None)]
    refused = {(r.order_id, r.reason, r.raw_text) for r in jobs.quarantine_order_lines_job(spark, edge_dir).collect()}
    assert refused == {(401, "bad_order_date", "31-Feb-2021 12:00:00 AM"), (402, "bad_ship_date", "n/a")}


def test_orders_without_lines(spark, edge_dir):
    nw = jobs.order_lines_nw_job(spark, edge_dir).collect()
    assert sorted((r.order_id, r.product_productid) for r in nw) == [(200, 1), (201, None), (202, None)]
    aw = jobs.order_lines_aw_job(spark, edge_dir).collect()
    assert sorted(r.order_id for r in aw) == [100, 100, 101]


def test_shared_product_id_pools_or_splits(spark, edge_dir):
    pooled = by(jobs.top_products_job(spark, edge_dir), "product_name")
    # AW product 1 sold 5 units, NW product 1 sold 5 units: pooled per id.
    assert pooled["bolt"]["total_quantity"] == 10 and pooled["tea"]["total_quantity"] == 10
    # The larger line price wins: 10 x 20 for bolt.
    assert float(pooled["bolt"]["total_value"]) == 200.0
    split = by(jobs.top_products_by_source_job(spark, edge_dir), "product_name")
    assert split["bolt"]["total_quantity"] == 5 and split["tea"]["total_quantity"] == 5


def test_order_count_treats_equal_and_null_dates(spark, edge_dir):
    rows = by(jobs.customer_features_job(spark, edge_dir), "customer_id")
    # Two NW orders on the same date and one with no date: two values.
    assert rows["ABCDE"]["amountoforders"] == 2


def test_reload_inserts_nothing_and_keeps_keys(spark, edge_dir):
    wh = Warehouse(spark, edge_dir, new_run_dir(spark, "test-reload"))
    first = wh.load()
    keys = {(r.product_source, r.product_productid): r.product_sk for r in wh.table("product").collect()}
    assert sorted(keys.values()) == list(range(1, len(keys) + 1))
    fact_keys = sorted(r.order_details_sk for r in wh.table("order_details").collect())
    assert fact_keys == list(range(1, len(fact_keys) + 1))
    second = wh.load()
    assert all(c.inserted == 0 for c in second)
    assert first[0].inserted == len(keys)
    again = {(r.product_source, r.product_productid): r.product_sk for r in wh.table("product").collect()}
    assert again == keys
    assert sorted(r.order_details_sk for r in wh.table("order_details").collect()) == fact_keys


def test_season_and_labels(spark):
    df = spark.createDataFrame([(None, None), (12, "Clothing"), (3, "clothing"), (7, "Bikes"), (10, " Clothing")],
                               "m int, c string")
    got = df.select(month_to_season(F.col("m")).alias("s"),
                    category_code(clean_category(F.col("c"))).alias("code")).collect()
    assert [(r.s, r.code) for r in got] == [(4, None), (1, 1), (2, None), (3, 11), (4, None)]


def test_twelve_oclock(spark):
    df = spark.createDataFrame([("16-Mar-2021 12:00:00 AM",), ("16-Mar-2021 12:00:00 PM",)], "t string")
    got = [r[0] for r in df.select(parse_export_timestamp(F.col("t"))).collect()]
    assert [g.hour for g in got] == [0, 12]


def test_rules_with_two_item_consequent(spark):
    baskets = spark.createDataFrame([(1, ["a", "b", "c"]), (2, ["a", "b", "c"]), (3, ["d"])],
                                    "order_id bigint, items array<string>")
    sets = B.frequent_itemsets(baskets, 0.5)
    rules = {(tuple(r.antecedents), tuple(r.consequents)): r for r in B.association_rules(sets, 3).collect()}
    rule = rules[(("a",), ("b", "c"))]
    assert rule.confidence == 1.0 and math.isclose(rule.lift, 1.5) and math.isinf(rule.conviction)
    assert len(rules) == 12
