"""Steps over the whole fact hold few rows of it in memory, however large its files are."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators import copies, joins
from salesmart.operators.copies import expand_with_copy_index
from salesmart.plans.baskets import _frequent_parts, bought_together, frequent_itemsets, product_baskets
from salesmart.plans.cube import dashboard_cube
from salesmart.plans.orders import all_order_lines, refused_ac_lines
from salesmart.plans.warehouse import PRODUCT, Warehouse, _flag_loaded, _write_keyed, observed_dates, open_keys, resolve_keys
from salesmart.schemas import ORDER_LINE_COLUMNS
from salesmart.sources.extracts import Extracts
from salesmart.sources.store import TableStore
from tests.extracts import money, ts, write_extract


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _lines(spark, rows):
    """Order lines of (source, order, product, day), with nulls elsewhere."""
    df = spark.createDataFrame(rows, "source string, order_id long, product_productid long, day string")
    df = df.withColumn("order_date", F.col("day").cast("timestamp_ntz"))
    types = {"product_quantity": "bigint", "product_listprice": "decimal(19,4)", "shipping_date": "timestamp_ntz",
             "employee_employeeid": "bigint", "customer_id": "string"}
    return df.select(*[c if c in df.columns else F.lit(None).cast(types[c]).alias(c) for c in ORDER_LINE_COLUMNS])


def test_keyed_lines_stay_in_the_order_in_which_they_are_read(spark, tmp_path):
    lines = _lines(spark, [("AW", i, 1, f"2023-01-{20 - i}") for i in range(1, 10)]).coalesce(1)
    store = TableStore(spark, str(tmp_path))
    _write_keyed(store, lines.withColumn("order_details_sk", F.col("order_id")), "load=a", ())
    assert [r.order_details_sk for r in store.read_part("order_details", "load=a").collect()] == list(range(1, 10))


def test_classified_lines_are_not_sorted(spark, monkeypatch):
    product = spark.createDataFrame([(1, "AW", "Bikes")], "product_productid long, product_source string, product_category string")
    tables = {"order_details": _lines(spark, [("AW", 1, 1, "2023-01-01")]), "product": product}
    monkeypatch.setattr(jobs, "loaded_warehouse", lambda *_: SimpleNamespace(table=tables.get, derived=lambda name, build: build()))
    classified = jobs._classified_lines(spark, "")
    assert "Sort" not in _plan(classified)
    assert classified.count() == 1


def test_copies_are_dealt_out_before_they_are_counted(spark):
    rows = spark.createDataFrame([(1, "a")] * 5 + [(2, None)] * 3 + [(3, "b")], "id long, name string").repartition(3)
    copies = expand_with_copy_index(rows, chunk=4)
    assert sorted((r.id, r._copy) for r in copies.collect()) == [(1, i) for i in range(5)] + [(2, i) for i in range(3)] + [(3, 0)]
    plan = _plan(copies)
    assert "SPARK_PARTITION_ID" in plan[plan.rindex("HashAggregate"):]


def test_copies_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(copies, "COUNTED_ROWS", 3)
    rows = spark.createDataFrame([(i // 2,) for i in range(20)], "id long")
    expanded = expand_with_copy_index(rows)
    assert sorted((r.id, r._copy) for r in expanded.collect()) == [(i, c) for i in range(10) for c in (0, 1)]
    assert "hashpartitioning(id" in _plan(expanded) and ", 7), REPARTITION_BY_NUM" in _plan(expanded)


@pytest.fixture
def large_tables(spark):
    """Tables count as too large for a broadcast, unless a count has shown that they are small."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_refused_lines_are_found_without_a_shuffle_of_the_files(spark, large_tables):
    good, bad = "16-Mar-2021 12:00:00 AM", "not a date"
    orders = spark.createDataFrame([(1, 5, good, 7), (2, 5, bad, 7), (3, 5, None, 7)], "id long, cust_id long, order_date string, sales_rep long")
    items = spark.createDataFrame([(1, 1, 9, 1, good), (1, 2, 9, 1, bad), (1, 3, 9, 1, None), (2, 1, 9, 1, bad), (3, 1, 9, 1, good), (2, 2, 8, 1, bad)],
                                  "id long, line_id long, prod_id long, quantity long, ship_date string")
    refused = refused_ac_lines(orders, items, spark.createDataFrame([(9, 1)], "id long, unit_price int"))
    assert sorted((r.order_id, r.line_id, r.reason, r.raw_text or "") for r in refused.collect()) == [
        (1, 2, "bad_ship_date", bad), (2, 1, "bad_order_date", bad), (3, 1, "bad_order_date", "")]
    assert "SortMergeJoin" not in _plan(refused)


def test_loaded_orders_are_found_without_another_shuffle_of_the_lines(spark, large_tables):
    heads = spark.createDataFrame([(1,), (2,)], "order_id long")
    lines = heads.join(spark.createDataFrame([(1, 5), (1, 6), (2, 5)], "order_id long, product long"), "order_id", "left")
    loaded = spark.createDataFrame([("AW", 1), ("AW", 1), ("NW", 2)], "source string, order_id long")
    flagged = _flag_loaded({"AW": lines}, loaded)
    assert sorted((r.order_id, r.product, r._seen) for r in flagged.collect()) == [(1, 5, True), (1, 6, True), (2, 5, None)]
    # One shuffle each for orders, lines and loaded orders.
    assert _plan(_flag_loaded({"AW": lines}, loaded)).count("Exchange hashpartitioning") == 3


def test_a_large_dimension_is_cut_down_to_the_rows_that_lines_refer_to(spark, large_tables, tmp_path):
    store = TableStore(spark, str(tmp_path))
    ids = spark.range(joins.BROADCAST_MAX_ROWS + 1)
    store.overwrite(ids.select((F.col("id") + 10).alias("product_sk"), F.col("id").alias("product_productid"), F.lit("AW").alias("product_source")), "product")
    lines = _lines(spark, [("AW", 1, 5, "2023-01-01"), ("AW", 2, 5, "2023-01-01"), ("NW", 3, 5, "2023-01-01"), ("AW", 4, None, "2023-01-01"), ("AW", 5, -1, "2023-01-01")])
    keyed = resolve_keys(lines, store, [PRODUCT])
    assert sorted((r.order_id, r.product_sk) for r in keyed.collect()) == [(1, 15), (2, 15), (3, None), (4, None), (5, None)]
    assert "SortMergeJoin" not in _plan(keyed)


def test_a_load_puts_together_the_lines_of_new_orders_only(spark, large_tables, tmp_path, monkeypatch):
    def order(i):
        return i, "A", 1, ts(2023, 1, i), ts(2023, 1, i), None, 1, money(1), None, None, None

    details = [(i, 1, money(2), q, 0.0) for i in (1, 2, 4) for q in (1, 1, 3)]
    first = write_extract(spark, {"nw_orders": [order(1), order(4)], "nw_order_details": details})
    later = write_extract(spark, {"nw_orders": [order(i) for i in (1, 2, 3, 4)], "nw_order_details": details})
    Warehouse(spark, first, str(tmp_path)).load_order_lines()
    written = []
    write_part = TableStore.write_part
    monkeypatch.setattr(TableStore, "write_part", lambda store, df, name, part: (written.append((name, df)), write_part(store, df, name, part))[1])
    counts = Warehouse(spark, later, str(tmp_path)).load_order_lines()
    assert (counts.inserted, counts.skipped) == (4, 6)
    lines = [df for name, df in written if name == "order_lines"]
    assert sorted((r.order_id, r.product_quantity) for r in lines[0].collect()) == [(2, 1), (2, 1), (2, 3), (3, None)]
    # Other orders and lines drop out before the shuffle.
    assert _plan(lines[0]).count("BroadcastHashJoin") >= 6


def test_orders_meet_their_lines_in_tasks_of_bounded_size(spark, large_tables, monkeypatch):
    orders = [(i, "A", 1, ts(2023, 1, 1), ts(2023, 1, 2), None, 1, money(1), None, None, None) for i in range(1, 41)]
    source = write_extract(spark, {"nw_orders": orders, "nw_order_details": [(i % 39 + 1, 1, money(2), 1, 0.0) for i in range(60)]})
    few = sorted(map(str, all_order_lines(Extracts(spark, source)).collect()))
    monkeypatch.setattr(joins, "JOINED_ROWS", 5)
    lines = all_order_lines(Extracts(spark, source))
    assert _plan(lines).count(", 12), REPARTITION_BY_NUM") == 2
    assert sorted(map(str, lines.collect())) == few and len(few) == 61
    # The days of the orders need no shuffle of the orders by their ids.
    assert "REPARTITION_BY_NUM" not in _plan(observed_dates(all_order_lines(Extracts(spark, source), dealt=False)))


def test_missing_products_of_each_part_are_noted_once(spark, tmp_path):
    lines = _lines(spark, [("AW", 1, 5, "2023-01-01"), ("AW", 2, 5, "2023-01-01"), ("NW", 3, 5, "2023-01-01"), ("NW", 4, None, "2023-01-01"), ("AC", 5, 6, "2023-01-01")])
    store = TableStore(spark, str(tmp_path))
    sk = F.when(F.col("source") == "AC", F.lit(1)).cast("long")
    store.write_part(lines.select(F.col("order_id").alias("order_details_sk"), "*", sk.alias("product_sk")), "order_details", "load=a")
    assert sorted(map(tuple, open_keys(store, [PRODUCT]).collect())) == [("load=a", "product", "AW", "5"), ("load=a", "product", "NW", "5")]


def test_rare_names_are_dropped_before_itemsets_are_searched(spark):
    baskets = spark.createDataFrame([(["a", "b", "x"],), (["a", "b"],), (["a", "y"],), (["z"],), ([],)], "items array<string>")
    assert sorted(r["items"] for r in _frequent_parts(baskets, 2).collect()) == [["a"], ["a", "b"], ["a", "b"]]
    found = {tuple(r["items"]): (r.baskets, r.support) for r in frequent_itemsets(baskets, 0.4).collect()}
    assert found == {("a",): (3, 0.6), ("b",): (2, 0.4), ("a", "b"): (2, 0.4)}
    assert frequent_itemsets(baskets, 0.9).count() == 0


def test_products_bought_together_come_from_stored_baskets(spark):
    lines = _lines(spark, [("AW", o, p, "2023-01-01") for o, p in [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (3, 3), (4, None)]])
    product = spark.createDataFrame([("AW", 1, "One")], "product_source string, product_productid long, product_name string")
    baskets = product_baskets(lines)
    assert sorted((r.order_id, r.ids) for r in baskets.collect()) == [(1, [1, 2]), (2, [1, 2]), (3, [3])]
    found = sorted((r.productid, r.product_name, r.other_productid, r.both, r.confidence, r.lift) for r in bought_together(baskets, product).collect())
    assert found == [(1, "One", 2, 2, 1.0, 1.5), (2, None, 1, 2, 1.0, 1.5)]


def test_the_cube_looks_once_at_orders_with_equal_labels(spark):
    keys = {"product_sk": F.col("product_productid"), "employee_sk": F.lit(None).cast("long")}
    lines = _lines(spark, [("AW", o, p, "2023-01-01") for o in (1, 2, 3) for p in (1, 2)] + [("AW", 4, 1, "2022-01-01")]).withColumns(keys)
    product = spark.createDataFrame([(1, "Bikes"), (2, None)], "product_sk long, product_category string")
    cube = dashboard_cube(lines, product, spark.createDataFrame([], "employee_sk long, employee_country string"))
    orders = {(r.level, r.year, r.category): r.orders for r in cube.collect()}
    assert (orders["", None, None], orders["year", 2023, None], orders["category", None, "Bikes"], orders["category", None, None]) == (4, 3, 4, 3)
    plan = _plan(cube)
    assert "HashAggregate(keys=[source" in plan[plan.index("Generate explode"):] and "sets" in plan[plan.index("Generate explode"):].split("HashAggregate(keys=[", 1)[1].split("]")[0]
