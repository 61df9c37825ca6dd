"""Source readers and join helpers."""

from salesmart.operators.joins import join_on
from salesmart.plans import orders as O
from salesmart.sources.extracts import EXPORT_CSV_OPTIONS, Extracts, read_source
from salesmart.session import new_run_dir
from tests.oracle import data_dir, normalised

AC_TABLES = ["ac_product", "ac_sales_order", "ac_sales_order_item"]


def test_export_files_read_the_same_from_csv(spark):
    source = data_dir("odd")
    folder = new_run_dir(spark, "test-csv")
    for name in AC_TABLES:
        read_source(spark, source, name).coalesce(1).write.options(**EXPORT_CSV_OPTIONS).csv(
            f"{folder}/{name}.csv")
    parquet = Extracts(spark, source)
    csv = Extracts(spark, folder, {name: "csv" for name in AC_TABLES})
    assert normalised(O.export_file_report(csv).collect()) == normalised(O.export_file_report(parquet).collect())
    got = O.order_lines_ac(csv.ac_sales_order, csv.ac_sales_order_item, csv.ac_product).collect()
    want = O.order_lines_ac(parquet.ac_sales_order, parquet.ac_sales_order_item, parquet.ac_product).collect()
    assert normalised(got) == normalised(want)


def test_supplied_tables_replace_files(spark):
    source = data_dir("sf0.001")
    orders = read_source(spark, source, "ac_sales_order").limit(3)
    src = Extracts(spark, source, tables={"ac_sales_order": orders})
    assert src.ac_sales_order.count() == 3


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b")], "k int, l string")
    right = spark.createDataFrame([(1, "x"), (None, "y")], "k2 int, r string")
    plain = {(r.l, r.r) for r in join_on(left, right, [("k", "k2")]).collect()}
    safe = {(r.l, r.r) for r in join_on(left, right, [("k", "k2")], null_safe=True).collect()}
    assert plain == {("a", "x")}
    assert safe == {("a", "x"), ("b", "y")}
