"""Plan properties: no Python in the report plans, one scan of the fact, stable under partitioning."""

import contextlib
import io

from salesmart.plans import reports as R
from salesmart.plans.warehouse import Warehouse
from salesmart.session import new_run_dir
from tests.oracle import data_dir, normalised


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _warehouse(spark):
    wh = Warehouse(spark, data_dir("sf0.001"), new_run_dir(spark, "test-plans"))
    wh.load()
    return wh


def test_reports_stay_in_the_jvm_and_scan_the_fact_once(spark):
    wh = _warehouse(spark)
    lines, product = wh.table("order_details"), wh.table("product")
    for df in (R.top_products(lines, product), R.top_products_every_year(lines, product),
               R.top_categories(lines, product), R.product_year_stack(lines, product)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        scans = [ln for ln in plan.splitlines() if ln.startswith("Location:") and "order_details" in ln]
        assert len(scans) == 1, plan


def test_reports_do_not_depend_on_partitioning(spark):
    wh = _warehouse(spark)
    lines, product = wh.table("order_details"), wh.table("product")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([normalised(R.top_products_every_year(lines.repartition(int(parts)), product).collect()),
                            normalised(R.sales_lines(lines, product).collect())])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_resumed_load_equals_an_uninterrupted_one(spark):
    source = data_dir("odd")
    whole = Warehouse(spark, source, new_run_dir(spark, "test-whole"))
    whole.load()
    root = new_run_dir(spark, "test-resume")
    Warehouse(spark, source, root).load_dimensions()
    resumed = Warehouse(spark, source, root)
    resumed.load()
    for table, key in (("product", "product_sk"), ("order_lines", None), ("order_details", "order_details_sk"),
                       ("date_table", None)):
        a, b = whole.table(table), resumed.table(table)
        cols = [c for c in a.columns if c not in (key, "product_sk")]
        assert normalised(a.select(*cols).collect()) == normalised(b.select(*cols).collect()), table
        if key:
            n = a.count()
            assert sorted(r[0] for r in b.select(key).collect()) == list(range(1, n + 1))


def test_second_load_keys_only_new_orders(spark):
    from pyspark.sql import functions as F

    from salesmart.sources.extracts import read_source

    source = data_dir("odd")
    root = new_run_dir(spark, "test-incremental")
    cutoff = F.lit("2022-01-01").cast("timestamp_ntz")
    early = {
        "aw_order_header": read_source(spark, source, "aw_order_header").filter(F.col("OrderDate") < cutoff),
        "nw_orders": read_source(spark, source, "nw_orders").filter(F.col("OrderDate") < cutoff),
    }
    first = Warehouse(spark, source, root, tables=early)
    first_counts = {c.table_name: c for c in first.load()}
    assert first_counts["order_lines"].skipped == 0
    first_lines = first.table("order_lines").count()
    first_keys = {(r.source, r.order_id, r.order_details_sk) for r in first.table("order_details").collect()}
    second = Warehouse(spark, source, root)
    counts = {c.table_name: c for c in second.load()}
    assert counts["order_lines"].inserted == counts["order_details"].inserted > 0
    # Every line of an order loaded the first time is skipped, and only those.
    assert counts["order_lines"].skipped == first_lines
    details = second.table("order_details").collect()
    keys = sorted(r.order_details_sk for r in details)
    assert keys == list(range(1, len(details) + 1))
    # Lines keyed by the first load keep their keys.
    assert first_keys <= {(r.source, r.order_id, r.order_details_sk) for r in details}
    whole = Warehouse(spark, source, new_run_dir(spark, "test-incremental-whole"))
    whole.load()
    cols = [c for c in details[0].asDict() if c != "order_details_sk"]
    assert normalised(second.table("order_details").select(*cols).collect()) == \
        normalised(whole.table("order_details").select(*cols).collect())
    assert len(second.store.parts("order_lines")) == 2
    again = {c.table_name: c for c in Warehouse(spark, source, root).load()}
    assert again["order_lines"].inserted == 0
    assert again["order_lines"].skipped == second.table("order_lines").count()
