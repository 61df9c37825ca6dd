"""Streaming jobs: several micro-batches, a stop and a restart, then the batch answer."""

from pyspark.sql import functions as F

from salesmart.plans import reports as R
from salesmart.plans.orders import order_lines_aw
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import source_schema, warehouse_schema
from salesmart.session import new_run_dir
from salesmart.sources.store import TableStore
from salesmart.streaming import jobs as stream
from tests.oracle import data_dir, normalised


def _land(df, folder, parts, column):
    """Write ``df`` into ``folder`` as ``parts`` files, one per slice of ``column``."""
    for i in range(parts):
        df.filter(F.pmod(F.hash(column), F.lit(parts)) == i).coalesce(1).write.mode("append").parquet(folder)


def test_top_products_stream_survives_restart(spark):
    wh = Warehouse(spark, data_dir("sf0.001"), new_run_dir(spark, "test-stream-wh"))
    wh.load()
    lines, product = wh.table("order_details"), wh.table("product")
    landing = new_run_dir(spark, "test-landing")
    store = TableStore(spark, new_run_dir(spark, "test-stream-out"))
    ckpt = f"{store.root}/_ckpt"
    schema = warehouse_schema("order_lines")
    _land(lines.filter(F.col("order_date") < "2022-01-01"), landing, 3, "order_details_sk")
    stream.start_product_stats(stream.read_landing(spark, landing, schema, 1), store, ckpt).awaitTermination()
    _land(lines.filter(F.col("order_date") >= "2022-01-01"), landing, 2, "order_details_sk")
    stream.start_product_stats(stream.read_landing(spark, landing, schema, 2), store, ckpt).awaitTermination()
    got = R.top_products_from_stats(stream.latest_product_stats(store, wh.store), product).collect()
    assert normalised(got) == normalised(R.top_products(lines, product).collect())


def test_fact_append_skips_loaded_orders(spark):
    source = data_dir("odd")
    headers = spark.read.schema(source_schema("aw_order_header")).parquet(f"{source}/aw_order_header.parquet")
    details = spark.read.schema(source_schema("aw_order_detail")).parquet(f"{source}/aw_order_detail.parquet")
    landing = new_run_dir(spark, "test-headers")
    store = TableStore(spark, new_run_dir(spark, "test-fact"))
    ckpt = f"{store.root}/_ckpt"
    schema = source_schema("aw_order_header")
    _land(headers, landing, 4, "ModifiedDate")
    stream.start_fact_append(stream.read_landing(spark, landing, schema, 1), details, store, "order_lines",
                             ckpt).awaitTermination()
    # Late copies of headers already loaded arrive after the restart.
    headers.limit(50).coalesce(1).write.mode("append").parquet(landing)
    stream.start_fact_append(stream.read_landing(spark, landing, schema, 1), details, store, "order_lines",
                             ckpt).awaitTermination()
    expected = order_lines_aw(headers.distinct(), details).collect()
    assert normalised(store.read("order_lines").collect()) == normalised(expected)


def test_date_dimension_inserts_each_date_once(spark):
    wh = Warehouse(spark, data_dir("sf0.001"), new_run_dir(spark, "test-dates-wh"))
    wh.load()
    lines = wh.table("order_lines")
    landing = new_run_dir(spark, "test-lines")
    store = TableStore(spark, new_run_dir(spark, "test-dates"))
    _land(lines, landing, 5, "order_id")
    schema = warehouse_schema("order_lines")
    stream.start_date_dimension(stream.read_landing(spark, landing, schema, 2), store,
                                f"{store.root}/_ckpt").awaitTermination()
    got = store.read("date_table").collect()
    assert len(got) == len({r.DATE_date for r in got})
    assert normalised(got) == normalised(wh.table("date_table").collect())
