"""Streaming loads and reports.

Each job reads new files of a landing folder as micro-batches and keeps a
checkpoint, so a stopped job resumes where it left off. The sinks are
idempotent: a micro-batch replayed after a failure either finds its rows
already present (anti-join against the target) or rewrites the same
complete snapshot, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators.joins import bounded
from salesmart.plans.orders import order_lines_aw
from salesmart.plans.reports import product_line_stats, top_products_from_stats
from salesmart.plans.warehouse import PRODUCT, observed_dates, resolve_keys
from salesmart.schemas import source_schema, warehouse_schema
from salesmart.sources.store import TableStore


def read_landing(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None,
                 file_glob: str | None = None) -> DataFrame:
    """New Parquet files of ``folder`` as a stream (oldest files first)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def _start(df: DataFrame, checkpoint: str, batch_fn, mode: str = "append",
           available_now: bool = True, name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(batch_fn))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


# Fact append from arriving AW order headers ------------------------------------

def start_fact_append(headers: DataFrame, details: DataFrame, store: TableStore, table: str,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append AW order lines as their headers arrive; a loaded order is never added again.

    The stream keeps every SalesOrderID it has passed in Spark's
    checkpointed state (``dropDuplicates`` without a watermark, since copies
    may arrive any time later), so each micro-batch sees only first-time
    orders and the work per batch grows with the batch, not with the fact.
    Each batch joins the static detail lines and writes its own folder of
    the table with overwrite: a batch replayed after a failure rewrites the
    same rows instead of adding them twice.
    """
    first_seen = headers.dropDuplicates(["SalesOrderID"])

    def batch(rows: DataFrame, batch_id: int) -> None:
        rows = rows.persist()
        # Only the lines of this batch's orders go into the join, not the whole detail table.
        arrived = details.join(bounded(rows.select("SalesOrderID")), "SalesOrderID", "left_semi").select(*details.columns)
        order_lines_aw(rows, arrived).write.mode("overwrite").parquet(
            f"{store.path(table)}/batch={batch_id}")
        rows.unpersist()

    return _start(first_seen, checkpoint, batch, available_now=available_now)


def fact_append_job(spark: SparkSession, source_dir: str, root: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Stream the AW header extract into an order fact under ``root``; return the fact.

    The headers arrive in two deliveries, in the order in which they were
    modified. The stream stops after the first, and a new run continues from
    its checkpoint with the second.
    """
    store = TableStore(spark, root)
    schema, landing = source_schema("aw_order_header"), f"{root}/_landing"
    extract = spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/aw_order_header.parquet")
    middle = F.lit(extract.agg(F.percentile_approx("ModifiedDate", 0.5)).first()[0])
    late = F.coalesce(F.col("ModifiedDate") > middle, F.lit(True))
    details = spark.read.schema(source_schema("aw_order_detail")).parquet(
        f"{source_dir.rstrip('/')}/aw_order_detail.parquet")
    for delivery in (extract.filter(~late), extract.filter(late)):
        delivery.orderBy("ModifiedDate").write.mode("append").parquet(landing)
        headers = read_landing(spark, landing, schema, files_per_batch)
        start_fact_append(headers, details, store, "order_lines", f"{root}/_checkpoints/fact_append").awaitTermination()
    return store.read("order_lines")


# Date dimension from arriving fact lines ---------------------------------------

def start_date_dimension(lines: DataFrame, store: TableStore, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Insert each micro-batch's observed dates that the date table lacks."""

    def batch(rows: DataFrame, batch_id: int) -> None:
        store.insert_absent(observed_dates(rows), "date_table", ["DATE_date"])

    return _start(lines, checkpoint, batch, available_now=available_now)


def date_dimension_job(spark: SparkSession, lines_folder: str, root: str,
                       files_per_batch: int | None = None) -> DataFrame:
    store = TableStore(spark, root)
    lines = read_landing(spark, lines_folder, warehouse_schema("order_lines"), files_per_batch, "*.parquet")
    start_date_dimension(lines, store, f"{root}/_checkpoints/date_dimension").awaitTermination()
    return store.read_or_empty("date_table")


# Top-ten report from arriving order lines ---------------------------------------

PRODUCT_STATS = ("source string, product_productid bigint, n_lines bigint, quantity bigint, price_max decimal(19,4), "
                 "price_min decimal(19,4), batch bigint")


def start_product_stats(lines: DataFrame, store: TableStore, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep line statistics of each source's products in ``product_stats``.

    A streaming aggregation holds the statistics in Spark's checkpointed
    state (one row per product, so the state stays small). Each micro-batch
    writes the products that it changed as a part of its own, so a replay
    writes the same part again and readers never find the table missing.
    """
    stats = product_line_stats(lines.withColumn("product_sk", F.lit(None).cast("bigint")), [F.col("source")]).drop("product_sk")

    def batch(changed: DataFrame, batch_id: int) -> None:
        store.write_part(changed.withColumn("batch", F.lit(batch_id).cast("bigint")), "product_stats", f"batch={batch_id}")

    return _start(stats, checkpoint, batch, mode="update", available_now=available_now)


def latest_product_stats(store: TableStore, warehouse: TableStore) -> DataFrame:
    """The newest statistics of each product, with the key that the product has by now."""
    stats = store.read_or_empty("product_stats", PRODUCT_STATS)
    newest = F.max(F.struct("batch", "n_lines", "quantity", "price_max", "price_min")).alias("newest")
    return resolve_keys(stats.groupBy("source", "product_productid").agg(newest).select("source", "product_productid", "newest.*"), warehouse, [PRODUCT])


def top_products_job(spark: SparkSession, warehouse: TableStore, root: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """The top-ten report from the warehouse's order lines, read as a stream.

    Parts of ``order_lines`` are never revised, so each line is read once.
    """
    store = TableStore(spark, root)
    lines = read_landing(spark, warehouse.path("order_lines"), warehouse_schema("order_lines"), files_per_batch, "*.parquet")
    start_product_stats(lines, store, f"{root}/_checkpoints/product_stats").awaitTermination()
    return top_products_from_stats(latest_product_stats(store, warehouse), warehouse.read("product"))
