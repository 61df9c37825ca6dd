"""Runnable jobs: each takes a SparkSession and an extract folder, returns a DataFrame.

These are the library's entry points for schedulers and notebooks. The
extract folder holds one Parquet table per source table (``aw_*``, ``nw_*``,
``ac_*``). Jobs that report on the warehouse share one load of it per Spark
application (``loaded_warehouse``); jobs that demonstrate a load step run it
into a new folder under the session's checkpoint root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans import accounting, cube, forecast, people, profit, refresh, retention, sales
from salesmart.plans import baskets as B
from salesmart.plans import customers as CU
from salesmart.plans import demand as D
from salesmart.plans import employees as EM
from salesmart.plans import orders as O
from salesmart.plans import products as P
from salesmart.plans import reports as R
from salesmart.plans import seasons as C
from salesmart.plans import segments as S
from salesmart.streaming import jobs as stream
from salesmart.plans.star import StarWarehouse, loaded_star
from salesmart.plans.warehouse import Warehouse, append_new_orders, loaded_warehouse, rows_in_use
from salesmart.functions.dates import parse_export_timestamp
from salesmart.operators.joins import bounded
from salesmart.session import new_run_dir
from salesmart.sources import people as files
from salesmart.sources.extracts import Extracts
from salesmart.sources.store import TableStore

REPORT_YEAR = 2023
FORECAST_YEAR = 2024


def _src(spark: SparkSession, source_dir: str) -> Extracts:
    return Extracts(spark, source_dir)


def _star(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    wh = loaded_warehouse(spark, source_dir)
    return wh.table("order_details"), wh.table("product")


# Product dimension ---------------------------------------------------------

def product_hierarchy_stock_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return P.product_hierarchy_stock(s.aw_product, s.aw_inventory, s.aw_subcategory)


def product_category_lookup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return P.product_category_lookup(s.nw_products, s.nw_categories)


def product_flat_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.product_flat(_src(spark, source_dir).ac_product)


def quarantine_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return P.refused_products(s.aw_product, s.nw_products, s.ac_product)


def dim_product_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return loaded_warehouse(spark, source_dir).table("product")


def assign_surrogate_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key NW and AC products after an existing table holding AW's products."""
    src = _src(spark, source_dir)
    store = TableStore(spark, new_run_dir(spark, "keys"))
    rows = P.one_row_per_key(P.with_product_prefix(P.conformed_products(src)), P.DIM_PRODUCT_KEY)
    aw = store.stage(rows.filter(F.col("product_source") == "AW"), "product")
    store.overwrite(P.number_written_rows(aw, "product_sk").select(*P.DIM_PRODUCT_COLUMNS), "product")
    existing = store.read("product")
    start = P.max_key(existing, "product_sk")
    new = store.stage(rows.filter(F.col("product_source") != "AW")
                      .join(existing.select(*P.DIM_PRODUCT_KEY), P.DIM_PRODUCT_KEY, "left_anti"),
                      "product_new")
    keyed = P.number_written_rows(new, "product_sk", start=start)
    return keyed.select("product_source", "product_productid", "product_sk")


def reload_dim_product_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the product dimension twice into one table; report the second run."""
    wh = Warehouse(spark, source_dir, new_run_dir(spark, "reload"))
    wh.load_products()
    second = wh.load_products()
    return spark.createDataFrame(
        [(second.table_name, second.inserted, second.skipped, second.rejected)],
        "table_name string, inserted bigint, skipped bigint, rejected bigint")


# Order fact ----------------------------------------------------------------

def order_lines_nw_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return O.order_lines_nw(s.nw_orders, s.nw_order_details)


def order_lines_aw_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return O.order_lines_aw(s.aw_order_header, s.aw_order_detail)


def order_lines_ac_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return O.order_lines_ac(s.ac_sales_order, s.ac_sales_order_item, s.ac_product)


def quarantine_order_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return O.refused_ac_lines(s.ac_sales_order, s.ac_sales_order_item, s.ac_product)


def read_export_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return O.export_file_report(_src(spark, source_dir))


def fact_order_details_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the order fact (and the refused AC lines) and return the rows written."""
    wh = Warehouse(spark, source_dir, new_run_dir(spark, "fact"))
    wh.load_order_lines()
    return wh.table("order_lines")


def resolve_surrogate_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return loaded_warehouse(spark, source_dir).table("order_details")


def incremental_fact_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load orders before 2022 first, then append the rest twice; the second adds nothing."""
    store = TableStore(spark, new_run_dir(spark, "incremental"))
    lines = O.all_order_lines(_src(spark, source_dir))
    append_new_orders(store, "order_lines",
                      lines.filter(F.col("order_date") < F.lit("2022-01-01").cast("timestamp_ntz")))
    append_new_orders(store, "order_lines", lines)
    append_new_orders(store, "order_lines", lines)
    return store.read("order_lines")


def dim_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return loaded_warehouse(spark, source_dir).table("date_table")


def load_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole load into a new warehouse; counts per target table."""
    wh = Warehouse(spark, source_dir, new_run_dir(spark, "load"))
    return wh.counts_frame(wh.load())


def resume_warehouse_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop a load after the dimensions, restart it, and report the final tables."""
    root = new_run_dir(spark, "resume")
    Warehouse(spark, source_dir, root).load_dimensions()
    wh = Warehouse(spark, source_dir, root)
    return wh.counts_frame(wh.load())


# Reports -------------------------------------------------------------------

def sales_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, source_dir)
    details = wh.table("order_details")
    totals = wh.derived("product_totals", lambda: R.totals_per_id(R.product_line_stats(details)))
    return R.sales_lines(details, wh.table("product"), totals)


def top_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_products(*_star(spark, source_dir))


def top_products_for_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_products_for_year(*_star(spark, source_dir), year=REPORT_YEAR)


def top_products_period_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_products_period_totals(*_star(spark, source_dir), year=REPORT_YEAR)


def top_products_by_source_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_products_by_source(*_star(spark, source_dir))


def top_products_resorted_quantity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.resort_top_products(R.top_products(*_star(spark, source_dir)), "total_quantity")


def top_products_resorted_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.resort_top_products(R.top_products(*_star(spark, source_dir)), "total_value")


def top_products_every_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_products_every_year(*_star(spark, source_dir))


def top_categories_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_categories(*_star(spark, source_dir))


def top_categories_for_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_categories_for_year(*_star(spark, source_dir), year=REPORT_YEAR)


def top_categories_every_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_categories_every_year(*_star(spark, source_dir))


def sales_years_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.sales_years(_star(spark, source_dir)[0])


def product_year_stack_job(spark: SparkSession, source_dir: str) -> DataFrame:
    stack = R.product_year_stack(*_star(spark, source_dir))
    return stack.withColumn("bar_height", stack["bar_height"].cast("bigint"))


# Mining --------------------------------------------------------------------
#
# Models are fitted once per Spark application and version of the fact, so the
# jobs that show one model's sides (assignments and centres, predictions and
# coefficients, tree and confusion matrix) describe the same fit.

_MODELS: dict[tuple, object] = {}


def _once(spark: SparkSession, source_dir: str, what: str, fit):
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), loaded_warehouse(spark, source_dir).version(), what)
    if key not in _MODELS:
        _MODELS[key] = fit()
    return _MODELS[key]


def customer_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, source_dir)
    return wh.derived("customer_features", lambda: S.customer_features(wh.table("order_details")))


def customer_features_scaled_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.min_max_scale(customer_features_job(spark, source_dir), S.FEATURES)


def _segments(spark: SparkSession, source_dir: str, scaled: bool) -> S.Segmentation:
    features = customer_features_scaled_job if scaled else customer_features_job
    return _once(spark, source_dir, f"segments-{scaled}",
                 lambda: S.segment_customers(features(spark, source_dir)))


def _segment_table(spark: SparkSession, source_dir: str, scaled: bool) -> DataFrame:
    wh = loaded_warehouse(spark, source_dir)
    name = "customer_segments_scaled" if scaled else "customer_segments"
    return wh.derived(name, lambda: _segments(spark, source_dir, scaled).assignments)


def segment_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _segment_table(spark, source_dir, False)


def segment_customers_scaled_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _segment_table(spark, source_dir, True)


def segment_centers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.segment_centres(_segment_table(spark, source_dir, False))


def segment_centers_scaled_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.segment_centres(_segment_table(spark, source_dir, True))


def monthly_product_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, source_dir)
    return wh.derived("monthly_product_features",
                      lambda: D.monthly_product_features(wh.table("order_details")))


def target_correlation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.target_correlation(monthly_product_features_job(spark, source_dir))


def demand_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.demand_split(monthly_product_features_job(spark, source_dir)).select(
        "product_sk", "order_month", "is_test")


def _demand(spark: SparkSession, source_dir: str) -> D.DemandModel:
    return _once(spark, source_dir, "demand",
                 lambda: D.fit_demand(D.demand_split(monthly_product_features_job(spark, source_dir))))


def demand_predictions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, source_dir)
    return wh.derived("demand_predictions", lambda: _demand(spark, source_dir).predictions)


def demand_regression_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.coefficients_frame(_demand(spark, source_dir), spark)


def regression_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.regression_metrics(demand_predictions_job(spark, source_dir))


def actual_vs_predicted_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.actual_vs_predicted(monthly_product_features_job(spark, source_dir),
                                 demand_predictions_job(spark, source_dir))


def season_category_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.season_category_lines(*_star(spark, source_dir))


def category_cardinality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.category_cardinality(season_category_lines_job(spark, source_dir))


def _classified_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classifier lines with features or refusal reason, written once from one pass over the fact."""
    wh = loaded_warehouse(spark, source_dir)
    return wh.derived("classified_lines", lambda: C.classified_lines(season_category_lines_job(spark, source_dir)))


def season_category_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classifier rows; refused lines are written to ``classifier_rejects`` beside the warehouse."""
    classifier_rejects_job(spark, source_dir)
    return C.features_of(_classified_lines(spark, source_dir))


def classifier_rejects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines the season classifier refuses (unknown category text or no quantity), with the reason."""
    wh = loaded_warehouse(spark, source_dir)
    return wh.derived("classifier_rejects", lambda: C.rejects_of(_classified_lines(spark, source_dir)))


def season_category_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, source_dir)
    return wh.derived("season_category_split",
                      lambda: C.season_category_split(season_category_features_job(spark, source_dir)))


def _season_tree(spark: SparkSession, source_dir: str) -> C.Node:
    return _once(spark, source_dir, "season-tree",
                 lambda: C.fit_season_tree(season_category_split_job(spark, source_dir)))


def season_category_tree_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.tree_rules(spark, _season_tree(spark, source_dir), season_category_split_job(spark, source_dir))


def category_predictions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.category_predictions(_season_tree(spark, source_dir), season_category_split_job(spark, source_dir))


def confusion_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.confusion_matrix(spark, category_predictions_job(spark, source_dir))


def order_baskets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, source_dir)
    return wh.derived("order_baskets", lambda: B.order_baskets(*_star(spark, source_dir)))


def basket_presence_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.basket_presence(order_baskets_job(spark, source_dir))


def frequent_itemsets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, source_dir)
    return wh.derived("frequent_itemsets", lambda: B.frequent_itemsets(order_baskets_job(spark, source_dir)))


def association_rules_job(spark: SparkSession, source_dir: str) -> DataFrame:
    baskets = order_baskets_job(spark, source_dir).count()
    return B.association_rules(frequent_itemsets_job(spark, source_dir), baskets)


# Customers and staff ----------------------------------------------------------

def load_star_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the whole star schema twice into new tables; what each run stored, skipped and refused."""
    root = new_run_dir(spark, "star")
    rows = [(run, c.table_name, c.inserted, c.skipped, c.rejected)
            for run in (1, 2) for c in StarWarehouse(spark, source_dir, root).load() if c.table_name != "order_lines"]
    return spark.createDataFrame(rows, "run int, table_name string, inserted bigint, skipped bigint, rejected bigint")


def late_master_data_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all but NW's master data and recent orders, then the rest; every line with the names its keys lead to.

    The second load finds the parts of the fact that waited for NW's products,
    customers and staff, and keys their lines.
    """
    src, root = _src(spark, source_dir), new_run_dir(spark, "late")
    recent = F.lit("2023-01-01").cast("timestamp_ntz")
    dates = {"aw_order_header": F.col("OrderDate"), "nw_orders": F.col("OrderDate"), "ac_sales_order": parse_export_timestamp("order_date")}
    late = {name: F.coalesce(date >= recent, F.lit(False)) for name, date in dates.items()}
    master = {"nw_products": F.lit(True), "flat_customer": F.col("Source") == "NW", "flat_employee": F.col("Source") == "NW"}
    for second in (False, True):
        tables = {name: getattr(src, name).filter(late[name] == second) for name in late}
        tables |= {name: getattr(src, name).filter(of_nw == second) for name, of_nw in master.items()}
        wh = StarWarehouse(spark, source_dir, root, tables=tables)
        wh.load()
        # Tables derived from the fact belong to one version of it, and are built anew for the next.
        details = wh.table("order_details")
        wh.derived("customer_features", lambda: S.customer_features(details))
        wh.derived("monthly_product_features", lambda: D.monthly_product_features(details))
    names = {"product": "product_name", "customer": "customer_company_name", "employee": "employee_country"}
    for table, name in names.items():
        rows = rows_in_use(wh.store, table, wh.table(table).select(f"{table}_sk", name), wh.table("order_details").select(f"{table}_sk"))
        details = details.join(rows, f"{table}_sk", "left")
    return details.select("order_details_sk", "source", "order_id", "order_date", "shipping_date", "product_quantity", "product_listprice",
                          "product_productid", "customer_id", "employee_employeeid", "product_sk", "customer_sk", "employee_sk",
                          "product_name", F.col("customer_company_name").alias("company_name"), "employee_country")


def refresh_derived_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load orders in three deliveries, by date, with NW's products in the last one; the derived tables after each."""
    src, root = _src(spark, source_dir), new_run_dir(spark, "refresh")
    dates = {"aw_order_header": F.col("OrderDate"), "nw_orders": F.col("OrderDate"), "ac_sales_order": parse_export_timestamp("order_date")}
    rows = []
    for delivery in (1, 2, 3):
        tables = {name: getattr(src, name).filter(F.when(F.year(date) < 2022, 1).when(F.year(date) < 2024, 2).otherwise(3) == delivery)
                  for name, date in dates.items()}
        if delivery < 3:
            tables["nw_products"] = src.nw_products.limit(0)
        wh = Warehouse(spark, source_dir, root, tables=tables)
        wh.load()
        current = refresh.refresh_derived_tables(wh)
        product = wh.table("product").select("product_sk", F.concat_ws(":", "product_source", "product_productid").alias("id"))
        no_items = F.lit(None).cast("array<string>")
        shown = {
            "customer_features": [F.col("customer_id"), F.col("amountoforders"), F.col("totalpurchaseamount"), no_items],
            "monthly_product_features": [F.concat_ws(":", "id", "order_month"), F.col("product_quantity"), F.col("total_price"), no_items],
            "order_baskets": [F.col("order_id").cast("string"), F.lit(None).cast("bigint"), F.lit(None).cast("decimal(38,4)"), F.col("items")]}
        current["monthly_product_features"] = current["monthly_product_features"].join(bounded(product), "product_sk")
        rows += [current[name].select(F.lit(delivery).alias("delivery"), F.lit(name).alias("table_name"), *[
            c.alias(a) for c, a in zip(columns, ("row_key", "quantity", "amount", "items"))]) for name, columns in shown.items()]
    return reduce(DataFrame.unionByName, rows)


def customer_contacts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return CU.customer_contacts(files.aw_customer_sources(_src(spark, source_dir)))


def dim_customer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "customer"))
    CU.load_dim_customer(store, files.all_customers(_src(spark, source_dir)))
    return store.read("customer")


def load_dim_customer_rerun_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the customers twice into one table; report the second run."""
    store = TableStore(spark, new_run_dir(spark, "customer-rerun"))
    customers = files.all_customers(_src(spark, source_dir))
    CU.load_dim_customer(store, customers)
    inserted, skipped = CU.load_dim_customer(store, customers)
    return spark.createDataFrame([("customer", inserted, skipped, store.read("customer").count())],
                                 "table_name string, inserted bigint, skipped bigint, rows bigint")


def employee_geography_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return EM.employee_geography(files.staff_sources(_src(spark, source_dir)))


def _loaded_staff(spark: SparkSession, source_dir: str) -> TableStore:
    store = TableStore(spark, new_run_dir(spark, "employee"))
    EM.load_dim_employee(store, EM.conformed_employees(files.staff_sources(_src(spark, source_dir))))
    return store


def dim_employee_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _loaded_staff(spark, source_dir).read("employee")


def refused_employees_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _loaded_staff(spark, source_dir).read("employee_rejects")


def dim_date_with_staff_job(spark: SparkSession, source_dir: str) -> DataFrame:
    order_dates = loaded_warehouse(spark, source_dir).table("date_table")
    staff = EM.accepted_employees(EM.conformed_employees(files.staff_sources(_src(spark, source_dir))))
    return EM.dates_with_staff(order_dates, staff)


def dashboard_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All totals behind the dashboard, from the tables of a stored star warehouse."""
    wh = loaded_star(spark, source_dir)
    return cube.dashboard_cube(wh.table("order_details"), wh.table("product"), wh.table("employee"))


def account_for_order_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return accounting.account_for_order_lines(_src(spark, source_dir))


def customer_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.customer_sales(_star(spark, source_dir)[0], people.customers_on_file(_src(spark, source_dir)))


def staff_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    staff = people.accepted_staff(people.staff_on_file(_src(spark, source_dir)))
    return sales.staff_sales(_star(spark, source_dir)[0], staff)


def customer_cohorts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.customer_cohorts(_star(spark, source_dir)[0])


def bought_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, source_dir)
    return B.bought_together(wh.derived("product_baskets", lambda: B.product_baskets(wh.table("order_details"))), wh.table("product"))


def order_backlog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.order_backlog(_star(spark, source_dir)[0])


def product_profit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profit.product_profit(_src(spark, source_dir), _star(spark, source_dir)[1])


def demand_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, source_dir)
    monthly = wh.derived("monthly_quantities", lambda: forecast.monthly_quantities(wh.table("order_details")))
    return forecast.demand_forecast(monthly, FORECAST_YEAR)


def returning_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each customer is to order again in the first quarter of the forecast year, and whether it did."""
    wh = loaded_warehouse(spark, source_dir)
    quarterly = wh.derived("quarterly_orders", lambda: retention.quarterly_orders(wh.table("order_details")))
    return retention.returning_customers(quarterly, FORECAST_YEAR, 1)


# Streaming -----------------------------------------------------------------

def stream_top_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the top-ten report current from the order lines read as a stream."""
    return stream.top_products_job(spark, loaded_warehouse(spark, source_dir).store, new_run_dir(spark, "stream-top"))


def stream_fact_append_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load AW order lines from the header extract read as a stream."""
    return stream.fact_append_job(spark, source_dir, new_run_dir(spark, "stream-fact"))


def stream_date_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the date table current from the fact's order lines read as a stream."""
    wh = loaded_warehouse(spark, source_dir)
    return stream.date_dimension_job(spark, wh.store.path("order_lines"), new_run_dir(spark, "stream-dates"))


def monthly_revenue_by_source_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.monthly_revenue_by_source(_star(spark, source_dir)[0])


def late_order_headers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return O.late_order_headers(_src(spark, source_dir).aw_order_header)


def price_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.price_changes(_star(spark, source_dir)[0])
