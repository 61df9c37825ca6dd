"""The warehouse load: product and date dimensions and the keyed order fact.

Every step reads only committed tables and inserts only what is absent, so
the load can be rerun, or resumed after a stop, and ends with the same
tables as one uninterrupted run:

1. ``product`` (+ ``product_rejects``): conformed products, one key per
   (source, product id).
2. ``order_lines`` (+ ``order_rejects``): the three companies' order lines;
   orders whose (source, order id) is already loaded are skipped. Each load
   writes one part folder (``load=<id>``).
3. ``date_table``: order and ship dates of the new lines not yet present.
4. ``order_details``: the parts of ``order_lines`` not yet keyed, numbered
   after the largest ``order_details_sk`` and given their product's
   ``product_sk``, written as parts of the same names. Earlier parts with
   lines whose product has arrived since are revised.

Two small tables say what each part of the fact holds: the range of its order
ids (``order_ranges``) and the natural ids that had no dimension row
(``open_keys``). A load reads only the parts that these concern.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import date_parts
from salesmart.operators import joins
from salesmart.operators.joins import bounded
from salesmart.operators.keys import number_written_rows
from salesmart.plans.orders import all_order_lines, all_refused_lines, only_orders, order_ids, order_lines_by_source
from salesmart.plans.products import LoadCounts, load_dim_product
from salesmart.schemas import ORDER_LINE_COLUMNS
from salesmart.session import new_run_dir
from salesmart.sources.extracts import Extracts
from salesmart.sources.store import TableStore, next_revision, unrevised

ORDER_KEY = ["source", "order_id"]


def new_load_part() -> str:
    return f"load={uuid.uuid4().hex[:16]}"


@dataclass(frozen=True)
class Lookup:
    """A dimension that the fact points to: a line gets ``sk`` of the row with its source and natural id."""

    table: str
    sk: str
    source: str
    natural: str
    id_of_line: Callable[[], Column]


PRODUCT = Lookup("product", "product_sk", "product_source", "product_productid", lambda: F.col("product_productid"))


def append_new_orders(store: TableStore, table: str, lines: DataFrame, part: str | None = None,
                      observation: Observation | None = None) -> DataFrame:
    """Write lines of orders whose (source, order id) is not yet in ``table`` as a new part.

    Lines of an order that is already loaded are skipped even if they are
    new; identical lines of a new order are all appended. Returns the part
    as written. With ``observation``, the number of skipped lines is
    gathered as ``skipped`` during the same write, without another pass.
    """
    loaded = store.read(table).select(*ORDER_KEY) if store.exists(table) else None
    return append_unless_loaded(store, table, lines, loaded, part, observation)


def _flag_loaded(lines: dict[str, DataFrame], loaded: DataFrame) -> DataFrame:
    """The lines of all sources, with ``_seen`` true where the order is among ``loaded``.

    The join that gave an order its lines has brought them together by order
    id. Looking orders up before the sources are mixed needs no second
    shuffle of the lines.
    """
    flagged = [of_source.join(loaded.filter(F.col("source") == source).select("order_id").distinct().withColumn("_seen", F.lit(True)), "order_id", "left")
               .select(*of_source.columns, "_seen") for source, of_source in lines.items()]
    return reduce(DataFrame.unionByName, flagged)


def append_unless_loaded(store: TableStore, table: str, lines: DataFrame | dict[str, DataFrame], loaded: DataFrame | None,
                         part: str | None = None, observation: Observation | None = None) -> DataFrame:
    """Write the lines whose order is not among ``loaded`` as a new part; see :func:`append_new_orders`.

    ``lines`` may be given by source, which saves a shuffle.
    """
    if loaded is not None:
        flagged = _flag_loaded(lines, loaded) if isinstance(lines, dict) else lines.join(
            loaded.distinct().withColumn("_seen", F.lit(True)), ORDER_KEY, "left")
        if observation is not None:
            flagged = flagged.observe(observation, F.count_if(F.col("_seen").isNotNull()).alias("skipped"))
        lines = flagged.filter(F.col("_seen").isNull()).drop("_seen")
        return store.write_part(lines, table, part or new_load_part())
    if isinstance(lines, dict):
        lines = reduce(DataFrame.unionByName, lines.values())
    if observation is not None:
        lines = lines.observe(observation, F.lit(0).cast("bigint").alias("skipped"))
    return store.write_part(lines, table, part or new_load_part())


def order_ranges(store: TableStore) -> list[Row]:
    """For each part of ``order_lines`` and source: the range of order ids, and the number of lines.

    These are a few rows for each load. A part without its rows, because a
    load stopped there, gets them now.
    """
    known = set(store.parts("order_ranges"))
    for part in store.parts("order_lines"):
        if part not in known:
            lines = store.read_part("order_lines", part)
            store.write_part(lines.groupBy("source").agg(F.min("order_id").alias("first_id"), F.max("order_id").alias("last_id"),
                                                         F.count(F.lit(1)).alias("lines"))
                             .select(F.lit(part).alias("part"), "source", "first_id", "last_id", "lines").coalesce(1), "order_ranges", part)
    return store.read("order_ranges").collect() if store.exists("order_ranges") else []


def loaded_orders(store: TableStore, src: Extracts) -> DataFrame | None:
    """Keys of loaded lines within the id ranges that ``src`` delivers; None if no part of the fact reaches into them."""
    ranges = [df.agg(F.lit(source).alias("source"), F.min("order_id").alias("low"), F.max("order_id").alias("high"))
              for source, df in order_ids(src).items()]
    arriving = {r.source: r for r in ranges[0].unionByName(ranges[1]).unionByName(ranges[2]).collect() if r.low is not None}
    parts = sorted({r.part for r in order_ranges(store) if r.source in arriving
                    and r.first_id <= arriving[r.source].high and r.last_id >= arriving[r.source].low})
    if not parts:
        return None
    within = F.lit(False)
    for source, r in arriving.items():
        within = within | ((F.col("source") == source) & F.col("order_id").between(r.low, r.high))
    return store.read("order_lines", parts).filter(within).select(*ORDER_KEY)


def append_delivered_orders(store: TableStore, src: Extracts) -> tuple[DataFrame, int]:
    """Write the lines of the orders in ``src`` that are not loaded yet as a new part; return it, and the number of lines skipped.

    The new orders are found by their ids alone. If they are few, only their
    lines are put together, and of the others no more is read than it takes to count them.
    """
    loaded = loaded_orders(store, src)
    if loaded is not None:
        new = store.stage(reduce(DataFrame.unionByName, [
            ids.join(loaded.filter(F.col("source") == source).select("order_id").distinct(), "order_id", "left_anti").distinct()
            .select(F.lit(source).alias("source"), "order_id") for source, ids in order_ids(src).items()]), "order_lines")
        if new.count() <= joins.BROADCAST_MAX_ROWS:
            skipped = _flag_loaded(order_lines_by_source(src), loaded).filter("_seen").count()
            return store.write_part(all_order_lines(only_orders(src, new)), "order_lines", new_load_part()), skipped
    seen = Observation("order_lines")
    part = append_unless_loaded(store, "order_lines", order_lines_by_source(src), loaded, observation=seen)
    return part, int(seen.get["skipped"])


def rows_in_use(store: TableStore, table: str, rows: DataFrame, used: DataFrame) -> DataFrame:
    """``rows`` of a dimension, for a join to a fact that has the keys in ``used`` (columns named alike).

    Rows of a dimension that is too large to broadcast are first cut down to
    those that the fact refers to, and written. The join shuffles the whole
    fact only if these are too many as well.
    """
    if rows.limit(joins.BROADCAST_MAX_ROWS + 1).count() <= joins.BROADCAST_MAX_ROWS:
        return F.broadcast(rows)
    needed = store.stage(rows.join(used.distinct(), used.columns, "left_semi"), table)
    return bounded(needed, joins.BROADCAST_MAX_ROWS, rows=needed.count())


def resolve_keys(lines: DataFrame, store: TableStore, lookups: Sequence[Lookup]) -> DataFrame:
    """Add the key of each dimension's row with the line's source and id; a key that a line has already stays.

    A dimension has one row per natural id; it is broadcast when its checked
    size allows, so the lines of a hot product never meet in one task.
    """
    given = lines
    for lookup in lookups:
        keys = store.read(lookup.table).select(F.col(lookup.source).alias("_source"), F.col(lookup.natural).alias("_id"),
                                               F.col(lookup.sk).alias("_sk"))
        known = F.col(lookup.sk) if lookup.sk in lines.columns else F.lit(None)
        match = (F.col("source") == F.col("_source")) & (lookup.id_of_line() == F.col("_id"))
        used = given.select(F.col("source").alias("_source"), lookup.id_of_line().alias("_id"))
        lines = lines.join(rows_in_use(store, lookup.table, keys, used), match, "left").withColumn(lookup.sk, F.coalesce(known, "_sk")).drop("_source", "_id", "_sk")
    return lines


def parts_to_key(store: TableStore) -> list[str]:
    """Committed parts of ``order_lines`` that ``order_details`` lacks."""
    done = {unrevised(p) for p in store.parts("order_details")}
    return [p for p in store.parts("order_lines") if p not in done]


def _write_keyed(store: TableStore, lines: DataFrame, part: str, lookups: Sequence[Lookup]) -> None:
    """Write a part of ``order_details``, in the order in which its lines are read.

    A task streams its lines and holds none of them: a sorted task would need
    some 20 times the size of its files in memory, or spill.
    """
    columns = ["order_details_sk", *ORDER_LINE_COLUMNS, *(lookup.sk for lookup in lookups)]
    store.write_part(resolve_keys(lines, store, lookups).select(*columns), "order_details", part)


def open_keys(store: TableStore, lookups: Sequence[Lookup]) -> DataFrame:
    """For each part of ``order_details``: the natural ids on its lines that had no dimension row when it was written."""
    known = set(store.parts("open_keys"))
    for part in store.parts("order_details"):
        if part not in known:
            lines = store.read_part("order_details", part)
            missing = reduce(DataFrame.unionByName, [
                lines.filter(F.col(k.sk).isNull() & k.id_of_line().isNotNull())
                .select(F.lit(k.table).alias("table_name"), "source", k.id_of_line().cast("string").alias("id")).distinct() for k in lookups])
            store.write_part(missing.select(F.lit(part).alias("part"), "*"), "open_keys", part)
    return store.read_or_empty("open_keys")


def key_late_rows(store: TableStore, lookups: Sequence[Lookup]) -> list[str]:
    """Key lines that were loaded before their product, customer or employee; return the parts that this revised.

    ``open_keys`` tells which parts are concerned. Only those are read and
    written again, and each line keeps its ``order_details_sk`` and the keys it has.
    """
    if not store.exists("order_details"):
        return []
    missing = open_keys(store, lookups)
    late = None
    for lookup in lookups:
        rows = store.read(lookup.table).select(F.col(lookup.source).alias("source"), F.col(lookup.natural).cast("string").alias("id"))
        found = missing.filter(F.col("table_name") == lookup.table).join(rows, ["source", "id"], "left_semi").select("part")
        late = found if late is None else late.unionByName(found)
    revised = []
    for part in sorted(r.part for r in late.distinct().collect()):
        revised.append(next_revision(part))
        _write_keyed(store, store.read_part("order_details", part), revised[-1], lookups)
    open_keys(store, lookups)
    return revised


def key_new_lines(store: TableStore, lookups: Sequence[Lookup]) -> int:
    """Key every committed part of ``order_lines`` that ``order_details`` lacks.

    Only the new parts are read. Each is numbered after the lines of all
    parts before it, given its dimension keys and written as the same-named
    part of ``order_details``; a part whose write did not commit is simply
    keyed again on the next run.
    """
    todo = parts_to_key(store)
    if not todo:
        return 0
    lines = Counter()
    for r in order_ranges(store):
        lines[r.part] += r.lines
    start = sum(n for part, n in lines.items() if part not in todo)
    for part in todo:
        numbered = number_written_rows(store.read_part("order_lines", part), "order_details_sk", start=start)
        _write_keyed(store, numbered, part, lookups)
        start += lines[part]
    open_keys(store, lookups)
    return sum(lines[part] for part in todo)


def observed_days(lines: DataFrame) -> DataFrame:
    """Distinct calendar days (``day``) on which lines were ordered or shipped.

    ``distinct`` aggregates map-side first, so only a few thousand days per
    task cross the shuffle whatever the size of the fact. Each date is read on
    its own, so joins that it doesn't need drop out.
    """
    return (lines.select(F.to_date("order_date").alias("day")).distinct()
            .unionByName(lines.select(F.to_date("shipping_date").alias("day")).distinct()).filter("day IS NOT NULL").distinct())


def observed_dates(lines: DataFrame) -> DataFrame:
    """The :func:`observed_days` with their year, month and day numbers."""
    return observed_days(lines).select(*date_parts(F.col("day")))


def load_dim_date(store: TableStore, lines: DataFrame) -> int:
    """Insert the observed dates of ``lines`` that are not yet in ``date_table``."""
    before = store.read("date_table").count() if store.exists("date_table") else 0
    store.insert_absent(observed_dates(lines), "date_table", ["DATE_date"])
    return store.read("date_table").count() - before


class Warehouse:
    """A warehouse (set of written tables) loaded from one extract folder."""

    #: The dimensions that the fact points to.
    lookups: Sequence[Lookup] = (PRODUCT,)

    def __init__(self, spark: SparkSession, source_dir: str, root: str, formats: dict | None = None,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.src = Extracts(spark, source_dir, formats or {}, tables or {})
        more = ", ".join(f"{lookup.sk} BIGINT" for lookup in self.lookups if lookup is not PRODUCT)
        self.store = TableStore(spark, root, {"order_details": more})

    def load_products(self) -> LoadCounts:
        return load_dim_product(self.store, self.src)

    def load_order_lines(self) -> LoadCounts:
        """Append lines of orders not yet loaded; refused AC lines go to ``order_rejects``.

        Inserted lines are counted from the written part; skipped lines are
        those of orders loaded before.
        """
        rejected = self.store.insert_absent(all_refused_lines(self.src), "order_rejects",
                                            ["order_id", "line_id", "product_productid", "reason"])
        appended, skipped = append_delivered_orders(self.store, self.src)
        return LoadCounts("order_lines", appended.count(), skipped, rejected.count())

    def load_dates(self) -> LoadCounts:
        """Insert the dates of lines that are not keyed yet; a load that keyed its lines had inserted their dates."""
        new = parts_to_key(self.store)
        inserted = load_dim_date(self.store, self.store.read("order_lines", new)) if new else 0
        return LoadCounts("date_table", inserted, 0, 0)

    def load_order_details(self) -> LoadCounts:
        key_late_rows(self.store, self.lookups)
        return LoadCounts("order_details", key_new_lines(self.store, self.lookups), 0, 0)

    def load_dimensions(self) -> list[LoadCounts]:
        """Products and dates. The dates come from the new order lines, which are conformed and written first."""
        return [self.load_products(), self.load_order_lines(), self.load_dates()]

    def load(self) -> list[LoadCounts]:
        """Run every step in order; steps already complete insert nothing."""
        return [*self.load_dimensions(), self.load_order_details()]

    def version(self) -> str:
        """A name for the state of the fact: it changes with every load that adds or revises lines."""
        return hashlib.sha256("\n".join(self.store.parts("order_details")).encode()).hexdigest()[:12]

    def table(self, name: str) -> DataFrame:
        return self.store.read(name)

    def derived(self, name: str, build) -> DataFrame:
        """A table computed from warehouse tables, written on first use and read after.

        Mining jobs read their inputs (baskets, feature rows, splits) from
        such tables: each is computed once, later jobs do not rebuild it
        from the fact, and its lineage ends at the written files. The table
        belongs to one version of the fact; after another load, a new one is
        built.
        """
        name = f"{name}-{self.version()}"
        with _LOCK:
            if not self.store.exists(name):
                self.store.overwrite(build(), name)
        return self.store.read(name)

    def counts_frame(self, counts: list[LoadCounts]) -> DataFrame:
        rows = [(c.table_name, self.store.read(c.table_name).count(), c.inserted, c.skipped, c.rejected)
                for c in counts]
        return self.spark.createDataFrame(
            rows, "table_name string, rows bigint, inserted bigint, skipped bigint, rejected bigint")


_LOADED: dict[tuple, Warehouse] = {}
_LOCK = threading.RLock()


def shared_warehouse(spark: SparkSession, source_dir: str, kind: type[Warehouse], tables: list[str]) -> Warehouse:
    """The warehouse of ``source_dir``, loaded once per Spark application into a new folder under the checkpoint root.

    A folder that holds the ``tables`` of a loaded warehouse is read as it stands.
    """
    stored = kind(spark, source_dir, source_dir)
    if all(stored.store.exists(name) for name in tables):
        return stored
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), kind)
    with _LOCK:
        wh = _LOADED.get(key)
        if wh is None:
            wh = kind(spark, source_dir, new_run_dir(spark, "warehouse"))
            wh.load()
            _LOADED[key] = wh
        return wh


def loaded_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse that reports and mining jobs read; see :func:`shared_warehouse`."""
    return shared_warehouse(spark, source_dir, Warehouse, ["order_details", "product"])
