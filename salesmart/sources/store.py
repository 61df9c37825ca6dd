"""The warehouse table store: Parquet tables under one root folder.

Writes are bulk DataFrame writes. Inserts that must not duplicate rows are
an anti-join against the rows already written, followed by an append, so a
rerun of the same load adds nothing. The rows of each insert are first
written as a batch of their own (under ``_batches/``) and appended from
there: the append then copies a fixed, committed set, even if an executor
is lost and tasks rerun, and the batch's row count comes from file metadata.
A table counts as written once Spark's commit marker (``_SUCCESS``) is
present, so a load stopped in the middle of a write redoes that write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import warehouse_schema


def unrevised(part: str) -> str:
    """The name that a part had when it was first written."""
    return part.partition("~")[0]


def next_revision(part: str) -> str:
    """The name under which a new version of ``part`` is written.

    The old version stays on disk, so that running readers can finish.
    """
    name, _, revision = part.partition("~")
    return f"{name}~{int(revision or 0) + 1:06d}"


class TableStore:
    """``columns`` names more columns (as DDL) that some tables of this store have, after their declared ones."""

    def __init__(self, spark: SparkSession, root: str, columns: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.columns = columns or {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        hconf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return jvm.org.apache.hadoop.fs.Path, hconf

    def _committed(self, folder: str) -> bool:
        path_cls, hconf = self._fs()
        marker = path_cls(f"{folder}/_SUCCESS")
        return bool(marker.getFileSystem(hconf).exists(marker))

    def parts(self, name: str) -> list[str]:
        """Committed part folders (``key=value``) of a table written part by part, sorted.

        Of a part that was revised (see :func:`next_revision`), only the newest revision counts.
        """
        path_cls, hconf = self._fs()
        root = path_cls(self.path(name))
        fs = root.getFileSystem(hconf)
        if not fs.exists(root):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()]
        committed = sorted(n for n in names if "=" in n and self._committed(f"{self.path(name)}/{n}"))
        return sorted({unrevised(n): n for n in committed}.values())

    def exists(self, name: str) -> bool:
        """True when the table has a committed write (whole, or at least one part)."""
        return self._committed(self.path(name)) or bool(self.parts(name))

    def _declared(self, reader, name: str):
        try:
            schema = warehouse_schema(name, self.columns.get(name))
        except KeyError:
            return reader, None
        return reader.schema(schema), schema.fieldNames()

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """Read a table, or some of its parts; a declared table yields exactly its declared columns.

        A table written part by part reads only its committed parts, so the
        files of a part whose write did not finish are never seen; the part
        folder's name is not a column of the result.
        """
        reader, columns = self._declared(self.spark.read, name)
        if self._committed(self.path(name)):
            return reader.parquet(self.path(name))
        paths = [f"{self.path(name)}/{p}" for p in parts or self.parts(name)]
        df = reader.option("basePath", self.path(name)).parquet(*paths)
        return df.select(*columns) if columns else df

    def read_part(self, name: str, part: str) -> DataFrame:
        """One part as a plain file scan (file path and row position stay available)."""
        reader, _ = self._declared(self.spark.read, name)
        return reader.parquet(f"{self.path(name)}/{part}")

    def write_part(self, df: DataFrame, name: str, part: str) -> DataFrame:
        """Write (or rewrite) one part folder of a table; return the part as written.

        Rewriting a part replaces it whole, so repeating a write after a
        failure never duplicates rows.
        """
        df.write.mode("overwrite").parquet(f"{self.path(name)}/{part}")
        return self.read_part(name, part)

    def read_or_empty(self, name: str, schema=None) -> DataFrame:
        if self.exists(name):
            return self.read(name)
        return self.spark.createDataFrame([], schema or warehouse_schema(name))

    def overwrite(self, df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write rows as a new batch of ``name`` and return the batch."""
        path = f"{self.root}/_batches/{name}/{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def insert_absent(self, rows: DataFrame, name: str, keys: list[str]) -> DataFrame:
        """Append the rows whose key is not yet in the table; return them as written.

        The first write into an absent table writes every row. Later writes
        anti-join on ``keys`` (null equals null) against the committed table (the existing row
        wins), stage the rest as a batch and append the batch. The returned
        DataFrame is a scan of the files just written, so later steps (such
        as numbering) see exactly the inserted rows.
        """
        if not self.exists(name):
            return self.overwrite(rows, name)
        existing = self.read(name).select(*keys).distinct()
        same = [rows[k].eqNullSafe(existing[k]) for k in keys]
        batch = self.stage(rows.join(existing, on=same, how="left_anti"), name)
        if batch.count():
            batch.write.mode("append").parquet(self.path(name))
        return batch
