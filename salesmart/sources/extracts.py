"""Read the companies' extracts with declared schemas.

Each extract is one table per folder entry, ``<root>/<table>.parquet`` by
default. The AC system delivers file exports; they may arrive as Parquet or
as CSV with a header row, and both are read with the declared schema (never
an inferred one), so a text date stays text until the parser decides.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schemas import SOURCE_DDL, source_schema


# How exported CSV files mark NULL and keep text exact: a header row, NULL as \N
# (as database dumps write it), so that an empty date text stays distinct from
# a missing one, and no trimming of edge spaces.
EXPORT_CSV_OPTIONS = {"header": "true", "nullValue": "\\N", "mode": "PERMISSIVE",
                      "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_source(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
                csv_options: dict[str, str] | None = None) -> DataFrame:
    """Read one extract table with its declared schema."""
    schema = source_schema(name)
    root = root.rstrip("/")
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(f"{root}/{name}.parquet")
    if fmt == "csv":
        return spark.read.schema(schema).options(**{**EXPORT_CSV_OPTIONS, **(csv_options or {})}).csv(
            f"{root}/{name}.csv")
    raise ValueError(f"unsupported extract format: {fmt}")


@dataclass
class Extracts:
    """All source tables of one extract folder, read lazily on first use.

    ``formats`` names tables delivered in another file format (``csv``);
    ``tables`` supplies tables read elsewhere (for example over JDBC with
    ``read_jdbc_source``), which take the place of the folder's files.
    """

    spark: SparkSession
    root: str
    formats: dict[str, str] = field(default_factory=dict)

    tables: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_DDL:
            if name in self.tables:
                return self.tables[name]
            return read_source(self.spark, self.root, name, self.formats.get(name, "parquet"))
        raise AttributeError(name)


def read_jdbc_source(spark: SparkSession, url: str, table: str, name: str,
                     partition_column: str | None = None, lower_bound: int | None = None,
                     upper_bound: int | None = None, num_partitions: int | None = None,
                     options: dict[str, str] | None = None) -> DataFrame:
    """Read a source table from a database over JDBC, typed as its declared schema.

    With a numeric ``partition_column`` and its bounds, Spark reads
    ``num_partitions`` key ranges in parallel instead of one connection
    pulling every row. Only the declared columns are selected, so the
    projection reaches the database.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism)))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    schema = source_schema(name)
    return reader.load().select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
