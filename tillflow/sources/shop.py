"""Readers for a directory that stores the shop's tables and feeds as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow import catalog
from tillflow.catalog import Table
from tillflow.session import configure_session
from tillflow.sources.folders import HadoopFileSystem

# Input file bytes per micro-batch when merging a change log backlog. Remaining files are deferred, not dropped.
CHANGE_BATCH_BYTES = 4 << 30


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream existing and new files at ``path``. Batch size is limited by ``max_files`` if set, else ``max_bytes``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    elif max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    # The file source requires a directory or a glob, so convert a single file's path to a glob.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]"
        if HadoopFileSystem(spark, path).is_file(path)
        else path
    )


class Shop:
    """Reads the database tables, record stream, change log and file exports from one directory.

    Schemas come from the catalog, so opening a table reads no data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, table: Table) -> DataFrame:
        return self._read(table.stored_name, table.schema)

    def named(self, name: str) -> DataFrame:
        return self.table(catalog.table_named(name))

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    @property
    def customers(self) -> DataFrame:
        return self.table(catalog.CUSTOMERS)

    @property
    def sellers(self) -> DataFrame:
        return self.table(catalog.SELLERS)

    @property
    def products(self) -> DataFrame:
        return self.table(catalog.PRODUCTS)

    @property
    def orders(self) -> DataFrame:
        return self.table(catalog.ORDERS)

    @property
    def items(self) -> DataFrame:
        return self.table(catalog.ITEMS)

    @property
    def payments(self) -> DataFrame:
        return self.table(catalog.PAYMENTS)

    @property
    def reviews(self) -> DataFrame:
        return self.table(catalog.REVIEWS)

    @property
    def categories(self) -> DataFrame:
        return self.table(catalog.CATEGORIES)

    @property
    def records(self) -> DataFrame:
        return self._read("stream_records", catalog.STREAM_RECORDS_SCHEMA)

    @property
    def change_log(self) -> DataFrame:
        return self._read("change_log", catalog.CHANGE_LOG_SCHEMA)

    @property
    def export_lines(self) -> DataFrame:
        return self._read("export_lines", catalog.EXPORT_LINES_SCHEMA)

    def record_stream(self) -> DataFrame:
        """Read all new files per trigger, as file timestamps don't reflect record order. Jobs split them into batches."""
        return parquet_stream(
            self.spark, self.path("stream_records"), catalog.STREAM_RECORDS_SCHEMA
        )

    def change_stream(
        self, max_files: int | None = None, max_bytes: int | None = CHANGE_BATCH_BYTES
    ) -> DataFrame:
        return parquet_stream(
            self.spark,
            self.path("change_log"),
            catalog.CHANGE_LOG_SCHEMA,
            max_files,
            max_bytes,
        )
