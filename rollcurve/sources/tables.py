"""Batch and streaming readers for the input tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollcurve.folders import path_exists
from rollcurve.functions.sql import date_literal
from rollcurve.schemas import INPUT_SCHEMAS
from rollcurve.sources.dimension_csv import read_catalog_csv, read_products_csv


@dataclass(frozen=True)
class MarketTables:
    """The Parquet tables at ``<root>/<name>.parquet``, each a file or a directory, on any Hadoop file system.

    The products and the catalog are read from CSV instead if their paths are given. If ``until``
    is set, runs after that date and their files are excluded.
    """

    spark: SparkSession
    root: str
    products_csv: str | None = None
    catalog_csv: str | None = None
    until: date | None = None

    def has(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.root}/{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.root}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a Parquet file stream."""
        # By default, Spark would ignore a file that arrives with a timestamp more than a week old.
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a literal path to a single file but accepts a glob that matches it.
        return reader.parquet(f"{self.root}/{{{name}.parquet}}")

    @property
    def products(self) -> DataFrame:
        """The tracked products, one row per symbol."""
        return (
            read_products_csv(self.spark, self.products_csv)
            if self.products_csv
            else self.read("products")
        )

    @property
    def catalog(self) -> DataFrame:
        """The vendor's dataset catalog, one row per code."""
        return (
            read_catalog_csv(self.spark, self.catalog_csv)
            if self.catalog_csv
            else self.read("contract_catalog")
        )

    @property
    def runs(self) -> DataFrame:
        """The loader runs, both full and incremental."""
        runs_df = self.read("load_runs")
        return (
            runs_df
            if self.until is None
            else runs_df.filter(f"run_date <= {date_literal(self.until)}")
        )

    @property
    def deliveries(self) -> DataFrame:
        """Delivery notifications for the parsed files. May contain duplicates."""
        return self._without_later_runs(self.read("deliveries"))

    @property
    def lines(self) -> DataFrame:
        """The parsed lines of every delivered file, including superseded files. May contain duplicates."""
        return self.read("contract_bars")

    @property
    def inbox(self) -> DataFrame:
        """Newly fetched files as raw CSV text."""
        return self._without_later_runs(self.read("inbox_files"))

    @property
    def requests(self) -> DataFrame:
        """User requests for series with custom parameters."""
        return self.read("series_requests")

    def _without_later_runs(self, files_df: DataFrame) -> DataFrame:
        if self.until is None:
            return files_df
        return files_df.join(
            self.read("load_runs").filter(f"run_date > {date_literal(self.until)}"),
            "run_id",
            "anti",
        )
