"""The output tables written by the jobs.

Data is never deleted before being replaced. A new version of a table, or of some of its partitions,
is written alongside the old one and becomes current once its marker file is created::

    <root>/products/v000002/_PUBLISHED
    <root>/market_reports/v000007/partition=2024-06-26/

A failure at any point therefore leaves the previous version readable, on any file system.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcurve.folders import list_dir, make_dirs, create_marker_file, path_exists
from rollcurve.functions.codes import extract_symbol
from rollcurve.schemas import BAR_VALUES_DDL, LINE_VALUES_DDL, PANEL_DDL
from rollcurve.sinks.keyed_table import KeyedTable

_FILE_METADATA_DDL = "fetched_at TIMESTAMP_NTZ, file_id BIGINT"
_VERSION_NAME_PATTERN = re.compile(r"v(\d+)")
_PUBLISH_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables stored one per directory under ``root``, a local path or an object store location.

    The ``replace_*`` methods read back and return the data they wrote. Each table supports a single writer at a time.
    """

    spark: SparkSession
    root: str
    own_folders: set[str] = field(default_factory=set, compare=False)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def checkpoint_of(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored alongside the tables it writes."""
        return self.path(f"stream_progress/{stream_name}")

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the current rows of a versioned table. If ``schema`` is given, the table need not exist."""
        return self._scan(self.locations(table).values(), schema)

    def locations(self, table: str) -> dict[str, str]:
        """Map each partition value to its current path. An unpartitioned table has a single entry, keyed by ''."""
        partition_paths = {}
        for version_path in self._published(table):
            partition_dirs = [
                name for name in list_dir(self.spark, version_path) if "=" in name
            ]
            if not partition_dirs:
                return partition_paths or {"": version_path}
            partition_paths = {
                name.partition("=")[2]: f"{version_path}/{name}"
                for name in partition_dirs
            } | partition_paths
        return partition_paths

    def read_partitions(
        self, table: str, partition_values: Iterable, schema: StructType | str
    ) -> DataFrame:
        """Read the current rows of the given partitions."""
        locations = self.locations(table)
        return self._scan((locations[str(value)] for value in partition_values), schema)

    def replace_table(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df``."""
        version_path = self._new_version(table)
        df.write.parquet(version_path)
        return self._publish(version_path, [version_path], df.schema)

    def replace_snapshot(
        self, table: str, report_date: date, df: DataFrame
    ) -> DataFrame:
        """Overwrite only the ``report_date`` partition, even if ``df`` is empty. Row order is preserved."""
        version_path = self._new_version(table)
        snapshot_path = f"{version_path}/partition={report_date}"
        df.write.parquet(snapshot_path)
        return self._publish(version_path, [snapshot_path], df.schema)

    def replace_partitions(
        self,
        table: str,
        partition_column: str,
        partition_values: Iterable,
        df: DataFrame,
    ) -> DataFrame:
        """Overwrite only the partitions in ``partition_values``, including those with no rows in ``df``."""
        version_path = self._new_version(table)
        partition_paths = [
            f"{version_path}/partition={value}" for value in partition_values
        ]
        if not partition_paths:
            return self._scan([], df.schema)
        df.selectExpr("*", f"{partition_column} AS partition").write.partitionBy(
            "partition"
        ).parquet(version_path)
        for partition_path in partition_paths:
            make_dirs(self.spark, partition_path)
        return self._publish(version_path, partition_paths, df.schema)

    def append_batch(self, table: str, batch_id: int, df: DataFrame) -> None:
        """Append a micro-batch to a log table exactly once: a non-empty replay overwrites its own partition."""
        writer = df.selectExpr("*", f"{batch_id:d}L AS batch_id").write.partitionBy(
            "batch_id"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path(table)
        )

    def read_batches(self, table: str, schema: str) -> DataFrame:
        """Read all batches written to a log table by ``append_batch``, selecting the columns in ``schema``."""
        paths = [self.path(table)] if path_exists(self.spark, self.path(table)) else []
        return (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .selectExpr(*StructType.fromDDL(schema).names)
        )

    def superseded(self) -> list[str]:
        """Return the paths of superseded folders, which the storage retention policy can expire."""
        superseded_paths = [
            path for table in self.keyed_tables() for path in table.superseded()
        ]
        for table in list_dir(self.spark, self.root):
            live_versions = {
                location.partition("/partition=")[0]
                for location in self.locations(table).values()
            }
            superseded_paths += [
                version_path
                for version_path in self._published(table)
                if version_path not in live_versions
            ]
        return superseded_paths

    def _versions(self, table: str) -> list[int]:
        matches = filter(
            None,
            map(
                _VERSION_NAME_PATTERN.fullmatch, list_dir(self.spark, self.path(table))
            ),
        )
        return sorted((int(match[1]) for match in matches), reverse=True)

    def _new_version(self, table: str) -> str:
        return self.path(f"{table}/v{max(self._versions(table), default=0) + 1:06d}")

    def _published(self, table: str) -> Iterator[str]:
        """Return the paths of the published versions, newest first."""
        version_paths = (
            self.path(f"{table}/v{version:06d}") for version in self._versions(table)
        )
        return (
            version_path
            for version_path in version_paths
            if path_exists(self.spark, f"{version_path}/{_PUBLISH_MARKER}")
        )

    def _publish(
        self, version_path: str, data_paths: list[str], schema: StructType
    ) -> DataFrame:
        create_marker_file(self.spark, f"{version_path}/{_PUBLISH_MARKER}")
        return self._scan(data_paths, schema)

    def _scan(self, paths: Iterable[str], schema: StructType | str | None) -> DataFrame:
        reader = self.spark.read.option("recursiveFileLookup", True)
        return (reader if schema is None else reader.schema(schema)).parquet(*paths)

    def keyed_tables(self) -> list[KeyedTable]:
        """Return all keyed tables, which are defined by the properties below."""
        return [
            getattr(self, name)
            for name, member in vars(Warehouse).items()
            if isinstance(member, property)
        ]

    def _keyed(
        self, table: str, key_schema: str, row_schema: str, *layout: str
    ) -> KeyedTable:
        group_expr = (
            None if key_schema.startswith(layout[0]) else extract_symbol("contract")
        )
        return KeyedTable(
            self.spark,
            self.path(table),
            key_schema,
            row_schema,
            layout,
            group_expr,
            self.own_folders,
        )

    @property
    def line_store(self) -> KeyedTable:
        """The raw lines of each loaded contract, grouped by symbol."""
        key_schema = (
            f"contract STRING, run_date DATE, run_id BIGINT, {_FILE_METADATA_DDL}"
        )
        row_schema = f"symbol STRING, contract STRING, line_no INT, file_id BIGINT, trade_date DATE, {LINE_VALUES_DDL}"
        return self._keyed(
            "line_store", key_schema, row_schema, "symbol", "contract", "line_no"
        )

    @property
    def bar_store(self) -> KeyedTable:
        """The cleaned bars of each contract's current file, grouped by symbol. See ``jobs.store`` for the key metadata."""
        key_schema = (
            f"contract STRING, file_id BIGINT, from_inbox BOOLEAN, folder_run BIGINT, last_file STRUCT<{_FILE_METADATA_DDL}>, "
            f"last_inbox_file STRUCT<{_FILE_METADATA_DDL}>, last_run STRUCT<run_date DATE, run_id BIGINT, {_FILE_METADATA_DDL}>"
        )
        row_schema = f"symbol STRING, contract STRING, trade_date DATE, {BAR_VALUES_DDL}, file_id BIGINT, from_inbox BOOLEAN"
        return self._keyed(
            "bar_store", key_schema, row_schema, "symbol", "contract", "trade_date"
        )

    @property
    def variant_reports(self) -> KeyedTable:
        """Each product's six-page comparison report."""
        row_schema = f"symbol STRING, roll_rule STRING, is_backadjusted BOOLEAN, page_no INT, title STRING, {PANEL_DDL}"
        return self._keyed(
            "variant_reports",
            "symbol STRING",
            row_schema,
            "symbol",
            "page_no",
            "timeframe",
            "x",
        )

    @property
    def backfilled_dates(self) -> KeyedTable:
        """The report dates that have been backfilled."""
        return self._keyed(
            "backfilled_dates", "report_date DATE", "report_date DATE", "report_date"
        )

    @property
    def live_report(self) -> KeyedTable:
        """The market report, maintained by a streaming job."""
        row_schema = f"symbol STRING, product_order BIGINT, title STRING, {PANEL_DDL}"
        return self._keyed(
            "live_report", "symbol STRING", row_schema, "symbol", "timeframe", "x"
        )

    @property
    def live_rolls(self) -> KeyedTable:
        """The open-interest roll schedule, maintained by a streaming job."""
        row_schema = "symbol STRING, seq INT, from_contract STRING, to_contract STRING, roll_date DATE, by_crossover BOOLEAN"
        return self._keyed("live_rolls", "symbol STRING", row_schema, "symbol", "seq")

    @property
    def quote_board(self) -> KeyedTable:
        """Each contract's latest quoted close."""
        row_schema = (
            "contract STRING, symbol STRING, trade_date DATE, close_price DOUBLE, volume DOUBLE, "
            "open_interest DOUBLE, file_id BIGINT, fetched_at TIMESTAMP_NTZ"
        )
        return self._keyed(
            "quote_board", f"{row_schema}, line_no INT", row_schema, "contract"
        )

    @property
    def delivery_windows(self) -> KeyedTable:
        """Loader metrics per ten-minute window."""
        key_schema = "window_start TIMESTAMP_NTZ"
        row_schema = f"{key_schema}, file_count BIGINT, late_count BIGINT, max_delay_seconds DOUBLE, over_limit BOOLEAN"
        return self._keyed("delivery_windows", key_schema, row_schema, "window_start")
