"""Generate repeated reports from a bar store that receives incremental updates.

An update replaces a few contracts of nearly every product, so all series must be rebuilt even though
most bars are unchanged. The store's data folders are immutable, so each is copied once into a bucketed
scratch table, where reports can roll, stitch and chart a product's bars without a shuffle. Only
skewed products that are too large for one task are repartitioned for every report.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rollcurve.folders import get_fs_and_path
from rollcurve.functions.daysets import bitmap_index
from rollcurve.functions.sql import aliased_columns
from rollcurve.jobs.reports import write_market_panels, write_market_report
from rollcurve.operators.chains import Chains, build_chains_from_bars
from rollcurve.operators.reports import market_panels
from rollcurve.partitions import (
    get_bytes_per_task,
    estimate_input_bytes,
    compute_task_count,
)
from rollcurve.schemas import BAR_VALUE_COLUMNS
from rollcurve.session import materialize, new_scratch_path, setting
from rollcurve.sinks.keyed_table import DataFolder
from rollcurve.sinks.warehouse import Warehouse

# By default, Spark shuffles join inputs that are partitioned by only a subset of the join keys.
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"
_BYTES_PER_BAR = 16
_PRODUCT_GROUPS_PER_FILE = 4


class StoreReporter:
    """Writes market reports for the given ``chain_entries``. Call ``close`` to drop the scratch table."""

    def __init__(
        self, warehouse: Warehouse, products: DataFrame, chain_entries: DataFrame
    ) -> None:
        self._warehouse = warehouse
        self._products = products
        self._entries = chain_entries
        self._spark = warehouse.spark
        self._store = warehouse.bar_store
        self._buckets: _BucketedBarTable | None = None
        self._copied: set[DataFolder] = set()
        # Skewed products stay in this set until the table is rebuilt, because later copies omit their bars.
        self._large: set[str] = set()

    def write(self, report_date: date) -> DataFrame:
        """Overwrite the ``report_date`` snapshot with a report built from the store's current contents."""
        report_args = (self._products, self._warehouse, report_date)
        live_folders = self._store.live_folders()
        stored_bars = self._store.read_folders(live_folders)
        input_bytes = estimate_input_bytes(stored_bars)
        if not input_bytes:
            return write_market_report(
                build_chains_from_bars(self._store.read(), self._entries), *report_args
            )

        num_tasks = (
            compute_task_count(stored_bars, input_bytes)
            or self._spark.sparkContext.defaultParallelism
        )
        if self._needs_new_buckets(live_folders, num_tasks):
            self.close()
            self._buckets = _BucketedBarTable(stored_bars, num_tasks)
        self._large |= _find_skewed_products(stored_bars)
        is_skewed = col("symbol").isin(sorted(self._large))
        if new_folders := sorted(set(live_folders) - self._copied):
            self._buckets.append(
                self._store.read_folders(new_folders).filter(~is_skewed)
            )
            self._copied.update(new_folders)

        chain_positions = self._store.last_writes().join(
            self._entries.filter(~is_skewed), "contract"
        )
        panels = market_panels(self._buckets.chains(chain_positions)).drop("share")
        if self._large:
            skewed_chains = build_chains_from_bars(
                self._store.read().filter(is_skewed), self._entries.filter(is_skewed)
            )
            panels = panels.unionByName(materialize(market_panels(skewed_chains)))
        with setting(self._spark, _REQUIRE_ALL_CLUSTER_KEYS_CONF, "false"):
            return write_market_panels(panels, *report_args)

    def close(self) -> None:
        if self._buckets:
            self._buckets.remove()
        self._buckets, self._copied, self._large = None, set(), set()

    def _needs_new_buckets(
        self, live_folders: list[DataFolder], num_tasks: int
    ) -> bool:
        """Return True if there is no table yet, the store has doubled, or merges superseded most copied data."""
        copied_keys, live_keys = (
            sum(folder.keys for folder in folders)
            for folders in (self._copied | set(live_folders), live_folders)
        )
        return (
            self._buckets is None
            or num_tasks > 2 * self._buckets.count
            or copied_keys > 2 * live_keys
        )


class _BucketedBarTable:
    """A scratch table of bars with ``num_buckets`` buckets, where each product maps to a single bucket.

    The bucket key, ``share``, identifies a group of products from the same file of ``stored_bars``.
    Each file therefore maps to only a few buckets and can be copied without a shuffle.
    """

    def __init__(self, stored_bars: DataFrame, num_buckets: int) -> None:
        self._spark = stored_bars.sparkSession
        self.count = num_buckets
        self._folder = new_scratch_path(self._spark)
        self._table = f"product_buckets_{uuid.uuid4().hex}"
        bucket_key_expr = f"hash(_metadata.file_path, pmod(hash(symbol), {_PRODUCT_GROUPS_PER_FILE})) AS share"
        bucket_keys = (
            stored_bars.selectExpr("symbol", bucket_key_expr)
            .groupBy("symbol")
            .agg(*aliased_columns(share="min(share)"))
        )
        bucket_keys.write.parquet(f"{self._folder}/shares")
        self._shares = self._spark.read.schema(bucket_keys.schema).parquet(
            f"{self._folder}/shares"
        )

    def append(self, bars: DataFrame) -> None:
        writer = self._with_share(
            bars.select(
                "symbol", "contract", "write_no", "trade_date", *BAR_VALUE_COLUMNS
            )
        ).write
        with setting(
            self._spark,
            "spark.sql.files.maxPartitionBytes",
            str(get_bytes_per_task(self._spark)),
        ):
            writer.bucketBy(self.count, "share").saveAsTable(
                self._table,
                format="parquet",
                mode="append",
                path=f"{self._folder}/bars",
            )

    def chains(self, chain_positions: DataFrame) -> Chains:
        """Join bars to ``chain_positions`` on ``symbol``, ``contract`` and ``write_no``, adding ``place``."""
        join_keys = ["symbol", "contract", "write_no"]
        chain_positions = materialize(
            self._with_share(chain_positions.select(*join_keys, "place"))
        ).repartition(self.count, "share")
        bars = self._spark.table(self._table).join(
            chain_positions.hint("shuffle_hash"), ["share", *join_keys]
        )
        bars = bars.selectExpr(
            "* EXCEPT (write_no)", f"{bitmap_index('trade_date')} AS slice_no"
        )
        return Chains(bars, ("symbol", "share"), are_whole=True)

    def remove(self) -> None:
        self._spark.sql(f"DROP TABLE IF EXISTS {self._table}")
        fs, path = get_fs_and_path(self._spark, self._folder)
        fs.delete(path, True)

    def _with_share(self, df: DataFrame) -> DataFrame:
        """Add the ``share`` bucket key. Products added after table creation fall back to their symbol's hash."""
        return df.join(self._shares, "symbol", "left").withColumn(
            "share", expr("coalesce(share, hash(symbol))")
        )


def _find_skewed_products(bars: DataFrame) -> set[str]:
    """Return symbols whose bars exceed half a task's byte budget. These are few enough to collect."""
    max_rows = get_bytes_per_task(bars.sparkSession) // (2 * _BYTES_PER_BAR)
    return {
        row.symbol
        for row in bars.groupBy("symbol")
        .count()
        .filter(f"count > {max_rows:d}")
        .collect()
    }
