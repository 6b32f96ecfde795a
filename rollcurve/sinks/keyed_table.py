"""A merge-on-read Parquet table in which an upsert replaces all rows of a key.

An update touches a few contracts of nearly every product. Overwriting partitions would rewrite
decades of history each day, and lose it if the job failed between deleting a partition and moving
the new one into place. Instead, every write adds a new immutable folder::

    <root>/000001-from000000-keys7000-digits2/bucket=44-keys, bucket=44-rows, ...   full snapshot
    <root>/000002-from000002-keys900-digits1/bucket=4-keys, bucket=4-rows, ...      delta replacing some keys

A folder is committed once Spark writes its ``_SUCCESS`` marker. It supersedes all earlier folders
starting at its ``from`` number, which can then be expired. Data is bucketed by the leading hexadecimal
``digits`` of the group value, with the prefix length chosen from the folder's size, so reading specific
groups scans only their buckets. The table supports a single writer at a time.
"""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, greatest
from pyspark.sql.types import StructType

from rollcurve.folders import list_dir, get_fs_and_path, path_exists
from rollcurve.functions.sql import aliased_columns
from rollcurve.session import materialize, materialize_with_metrics

RowsForKeysFn = Callable[[DataFrame], DataFrame]

MAX_LIVE_FOLDERS = 6
# Approximate upper bound on keys per bucket. Smaller tables use smaller buckets so that pruning still helps.
KEYS_PER_BUCKET = 100_000

_FOLDER_NAME_PATTERN = re.compile(r"(\d+)-from(\d+)-keys(\d+)-digits(\d+)")
_MAX_BUCKET_DIGITS = 12


class DataFolder(NamedTuple):
    number: int
    first: int
    keys: int
    digits: int

    @property
    def name(self) -> str:
        return f"{self.number:06d}-from{self.first:06d}-keys{self.keys}-digits{self.digits}"


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table. ``key_schema`` lists the key column, then any key metadata, such as the source file.

    Rows are grouped by the first ``layout`` column and sorted by all of them. ``group_of_key`` is the
    SQL expression that derives a key's group, if that is not the key itself. A bucket that is too large
    for one task is split across several.
    """

    spark: SparkSession
    root: str
    key_schema: str
    row_schema: str
    layout: Sequence[str]
    group_of_key: str | None = None
    own_folders: set[str] = field(default_factory=set, compare=False)

    @property
    def key(self) -> str:
        return self.key_schema.split()[0]

    def exists(self) -> bool:
        return bool(self.live_folders())

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._current("rows", self.live_folders())

    def read_keys(self) -> DataFrame:
        """Read the current keys and their metadata, including keys that have no rows."""
        return self._current("keys", self.live_folders())

    def read_groups(self, groups_df: DataFrame) -> DataFrame:
        """Read the current rows of the groups in ``groups_df``, which may be large, scanning only their buckets."""
        folders = self.live_folders()
        group_column = self.layout[0]
        buckets = groups_df.selectExpr(
            _collect_buckets_expr(group_column, folders)
        ).first()[0]
        return self._current("rows", folders, buckets).join(
            groups_df, group_column, "left_semi"
        )

    def read_folders(self, folders: Sequence[DataFolder]) -> DataFrame:
        """Read all rows of ``folders``, including superseded ones, with the folder number as ``write_no``."""
        return self._scan("rows", folders)

    def last_writes(self) -> DataFrame:
        """Return the latest ``write_no`` for each key."""
        return (
            self._scan("keys", self.live_folders())
            .groupBy(self.key)
            .agg(*aliased_columns(write_no="max(write_no)"))
        )

    def replace(
        self, keys: DataFrame, build_rows: RowsForKeysFn, are_ranged: bool = False
    ) -> None:
        """Replace the rows of ``keys`` with ``build_rows(keys)``. A key with no new rows is left empty.

        Nothing is written if ``keys`` is empty. Above ``MAX_LIVE_FOLDERS``, the newest folders are compacted.
        Set ``are_ranged`` if the rows are already range-partitioned by key, to write them without a shuffle.
        """
        self._write(keys, build_rows, are_ranged=are_ranged)
        folders = self.live_folders()
        if len(folders) > MAX_LIVE_FOLDERS:
            # Limit write amplification: merge an older folder only once the newer ones total at least half its size.
            to_merge = folders[-2:]
            while len(to_merge) < len(folders) and folders[
                -len(to_merge) - 1
            ].keys <= 2 * sum(folder.keys for folder in to_merge):
                to_merge = folders[-len(to_merge) - 1 :]
            self._free_own_superseded()
            self._merge(to_merge)

    def replace_newer(
        self,
        keys: DataFrame,
        version_columns: Sequence[str],
        build_rows: RowsForKeysFn,
        high_water_columns: Sequence[str] = (),
        are_ranged: bool = False,
    ) -> None:
        """Upsert only keys that are new or whose ``version_columns`` exceed the stored ones, so replays are idempotent.

        Without ``version_columns``, all given keys are replaced. ``high_water_columns`` retain their maximum value.
        """
        if folders := self.live_folders():
            keys, metrics = materialize_with_metrics(
                self._columns(keys, "keys"),
                buckets=_collect_buckets_expr(self._group, folders),
            )
            version_expr = (
                f"struct({', '.join(version_columns)})" if version_columns else "NULL"
            )
            max_aggs = aliased_columns(
                stored_rank=f"max({version_expr})",
                **{f"stored_{name}": f"max({name})" for name in high_water_columns},
            )
            stored_df = (
                self._scan("keys", folders, metrics["buckets"])
                .groupBy(self.key)
                .agg(*max_aggs)
            )
            keys = keys.join(stored_df, self.key, "left").filter(
                f"stored_rank IS NULL OR {version_expr} > stored_rank"
            )
            keys = keys.withColumns(
                {name: greatest(name, f"stored_{name}") for name in high_water_columns}
            )
        self.replace(keys, build_rows, are_ranged)

    def replace_all(self, keys: DataFrame, build_rows: RowsForKeysFn) -> None:
        """Overwrite the whole table with ``keys`` and ``build_rows(keys)``."""
        self._write(keys, build_rows, first=0)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, replacing all existing rows of the keys it contains."""
        df = materialize(df)
        self.replace(df.select(self.key).distinct(), lambda _: df)

    def compact(self) -> None:
        """Compact the current rows into one folder, globally sorted by ``layout``. Empty keys keep their metadata.

        Superseded folders written by this run are then deleted; ``superseded`` lists the rest.
        """
        if folders := self.live_folders():
            self._merge(folders)
            self._free_own_superseded()

    def live_folders(self) -> list[DataFolder]:
        """Return the committed folders that have not been superseded, oldest first."""
        live = []
        for folder in sorted(self._all_folders(), reverse=True):
            is_needed = not live or folder.number < live[0].first
            if is_needed and path_exists(self.spark, f"{self._path(folder)}/_SUCCESS"):
                live.insert(0, folder)
        return live

    def superseded(self) -> list[str]:
        """Return the paths of folders that readers no longer need."""
        live = self.live_folders()
        older_folders = (
            folder for folder in self._all_folders() if live and folder < live[-1]
        )
        return [self._path(folder) for folder in older_folders if folder not in live]

    @property
    def _group(self) -> str:
        return self.group_of_key or self.key

    def _merge(self, folders: Sequence[DataFolder]) -> None:
        keys = self._current("keys", folders)
        rows_df = self._current("rows", folders)
        self._write(keys, lambda _: rows_df, folders[0].first, in_ranges=True)

    def _write(
        self,
        keys: DataFrame,
        build_rows: RowsForKeysFn,
        first: int | None = None,
        in_ranges: bool = False,
        are_ranged: bool = False,
    ) -> None:
        """Write keys and rows in a single commit. The keys are materialized first so the planner knows their size."""
        bucket_count_exprs = ", ".join(
            f"approx_count_distinct({_bucket_expr(self._group, n)}, 0.2)"
            for n in range(_MAX_BUCKET_DIGITS + 1)
        )
        keys, metrics = materialize_with_metrics(
            self._columns(keys, "keys"),
            keys="count(*)",
            buckets=f"array({bucket_count_exprs})",
        )
        if not metrics["keys"] and first is None:
            return
        write_no = max((folder.number for folder in self._all_folders()), default=0) + 1
        folder = DataFolder(
            write_no,
            write_no if first is None else first,
            metrics["keys"],
            _choose_bucket_digits(**metrics),
        )

        def with_write_columns(
            df: DataFrame, dataset: str, group_expr: str
        ) -> DataFrame:
            partition_expr = (
                f"concat({_bucket_expr(group_expr, folder.digits)}, '-{dataset}')"
            )
            return df.selectExpr(
                *self._names(dataset),
                f"{write_no} AS write_no",
                f"{partition_expr} AS bucket",
            )

        rows_df = with_write_columns(build_rows(keys), "rows", self.layout[0])
        keys = with_write_columns(keys, "keys", self._group)
        if are_ranged:
            partitioned_df = rows_df.unionByName(
                keys.hint("rebalance", "bucket"), allowMissingColumns=True
            )
        else:
            combined_df = rows_df.unionByName(keys, allowMissingColumns=True)
            partitioned_df = (
                combined_df.repartitionByRange("bucket", *self.layout)
                if in_ranges
                else combined_df.hint("rebalance", "bucket")
            )
        writer = partitioned_df.sortWithinPartitions(
            "bucket", *self.layout
        ).write.partitionBy("bucket")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            self._path(folder)
        )
        self.own_folders.add(self._path(folder))

    def _current(
        self,
        dataset: str,
        folders: Sequence[DataFolder],
        buckets: Sequence[str] | None = None,
    ) -> DataFrame:
        df = self._scan(dataset, folders, buckets)
        if len(folders) > 1:
            newer_keys_df = self._scan("keys", folders[1:], buckets)
            newer_keys_df = newer_keys_df.selectExpr(
                f"{self.key} AS later_key", "write_no AS later_no"
            )
            df = df.join(
                newer_keys_df,
                expr(f"{self.key} = later_key AND write_no < later_no"),
                "anti",
            )
        return df.drop("write_no")

    def _scan(
        self,
        dataset: str,
        folders: Sequence[DataFolder],
        buckets: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read ``folders`` in a single scan, using explicit bucket paths to avoid listing files in other buckets."""
        paths = [
            f"{self._path(folder)}/{name}"
            for folder in folders
            for name in self._parts(folder, dataset, buckets)
        ]
        reader = self.spark.read.schema(f"{self._schema(dataset)}, write_no INT")
        return reader.option("recursiveFileLookup", True).parquet(*paths)

    def _parts(
        self, folder: DataFolder, dataset: str, buckets: Sequence[str] | None
    ) -> list[str]:
        bucket_dirs = [
            name
            for name in list_dir(self.spark, self._path(folder))
            if name.endswith(dataset)
        ]
        if buckets is None:
            return bucket_dirs
        return sorted(
            {
                f"bucket={bucket[: folder.digits]}-{dataset}" for bucket in buckets
            }.intersection(bucket_dirs)
        )

    def _names(self, dataset: str) -> list[str]:
        return StructType.fromDDL(self._schema(dataset)).names

    def _columns(self, df: DataFrame, dataset: str) -> DataFrame:
        return df.selectExpr(*self._names(dataset))

    def _schema(self, dataset: str) -> str:
        return self.row_schema if dataset == "rows" else self.key_schema

    def _path(self, folder: DataFolder) -> str:
        return f"{self.root}/{folder.name}"

    def _all_folders(self) -> list[DataFolder]:
        matches = filter(
            None, map(_FOLDER_NAME_PATTERN.fullmatch, list_dir(self.spark, self.root))
        )
        return [DataFolder(*map(int, match.groups())) for match in matches]

    def _free_own_superseded(self) -> None:
        for location in self.own_folders.intersection(self.superseded()):
            file_system, path = get_fs_and_path(self.spark, location)
            file_system.delete(path, True)
            self.own_folders.remove(location)


def _bucket_expr(group_expr: str, digits: int) -> str:
    return f"left(hex(STRING({group_expr})), {digits})"


def _collect_buckets_expr(group_expr: str, folders: Sequence[DataFolder]) -> str:
    """Build an aggregate that collects the groups' longest bucket IDs. Each folder's bucket ID is a prefix of these."""
    return f"collect_set({_bucket_expr(group_expr, max((folder.digits for folder in folders), default=0))})"


def _choose_bucket_digits(keys: int, buckets: Sequence[int]) -> int:
    """Choose the best prefix length for ``keys`` keys, where ``buckets[n]`` is the bucket count with ``n`` digits."""
    target_buckets = max(math.sqrt(keys) / 10, keys / KEYS_PER_BUCKET, 1)
    return min(
        range(len(buckets)),
        key=lambda digits: abs(math.log(max(buckets[digits], 1) / target_buckets)),
    )
