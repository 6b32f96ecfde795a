"""A persistent store of line counts, kept as sorted runs of line hashes with LSM-style leveled compaction."""

import re
import uuid
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rollcurve.folders import qualify_path, list_dir, path_exists

_RUN_SCHEMA = "line_hash BINARY, n_docs BIGINT, owner BIGINT"
_RUN_NAME_RE = re.compile(r"batches_(\d+)_(\d+)_buckets_(\d+)_[0-9a-f]{32}")


class SortedRun(NamedTuple):
    first_batch: int
    last_batch: int
    buckets: int
    name: str


@dataclass(frozen=True)
class LineCountStore:
    """Sorted runs stored under ``folder``, each a Parquet table bucketed and sorted by ``line_hash``.

    A run stores each line's document count for the batches it covers. The run covering the batch in which
    a line first appeared also stores its ``owner``, the largest ``doc_id`` containing it in that batch.

    Level 0 has one run per batch. Every ``fanout`` batches, these are compacted into the single level 1 run;
    every ``fanout`` such compactions, that run is merged into level 2, and so on. Each batch is therefore
    joined against a logarithmic number of runs, and bucketing avoids a shuffle on their side of the join.

    A run is committed once Spark writes its ``_SUCCESS`` marker, and is immutable. Runs superseded by
    compaction are no longer read and can be deleted. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    fanout: int = 3

    def __post_init__(self):
        if self.fanout < 2:
            raise ValueError("fanout must be 2 or more")

    def live_runs(self) -> list[SortedRun]:
        """Return the widest committed runs that cover consecutive batches from batch 1, oldest first."""
        matches = filter(
            None, map(_RUN_NAME_RE.fullmatch, list_dir(self.spark, self.folder))
        )
        runs = [SortedRun(*map(int, match.groups()), match[0]) for match in matches]
        live, last_covered_batch = [], 0
        for run in sorted(runs, key=lambda run: (run.first_batch, -run.last_batch)):
            if run.first_batch == last_covered_batch + 1 and path_exists(
                self.spark, f"{self.folder}/{run.name}/_SUCCESS"
            ):
                live.append(run)
                last_covered_batch = run.last_batch
        return live

    def add(self, batch_id: int, doc_lines: DataFrame) -> None:
        """Record ``doc_lines`` (doc_id, line_hash) as batch ``batch_id`` (1-based). Replays are idempotent."""
        runs = self.live_runs()
        last_committed = runs[-1].last_batch if runs else 0
        if batch_id > last_committed + 1:
            raise ValueError(
                f"batch {last_committed + 1} must come before batch {batch_id}"
            )
        if batch_id > last_committed:
            num_buckets = (
                runs[0].buckets
                if runs
                else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            )
            line_counts = doc_lines.groupBy("line_hash").agg(
                count("*").alias("n_docs"), F.max("doc_id").alias("owner")
            )
            new_lines = line_counts.drop("n_docs")
            for run in runs:
                new_lines = new_lines.join(
                    self._open(run).select("line_hash").hint("merge"),
                    "line_hash",
                    "anti",
                )
            self._write(
                line_counts.drop("owner").join(
                    new_lines.hint("merge"), "line_hash", "left"
                ),
                batch_id,
                batch_id,
                num_buckets,
            )
        self._compact()

    def read(self) -> DataFrame:
        """Return every recorded line with its ``owner`` and its total ``n_docs`` across all batches."""
        return self._merged(self.live_runs())

    def _compact(self) -> None:
        runs = self.live_runs()
        num_batches, level_span = runs[-1].last_batch, self.fanout
        while num_batches % level_span == 0:
            level_span *= self.fanout
        runs_to_merge = [
            run
            for run in runs
            if run.first_batch > num_batches - num_batches % level_span
        ]
        if num_batches % self.fanout == 0 and len(runs_to_merge) > 1:
            self._write(
                self._merged(runs_to_merge),
                runs_to_merge[0].first_batch,
                num_batches,
                runs_to_merge[0].buckets,
            )

    def _merged(self, runs: list[SortedRun]) -> DataFrame:
        """Sort-merge join the runs from newest to oldest, so that the large older runs are not shuffled.

        A union followed by groupBy would give wrong results: Spark 4.1 incorrectly treats a union of
        bucketed scans as bucketed.
        """

        def merge_runs(newer: DataFrame, older: DataFrame) -> DataFrame:
            joined = older.join(
                newer.toDF("line_hash", "later_docs", "later_owner").hint("merge"),
                "line_hash",
                "full",
            )
            n_docs_sql = "coalesce(n_docs, 0) + coalesce(later_docs, 0)"
            return joined.selectExpr(
                "line_hash",
                f"{n_docs_sql} AS n_docs",
                "coalesce(owner, later_owner) AS owner",
            )

        return (
            reduce(merge_runs, map(self._open, reversed(runs)))
            if runs
            else self.spark.createDataFrame([], _RUN_SCHEMA)
        )

    def _write(
        self, df: DataFrame, first_batch: int, last_batch: int, num_buckets: int
    ) -> None:
        # Bucketing requires a catalog table. The table is external, so dropping it keeps the data files.
        run_name = f"batches_{first_batch:06d}_{last_batch:06d}_buckets_{num_buckets}_{uuid.uuid4().hex}"
        writer = (
            df.repartition(num_buckets, "line_hash")
            .write.bucketBy(num_buckets, "line_hash")
            .sortBy("line_hash")
        )
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.saveAsTable(run_name, format="parquet", path=self._location(run_name))
        self.spark.sql(f"DROP TABLE {run_name}")

    def _open(self, run: SortedRun) -> DataFrame:
        bucket_spec = (
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS"
        )
        location = self._location(run.name).replace("'", r"\'")
        self.spark.sql(
            f"CREATE TABLE {run.name} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        try:
            return self.spark.table(run.name)
        finally:
            self.spark.sql(f"DROP TABLE {run.name}")

    def _location(self, run_name: str) -> str:
        return unquote(qualify_path(self.spark, f"{self.folder}/{run_name}"))
