"""Shard assignment using Maglev consistent hashing (Eisenbud et al., "Maglev", 2016).

Slot counts differ by at most one between shards, and adding or removing a shard moves few rows between
the other shards. The lookup table depends only on the shard names, not on the data, and assigning a
row takes one hash and one broadcast lookup inside the JVM.
"""

import hashlib
import json
import math
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    split,
    xxhash64,
)

DEFAULT_NUM_SLOTS = 65_537
# Maximum size of the broadcast lookup table.
MAX_SLOTS = 1 << 21


def build_maglev_table(
    shards: Sequence[str], slots: int = DEFAULT_NUM_SLOTS
) -> list[int]:
    """Build the lookup table that maps each slot to an index into ``shards``.

    Each shard name hashes to an offset and a stride. This probe sequence visits every slot because
    ``slots`` is prime. Shards claim their next free slot round-robin, in name order. Use at least 100
    slots per shard to keep the shards balanced to within 1%.
    """
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError(
            "shards must be distinct names, at least one and no more than there are slots"
        )
    seeds = [int.from_bytes(hashlib.sha256(name.encode()).digest()) for name in shards]
    next_slots = [seed % slots for seed in seeds]
    strides = [seed // slots % (slots - 1) + 1 for seed in seeds]
    slot_to_shard = [-1] * slots
    for shard_idx in islice(
        cycle(sorted(range(len(shards)), key=shards.__getitem__)), slots
    ):
        while slot_to_shard[next_slots[shard_idx]] >= 0:
            next_slots[shard_idx] = (next_slots[shard_idx] + strides[shard_idx]) % slots
        slot_to_shard[next_slots[shard_idx]] = shard_idx
    return slot_to_shard


def make_shard_names(count: int) -> list[str]:
    return [f"shard-{shard_idx:05d}" for shard_idx in range(count)]


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    keys: Sequence[str] = ("doc_id",),
    slots: int = DEFAULT_NUM_SLOTS,
) -> DataFrame:
    """Add the ``slot`` that each row's ``keys`` hash to and the ``shard`` that owns it, without a shuffle.

    Rows with equal keys, including duplicate rows, go to the same shard. Null is a valid key value. Text
    affects the assignment only if it is a key column. Existing ``slot`` or ``shard`` columns are
    overwritten. Empty input returns no rows.
    """
    slot_mapping_df = _build_slot_mapping(df.sparkSession, shards, slots)
    with_slot_df = df.withColumn(
        "slot", pmod(xxhash64(*keys), lit(slots)).cast("int")
    ).drop("shard")
    return with_slot_df.join(broadcast(slot_mapping_df), "slot")


def write_shards(
    df: DataFrame,
    output_path: str,
    shards: Sequence[str],
    keys: Sequence[str] = ("doc_id",),
    slots: int = DEFAULT_NUM_SLOTS,
) -> DataFrame:
    """Write the result of ``assign_shards`` as Parquet partitioned by shard, and return it read back from disk.

    ``output_path`` must not exist yet. Shards that are too large for one task are split across several.
    """
    sharded_df = assign_shards(df, shards, keys, slots)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_path
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(output_path)


def _build_slot_mapping(
    spark: SparkSession, shards: Sequence[str], slots: int
) -> DataFrame:
    # One string literal is far cheaper to plan than a literal per slot.
    shard_indices = split(
        lit(",".join(map(str, build_maglev_table(shards, slots)))), ","
    )
    slots_df = spark.range(1, numPartitions=1).select(
        posexplode(shard_indices).alias("slot", "owner")
    )
    shard_names = from_json(lit(json.dumps(list(shards))), "ARRAY<STRING>")
    return slots_df.select(
        "slot", get(shard_names, col("owner").cast("int")).alias("shard")
    )
