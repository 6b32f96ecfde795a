"""Group products whose weekly price changes are correlated.

The search is exact: every pair above the correlation threshold is an edge. Vectors are deduplicated and
nearby ones are packed into blocks. Correlation is the cosine of an angle, so two blocks cannot share an
edge if the angle between their centres exceeds their radii plus the threshold angle. Such block pairs
are pruned before matrix multiplication.

Pairs are never materialized as rows: each tile (a pair of blocks) emits one row per vector, with its degree
and the root of its component within the tile. This holds even when a third of all products are linked.
"""

import math
import sys
from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from rollcurve.functions.sql import date_literal, aliased_columns
from rollcurve.models.cells import CellIndex, to_matrix, deduplicate_vectors
from rollcurve.models.components import find_component_roots
from rollcurve.operators.numbering import number_rows
from rollcurve.session import materialize
from rollcurve.studies.market import get_weekly_closes

# Pickle this module's UDFs by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOOKBACK_WEEKS = 80
MIN_WEEKLY_CHANGES = 40
MIN_CORRELATION = 0.7
TILE_SIZE = 2048
# Vectors less correlated than this with their cell's pivot go in separate blocks, keeping the core blocks' radii small.
_CORE_CORRELATION = 0.9
_FLOAT_TOLERANCE = 1e-12
_ANGLE_TOLERANCE = 1e-5
_BLOCK_SCHEMA = "name STRING, centre ARRAY<DOUBLE>, radius DOUBLE, points ARRAY<STRING>, copies ARRAY<BIGINT>, vectors BINARY"


def weekly_change_vectors(
    adjusted_series: DataFrame,
    last_sunday: date,
    weeks: int = LOOKBACK_WEEKS,
    min_changes: int = MIN_WEEKLY_CHANGES,
) -> DataFrame:
    """Return each product's weekly price changes up to ``last_sunday`` as a ``vector``, filling missing weeks with 0."""
    recent = adjusted_series.filter(
        f"datediff({date_literal(last_sunday)}, trade_date) BETWEEN 0 AND {7 * weeks + 6}"
    )
    changes = (
        get_weekly_closes(recent)
        .filter("previous_close IS NOT NULL")
        .selectExpr(
            "*",
            f"INT(datediff({date_literal(last_sunday)}, period_end) DIV 7) AS weeks_back",
        )
        .groupBy("symbol")
        .agg(
            *aliased_columns(
                changes="map_from_entries(collect_list(struct(weeks_back, close_price - previous_close)))"
            )
        )
    )
    vector = f"transform(sequence({weeks - 1:d}, 0), back -> coalesce(try_element_at(changes, back), 0D))"
    return changes.filter(f"size(changes) >= {min_changes:d}").selectExpr(
        "symbol", f"{vector} AS vector"
    )


def find_comovement_groups(
    vectors: DataFrame,
    min_correlation: float = MIN_CORRELATION,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return each product's group (identified by its smallest symbol), the group size and the product's degree."""
    products, points = deduplicate_vectors(vectors)
    blocks = build_proximity_blocks(points, tile_side)
    block_struct = "struct(points, copies, vectors)"
    tiles = (
        find_candidate_tiles(blocks, min_correlation)
        .join(
            blocks.selectExpr("block AS row_block", f"{block_struct} AS row_side"),
            "row_block",
        )
        .join(
            blocks.selectExpr(
                "block AS column_block", f"{block_struct} AS column_side"
            ),
            "column_block",
        )
        .repartition("row_block", "column_block")
    )
    schema = "point STRING, reaches STRING, links BIGINT"
    edges = materialize(
        tiles.mapInArrow(
            lambda batches: _compute_tile_edges(batches, min_correlation), schema
        )
    )
    roots = find_component_roots(
        edges.selectExpr("point AS a", "reaches AS b")
    ).selectExpr("node AS point", "root")
    point_groups = (
        edges.groupBy("point")
        .agg(*aliased_columns(link_count="sum(links)"))
        .join(roots, "point", "left")
    )
    members = products.join(materialize(point_groups), "point").selectExpr(
        "*", "coalesce(root, point) AS group_symbol"
    )
    group_sizes = materialize(
        members.groupBy("group_symbol").agg(*aliased_columns(group_size="count(*)"))
    )
    return members.join(group_sizes, "group_symbol").select(
        "symbol", "group_symbol", "group_size", "link_count"
    )


def build_proximity_blocks(points: DataFrame, tile_side: int) -> DataFrame:
    """Pack nearby points into numbered blocks of at most ``tile_side``, one row each with its ``centre`` and ``radius``."""

    def pack_cell(cell: pa.Table) -> pa.Table:
        rows = []
        for start in range(0, len(cell), tile_side):
            block = cell.slice(start, tile_side)
            vectors = to_matrix(block["vector"])
            point_ids = block["point"].to_pylist()
            centre = vectors[(vectors @ vectors.sum(axis=0)).argmax()]
            radius = math.acos(np.clip((vectors @ centre).min(), -1, 1))
            payload = {
                "points": point_ids,
                "copies": block["copies"].to_pylist(),
                "vectors": vectors.tobytes(),
            }
            rows.append(
                {"name": min(point_ids), "centre": centre, "radius": radius} | payload
            )
        return pa.Table.from_pylist(rows)

    cell_assignments = CellIndex(points, tile_side, probes=1).homes()
    cells = cell_assignments.selectExpr(
        "*", f"closeness >= {_CORE_CORRELATION} AS is_core"
    ).groupBy("cell", "is_core")
    blocks = materialize(cells.applyInArrow(pack_cell, _BLOCK_SCHEMA))
    block_ids = number_rows(
        blocks.selectExpr("name", "0 AS every"), ["every"], ["name"], "block"
    )
    return materialize(blocks.join(block_ids.drop("every"), "name"))


def find_candidate_tiles(blocks: DataFrame, min_correlation: float) -> DataFrame:
    """Return the pairs of blocks from ``build_proximity_blocks``, including self-pairs, close enough to share an edge."""
    row_blocks = blocks.selectExpr(
        "block AS row_block", "centre", "radius"
    ).repartition("row_block")
    column_blocks = blocks.selectExpr(
        "block AS column_block", "centre AS other_centre", "radius AS other_radius"
    )
    cosine = "aggregate(zip_with(centre, other_centre, (a, b) -> a * b), 0D, (total, term) -> total + term)"
    max_angle = (
        f"radius + other_radius + {math.acos(min_correlation) + _ANGLE_TOLERANCE}D"
    )
    pairs = row_blocks.selectExpr(
        "*", "explode(sequence(1L, row_block)) AS column_block"
    ).join(column_blocks, "column_block")
    candidate_pairs = pairs.filter(
        f"acos(greatest(least({cosine}, 1), -1)) <= {max_angle}"
    )
    return materialize(candidate_pairs.select("row_block", "column_block"))


def _compute_tile_edges(
    batches: Iterator[pa.RecordBatch], min_correlation: float
) -> Iterator[pa.RecordBatch]:
    def unpack_block(block: pa.StructScalar) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        point_ids = block["points"].values
        return (
            point_ids,
            block["copies"].values.to_numpy(),
            np.frombuffer(block["vectors"].as_py()).reshape(len(point_ids), -1),
        )

    for batch in batches:
        for row_block, column_block in zip(batch["row_side"], batch["column_side"]):
            row_ids, row_copies, row_vectors = unpack_block(row_block)
            column_ids, column_copies, column_vectors = unpack_block(column_block)
            adjacency = (
                row_vectors @ column_vectors.T >= min_correlation - _FLOAT_TOLERANCE
            )
            row_idx, column_idx = np.nonzero(adjacency)
            if row_ids[0] == column_ids[0]:
                # A product's degree counts the duplicates of its vector but excludes the self-loop.
                point_ids, degrees, should_emit = (
                    row_ids,
                    adjacency @ row_copies - 1,
                    np.ones(len(row_vectors), bool),
                )
            else:
                point_ids, column_idx = pa.concat_arrays(
                    [row_ids, column_ids]
                ), column_idx + len(row_vectors)
                degrees = np.append(adjacency @ column_copies, row_copies @ adjacency)
                should_emit = degrees > 0
            local_roots = point_ids.take(
                _union_find_roots(len(point_ids), row_idx, column_idx)
            )
            yield pa.record_batch(
                {"point": point_ids, "reaches": local_roots, "links": degrees}
            ).filter(should_emit)


def _union_find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's component root, using vectorized union-find over the edges ``(src, dst)``."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parent
