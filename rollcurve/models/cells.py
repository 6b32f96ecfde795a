"""A distributed approximate nearest-neighbour index that co-locates correlated vectors.

Randomly sampled vectors serve as pivots in a hierarchy of levels, each at most ``cell_size`` times as
large as the one above. Each vector is assigned to the cell of its nearest pivot. All vectors are routed
top-down together: at each level they probe their ``probes`` nearest cells and search the cells' members
for the nearest pivots of the next level. Dense regions get more pivots, so cells stay small. Pivots are
never collected or broadcast, and the number of levels is logarithmic in the number of vectors.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from rollcurve.functions.sql import aliased_columns
from rollcurve.models.vectors import standardize
from rollcurve.session import materialize

# Pickle this module's UDFs by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_SCORES_PER_BATCH = 4_000_000
# Ensures a pivot is its own nearest neighbour despite rounding errors, so no cell is empty.
_MAX_NON_SELF_SIMILARITY = math.nextafter(1, 0)
# A deterministic uniform hash in [0, 1) for each point. The points with the lowest values are the pivots.
_UNIFORM_HASH_EXPR = "shiftrightunsigned(xxhash64(point), 11) / pow(2, 53)"


def deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a ``symbol``-to-``point`` mapping, and the distinct points with their standardised ``vector`` and ``copies``.

    Vectors that are equal up to rounding become one point, identified by its smallest symbol. Constant vectors are dropped.
    """
    digest = "md5(STRING(transform(vector, value -> BIGINT(rint(value * 1e13)))))"
    products = materialize(standardize(vectors).selectExpr("*", f"{digest} AS digest"))
    deduplicated = products.groupBy("digest").agg(
        *aliased_columns(point="min(symbol)", vector="min(vector)", copies="count(*)")
    )
    points = materialize(deduplicated)
    return products.join(points, "digest").select("symbol", "point"), points.drop(
        "digest"
    )


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


class CellIndex:
    """An index over the points from ``deduplicate_vectors``.

    Each task processes one cell and at most about ``visitors_per_task`` query vectors.
    """

    def __init__(
        self,
        points: DataFrame,
        cell_size: int,
        probes: int,
        visitors_per_task: int = 20_000,
    ):
        num_points, min_hash = points.selectExpr(
            "greatest(count(*), 1)", f"coalesce(min({_UNIFORM_HASH_EXPR}), 0D)"
        ).first()
        parallelism = points.sparkSession.sparkContext.defaultParallelism
        self._lane_size = min(visitors_per_task, math.ceil(num_points / parallelism))
        self._routed = points.selectExpr(
            "*", "array(named_struct('similarity', 0D, 'point', '')) AS matches"
        )
        for num_pivots in _pivot_counts_per_level(num_points, cell_size):
            fraction = max(num_pivots / num_points, min_hash)
            self._routed = materialize(
                points.join(self._nearest(fraction, probes).drop("compared"), "point")
            )

    def homes(self) -> DataFrame:
        """Return each point with its leaf ``cell`` and its similarity to that cell's pivot (``closeness``)."""
        cell_exprs = "matches[0].point AS cell", "matches[0].similarity AS closeness"
        return self._routed.selectExpr("* EXCEPT (matches)", *cell_exprs)

    def search(self, k: int) -> DataFrame:
        """Return the top ``k`` ``matches`` per ``point``, including itself, and the comparison count (``compared``)."""
        return self._nearest(1.0, k)

    def _nearest(self, fraction: float, k: int) -> DataFrame:
        """Find each point's ``k`` nearest neighbours among the ``fraction`` of points with the lowest hashes.

        Skewed cells are salted: queries (``is_visitor``) are split by ``lane``, and the indexed points
        (``is_resident``) are replicated to every salt value.
        """
        cell_probes = self._routed.selectExpr(
            "point", "vector", "posexplode(matches.point) AS (choice, cell)"
        )
        salt_counts = materialize(
            cell_probes.groupBy("cell").agg(
                *aliased_columns(lanes=f"ceil(count(*) / {self._lane_size:d})")
            )
        )
        salt_expr = "pmod(hash(point), lanes)"
        cell_matches = (
            cell_probes.join(salt_counts, "cell")
            .selectExpr(
                "*",
                f"choice = 0 AND {_UNIFORM_HASH_EXPR} <= {fraction!r}D AS is_resident",
            )
            .selectExpr(
                "*",
                f"explode(IF(is_resident, sequence(0L, lanes - 1), array({salt_expr}))) AS lane",
            )
            .selectExpr(
                "cell",
                "lane",
                "point",
                "vector",
                "is_resident",
                f"lane = {salt_expr} AS is_visitor",
            )
            .groupBy("cell", "lane")
            .applyInArrow(
                lambda cell: _search_cell(cell, k),
                "point STRING, compared BIGINT, matches ARRAY<STRUCT<similarity: DOUBLE, point: STRING>>",
            )
        )
        top_k_expr = (
            f"slice(sort_array(flatten(collect_list(matches)), false), 1, {k:d})"
        )
        return cell_matches.groupBy("point").agg(
            *aliased_columns(matches=top_k_expr, compared="sum(compared)")
        )


def _pivot_counts_per_level(num_points: float, cell_size: int) -> list[float]:
    """Return the number of pivots at each level of an index over ``num_points`` points, from the top down."""
    num_pivots = max(num_points / cell_size, math.sqrt(num_points))
    return [
        *(
            _pivot_counts_per_level(num_pivots, cell_size)
            if num_pivots > cell_size
            else []
        ),
        num_pivots,
    ]


def _search_cell(cell: pa.Table, k: int) -> pa.Table:
    members = cell.filter(cell["is_resident"])
    queries = cell.filter(cell["is_visitor"])
    k = min(k, len(members))
    top_k_idx = np.zeros((len(queries), k), np.int64)
    similarity = np.zeros((len(queries), k))
    if top_k_idx.size:
        member_vectors = to_matrix(members["vector"])
        query_vectors = to_matrix(queries["vector"])
        self_idx = np.where(
            cell["is_resident"], np.cumsum(cell["is_resident"]) - 1, -1
        )[cell["is_visitor"]]
        batch_size = max(_MAX_SCORES_PER_BATCH // len(member_vectors), 1)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(query_vectors), batch_size)
        ):
            scores = (query_vectors[batch] @ member_vectors.T).clip(
                -1, _MAX_NON_SELF_SIMILARITY
            )
            self_match_rows = np.flatnonzero(self_idx[batch] >= 0)
            scores[self_match_rows, self_idx[batch][self_match_rows]] = 1
            top_k_idx[batch] = np.argpartition(scores, -k, axis=1)[:, -k:]
            similarity[batch] = np.take_along_axis(scores, top_k_idx[batch], axis=1)
    match_ids = members["point"].combine_chunks().take(top_k_idx.ravel())
    matches = pa.StructArray.from_arrays(
        [similarity.ravel(), match_ids], ["similarity", "point"]
    )
    match_lists = pa.ListArray.from_arrays(
        np.arange(len(queries) + 1, dtype=np.int32) * k, matches
    )
    return pa.table(
        {
            "point": queries["point"],
            "compared": np.full(len(queries), len(members)),
            "matches": match_lists,
        }
    )
