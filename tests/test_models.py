"""Test the models against brute-force baselines and held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from rollcurve.models.cells import CellIndex, deduplicate_vectors
from rollcurve.models.comovement import (
    find_comovement_groups,
    build_proximity_blocks,
    find_candidate_tiles,
)
from rollcurve.models.components import find_component_roots
from rollcurve.models.regimes import assign_regimes
from rollcurve.models.roll_timing import roll_examples, predict_roll_probabilities
from rollcurve.models.similar_charts import (
    NUM_CANDIDATES,
    CELL_SIZE,
    find_nearest_neighbours,
)
from rollcurve.plans import models
from rollcurve.plans.common import load_chains
from rollcurve.session import materialize, materialize_with_metrics
from tests.compare import assert_results_equal, run_reference_query, to_sorted_rows


def make_symbol_vectors(vectors: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame(
        vectors,
        [f"S{i:04d}" for i in np.random.default_rng(0).permutation(len(vectors))],
    )


def create_vectors_df(spark, vectors: pd.DataFrame):
    return spark.createDataFrame(
        pa.table({"symbol": list(vectors.index), "vector": vectors.to_numpy().tolist()})
    )


def compute_pairwise_correlations(vectors: pd.DataFrame) -> pd.DataFrame:
    """Return the correlation matrix of the non-constant vectors, with the diagonal set to -inf."""
    vectors = vectors[vectors.nunique(axis=1) > 1]
    matrix = np.corrcoef(vectors)
    np.fill_diagonal(matrix, -np.inf)
    return pd.DataFrame(matrix, vectors.index, vectors.index)


def validate_and_compute_recall(neighbours_df, vectors: pd.DataFrame) -> float:
    """Validate ``find_nearest_neighbours`` output and return recall@5, counting ties with the true fifth best as hits."""
    correlations = compute_pairwise_correlations(vectors)
    k = min(5, len(correlations) - 1)
    rows = neighbours_df.toPandas().sort_values(
        ["symbol", "similarity", "similar_symbol"], ascending=[True, False, True]
    )
    assert list(rows["place"]) == list(range(1, k + 1)) * len(correlations)
    assert not rows.duplicated(["symbol", "similar_symbol"]).any()
    query_idx = correlations.index.get_indexer(rows["symbol"])
    neighbour_idx = correlations.index.get_indexer(rows["similar_symbol"])
    np.testing.assert_allclose(
        rows["similarity"], correlations.to_numpy()[query_idx, neighbour_idx], atol=1e-9
    )
    return (
        rows["similarity"] >= np.sort(correlations.to_numpy())[query_idx, -k] - 1e-9
    ).mean()


def test_connected_components_of_path_and_star_graphs(spark):
    path = np.random.default_rng(0).permutation(60).tolist()
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 300)), (7, 7)]
    roots = to_sorted_rows(
        find_component_roots(spark.createDataFrame(edges, "a INT, b INT"))
    )
    assert roots == [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in (*range(101, 300), 999)),
    ]


def test_comovement_groups_across_tiles_match_brute_force(spark):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(43, 80))
    chained = sum(noise[shift : shift + 36] for shift in range(8))
    clustered = rng.normal(size=80) + 0.4 * rng.normal(size=(100, 80))
    uncorrelated = rng.normal(size=(160, 80))
    vectors = make_symbol_vectors(
        np.vstack(
            [
                chained,
                clustered,
                uncorrelated,
                uncorrelated[:3],
                2 * clustered[:9],
                np.full((2, 80), 0.1),
            ]
        )
    )

    adjacency = (
        compute_pairwise_correlations(vectors).sort_index().sort_index(axis=1) >= 0.7
    )
    reachability = np.linalg.matrix_power(
        adjacency.to_numpy() | np.eye(len(adjacency), dtype=bool), 64
    )
    expected = list(
        zip(
            adjacency.index,
            adjacency.index[reachability.argmax(axis=1)],
            reachability.sum(axis=1),
            adjacency.sum(axis=1),
        )
    )
    assert (
        to_sorted_rows(
            find_comovement_groups(create_vectors_df(spark, vectors), tile_side=64)
        )
        == expected
    )


def test_most_tiles_are_pruned_for_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = make_symbol_vectors(
        np.repeat(rng.normal(size=(12, 80)), 250, axis=0)
        + 0.1 * rng.normal(size=(3000, 80))
    )
    blocks_df = build_proximity_blocks(
        deduplicate_vectors(create_vectors_df(spark, vectors))[1], tile_side=128
    )
    assert (
        find_candidate_tiles(blocks_df, 0.7).count() < 0.25 * blocks_df.count() ** 2 / 2
    )


def test_cell_index_bounds_candidates_and_keeps_high_recall_on_50k_vectors(spark):
    vectors = make_symbol_vectors(
        np.random.default_rng(0).normal(size=(50_000, 80)).cumsum(axis=1)
    )
    index = CellIndex(
        deduplicate_vectors(create_vectors_df(spark, vectors))[1],
        CELL_SIZE,
        NUM_CANDIDATES // CELL_SIZE,
    )
    results = (
        index.search(6)
        .selectExpr("point", "compared", "matches.similarity")
        .toPandas()
        .set_index("point")
    )
    # Allow some slack: cells vary in size, and the large ones are probed most often.
    assert (
        results["compared"].mean() <= 1.25 * NUM_CANDIDATES
        and results["compared"].max() <= 2.5 * NUM_CANDIDATES
    )

    centred = vectors.sub(vectors.mean(axis=1), axis=0).to_numpy()
    unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    fifth_best = np.partition(unit_vectors[:500] @ unit_vectors.T, -6, axis=1)[:, [-6]]
    assert (
        np.stack(results["similarity"][vectors.index[:500]])[:, 1:] >= fifth_best - 1e-9
    ).mean() >= 0.95


@pytest.mark.parametrize("kind", ["walks", "noise", "copies"])
def test_approximate_nearest_neighbours_have_high_recall(spark, kind):
    vectors = np.random.default_rng(0).normal(size=(3000, 80))
    if kind != "noise":
        vectors = vectors.cumsum(axis=1)
    if kind == "copies":
        vectors[:1000] = vectors[0]
        vectors[1000:1100] = vectors[0] * np.arange(1, 101)[:, None] + 7
    vectors = make_symbol_vectors(vectors)
    assert (
        validate_and_compute_recall(
            find_nearest_neighbours(
                create_vectors_df(spark, vectors), cell_size=50, visitors_per_task=700
            ),
            vectors,
        )
        >= 0.95
    )


def test_nearest_neighbours_returns_all_other_products_when_fewer_than_k(spark):
    vectors = make_symbol_vectors(
        np.array([[1.0, 2, 3], [3, 2, 1], [1, 3, 2], [5, 5, 5]])
    )
    assert (
        validate_and_compute_recall(
            find_nearest_neighbours(create_vectors_df(spark, vectors)), vectors
        )
        == 1
    )


def test_similar_charts_use_latest_non_null_closes(spark, sample):
    closes = (
        run_reference_query(sample.root, "continuous_series")
        .to_pandas()
        .dropna(subset="close_price")
    )
    latest_closes = (
        closes.sort_values("trade_date")
        .groupby("symbol")["close_price"]
        .agg(lambda prices: list(prices)[-80:])
    )
    vectors = pd.DataFrame(list(latest_closes), latest_closes.index).dropna()
    assert (
        validate_and_compute_recall(
            models.approx_similar_charts(spark, sample.root), vectors
        )
        == 1
    )


def test_roll_timing_model_meets_held_out_auc(spark, sample):
    scored = models.roll_timing_model(spark, sample.root).toArrow()
    assert_results_equal(
        scored.drop_columns("probability"),
        run_reference_query(sample.root, "held_out_roll_days"),
    )

    predictions = scored.to_pandas()
    assert predictions["probability"].between(0, 1).all()
    positive_scores, negative_scores = (
        predictions["probability"][predictions["rolls_soon"] == label].to_numpy()
        for label in (True, False)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.8


@pytest.fixture(scope="module")
def examples(spark, hostile):
    return materialize(roll_examples(load_chains(spark, hostile.root)))


def test_held_out_labels_do_not_leak_into_training(examples):
    flipped_df = examples.withColumn(
        "rolls_soon",
        examples.rolls_soon != (examples.roll_date >= models.SCORING_START_DATE),
    )
    assert_results_equal(
        *(
            predict_roll_probabilities(df, models.SCORING_START_DATE).drop("rolls_soon")
            for df in (examples, flipped_df)
        )
    )


def test_roll_scoring_works_after_session_observes_metrics(spark, examples):
    materialize_with_metrics(spark.range(3), total="count(*)")
    probabilities = predict_roll_probabilities(
        examples, models.SCORING_START_DATE
    ).toPandas()["probability"]
    assert probabilities.between(0, 1).all() and probabilities.nunique() > 1


def test_roll_probability_defaults_to_half_without_both_classes(examples):
    for df, split_date in (
        (examples, date(1800, 1, 1)),
        (examples.where("rolls_soon"), models.SCORING_START_DATE),
    ):
        assert set(
            to_sorted_rows(predict_roll_probabilities(df, split_date), "probability")
        ) == {(0.5,)}


def test_regimes_are_compact_ordered_clusters_of_expected_features(spark, sample):
    monthly_regimes = models.market_regime_clusters(spark, sample.root).toArrow()
    assert_results_equal(
        monthly_regimes.drop_columns("regime"),
        run_reference_query(sample.root, "month_features"),
    )

    points = (
        monthly_regimes.select(["efficiency", "above_share"]).to_pandas().to_numpy()
    )
    regimes = monthly_regimes["regime"].to_numpy()
    centroids = np.array(
        [points[regimes == regime].mean(axis=0) for regime in range(3)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert centroids[0, 0] < centroids[1, 0] < centroids[2, 0]
    assert (squared_distances.argmin(axis=1) == regimes).mean() >= 0.97
    assert ((points - centroids[regimes]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 3


@pytest.mark.parametrize("distinct", [0, 1, 2])
def test_assign_regimes_handles_fewer_distinct_points_than_clusters(spark, distinct):
    features_df = spark.range(2 * distinct).selectExpr(
        "DOUBLE(id DIV 2) AS efficiency", "0.5D AS above_share"
    )
    assert to_sorted_rows(assign_regimes(features_df), "regime") == [
        (i // 2,) for i in range(2 * distinct)
    ]
