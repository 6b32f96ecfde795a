"""Approximate nearest-neighbour search for products with similarly shaped daily charts.

Vectors are deduplicated before the search. Each is compared only with the members of a fixed number of
nearby index cells (see ``cells``), so the cost per query does not grow with the number of products.
"""

from pyspark.sql import DataFrame

from rollcurve.functions.sql import aliased_columns, over
from rollcurve.models.cells import CellIndex, deduplicate_vectors
from rollcurve.operators.panels import PANEL_BARS
from rollcurve.session import materialize

NUM_NEIGHBOURS = 5
CELL_SIZE = 256
NUM_CANDIDATES = 6144
QUERIES_PER_TASK = 20_000


def chart_shapes(series: DataFrame, bars: int = PANEL_BARS) -> DataFrame:
    """Return each product's latest ``bars`` non-null closes as a ``vector``, dropping products that have fewer."""
    return (
        series.selectExpr(
            "*",
            f"row_number() {over(['symbol'], 'close_price IS NULL, trade_date DESC')} AS age",
        )
        .filter(f"age <= {bars:d}")
        .groupBy("symbol")
        .agg(
            *aliased_columns(
                closes="count(close_price)",
                days="sort_array(collect_list(struct(trade_date, close_price)))",
            )
        )
        .filter(f"closes = {bars:d}")
        .selectExpr("symbol", "days.close_price AS vector")
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    num_neighbours: int = NUM_NEIGHBOURS,
    cell_size: int = CELL_SIZE,
    num_candidates: int = NUM_CANDIDATES,
    visitors_per_task: int = QUERIES_PER_TASK,
) -> DataFrame:
    """Return each product's top ``num_neighbours`` matches by Pearson correlation.

    The search is approximate, but the reported correlations are exact. Each query probes enough cells
    of about ``cell_size`` vectors to cover ``num_candidates`` vectors.
    """
    k = num_neighbours + 1
    products, points = deduplicate_vectors(vectors)
    index = CellIndex(
        points, cell_size, max(num_candidates // cell_size, k), visitors_per_task
    )
    matches = index.search(k).selectExpr(
        "point", "inline(matches) AS (similarity, match)"
    )

    # Ties between duplicate vectors are broken by symbol, so only the first k symbols of each point can be a match.
    match_symbols = _top_k_per_key(
        products.selectExpr("point AS match", "symbol AS similar_symbol"),
        "match",
        "similar_symbol",
        k,
    )
    by_similarity = "similarity DESC, similar_symbol"
    top_matches = _top_k_per_key(
        matches.join(match_symbols.drop("place"), "match"), "point", by_similarity, k
    ).drop("place")
    non_self_matches = products.join(materialize(top_matches), "point").filter(
        "symbol <> similar_symbol"
    )
    return _top_k_per_key(
        non_self_matches, "symbol", by_similarity, num_neighbours
    ).select("symbol", "place", "similar_symbol", "similarity")


def _top_k_per_key(df: DataFrame, key: str, order_by: str, k: int) -> DataFrame:
    return df.selectExpr("*", f"row_number() {over([key], order_by)} AS place").filter(
        f"place <= {k:d}"
    )
