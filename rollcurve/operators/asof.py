"""Backward as-of join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollcurve.functions.sql import FRAME_THROUGH_CURRENT_ROW, over


def join_as_of(
    left: DataFrame, right: DataFrame, keys: Sequence[str], on: str
) -> DataFrame:
    """Add to each ``left`` row the latest non-null value of every value column in ``right``, as of ``on``.

    A right row matches if it has the same join keys and its ``on`` is not later than the left row's. Both
    sides are unioned and forward-filled in one sorted window, which avoids the row explosion of a range join.
    """
    window = over(keys, f"{on}, _is_row NULLS FIRST", FRAME_THROUGH_CURRENT_ROW)
    filled_columns = [
        f"last({name}, true) {window} AS {name}"
        for name in right.columns
        if name not in (*keys, on)
    ]
    unioned = left.selectExpr("*", "true AS _is_row").unionByName(
        right, allowMissingColumns=True
    )
    return (
        unioned.selectExpr(*left.columns, *filled_columns, "_is_row")
        .filter("_is_row")
        .drop("_is_row")
    )
