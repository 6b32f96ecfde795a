"""Exponential moving averages computed with window sums.

With decay k = 1 - 2 / (span + 1), the average at row t is sum(k^(t-j) * x[j]) / sum(k^(t-j)) over
the non-null rows j <= t. The factor k^t cancels, which leaves two running sums of k^-j, but those
overflow after a few thousand rows. So the sums restart in each block of rows, with weights relative to
the block's last row, and each block adds the scaled total of the previous block. A block is at least
as long as the average's effective lookback.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rollcurve.functions.sql import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
    over,
)

EMA_SPAN = 20
_NEGLIGIBLE_WEIGHT = 1e-40


def compute_decay_factor(span: int) -> float:
    return (span - 1) / (span + 1)


def compute_lookback_rows(span: int) -> int:
    """Return the number of rows after which a value's weight is far below double precision."""
    return (
        1
        if span == 1
        else math.ceil(math.log(_NEGLIGIBLE_WEIGHT, compute_decay_factor(span)))
    )


def with_ema(
    series: DataFrame,
    keys: Sequence[str],
    order_col: str = "trade_date",
    spans: Mapping[str, int] | None = None,
    value_col: str = "close_price",
    min_values: int | None = None,
) -> DataFrame:
    """Add one EMA column of ``value_col`` per entry of ``spans``; by default ``ema`` with span 20.

    An average is null until ``min_values`` non-null values have been seen, which defaults to its span.
    A row with a null value forward-fills the previous average, but still decays the weights.
    """
    spans = spans or {"ema": EMA_SPAN}
    if min(spans.values()) < 1:
        raise ValueError(f"spans must be at least 1, not {dict(spans)}")
    # Block sizes are powers of two, largest first, so the blocks of all spans nest and share one sort.
    block_sizes = {
        name: 2 ** compute_lookback_rows(spans[name]).bit_length()
        for name in sorted(spans, key=spans.get, reverse=True)
    }
    block_sizes.update({name: 1 for name in spans if spans[name] == 1})
    block_cols = [f"_{name}_block" for name in block_sizes]
    block_order = ", ".join([*block_cols, "_row"])

    cumulative_window = over(keys, order_col, FRAME_THROUGH_CURRENT_ROW)
    numbered_df = series.selectExpr(
        "*",
        f"row_number() {cumulative_window} - 1 AS _row",
        f"count({value_col}) {cumulative_window} AS _seen",
        f"min({value_col}) {cumulative_window} AS _least",
        f"max({value_col}) {cumulative_window} AS _greatest",
    ).selectExpr(
        "*",
        *(
            f"_row DIV {block_size} AS _{name}_block"
            for name, block_size in block_sizes.items()
        ),
    )

    sum_exprs, mean_exprs = [], []
    for depth, (name, block_size) in enumerate(block_sizes.items(), start=1):
        decay = compute_decay_factor(spans[name])
        block_window = over(
            [*keys, *block_cols[:depth]],
            ", ".join([*block_cols[depth:], "_row"]),
            FRAME_THROUGH_CURRENT_ROW,
        )
        terms = {
            f"_{name}_sum": f"coalesce({value_col}, 0D)",
            f"_{name}_weight": f"IF({value_col} IS NULL, 0D, 1D)",
        }
        total_exprs = []
        for sum_col, term in terms.items():
            sum_exprs.append(
                f"sum({term} * pow({decay}D, {block_size - 1} - _row % {block_size})) {block_window} AS {sum_col}"
            )
            block_total = f"IF(_row % {block_size} = {block_size - 1}, {sum_col}, NULL)"
            previous_block_total = f"last({block_total}, true) {over(keys, block_order, FRAME_BEFORE_CURRENT_ROW)}"
            total_exprs.append(
                f"{sum_col} + {decay**block_size}D * coalesce({previous_block_total}, 0D)"
            )
        # Clamp the mean to the running min and max so that the average of a constant series is exact.
        clamped_mean = (
            f"least(greatest(try_divide({', '.join(total_exprs)}), _least), _greatest)"
        )
        min_count = spans[name] if min_values is None else min_values
        mean_exprs.append(
            f"IF({value_col} IS NOT NULL AND _seen >= {min_count:d}, {clamped_mean}, NULL) AS _{name}_mean"
        )

    forward_fill_exprs = (
        f"last(_{name}_mean, true) {over(keys, block_order, FRAME_THROUGH_CURRENT_ROW)} AS {name}"
        for name in spans
    )
    return (
        numbered_df.selectExpr("*", *sum_exprs)
        .selectExpr("*", *mean_exprs)
        .selectExpr(*series.columns, *forward_fill_exprs)
    )
