"""Small helpers for writing Spark SQL expressions."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
FRAME_ENTIRE_PARTITION = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

_STATES_PER_BLOCK = 64


def over(partition_keys: Iterable[str], order_by: str = "", frame: str = "") -> str:
    """Build an ``OVER`` clause. Partition keys are required to avoid single-partition windows."""
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(partition_keys)} {order_clause} {frame})"


def day_sort_key(group_key: str) -> str:
    """Build a redundant leading partition key for windows partitioned by ``group_key`` and ``trade_date``.

    Spark's sort is only fast when the first sort key has few ties, and this key is nearly unique.
    """
    return f"shiftleft(BIGINT(hash({group_key})), 24) + unix_date(trade_date)"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``agg`` or ``select``, aliasing each expression to its keyword."""
    return [
        expr(f"{expression} AS {alias}") for alias, expression in expressions.items()
    ]


def prevent_inlining(expression: str) -> str:
    """Wrap an expensive ``expression`` in a generator so the optimizer cannot inline it at each reference."""
    return f"explode(array({expression}))"


def array_scan(items: str, initial_state: str, step_expr: str) -> str:
    """Build a prefix scan: an array of ``initial_state`` followed by the state after each of ``items``.

    ``step_expr`` computes the next state from the SQL lambda variables ``state`` and ``item``.

    Appending to an array copies it, so states are accumulated in fixed-size blocks, each seeded with
    only the last state of the previous block. This keeps the run time proportional to the item count.
    """
    block_items = (
        f"slice({items}, block_no * {_STATES_PER_BLOCK} + 1, {_STATES_PER_BLOCK})"
    )
    next_state = f"transform(slice(states, -1, 1), state -> {step_expr})"
    block_states = f"aggregate({block_items}, slice(element_at(blocks, -1), -1, 1), (states, item) -> concat(states, {next_state}))"
    return f"""aggregate(
        sequence(0, INT(size({items}) DIV {_STATES_PER_BLOCK})), array(array({initial_state})),
        (blocks, block_no) -> concat(blocks, array(slice({block_states}, 2, {_STATES_PER_BLOCK}))),
        blocks -> flatten(blocks))"""


def sql_literal(value: int | str) -> str:
    """Format an integer or string as a SQL literal. Strings are hex-encoded, so they need no escaping."""
    return (
        f"STRING(X'{value.encode().hex()}')"
        if isinstance(value, str)
        else f"{value:d}L"
    )


def date_literal(day: date) -> str:
    return f"DATE'{day.isoformat()}'"


def date_array(dates: Iterable[date]) -> str:
    return f"CAST(array({', '.join(map(date_literal, dates))}) AS ARRAY<DATE>)"


def first_non_null(value: str, order_by: str) -> str:
    """Build an aggregate that returns the non-null ``value`` with the smallest ``order_by``."""
    return f"min_by({value}, IF({value} IS NULL, NULL, {order_by}))"


def last_non_null(value: str, order_by: str) -> str:
    """Build an aggregate that returns the non-null ``value`` with the largest ``order_by``."""
    return f"max_by({value}, IF({value} IS NULL, NULL, {order_by}))"
