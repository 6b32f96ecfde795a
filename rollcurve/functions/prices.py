"""SQL expressions for cleaning and comparing prices."""

# Prices that differ by at most this amount are treated as equal.
PRICE_TOLERANCE = 1e-6


def nan_to_null(value: str) -> str:
    """Replace NaN with null. Spark sorts NaN above every number, which would cause false highs and crossovers."""
    return f"nanvl({value}, NULL)"


def resolve_close_price(last_price: str, settle_price: str) -> str:
    """Return the last traded price (zero is valid), falling back to the settlement price."""
    return f"coalesce({nan_to_null(last_price)}, {nan_to_null(settle_price)})"


def candle_direction(open_price: str, close_price: str) -> str:
    """Return 'up' (including ties) or 'down', or null if either price is null."""
    return f"CASE WHEN {close_price} >= {open_price} THEN 'up' WHEN {close_price} < {open_price} THEN 'down' END"


def price_vs_average(price: str, average: str) -> str:
    """Return 'above', 'below' or 'level' (within tolerance), or null if either value is null."""
    diff = f"({price} - {average})"
    return (
        f"CASE WHEN {diff} > {PRICE_TOLERANCE} THEN 'above' "
        f"WHEN {diff} < -{PRICE_TOLERANCE} THEN 'below' "
        f"WHEN {diff} IS NOT NULL THEN 'level' END"
    )


def relative_price_change(
    close: str, previous_close: str, previous_raw_close: str
) -> str:
    """Return the change between two adjusted closes as a fraction of the previous unadjusted close.

    Adjusted prices can be near zero or negative, so they are unsuitable as the denominator. The
    result is null unless the unadjusted close is positive.
    """
    return f"IF({previous_raw_close} > 0, try_divide({close} - {previous_close}, {previous_raw_close}), NULL)"
