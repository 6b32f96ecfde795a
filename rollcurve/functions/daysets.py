"""Sets of dates encoded as bitmaps.

The calendar is split into nine-week *slices*, so that each slice's bitmap fits in a non-negative
BIGINT. A *day set* is an unordered array of non-overlapping structs with the fields ``slice_no``
(the bitmap index) and ``bits``. Forty years of trading days take 232 entries.
"""

DAYS_PER_BITMAP = 63


def bitmap_index(date_expr: str) -> str:
    return f"CAST(floor(unix_date({date_expr}) / {DAYS_PER_BITMAP}) AS INT)"


def day_bitmask(date_expr: str) -> str:
    """Return the single-bit mask for ``date_expr`` within its bitmap. Aggregate masks with ``bit_or``."""
    return f"shiftleft(1L, pmod(unix_date({date_expr}), {DAYS_PER_BITMAP}))"


def day_bitmask_in_bitmap(bitmap_idx: str, date_expr: str) -> str:
    """Return the mask for ``date_expr`` if it falls in the given bitmap, otherwise 0."""
    return f"IF({bitmap_index(date_expr)} = {bitmap_idx}, {day_bitmask(date_expr)}, 0L)"


def bit_position_to_date(bitmap_idx: str, bit_position: str) -> str:
    return f"date_from_unix_date({bitmap_idx} * {DAYS_PER_BITMAP} + {bit_position})"


def bitmask_on_or_after(bitmap_idx: str, start_date: str) -> str:
    """Return a mask of the bitmap's days on or after ``start_date``, or of all its days if that is null."""
    return f"shiftleft(-1L, least(greatest(unix_date({start_date}) - {bitmap_idx} * {DAYS_PER_BITMAP}, 0), {DAYS_PER_BITMAP}))"


def filter_days_on_or_after(day_set: str, start_date: str) -> str:
    """Filter a day set to dates on or after ``start_date``. A null ``start_date`` keeps all dates."""
    masked_entry = f"named_struct('slice_no', part.slice_no, 'bits', part.bits & {bitmask_on_or_after('part.slice_no', start_date)})"
    return (
        f"filter(transform({day_set}, part -> {masked_entry}), part -> part.bits <> 0)"
    )


def earliest_day(day_set: str) -> str:
    """Return the earliest date in a day set, or null if it is empty."""
    entry_min_date = bit_position_to_date(
        "part.slice_no", "bit_count((part.bits & -part.bits) - 1)"
    )
    return f"array_min(transform({day_set}, part -> {entry_min_date}))"


def count_days(day_set: str) -> str:
    return f"aggregate({day_set}, 0L, (total, part) -> total + bit_count(part.bits))"
