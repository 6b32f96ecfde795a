"""Date arithmetic for loads, rolls and chart periods."""

MIN_DATE = "DATE'1900-01-01'"
UPDATE_LOOKBACK_DAYS = 91

# SQL templates per timeframe: (date to period index, period index to end date). Weeks run from
# Monday to Sunday, and the Unix epoch falls on a Thursday.
_PERIOD_TEMPLATES = {
    "weekly": (
        "INT(floor((unix_date({}) + 3) / 7))",
        "date_from_unix_date(({}) * 7 + 3)",
    ),
    "monthly": (
        "((year({0}) - 1970) * 12 + month({0}) - 1)",
        "last_day(add_months(DATE'1970-01-01', {}))",
    ),
}


def load_cutoff(
    run_date: str, is_update: str, lookback_days: int = UPDATE_LOOKBACK_DAYS
) -> str:
    """Return a run's cutoff date. Only contracts that traded on or after it are fetched."""
    return f"IF({is_update}, date_sub({run_date}, {lookback_days:d}), {MIN_DATE})"


def month_start_before(date_expr: str) -> str:
    """Return the latest month start strictly before ``date_expr``, e.g. 1 February for 1 March."""
    return f"trunc(date_sub({date_expr}, 1), 'MM')"


def period_index(timeframe: str, date_expr: str) -> str:
    """Return the sequential index of the 'weekly' or 'monthly' period containing ``date_expr``."""
    return _PERIOD_TEMPLATES[timeframe][0].format(date_expr)


def period_end(timeframe: str, index_expr: str) -> str:
    """Return the last date (Sunday or month end) of the period with the given ``period_index``."""
    return _PERIOD_TEMPLATES[timeframe][1].format(index_expr)


def week_end(date_expr: str) -> str:
    """Return the Sunday on or after ``date_expr``."""
    return period_end("weekly", period_index("weekly", date_expr))
