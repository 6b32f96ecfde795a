"""Roll calendars: the dates on which a continuous series switches from one contract to the next.

Two steps are recurrences: an open-interest crossover only counts after the previous roll, and a contract
with no bars on or after its roll date passes that date to the next contract. Most contracts do not depend
on earlier rolls in either step, so each chain is split at those contracts and only the resulting short
subchains are folded, in linear time. Everything else is a window function over one row per contract
(at most twelve per year).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollcurve.functions.dates import MIN_DATE, month_start_before
from rollcurve.functions.daysets import (
    day_bitmask,
    count_days,
    filter_days_on_or_after,
    earliest_day,
)
from rollcurve.functions.sql import (
    FRAME_ENTIRE_PARTITION,
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
    aliased_columns,
    over,
    array_scan,
)
from rollcurve.operators.bars import FILE_KEY, filter_lines_by_files
from rollcurve.operators.chains import (
    CONTRACT_CODE_EXPR,
    Chains,
    join_bars_in_range,
    join_contract_bars,
    join_chain_entries_by_file,
    with_nearer_contract,
)
from rollcurve.partitions import spread

EXPIRATION = "expiration"
OPEN_INTEREST = "open_interest"
EXP_MONTH = "exp_month"
ROLL_RULES = (EXPIRATION, OPEN_INTEREST, EXP_MONTH)

# SQL template for the roll date, given the outgoing contract's last trade date. Also the fallback for
# the open-interest rule when there is no crossover.
_EXPIRY_ROLL_TEMPLATE = (
    f"IF(roll_rule = '{EXP_MONTH}', {month_start_before('{0}')}, {{0}})"
)

# Upper bound on the size of the day bitmaps relative to the bars they encode.
_DAY_BITMAP_SIZE_RATIO = 1 / 8


def get_series_keys(chains: Chains) -> tuple[str, ...]:
    """Return the key columns that identify a continuous series."""
    return tuple(dict.fromkeys((*chains.keys, "roll_rule")))


def build_roll_calendar(chains: Chains, rules: Sequence[str] = ROLL_RULES) -> DataFrame:
    """Build the roll calendar, with one row per chain, roll rule and contract.

    Chains keyed by ``roll_rule`` use only their own rule, which must be one of ``rules``.

    - ``contract``, ``place``, ``seq``: contract code, chain position, and index among contracts with bars.
    - ``previous_contract``, ``previous_place``, ``next_contract``: the adjacent contracts that have bars.
    - ``first_date``, ``last_date``, ``previous_last_date``: its date range and the previous contract's last date.
    - ``roll_date``, ``previous_roll_date``, ``by_crossover``: the roll into the contract; null for seq 0.
    - ``is_kept``, ``stop_date``: the schedule is truncated before the first two rolls that share a date.
      Active contracts all have the same last date, so this identifies the front contract.
    - ``is_held``, ``held_before``, ``roll_in``: whether it has bars on or after its effective roll date,
      the held contract it replaces, and that effective date.
    - ``held_days``, ``bar_count``: the day bitmap and count of its bars on or after ``roll_in``.
    - ``in_date``, ``exit_date``: the dates of the first such bar and of the first on or after the next roll.
    """
    _validate_rules(rules, ROLL_RULES)
    bars = chains.bars
    overtaken_place_expr = "INT(NULL)"
    if OPEN_INTEREST in rules:
        bars = with_nearer_contract(chains, ["place", "open_interest"]).bars
        overtaken_place_expr = (
            "IF(open_interest > nearer_open_interest, nearer_place, NULL)"
        )
    day_bitmaps = _build_day_bitmaps(
        bars, [*chains.slice_keys, "place"], overtaken_place_expr
    )
    if not chains.are_whole:
        day_bitmaps = spread(
            day_bitmaps, chains.keys, chains.size * _DAY_BITMAP_SIZE_RATIO
        )
    return _build_calendar_from_bitmaps(day_bitmaps, chains.keys, rules)


def compute_expiry_rolls(
    files: DataFrame, lines: DataFrame, chain_entries: DataFrame, rule: str
) -> DataFrame:
    """Compute all rolls for the chains in ``files``, using a rule that needs only each contract's last trade date.

    These dates do not depend on earlier rolls, and lines are aggregated to one row per file before any shuffle.
    """
    _validate_rules([rule], (EXPIRATION, EXP_MONTH))
    dated_lines = filter_lines_by_files(lines, files).filter("trade_date IS NOT NULL")
    last_dates = join_chain_entries_by_file(
        dated_lines.groupBy(*FILE_KEY).agg(
            *aliased_columns(last_date="max(trade_date)")
        ),
        files,
        chain_entries,
    )
    rolls = get_all_rolls(_with_adjacent_contracts(last_dates, ["symbol"])).selectExpr(
        "*", f"'{rule}' AS roll_rule"
    )
    return rolls.selectExpr(
        "*", f"{_EXPIRY_ROLL_TEMPLATE.format('previous_last_date')} AS roll_date"
    )


def get_all_rolls(calendar: DataFrame) -> DataFrame:
    """Return every roll in the calendar, with its ``from_contract`` and ``to_contract``."""
    return calendar.filter("seq > 0").selectExpr(
        "*", "previous_contract AS from_contract", "contract AS to_contract"
    )


def get_scheduled_rolls(calendar: DataFrame) -> DataFrame:
    """Return the roll schedule: the rolls up to the current front contract."""
    return get_all_rolls(calendar).filter("is_kept")


def get_held_contracts(chains: Chains, rules: Sequence[str] = ROLL_RULES) -> DataFrame:
    """Return the calendar rows for the contracts held by each series.

    When several contracts share an ``in_date``, ``is_applied`` is true only for the last, so only its gap counts.
    """
    in_date_window = over((*get_series_keys(chains), "in_date"))
    held_contracts = build_roll_calendar(chains, rules).filter("is_held")
    return held_contracts.selectExpr(
        "*", f"seq = max(seq) {in_date_window} AS is_applied"
    )


def build_selected_day_bitmaps(
    chains: Chains, rules: Sequence[str] = ROLL_RULES
) -> DataFrame:
    """Explode held contracts by slice: ``held_bits`` marks their days, and ``shown_bits`` excludes those of later contracts."""
    later_contracts_window = over(
        (*get_series_keys(chains), "slice_no"), "seq DESC", FRAME_BEFORE_CURRENT_ROW
    )
    return (
        get_held_contracts(chains, rules)
        .selectExpr("*", "inline(held_days) AS (slice_no, held_bits)")
        .selectExpr(
            "*",
            f"held_bits & ~coalesce(bit_or(held_bits) {later_contracts_window}, 0L) AS shown_bits",
        )
    )


def align_roll_contracts(
    chains: Chains,
    rolls: DataFrame,
    date_range: tuple[str, str] | None = None,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Align each roll's two contracts on the dates when both have a bar, optionally limited to ``date_range``.

    The incoming contract's columns keep their names; the outgoing contract's are prefixed with ``nearer_``.
    """
    aligned_chains = with_nearer_contract(
        chains, ["place", "close_price", "volume", "open_interest"]
    )
    columns = ["seq", "from_contract", "previous_place", *columns]
    joined_bars = (
        join_bars_in_range(aligned_chains, rolls, *date_range, columns)
        if date_range
        else join_contract_bars(aligned_chains, rolls, columns)
    )
    # Drop dates on which the outgoing contract has no bar, where the nearer contract is an earlier one in the chain.
    return joined_bars.filter("nearer_place >= previous_place")


def _validate_rules(rules: Sequence[str], allowed_rules: Sequence[str]) -> None:
    if not rules or not set(rules) <= set(allowed_rules):
        raise ValueError(f"roll rules must be among {allowed_rules}, not {list(rules)}")


def _build_day_bitmaps(
    bars: DataFrame, group_keys: Sequence[str], overtaken_place_expr: str
) -> DataFrame:
    """Build day bitmaps per contract, slice and ``overtaken_place`` (a nearer contract with lower open interest)."""
    return bars.groupBy(
        *group_keys, *aliased_columns(overtaken_place=overtaken_place_expr)
    ).agg(
        *aliased_columns(
            bits=f"bit_or({day_bitmask('trade_date')})", last_date="max(trade_date)"
        )
    )


def _build_calendar_from_bitmaps(
    day_bitmaps: DataFrame, keys: Sequence[str], rules: Sequence[str]
) -> DataFrame:
    contracts = (
        day_bitmaps.groupBy(*keys, "place")
        .agg(
            *aliased_columns(
                last_date="max(last_date)",
                days="collect_list(struct(slice_no, bits, overtaken_place))",
            )
        )
        .selectExpr("*", f"{CONTRACT_CODE_EXPR} AS contract")
    )
    subchains = _split_into_subchains(_with_adjacent_contracts(contracts, keys), keys)
    if "roll_rule" not in keys:
        subchains = subchains.selectExpr(
            "*", f"explode(array({', '.join(map(repr, rules))})) AS roll_rule"
        )
        keys = [*keys, "roll_rule"]
    held_days_expr = filter_days_on_or_after("days", "roll_in")
    return _with_roll_transitions(
        _resolve_roll_dates(subchains, keys), keys
    ).selectExpr(
        "* EXCEPT (has_bars_left, roll_out, days)",
        "is_kept AND has_bars_left AS is_held",
        f"{earliest_day('days')} AS first_date",
        f"{held_days_expr} AS held_days",
        f"{count_days(held_days_expr)} AS bar_count",
        f"{earliest_day(held_days_expr)} AS in_date",
        f"{earliest_day(filter_days_on_or_after('days', 'greatest(roll_in, roll_out)'))} AS exit_date",
    )


def _with_adjacent_contracts(contracts: DataFrame, keys: Sequence[str]) -> DataFrame:
    chain_window = over(keys, "place")
    return contracts.selectExpr(
        "*",
        f"row_number() {chain_window} - 1 AS seq",
        *(
            f"lag({name}) {chain_window} AS previous_{name}"
            for name in ("place", "contract", "last_date")
        ),
        f"lead(contract) {chain_window} AS next_contract",
        f"lag(last_date, 2, {MIN_DATE}) {chain_window} AS latest_previous_roll",
        f"max(last_date) {over(keys, 'place', FRAME_BEFORE_CURRENT_ROW)} AS latest_pending_roll",
    )


def _split_into_subchains(contracts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per independent subchain, with its contracts in the sorted ``links`` array.

    A roll never falls after the outgoing contract's last trade date. A contract is therefore independent
    of all earlier rolls, and starts a new subchain, if no earlier contract has a later last trade date
    and it has no crossover while the contract before its predecessor is still trading.
    """
    crossovers_expr = "filter(days, day -> day.overtaken_place = previous_place)"
    is_dependent_expr = f"last_date < latest_pending_roll OR {earliest_day('crossovers')} <= latest_previous_roll"
    link_fields = "seq, place, previous_place, contract, previous_contract, next_contract, last_date, previous_last_date"
    return (
        contracts.selectExpr("*", f"{crossovers_expr} AS crossovers")
        .selectExpr(
            "*",
            f"max(IF({is_dependent_expr}, 0, seq)) {over(keys, 'place', FRAME_THROUGH_CURRENT_ROW)} AS stretch",
        )
        .groupBy(*keys, "stretch")
        .agg(
            *aliased_columns(
                links=f"sort_array(collect_list(struct({link_fields}, days, crossovers)))"
            )
        )
    )


def _resolve_roll_dates(subchains: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Scan each subchain in order and return one row per contract, with ``roll_date`` and ``has_bars_left``.

    ``rolls[i + 1]`` is the roll into ``links[i]``, and ``held[i + 1]`` is the index of the last held contract up to i.
    The roll out of a held contract stays pending until a later contract has bars on or after that date.
    """
    previous_roll_expr = (
        f"IF(item.seq = 1, {MIN_DATE}, coalesce(state.crossover, state.expiry))"
    )
    crossover_expr = f"IF(roll_rule = '{OPEN_INTEREST}', {earliest_day(filter_days_on_or_after('item.crossovers', f'{previous_roll_expr} + 1'))}, NULL)"
    roll_expr = f"named_struct('crossover', {crossover_expr}, 'expiry', {_EXPIRY_ROLL_TEMPLATE.format('item.previous_last_date')})"
    roll_scan_expr = array_scan(
        "links",
        "named_struct('crossover', DATE(NULL), 'expiry', DATE(NULL))",
        roll_expr,
    )
    pending_roll_expr = "coalesce(rolls[state + 2].crossover, rolls[state + 2].expiry)"
    held_scan_expr = array_scan(
        "positions",
        "0",
        f"IF(item = 0 OR links[item].last_date >= {pending_roll_expr}, item, state)",
    )
    # Build the output structs before exploding, so that each row does not carry a copy of the whole subchain.
    rows_expr = "transform(links, (link, i) -> named_struct('link', link, 'roll', rolls[i + 1], 'is_left', held[i + 1] = i))"
    return (
        subchains.selectExpr(
            "*",
            f"{roll_scan_expr} AS rolls",
            "sequence(0, size(links) - 1) AS positions",
        )
        .selectExpr("*", f"{held_scan_expr} AS held")
        .selectExpr(*keys, f"inline({rows_expr})")
        .selectExpr(
            *keys,
            "link.*",
            "coalesce(roll.crossover, roll.expiry) AS roll_date",
            "IF(link.seq > 0, roll.crossover IS NOT NULL, NULL) AS by_crossover",
            "is_left AS has_bars_left",
        )
        .drop("crossovers")
    )


def _with_roll_transitions(rolls: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the schedule cutoff and, for each contract, the previously held contract and the roll-in date."""
    ordered_window, preceding_window, full_window = (
        over(keys, "seq", frame)
        for frame in ("", FRAME_BEFORE_CURRENT_ROW, FRAME_ENTIRE_PARTITION)
    )
    return rolls.selectExpr(
        "*",
        f"lag(roll_date) {ordered_window} AS previous_roll_date",
        f"lead(roll_date) {ordered_window} AS roll_out",
    ).selectExpr(
        "*",
        f"coalesce(seq < min(IF(roll_date = roll_out, seq, NULL)) {full_window}, true) AS is_kept",
        f"first(IF(roll_date = roll_out, roll_date, NULL), true) {full_window} AS stop_date",
        f"last(IF(has_bars_left, contract, NULL), true) {preceding_window} AS held_before",
        f"last(IF(has_bars_left, roll_out, NULL), true) {preceding_window} AS roll_in",
    )
