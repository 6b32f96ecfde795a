"""Contract chains: a product's contracts in the order in which a series rolls through them.

Rolling and stitching compare the contracts of one chain on the same day, so bars are shuffled once,
by chain and nine-week date slice, and that partitioning is reused. A product with a long history is
spread across hundreds of tasks, and per-contract data is joined to the slices that need it.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollcurve.functions.codes import (
    contract_code,
    extract_month_code,
    extract_symbol,
    extract_delivery_year,
)
from rollcurve.functions.daysets import day_bitmask, bitmask_on_or_after, bitmap_index
from rollcurve.functions.sql import (
    FRAME_THROUGH_CURRENT_ROW,
    day_sort_key,
    aliased_columns,
    over,
)
from rollcurve.operators.bars import FILE_KEY, build_bars_for_files
from rollcurve.operators.catalog import build_product_specs
from rollcurve.partitions import estimate_input_bytes, spread, repartition_and_join
from rollcurve.schemas import BAR_VALUE_COLUMNS
from rollcurve.session import materialize

# ``place`` is an integer sort key that orders a chain's contracts and encodes the contract code suffix:
# the year, followed by two digits for the cycle position and two for the month letter's ASCII code.
_CHAIN_SORT_KEY_EXPR = "contract_year * 10000 + cycle_index * 100 + ascii(month_code)"
CONTRACT_CODE_EXPR = contract_code("symbol", "chr(place % 100)", "place DIV 10000")


@dataclass(frozen=True)
class Chains:
    """The bars of multiple chains, partitioned by ``keys`` and ``slice_no``.

    ``keys`` are ``symbol`` and any other columns that identify a chain. ``bars`` also contains
    ``contract``, ``place``, ``trade_date`` and the bar value columns. ``size`` is the estimated input
    size in bytes, which determines the task count. Chains that differ only in the key named by
    ``version`` have most bars in common and are co-located. If ``are_whole`` is true, the chains are
    not sliced: each is already in a single partition.
    """

    bars: DataFrame
    keys: tuple[str, ...]
    size: float = 0
    version: str | None = None
    are_whole: bool = False

    @property
    def slice_keys(self) -> tuple[str, ...]:
        """The columns that identify a slice. Grouping or windowing by them, or any superset, needs no shuffle."""
        return ("slice_no", *self.keys)

    @property
    def day_keys(self) -> tuple[str, ...]:
        """The partition columns for a window over one chain's bars on one day."""
        return (day_sort_key("symbol"), "trade_date", *self.slice_keys)

    def gather(self, daily_df: DataFrame) -> DataFrame:
        """Co-locate each chain's rows in one partition, for windows and aggregations over its full series."""
        return (
            daily_df
            if self.are_whole
            else spread(
                daily_df, [key for key in self.keys if key != self.version], self.size
            )
        )


def build_chain_entries(specs: DataFrame) -> DataFrame:
    """Expand each spec's symbol, years and cycle into one row per ``contract``, with its ``place``."""
    return (
        specs.selectExpr(
            "*", "explode(sequence(first_year, last_year)) AS contract_year"
        )
        .selectExpr(
            "*", "posexplode(split(month_cycle, '')) AS (cycle_index, month_code)"
        )
        .selectExpr(
            "*",
            f"{contract_code('symbol', 'month_code', 'contract_year')} AS contract",
            f"{_CHAIN_SORT_KEY_EXPR} AS place",
        )
    )


def get_stored_chain_entries(specs: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the chain entries that have bars. Years are filtered, not exploded, so a wide range adds no cost."""
    stored_contracts = bars.select("contract").distinct()
    stored_contracts = stored_contracts.selectExpr(
        "contract",
        f"{extract_symbol('contract')} AS symbol",
        f"{extract_month_code('contract')} AS month_code",
        f"{extract_delivery_year('contract')} AS contract_year",
    )
    cycle_months = specs.selectExpr(
        "*", "posexplode(split(month_cycle, '')) AS (cycle_index, month_code)"
    )
    entries_in_range = cycle_months.join(
        stored_contracts, ["symbol", "month_code"]
    ).filter("contract_year BETWEEN first_year AND last_year")
    return entries_in_range.selectExpr("*", f"{_CHAIN_SORT_KEY_EXPR} AS place")


def build_product_chain_entries(
    products: DataFrame, catalog: DataFrame, cycle_col: str = "priced_cycle"
) -> DataFrame:
    """Build the chain entries of every product, using the month cycle in ``cycle_col``."""
    return build_chain_entries(build_product_specs(products, catalog, cycle_col))


def link_chain_entries(entries: DataFrame, bars: DataFrame) -> DataFrame:
    """Number each product's entries as ``chain_pos``, and add ``seq`` and ``next_contract`` to those with bars."""
    traded_contracts = bars.selectExpr("contract AS traded").distinct()
    chain_window = over(["symbol"], "place")
    return entries.join(traded_contracts, expr("contract = traded"), "left").selectExpr(
        "symbol",
        f"row_number() {chain_window} - 1 AS chain_pos",
        "contract",
        "month_code",
        "contract_year",
        "traded IS NOT NULL AS has_bars",
        f"IF(traded IS NULL, NULL, INT(count(traded) {over(['symbol'], 'place', FRAME_THROUGH_CURRENT_ROW)}) - 1) AS seq",
        f"IF(traded IS NULL, NULL, lead(traded) IGNORE NULLS {chain_window}) AS next_contract",
    )


def build_chains_from_bars(
    bars: DataFrame,
    entries: DataFrame,
    by: Sequence[str] = (),
    values: Sequence[str] = BAR_VALUE_COLUMNS,
) -> Chains:
    """Build chains by joining clean bars to the chain ``entries`` on contract.

    ``by`` lists additional chain key columns from either input. Only the ``values`` columns are read
    and shuffled; the other bar value columns are null in the result.
    """
    positions = entries.selectExpr(
        "contract", "symbol", "place", *(name for name in by if name in entries.columns)
    )
    return _partition_by_slice(
        bars.drop("symbol").join(materialize(positions), "contract"),
        by,
        values,
        estimate_input_bytes(bars),
    )


def build_chains_from_files(
    files: DataFrame,
    lines: DataFrame,
    entries: DataFrame,
    by: Sequence[str] = (),
    values: Sequence[str] = BAR_VALUE_COLUMNS,
) -> Chains:
    """Build chains like ``build_chains_from_bars``, but directly from the lines of the selected ``files``.

    Filtering, cleaning and the join to ``entries`` are all keyed by file, so they share one shuffle of the lines.
    """
    bars = build_bars_for_files(lines, files).drop("symbol")
    return _partition_by_slice(
        join_chain_entries_by_file(bars, files, entries, by),
        by,
        values,
        estimate_input_bytes(lines),
    )


def build_versioned_chains(
    files: DataFrame, lines: DataFrame, entries: DataFrame, version_col: str
) -> Chains:
    """Build chains like ``build_chains_from_files``, keyed by a few ``version_col`` values that share most ``files``.

    Each bar is shuffled once with an array of its versions, which is exploded only after the shuffle.
    """
    file_versions = files.groupBy(*FILE_KEY).agg(
        *aliased_columns(versions=f"collect_list({version_col})")
    )
    bars = join_chain_entries_by_file(
        build_bars_for_files(lines, file_versions).drop("symbol"),
        file_versions,
        entries,
        ["versions"],
    )
    chains = _partition_by_slice(
        bars, (), BAR_VALUE_COLUMNS, estimate_input_bytes(lines), ["versions"]
    )
    versioned_bars = chains.bars.selectExpr(
        "* EXCEPT (versions)", f"explode(versions) AS {version_col}"
    )
    return replace(
        chains,
        bars=versioned_bars,
        keys=(*chains.keys, version_col),
        version=version_col,
    )


def join_chain_entries_by_file(
    df: DataFrame, files: DataFrame, entries: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows of ``files`` whose contracts are in a chain, and add ``symbol``, ``place`` and the ``by`` columns."""
    positions = files.join(entries, "contract").selectExpr(
        *FILE_KEY, "symbol", "place", *by
    )
    # The shuffle gives adaptive execution the actual size of the positions, so it broadcasts them only if they are small.
    return df.join(positions.repartition(*FILE_KEY), FILE_KEY)


def _partition_by_slice(
    bars: DataFrame,
    by: Sequence[str],
    values: Sequence[str],
    input_bytes: float,
    extra_cols: Sequence[str] = (),
) -> Chains:
    # Computing roll dates reads one value column, while stitching reads all of them. Spark reuses this
    # exchange for both only if their plans match. So the values are packed into one array to prevent column
    # pruning, and the null filters that a later join would push down to one branch are applied here to both.
    keys = ("symbol", *by)
    bar_keys = (*keys, "place", "trade_date")
    partitioned_bars = (
        bars.selectExpr(
            *bar_keys,
            *extra_cols,
            f"{bitmap_index('trade_date')} AS slice_no",
            f"array({', '.join(values)}) AS bar",
        )
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in (*bar_keys, "slice_no")))
        .transform(spread, ["slice_no", *keys], input_bytes)
    )
    element_exprs = {name: f"bar[{index}]" for index, name in enumerate(values)}
    value_exprs = (
        f"{element_exprs.get(name, 'DOUBLE(NULL)')} AS {name}"
        for name in BAR_VALUE_COLUMNS
    )
    columns = (
        *bar_keys,
        *extra_cols,
        "slice_no",
        f"{CONTRACT_CODE_EXPR} AS contract",
        *value_exprs,
    )
    return Chains(partitioned_bars.selectExpr(*columns), keys, input_bytes)


def with_nearer_contract(chains: Chains, columns: Sequence[str]) -> Chains:
    """Add ``nearer_<column>`` from the closest earlier contract that has a bar on the same day."""
    day_window = over(chains.day_keys, "place")
    lag_exprs = (f"lag({name}) {day_window} AS nearer_{name}" for name in columns)
    return replace(chains, bars=chains.bars.selectExpr("*", *lag_exprs))


def join_bars_on_dates(
    chains: Chains, date_bitmaps: DataFrame, columns: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join bars to the matching rows of ``date_bitmaps`` and add those rows' ``columns``.

    ``date_bitmaps`` identifies contracts by the chain keys and ``place``, and dates by ``slice_no`` and ``bits``.
    The bars are not reshuffled, and each is compared with every row for its slice. This suits selecting a few
    contracts per slice, such as one per day; to annotate every contract, use ``join_contract_bars``.
    """
    lookup_cols = (*chains.slice_keys, "place", "bits")
    lookup_df = date_bitmaps.filter("bits <> 0").selectExpr(
        *(f"{name} AS wanted_{name}" for name in lookup_cols),
        *(name for name in columns if name not in chains.keys),
    )
    slice_condition = " AND ".join(
        f"{key} = wanted_{key}" for key in chains.slice_keys if key != chains.version
    )
    # Plain equality would make the version and ``place`` equi-join keys, forcing another shuffle of the bars.
    if version_col := chains.version:
        slice_condition += f" AND {version_col} >= wanted_{version_col} AND {version_col} <= wanted_{version_col}"
    bar_condition = (
        f"place - wanted_place = 0 AND wanted_bits & {day_bitmask('trade_date')} <> 0"
    )
    joined = chains.bars.join(
        lookup_df, expr(f"{slice_condition} AND {bar_condition}"), how
    )
    return joined.drop(*(f"wanted_{name}" for name in lookup_cols))


def join_bars_in_range(
    chains: Chains, date_ranges: DataFrame, start: str, end: str, columns: Sequence[str]
) -> DataFrame:
    """Range-join bars to ``date_ranges``, from ``start`` to ``end`` inclusive, using ``join_bars_on_dates``."""
    bitmask_expr = f"{bitmask_on_or_after('slice_no', start)} & ~{bitmask_on_or_after('slice_no', f'date_add({end}, 1)')}"
    date_bitmaps = (
        date_ranges.filter(f"{start} <= {end}")
        .selectExpr(
            "*",
            f"explode(sequence({bitmap_index(start)}, {bitmap_index(end)})) AS slice_no",
        )
        .selectExpr("*", f"{bitmask_expr} AS bits")
    )
    return join_bars_on_dates(chains, date_bitmaps, columns)


def join_contract_bars(
    chains: Chains, contracts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join bars to ``contracts`` on the chain keys and ``place``, and add the contracts' ``columns``."""
    join_keys = [*chains.keys, "place"]
    return repartition_and_join(
        chains.bars, contracts.selectExpr(*join_keys, *columns), join_keys, chains.size
    )
