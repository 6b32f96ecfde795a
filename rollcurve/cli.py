"""The command line: ``python -m rollcurve <job> ...``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rollcurve.functions.labels import AXIS_PATTERNS
from rollcurve.jobs import (
    backtest,
    daily,
    inbox,
    load,
    publish,
    reports,
    requests,
    store,
)
from rollcurve.operators.bars import build_bars_from_lines, get_latest_files
from rollcurve.operators.chains import (
    Chains,
    build_chains_from_bars,
    build_product_chain_entries,
)
from rollcurve.operators.rolls import OPEN_INTEREST, ROLL_RULES
from rollcurve.operators.series import continuous_series
from rollcurve.plans.registry import discover_queries
from rollcurve.session import build_session, materialize, scratch_scope
from rollcurve.sinks.contract_tree import read_contract_tree, write_contract_tree
from rollcurve.sinks.warehouse import Warehouse
from rollcurve.sources.tables import MarketTables
from rollcurve.sources.vendor_files import read_file_folder
from rollcurve.streaming import boards, ingest, refresh

Options = argparse.Namespace


def _filter_symbols(rows: DataFrame, options: Options) -> DataFrame:
    return rows.filter(col("symbol").isin(options.symbols)) if options.symbols else rows


def _load_bars(
    tables: MarketTables, warehouse: Warehouse, options: Options
) -> DataFrame:
    """The bars of the chosen products. The store first takes in the deliveries that it has not seen."""
    if options.from_tree:
        return _filter_symbols(
            read_contract_tree(tables.spark, options.from_tree), options
        )
    table = warehouse.line_store if options.from_line_store else warehouse.bar_store
    if not (options.from_line_store or options.as_stored) and (
        tables.has("deliveries") or not table.exists()
    ):
        store.store_deliveries(tables.deliveries, tables.lines, warehouse)
    rows = _filter_symbols(
        (
            table.read_groups(_filter_symbols(tables.products, options))
            if options.symbols
            else table.read()
        ),
        options,
    )
    return build_bars_from_lines(rows) if options.from_line_store else rows


def _build_chains(
    tables: MarketTables,
    warehouse: Warehouse,
    options: Options,
    cycle: str = "priced_cycle",
) -> Chains:
    entries = build_product_chain_entries(
        _filter_symbols(tables.products, options), tables.catalog, cycle
    )
    return build_chains_from_bars(_load_bars(tables, warehouse, options), entries)


def _publish(tables: MarketTables, warehouse: Warehouse, options: Options) -> None:
    """Publish the product list and the catalog."""
    publish.publish_dimensions(tables, warehouse)


def _load(tables: MarketTables, warehouse: Warehouse, options: Options) -> None:
    """Run a full or an update load of the raw contract store."""
    load.load_contracts(tables, warehouse, options.mode, options.date)


def _ingest(tables: MarketTables, warehouse: Warehouse, options: Options) -> None:
    """Parse a folder of contract files into typed lines and a quarantine."""
    files = materialize(read_file_folder(tables.spark, options.folder, options.run_id))
    inbox.ingest_files(files, warehouse)
    inbox.quarantine_files(files, warehouse)


def _refresh(tables: MarketTables, warehouse: Warehouse, options: Options) -> None:
    """Let a folder of contract files replace their contracts in the bar store."""
    inbox.merge_folder(options.folder, options.run_id, warehouse)


def _export(tables: MarketTables, warehouse: Warehouse, options: Options) -> None:
    """Write each contract's current file as a CSV file under its product's folder."""
    write_contract_tree(
        get_latest_files(tables.deliveries), tables.lines, warehouse.root
    )


def _series(tables: MarketTables, warehouse: Warehouse, options: Options) -> None:
    """Write every product's continuous series."""
    chains = _build_chains(tables, warehouse, options, options.cycle)
    warehouse.replace_table(
        "series", continuous_series(chains, options.rule, options.backadjusted)
    )


def _requests(tables: MarketTables, warehouse: Warehouse, options: Options) -> None:
    """Answer the users' requests for series."""
    requests.serve_requests(
        tables.requests, _load_bars(tables, warehouse, options), warehouse
    )


def _chart(tables: MarketTables, warehouse: Warehouse, options: Options) -> None:
    """Write the chart pages of some products, with any rule, adjustment and axis labels."""
    choices = _filter_symbols(tables.products, options).withColumns(
        {"roll_rule": lit(options.rule), "is_backadjusted": lit(options.backadjusted)}
    )
    patterns = {
        timeframe: getattr(options, f"{timeframe}_labels")
        for timeframe in AXIS_PATTERNS
    }
    warehouse.replace_table(
        "charts", requests.build_product_charts(choices, tables, patterns).pages
    )


def _backtest(tables: MarketTables, warehouse: Warehouse, options: Options) -> None:
    """Replay following the moving averages, and write every day and a summary."""
    adjusted = continuous_series(
        _build_chains(tables, warehouse, options), is_backadjusted=True
    )
    warehouse.replace_table(
        "backtest_summary", backtest.run_backtest(adjusted, warehouse, options.spans)
    )


def _report(tables: MarketTables, warehouse: Warehouse, options: Options) -> None:
    """Write a date's market report. One for chosen products goes to a table of its own."""
    table = "chosen_reports" if options.symbols else reports.MARKET_REPORTS
    reports.write_market_report(
        _build_chains(tables, warehouse, options),
        tables.products,
        warehouse,
        options.date,
        table,
    )


def _variants(tables: MarketTables, warehouse: Warehouse, options: Options) -> None:
    """Write every product's comparison of the roll rules."""
    reports.write_variant_reports(
        _build_chains(tables, warehouse, options),
        _filter_symbols(tables.products, options),
        warehouse,
    )


def _daily(tables: MarketTables, warehouse: Warehouse, options: Options) -> None:
    """Run the scheduled job: publish, merge the runs up to a date, and write the report and its index."""
    daily.run_daily_update(tables, warehouse, options.date)


def _schedule(tables: MarketTables, warehouse: Warehouse, options: Options) -> None:
    """Load each run's due files and report on each run date, up to a date; resumes if stopped."""
    daily.run_schedule(tables, warehouse, options.date)


def _backfill(tables: MarketTables, warehouse: Warehouse, options: Options) -> None:
    """Replace each run date's report by one from the files that had landed by then; resumes if stopped."""
    reports.backfill_reports(tables, warehouse, load.run_dates(tables.runs))


def _stream(tables: MarketTables, warehouse: Warehouse, options: Options) -> None:
    """Run a stream until its input is used up, or for good with --every."""

    def source(name: str) -> DataFrame:
        return tables.stream(name, options.files_per_batch)

    match options.name:
        case "contracts":
            refresh.refresh_contracts(
                source("deliveries"), tables, warehouse, options.every
            )
        case "report":
            refresh.refresh_report(
                source("inbox_files"), tables, warehouse, options.every
            )
        case "rolls":
            refresh.monitor_rolls(
                source("deliveries"), tables, warehouse, options.every
            )
        case "inbox":
            ingest.ingest_stream(source("inbox_files"), warehouse, options.every)
        case "quotes":
            boards.maintain_quote_board(
                source("contract_bars"), tables, warehouse, options.every
            )
        case "deliveries":
            boards.monitor_deliveries(source("deliveries"), warehouse, options.every)


def _compact(tables: MarketTables, warehouse: Warehouse, options: Options) -> None:
    """Rewrite each keyed table as one sorted folder, and print the folders that may now expire."""
    for table in warehouse.keyed_tables():
        table.compact()
    for folder in warehouse.superseded():
        print(folder)


def _query(tables: MarketTables, warehouse: Warehouse, options: Options) -> None:
    """Run a named query and write its result to results/<name>."""
    warehouse.replace_table(
        f"results/{options.name}",
        discover_queries()[options.name](tables.spark, tables.root),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollcurve", epilog="Any path may be an object-store address."
    )
    parser.add_argument("--tables", default=".", help="folder of the input tables")
    parser.add_argument(
        "--products-csv", help="read the product list from this CSV file instead"
    )
    parser.add_argument(
        "--catalog-csv", help="read the catalog from this CSV file instead"
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder for the output tables"
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    dated = argparse.ArgumentParser(add_help=False)
    dated.add_argument("date", type=date.fromisoformat, help="YYYY-MM-DD")
    on_bars = argparse.ArgumentParser(add_help=False)
    source = on_bars.add_mutually_exclusive_group()
    source.add_argument(
        "--from-tree",
        metavar="ROOT",
        help="read a tree of contract files, not the bar store",
    )
    source.add_argument(
        "--from-line-store",
        action="store_true",
        help="read what 'load' stored, not the bar store",
    )
    source.add_argument(
        "--as-stored", action="store_true", help="do not take in new deliveries first"
    )
    on_bars.set_defaults(symbols=None)
    for_some = argparse.ArgumentParser(add_help=False)
    for_some.add_argument("--symbols", nargs="+", help="only these products")
    rolled = argparse.ArgumentParser(add_help=False)
    rolled.add_argument("--rule", choices=ROLL_RULES, default=OPEN_INTEREST)
    rolled.add_argument("--backadjusted", action="store_true")
    landed = argparse.ArgumentParser(add_help=False)
    landed.add_argument("folder")
    landed.add_argument("run_id", type=int)

    def command(
        job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(job)
        sub = commands.add_parser(
            job.__name__.lstrip("_"), parents=parents, help=summary, description=summary
        )
        sub.set_defaults(job=job)
        return sub

    command(_publish)
    command(_load, dated).add_argument(
        "--mode", choices=load.LOAD_MODES, default="update"
    )
    command(_ingest, landed)
    command(_refresh, landed)
    command(_export)
    sub = command(_series, on_bars, for_some, rolled)
    sub.add_argument(
        "--cycle",
        choices=("priced_cycle", "hold_cycle", "listed_months"),
        default="priced_cycle",
    )
    sub = command(_chart, rolled)
    sub.add_argument("symbols", nargs="+")
    for timeframe, pattern in AXIS_PATTERNS.items():
        sub.add_argument(
            f"--{timeframe}-labels",
            default=pattern,
            metavar="PATTERN",
            help="a Spark date pattern",
        )
    command(_backtest, on_bars, for_some).add_argument(
        "--spans", type=int, nargs="+", default=backtest.MOVING_AVERAGE_SPANS
    )
    command(_requests, on_bars)
    command(_report, dated, on_bars, for_some)
    command(_variants, on_bars, for_some)
    command(_daily, dated)
    command(_schedule, dated)
    command(_backfill)
    sub = command(_stream)
    sub.add_argument(
        "name",
        choices=("contracts", "report", "rolls", "inbox", "quotes", "deliveries"),
    )
    sub.add_argument("--every", help="polling interval, such as '5 minutes'")
    sub.add_argument("--files-per-batch", type=int)
    command(_compact)
    sub = command(_query)
    sub.add_argument("name", choices=discover_queries(), metavar="name")
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(query)}"
        for name, query in discover_queries().items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    spark = build_session()
    until = getattr(options, "date", None)
    tables = MarketTables(
        spark, options.tables, options.products_csv, options.catalog_csv, until
    )
    with scratch_scope(spark):
        options.job(tables, Warehouse(spark, options.warehouse), options)
