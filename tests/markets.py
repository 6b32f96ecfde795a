"""Builders for small market test datasets. All symbols, prices and corrupted files are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcurve.functions.codes import MONTH_CODES
from rollcurve.schemas import INPUT_SCHEMAS, LINE_VALUE_COLUMNS
from rollcurve.sinks.contract_tree import CSV_HEADER
from rollcurve.sources.tables import MarketTables

RUN_DATES = {
    1: date(2024, 3, 8),
    2: date(2024, 4, 12),
    3: date(2024, 6, 3),
    4: date(2024, 6, 3),
    5: date(2024, 6, 26),
}


def make_line(
    trade_date: date | None, close: float | None, open_interest: float | None = 1
) -> dict:
    """Return a price line with open equal to close, and high and low one point above and below it."""
    prices = (
        {}
        if close is None
        else {"open_price": close, "high_price": close + 1, "low_price": close - 1}
    )
    return {
        "trade_date": trade_date,
        **prices,
        "last_price": close,
        "volume": 10,
        "open_interest": open_interest,
    }


class MarketBuilder:
    """Accumulates rows for the input tables and writes them as Parquet."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = {name: [] for name in INPUT_SCHEMAS}
        self.rows["load_runs"] = [
            {"run_id": n, "run_date": day, "is_update": n > 1}
            for n, day in RUN_DATES.items()
        ]
        self._files = 0

    def product(
        self, symbol: str, cycle: str | None, start_year: int | None, **columns
    ) -> None:
        order = len(self.rows["products"])
        row = {
            "symbol": symbol,
            "product_order": order,
            "priced_cycle": cycle,
            "start_year": start_year,
        }
        self.rows["products"].append(row | columns)

    def list_code(
        self, code: str, to_date: date | None = date(2024, 6, 26), **columns
    ) -> None:
        if all(row["code"] != code for row in self.rows["contract_catalog"]):
            self.rows["contract_catalog"].append(
                {"code": code, "to_date": to_date, **columns}
            )

    def deliver(
        self,
        contract: str,
        lines: list[dict],
        run_id: int = 1,
        minute: int = 0,
        delay_seconds: float = 1,
    ) -> None:
        file_metadata = self._new_file(contract, run_id, minute)
        self.rows["deliveries"].append(
            file_metadata
            | {
                "landed_at": file_metadata["fetched_at"]
                + timedelta(seconds=delay_seconds)
            }
        )
        for line_no, values in enumerate(lines, start=2):
            self.rows["contract_bars"].append(
                file_metadata | values | {"line_no": line_no, "symbol": contract[:-5]}
            )

    def drop_in_inbox(
        self, contract: str, body: str | None, run_id: int = 5, minute: int = 0
    ) -> None:
        path = f"raw_csv/futures/{contract[:-5]}/daily/{contract}.csv"
        self.rows["inbox_files"].append(
            self._new_file(contract, run_id, minute) | {"file_path": path, "body": body}
        )

    def write(self, spark: SparkSession, folder: Path) -> MarketTables:
        for name, rows in self.rows.items():
            schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
            pq.write_table(
                pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet"
            )
        return MarketTables(spark, str(folder))

    def _new_file(self, contract: str, run_id: int, minute: int) -> dict:
        self.list_code(contract)
        self._files += 1
        fetched_at = datetime.fromisoformat(f"{RUN_DATES[run_id]} 21:00") + timedelta(
            minutes=minute
        )
        # Scramble file IDs so they are not in chronological order.
        return {
            "file_id": self._files * 7919 % 10007,
            "run_id": run_id,
            "contract": contract,
            "fetched_at": fetched_at,
        }


def generate_adversarial_market(seed: int) -> MarketBuilder:
    """Generate a market dense in edge cases: unusual symbols, sparse and overlapping histories, malformed files."""
    rng, market = random.Random(seed), MarketBuilder()
    symbols = [
        "D",
        "DF",
        "DFM",
        "D ",
        "d",
        "",
        "_X",
        "É",
        "𝔘",
        "O'K",
        "A%",
        "007",
        "NA",
        *(f"P{n}" for n in range(25)),
    ]
    for symbol in symbols:
        _add_irregular_product(market, rng, symbol)
    for symbol in ("LA", "LB", "LC"):
        _add_long_history_product(market, rng, symbol)
    for i, cycle in enumerate(["", None, "hmuz", "HH", "HMUZ\n", "H-Z"]):
        market.product(f"BAD{i}", cycle, 2023, hold_cycle="Z")
        market.deliver(f"BAD{i}Z2023", [make_line(date(2023, 5, 1), 1)])
    for symbol, start_year in (
        ("NOYEAR", None),
        ("EARLY", 1899),
        ("LATE", 2030),
        ("NOBARS", 2023),
    ):
        market.product(symbol, "Z", start_year)
        market.list_code(f"{symbol}Z2023")
    for code in (
        "",
        "D",
        "Z202",
        "D_SPOT",
        "DZ20XX",
        "DZ2031 ",
        "DZ２０３１",
        "DZ+999",
        "DZ203\n",
        "UNFOLLOWEDH2024",
    ):
        market.deliver(
            code, [make_line(date(2023, 5, 1), 1), make_line(date(2023, 5, 9), 2)]
        )
    _add_requests(market, rng, [*symbols, "LA", "NOSUCH", None])
    for name in ("deliveries", "contract_bars"):
        rows = market.rows[name]
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    return market


def _add_irregular_product(
    market: MarketBuilder, rng: random.Random, symbol: str
) -> None:
    cycle = "".join(rng.sample(MONTH_CODES, rng.randint(1, 5)))
    market.product(
        symbol,
        cycle,
        2022,
        hold_cycle=rng.choice([cycle, cycle[::2], None]),
        product_order=rng.randint(1, 9),
        product_name=rng.choice([None, "", ' Tin, "Micro" ']),
        exchange_code=rng.choice([None, "unknown", "X", "x"]),
    )
    start_date = rng.choice(
        [date(1899, 11, 1), date(1969, 11, 1), date(2023, 1, 1), date(2024, 2, 1)]
    )
    step_days = rng.choice([0, 3, 40])
    for contract in (
        f"{symbol}{month_code}{year}"
        for year in range(2021, 2025)
        for month_code in cycle
    ):
        start_date += timedelta(rng.randint(-step_days // 2, step_days * 2))
        to_date = rng.choice(
            [
                None,
                date(1899, 1, 1),
                date(2024, 3, 3),
                date(2024, 3, 4),
                *[date(2024, 6, 26)] * 4,
            ]
        )
        market.list_code(
            contract,
            to_date,
            from_date=rng.choice([None, date(2024, 4, 12), date(2024, 4, 13)]),
        )
        span_days = rng.choice([4, 30, 150])
        lines = [
            _generate_irregular_line(rng, start_date, span_days)
            for _ in range(rng.randint(1, 25))
        ]
        for _ in range(rng.choice([0, 1, 1, 1, 2, 6])):
            file_lines = [row for row in lines if rng.random() < 0.85] + [
                _generate_irregular_line(rng, start_date, span_days)
            ]
            delay_seconds = rng.choice([0.000001, 3600, 3600.5, 86400 * 40])
            market.deliver(
                contract,
                file_lines * (rng.random() < 0.93),
                rng.randint(1, 4),
                rng.choice([0, 9, 10]),
                delay_seconds,
            )
        for _ in range(rng.choice([0, 0, 0, 1, 3])):
            market.drop_in_inbox(
                contract,
                _generate_irregular_file_body(rng, lines),
                rng.choice([1, 5, 5]),
                rng.randint(0, 1),
            )


def _generate_irregular_line(
    rng: random.Random, start_date: date, span_days: int
) -> dict:
    trade_date = (
        start_date + timedelta(rng.randint(0, span_days))
        if rng.random() < 0.95
        else None
    )
    values = {
        name: rng.choice([None, math.nan, *(rng.randint(-4, 20) / 4 for _ in range(8))])
        for name in LINE_VALUE_COLUMNS
    }
    return {"trade_date": trade_date, **values}


def _generate_irregular_file_body(rng: random.Random, lines: list[dict]) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(
            [
                None,
                "",
                "\ufeff",
                "\n",
                "<html>\r\nbusy",
                CSV_HEADER,
                CSV_HEADER + "\r",
                "\ufeff\ufeff" + CSV_HEADER,
            ]
        )
    header = rng.choice(
        [CSV_HEADER] * 5
        + [
            CSV_HEADER.lower(),
            CSV_HEADER + ",Open",
            CSV_HEADER + ",Extra",
            CSV_HEADER.replace("Change,", ""),
            " " + CSV_HEADER,
        ]
        + [
            "Date,Settle,High,Low,Last,Change,Open,OI,Volume",
            "Date,Open,High,Low,Last,Date,Settle,Volume,",
        ]
    )
    edge_case_values = [
        "NA",
        "NaN",
        "nan",
        " 1",
        "1 ",
        "+1",
        "1.",
        ".5",
        "1e3",
        "-",
        "٣",
        '"1"',
        "1,2",
        "1\r",
        "Infinity",
        "007",
    ]
    edge_case_values += [
        "2023-02-29",
        "2024-02-29",
        "2024-6-03",
        "2024-06-03 ",
        "0000-01-01",
        "2024-13-01",
    ]
    csv_lines = [header]
    for row in lines:
        fields = [
            "" if value is None else str(value).replace("nan", "NaN")
            for value in row.values()
        ]
        fields += ["x"] * (header.count(",") - 8)
        if rng.random() < 0.4:
            fields[rng.choice([0, rng.randrange(len(fields))])] = rng.choice(
                edge_case_values
            )
        csv_lines.append(
            rng.choice(
                [",".join(fields)] * 12 + ["", " ", header, ",".join(fields[:4])]
            )
        )
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\ufeff"])
        + line_ending.join(csv_lines)
        + rng.choice(["", line_ending, "\r"])
    )


def _add_long_history_product(
    market: MarketBuilder, rng: random.Random, symbol: str
) -> None:
    """Add a product with quarterly contracts for 2022-2024 whose prices follow a shared sine wave plus noise."""
    market.product(symbol, "HMUZ", 2022, hold_cycle="Z", exchange_code="X")
    for year in range(2022, 2025):
        for month, month_code in zip((3, 6, 9, 12), "HMUZ"):
            days = [
                date(year, month, 15) - timedelta(days_to_expiry)
                for days_to_expiry in range(130)
            ]
            lines = [
                make_line(
                    day,
                    int(80 * math.sin(day.toordinal() / 9) + rng.randint(0, 9)) / 4,
                    min(10 * days_to_expiry, 200 - days_to_expiry),
                )
                for days_to_expiry, day in enumerate(days)
                if day.weekday() < 5 and day <= RUN_DATES[4] and rng.random() < 0.95
            ]
            market.deliver(f"{symbol}{month_code}{year}", lines)


def _add_requests(
    market: MarketBuilder, rng: random.Random, symbols: list[str | None]
) -> None:
    for request_id in range(0, 240, 2):
        shared_fields = {
            "symbol": rng.choice(symbols),
            "month_cycle": rng.choice(
                [MONTH_CODES] * 3 + [MONTH_CODES[::-1], "HMUZ", "HH", "", None]
            ),
            "first_year": rng.choice(
                [2021, 2021, 2023, 2025, None, -(2**31) if request_id < 40 else 2022]
            ),
            "last_year": rng.choice(
                [2022, 2024, 2024, 2024, None, 2**31 - 1 if request_id < 40 else 2023]
            ),
            "roll_rule": rng.choice(
                ["open_interest", "exp_month", "expiration", "open_interes", None]
            ),
        }
        for id_offset in range(rng.randint(1, 2)):
            request_fields = {
                "request_id": request_id + id_offset,
                "is_backadjusted": rng.choice([True, False, None]),
            }
            market.rows["series_requests"].append(shared_fields | request_fields)
