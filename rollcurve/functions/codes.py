"""Contract codes: a product symbol, a month code and a four-digit year, as in ``DFH2019``."""

# Futures month codes, January to December.
MONTH_CODES = "FGHJKMNQUVXZ"
SUFFIX_LENGTH = 5
CONTRACT_FOLDER = "raw_csv/futures"


def contract_code(symbol: str, month_code: str, year: str) -> str:
    return f"concat({symbol}, {month_code}, lpad(CAST({year} AS STRING), 4, '0'))"


def extract_symbol(code: str) -> str:
    """Strip the five-character month and year suffix without validating it."""
    return f"left({code}, length({code}) - {SUFFIX_LENGTH})"


def extract_month_code(code: str) -> str:
    """Return the fifth character from the end, or null if the code is too short."""
    return f"IF(length({code}) >= {SUFFIX_LENGTH}, substring({code}, -{SUFFIX_LENGTH}, 1), NULL)"


def extract_delivery_month(code: str) -> str:
    """Return the delivery month (1-12), or null if the month code is missing or invalid."""
    return f"nullif(instr('{MONTH_CODES}', {extract_month_code(code)}), 0)"


def extract_delivery_year(code: str) -> str:
    """Return the delivery year, or null if the code does not end in four ASCII digits."""
    return f"IF(right({code}, 4) RLIKE '[0-9]{{4}}', try_cast(right({code}, 4) AS INT), NULL)"


def is_valid_cycle(cycle: str) -> str:
    """Check that ``cycle`` consists of one or more distinct month codes in any order. Never null."""
    return (
        f"coalesce({cycle} <> '' AND NOT {cycle} RLIKE '[^{MONTH_CODES}]' "
        f"AND size(array_distinct(split({cycle}, ''))) = length({cycle}), false)"
    )


def storage_path(code: str) -> str:
    """Return the path of a contract's CSV file, relative to the storage root."""
    return f"concat('{CONTRACT_FOLDER}/', {extract_symbol(code)}, '/daily/', {code}, '.csv')"


def extract_contract_from_path(path: str) -> str:
    """Return the file name without its ``.csv`` extension."""
    return rf"regexp_replace(substring_index({path}, '/', -1), r'\.csv\z', '')"
