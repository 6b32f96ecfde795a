"""Match the vendor's catalog against the tracked products."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollcurve.functions.codes import (
    SUFFIX_LENGTH,
    is_valid_cycle,
    extract_month_code,
    extract_delivery_month,
    extract_symbol,
    extract_delivery_year,
)
from rollcurve.functions.sql import aliased_columns

EARLIEST_START_YEAR = 1900


def get_tracked_contracts(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the catalog codes that consist of a product's symbol followed by any five characters.

    Stripping the suffix turns the prefix and length check into an equi-join, and distinguishes
    ``DF2019`` (product ``D``) from ``DFH2019`` (product ``DF``).
    """
    codes = catalog.filter(f"length(code) >= {SUFFIX_LENGTH}").selectExpr(
        f"{extract_symbol('code')} AS symbol",
        "code AS contract",
        "from_date",
        "to_date",
    )
    return codes.join(products, "symbol", "left_semi")


def build_product_specs(
    products: DataFrame, catalog: DataFrame, cycle_col: str = "priced_cycle"
) -> DataFrame:
    """Return each product's ``month_cycle`` and contract year range, ``first_year`` to ``last_year``.

    The last year is the latest for which the catalog lists the cycle's final month, so a partially
    listed year is excluded. Products with an invalid cycle or no valid year range are dropped.
    """
    last_listed_years = (
        catalog.selectExpr(
            f"{extract_symbol('code')} AS symbol",
            f"{extract_month_code('code')} AS final_month",
            f"{extract_delivery_year('code')} AS listed_year",
        )
        .groupBy("symbol", "final_month")
        .agg(*aliased_columns(last_year="max(listed_year)"))
    )
    cycles = products.filter(is_valid_cycle(cycle_col)).selectExpr(
        "symbol",
        "product_name",
        f"{cycle_col} AS month_cycle",
        f"right({cycle_col}, 1) AS final_month",
        "start_year AS first_year",
    )
    return (
        cycles.join(last_listed_years, ["symbol", "final_month"])
        .filter(f"first_year BETWEEN {EARLIEST_START_YEAR} AND last_year")
        .drop("final_month")
    )


def parse_contract_codes(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parse each code into root, month and year, and flag whether it is well formed and tracked."""
    full_code_expr = f"IF(length(code) > {SUFFIX_LENGTH}, code, NULL)"
    # Short codes use the code itself as the join key to avoid skew on a null key.
    parsed_codes = catalog.selectExpr(
        "code",
        f"{extract_symbol(full_code_expr)} AS root",
        f"{extract_month_code(full_code_expr)} AS month_code",
        f"{extract_delivery_month(full_code_expr)} AS month_no",
        f"{extract_delivery_year(full_code_expr)} AS contract_year",
    ).join(products.select("symbol"), expr("coalesce(root, code) = symbol"), "left")
    return parsed_codes.selectExpr(
        "* EXCEPT (symbol)",
        "month_no IS NOT NULL AND contract_year IS NOT NULL AS is_well_formed",
        "root IS NOT NULL AND symbol IS NOT NULL AS is_followed",
    )


def find_prefix_matches(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each product to every code that starts with its symbol; ``is_own`` flags its own contracts.

    Each code is exploded into its prefixes, up to the length of the longest symbol, so that the
    prefix search becomes an equi-join.
    """
    max_symbol_length = products.selectExpr("coalesce(max(length(symbol)), 0)").scalar()
    prefixes = (
        catalog.select("code", "to_date", max_symbol_length.alias("longest"))
        .selectExpr(
            "*", "explode(sequence(0, least(length(code), longest))) AS prefix_length"
        )
        .selectExpr(
            "left(code, prefix_length) AS symbol",
            "code",
            f"length(code) = prefix_length + {SUFFIX_LENGTH} AS is_own",
            "to_date",
        )
    )
    return prefixes.join(products, "symbol", "left_semi")


def with_exchange_code(df: DataFrame, products: DataFrame) -> DataFrame:
    """Filter to tracked products and add their ``exchange_code``, defaulting to 'unknown' if it is null."""
    return df.join(
        products.selectExpr(
            "symbol", "coalesce(exchange_code, 'unknown') AS exchange_code"
        ),
        "symbol",
    )
