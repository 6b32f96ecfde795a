"""CSV readers for the manually maintained product list and the vendor's catalog."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from rollcurve.schemas import INPUT_SCHEMAS

# RFC 4180: quotes are escaped by doubling, a backslash is a literal character and a quoted field may
# span lines. A malformed record, or a file whose header differs from the first file's, fails the read.
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# Maps the product spreadsheet's headers to schema column names. The schema names are also accepted as headers.
PRODUCT_HEADER_MAPPING = {
    "Futures Symbol": "symbol",
    "Exchange": "exchange_code",
    "Name": "product_name",
    "Hold Roll Cycle": "hold_cycle",
    "Priced Roll Cycle": "priced_cycle",
    "CME Months": "listed_months",
    "Start Year": "start_year",
}


def read_products_csv(
    spark: SparkSession,
    path: str,
    header_mapping: Mapping[str, str] = PRODUCT_HEADER_MAPPING,
) -> DataFrame:
    """Read the product list. If the ``product_order`` column is missing, it defaults to the file's row order."""
    required_columns = ("symbol", "priced_cycle", "start_year")
    default_exprs = {"product_order": "monotonically_increasing_id()"}
    return _read_csv(
        spark,
        path,
        INPUT_SCHEMAS["products"],
        required_columns,
        header_mapping,
        default_exprs,
    ).fillna({"symbol": ""})


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the vendor's catalog, raising ``ValueError`` if the header lacks ``code`` or ``to_date``."""
    return _read_csv(
        spark, path, INPUT_SCHEMAS["contract_catalog"], ("code", "to_date"), {}, {}
    ).fillna({"code": ""})


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Detect the header's line separator. Spark's auto-detection would also normalize line endings inside quotes."""
    first_row = (
        spark.read.text(path, lineSep="\n")
        .selectExpr(r"regexp_extract(value, r'(?s)\r.?', 0)")
        .first()
    )
    return {"": "\n", "\r": "\r\n"}.get(first_row[0] if first_row else "", "\r")


def _read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    required_columns: Sequence[str],
    header_mapping: Mapping[str, str],
    default_exprs: Mapping[str, str],
) -> DataFrame:
    """Read a CSV, matching columns to ``schema`` by header name. Missing optional columns get a default or null."""
    column_types = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    read_options = CSV_OPTIONS | {"lineSep": _detect_line_separator(spark, path)}
    headers = spark.read.csv(path, **read_options).columns
    column_names = [header_mapping.get(header, header) for header in headers]
    missing_columns = [name for name in required_columns if name not in column_names]
    if missing_columns:
        raise ValueError(f"the header of {path} lacks {', '.join(missing_columns)}")
    read_schema = StructType(
        [
            StructField(header, column_types.get(name, StringType()))
            for header, name in zip(headers, column_names)
        ]
    )
    df = spark.read.csv(path, schema=read_schema, **read_options).toDF(*column_names)
    return df.selectExpr(
        *(
            (
                name
                if name in column_names
                else f"CAST({default_exprs.get(name, 'NULL')} AS {data_type.simpleString()}) AS {name}"
            )
            for name, data_type in column_types.items()
        )
    )
