"""Standardize vectors so that their dot product equals their Pearson correlation."""

from pyspark.sql import DataFrame


def standardize(df: DataFrame, column: str = "vector") -> DataFrame:
    """Mean-centre and L2-normalize each array in ``column``. Drop constant arrays, whose correlation is undefined."""
    other_columns = [name for name in df.columns if name != column]
    centred = f"aggregate({column}, 0D, (s, v) -> s + v, s -> transform({column}, v -> v - s / size({column})))"
    normalized = "aggregate(centred, 0D, (s, v) -> hypot(s, v), norm -> transform(centred, v -> try_divide(v, norm)))"
    return (
        df.filter(f"array_min({column}) < array_max({column})")
        .selectExpr(*other_columns, f"{centred} AS centred")
        .selectExpr(*other_columns, f"{normalized} AS {column}")
    )
