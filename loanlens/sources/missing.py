"""Missing-value markers and their normalisation to SQL NULL.

The raw lending files mark a gap in three ways: a real null, a floating NaN,
or one of the text tokens below. Spark treats NaN as a value (it is counted,
passes ``> 0`` and poisons ``avg``/``max``), so every reader turns all three
into NULL once, at ingest, with plain column expressions that stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text cells that mean "missing" in the raw tables; matched exactly, case and
# spaces included (the default missing-value tokens of the pandas CSV reader).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def clean_value(col: Column, dtype: T.DataType) -> Column:
    """One column with NaN and missing tokens replaced by NULL."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(col), col)
    if isinstance(dtype, T.StringType):
        return F.when(~col.isin(*MISSING_TOKENS), col)
    return col


def normalize_missing(df: DataFrame) -> DataFrame:
    """Turn NaN and missing text tokens into NULL in every column, in one projection."""
    return df.select(*[clean_value(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])


def is_missing(col: Column, dtype: T.DataType) -> Column:
    """True where a raw cell is null, NaN or a missing token."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    if isinstance(dtype, T.StringType):
        return col.isNull() | col.isin(*MISSING_TOKENS)
    return col.isNull()
