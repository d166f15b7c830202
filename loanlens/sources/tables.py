"""Readers for the lending tables.

A table lives at ``<tables_dir>/<name>.parquet`` or, failing that,
``<tables_dir>/<name>.csv`` (with a header row). Readers apply the declared
schema, prune to the requested columns before anything else (so the Parquet
scan's ``ReadSchema`` holds only those), and normalise missing markers.

CSV columns are bound by header name, never by position, and read as text:
one stray token such as ``NA`` would otherwise turn a numeric column into
text. Each column is then converted with ``try_cast`` to its declared type,
so an unreadable number becomes NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.sources.missing import is_missing, normalize_missing
from loanlens.sources.schemas import SCHEMAS
from loanlens.storage import path_exists


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def csv_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.csv"


# Text that stands for a number in a column whose type no schema declares.
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def read_csv(spark: SparkSession, path: str, name: str, columns: Sequence[str] | None = None, *,
             undeclared: bool = False, multi_line: bool = True) -> DataFrame:
    """A CSV table with a header row, bound by column name and converted to the declared types.

    With ``undeclared``, columns that no schema declares follow the declared ones: as DOUBLE
    if all their present values are numbers, else as text. One pass over the file settles
    that for all of them.

    As in Parquet files, a declared column that the file lacks is NULL.

    Cells may hold commas, doubled quotes and line breaks. Line breaks within cells keep
    Spark from splitting a file between tasks; where there are none, turn ``multi_line`` off
    to read large files in parallel.
    """
    schema = SCHEMAS[name]
    text = (spark.read.option("header", True).option("inferSchema", False).option("mode", "PERMISSIVE")
            .option("quote", '"').option("escape", '"').option("multiLine", multi_line)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    types = {f.name: f.dataType for f in schema.fields}
    wanted = list(columns) if columns else schema.fieldNames()
    others = [c for c in text.columns if c not in types] if undeclared else []
    if others:
        cell = lambda c: F.col(f"`{c}`")
        words = text.agg(*[F.count_if(~is_missing(cell(c), T.StringType()) & ~cell(c).rlike(NUMBER)).alias(f"n{i}")
                           for i, c in enumerate(others)]).first()
        types |= {c: T.StringType() if words[i] else T.DoubleType() for i, c in enumerate(others)}
    return text.select(*[_typed(c, types[c]) if c in text.columns else F.lit(None).cast(types[c]).alias(c)
                         for c in [*wanted, *others]])


def _typed(column: str, kind: T.DataType) -> F.Column:
    """The text of a CSV cell as its declared type, or NULL. Whole numbers may be
    written with a decimal part of zeros, as pandas does for columns with gaps."""
    cell = F.col(f"`{column}`")
    if isinstance(kind, T.StringType):
        return cell
    if isinstance(kind, T.LongType):
        number = cell.try_cast("decimal(38,10)")
        return F.when(number == F.floor(number), number).try_cast(kind).alias(column)
    return cell.try_cast(kind).alias(column)


def read_raw(spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None,
             undeclared: bool = False) -> DataFrame:
    """The table as stored, under its declared schema, missing markers untouched. With
    ``undeclared``, numbers and texts that no schema declares come along."""
    parquet = table_path(tables_dir, name)
    if not path_exists(spark, parquet) and path_exists(spark, csv_path(tables_dir, name)):
        return read_csv(spark, csv_path(tables_dir, name), name, columns, undeclared=undeclared)
    schema = SCHEMAS[name]
    if undeclared:
        others = [f for f in spark.read.parquet(parquet).schema.fields
                  if f.name not in schema.fieldNames() and isinstance(f.dataType, (T.NumericType, T.StringType))]
        schema = T.StructType([*schema.fields, *others])
    df = spark.read.schema(schema).parquet(parquet)
    return df.select(*columns) if columns else df


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None,
               undeclared: bool = False) -> DataFrame:
    """The table under its declared schema with NaN and missing tokens as NULL."""
    return normalize_missing(read_raw(spark, tables_dir, name, columns, undeclared))
