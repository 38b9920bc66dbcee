"""Read and write lossless, splittable CSV files.

Files are UTF-8 with a header and standard double quoting. Null is written as `%N`. In strings,
the characters in `_ESCAPES` are percent-encoded, so every record takes exactly one line and no
string collides with the null marker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.model import AMOUNT, ID, PRICE, Field, Table

# The percent sign must come first so that it is encoded first and decoded last.
_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"), ("\0", "%00"))

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": "%N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Parse monetary values with extra scale, or the parser would silently round fractional cents.
_UNROUNDED_TYPES = {PRICE: "decimal(18,8)", AMOUNT: "decimal(18,8)"}


def write_csv(df: DataFrame, table: Table, path: str) -> None:
    """Write a table as CSV files to `path`, which must not already exist."""
    df.select(*map(_encode_field, table.fields)).write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read CSV files with the table's declared schema, without schema inference.

    Validation is lazy: an action fails on a header mismatch, a value that does not fit its type or
    a null in a required column. Spark parses only the columns that a query needs.
    """
    schema = ", ".join(
        f"{f.name} {_UNROUNDED_TYPES.get(f.type, f.type)}" for f in table.fields
    )
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, mode="FAILFAST", enforceSchema="false"
    )
    return reader.csv(path).select(
        *(_decode_field(field, table) for field in table.fields)
    )


def _encode_field(field: Field) -> Column:
    value = F.col(field.name)
    if field.type == "string":
        for character, code in _ESCAPES:
            value = F.replace(value, F.lit(character), F.lit(code))
    return value.alias(field.name)


def _decode_field(field: Field, table: Table) -> Column:
    def build_error_sql(reason: str) -> str:
        return f"raise_error('{table.name}.{field.name} {reason}')"

    value_sql = field.name
    if field.type in _UNROUNDED_TYPES:
        cast_sql = f"try_cast({field.name} AS {field.type})"
        value_sql = f"if({cast_sql} <=> {field.name}, {cast_sql}, {build_error_sql(f'is no {field.type}')})"
    if field.required or field is ID:
        value_sql = f"coalesce({value_sql}, {build_error_sql('is required')})"
    value = F.expr(value_sql)
    if field.type == "string":
        for character, code in reversed(_ESCAPES):
            value = F.replace(value, F.lit(code), F.lit(character))
    return value.alias(field.name)
