"""Strict parsing of one JSON or CSV record per row."""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MALFORMED = "_malformed"

# The field name is random so that input data cannot spoof the end-of-record sentinel.
_END_SENTINEL = f"_{secrets.token_hex(6)}"

# Spark's CSV parser fails the whole job if a line exceeds roughly this many fields.
_MAX_CSV_FIELDS = 20_000


def string_schema(field_names: Iterable[str]) -> StructType:
    """Build an all-string schema, so that one invalid value cannot affect how the other fields are parsed."""
    return StructType([StructField(name, StringType()) for name in field_names])


def _with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add an expensive column via a generator, which stops Catalyst from inlining it into downstream filters."""
    return df.withColumn(output_col, F.explode(F.array(expr)))


def _with_json_list(
    df: DataFrame, text_col: str, data_type: DataType, output_col: str
) -> DataFrame:
    """Parse `[<text>,<sentinel>]` into `output_col`. One complete value yields two elements, the sentinel second.

    Spark stops parsing after the first value, so without the sentinel it would accept trailing content.
    """
    wrapped = F.concat(F.lit("["), text_col, F.lit(f',{{"{_END_SENTINEL}":0}}]'))
    return _with_column_evaluated_once(
        df, output_col, F.from_json(wrapped, ArrayType(data_type), _STRICT_JSON)
    )


def with_json_object(
    df: DataFrame, text_col: str, data_type: DataType, output_col: str
) -> DataFrame:
    """Parse `text_col` into a struct or map column; null unless the text is exactly one complete JSON object."""
    value = F.get(output_col, 0)
    if isinstance(data_type, StructType):
        data_type = StructType([*data_type, StructField(_END_SENTINEL, StringType())])
        value = value.dropFields(_END_SENTINEL)
    is_complete = F.expr(
        f"array_size({output_col}) = 2 AND get({output_col}, 1).{_END_SENTINEL} IS NOT NULL"
    )
    return _with_json_list(df, text_col, data_type, output_col).withColumn(
        output_col, F.when(is_complete, value)
    )


def with_json_validity(df: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """Add a boolean column indicating whether `text_col` is exactly one complete JSON value of any type."""
    is_complete = F.expr(
        f"(array_size({output_col}) = 2 AND contains(get({output_col}, 1), '{_END_SENTINEL}')) <=> true"
    )
    return _with_json_list(df, text_col, StringType(), output_col).withColumn(
        output_col, is_complete
    )


def with_csv_fields(
    df: DataFrame, text_col: str, field_names: Iterable[str], output_col: str
) -> DataFrame:
    """Parse `text_col` as CSV into a struct of strings; null unless the field count matches `field_names`."""
    options = {"escape": '"', "lineSep": "\n", "columnNameOfCorruptRecord": _MALFORMED}
    schema = string_schema([*field_names, _MALFORMED]).simpleString()
    comma_count = f"""regexp_count(regexp_replace({text_col}, '"[^"]*+"', ''), ',')"""
    parseable = F.expr(
        f"if(length({text_col}) < {_MAX_CSV_FIELDS} OR {comma_count} < {_MAX_CSV_FIELDS}, {text_col}, NULL)"
    )
    parsed = _with_column_evaluated_once(
        df, output_col, F.from_csv(parseable, schema, options)
    )
    return parsed.withColumn(
        output_col,
        F.expr(f"CASE WHEN {output_col}.{_MALFORMED} IS NULL THEN {output_col} END"),
    )
