"""Strict parsing of a single CSV line.

Spark's CSV reader repairs stray quotes and parses ``1e3``, ``5d`` or `` 5`` as numbers. A malformed
line would then load as a plausible flight, so incoming files are split and cast with these expressions.
All quantifiers are possessive: matching is linear and needs no stack, regardless of line length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Strings that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL")

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields, or return null if its quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        transform(quoted_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def cast_field(field: Column, data_type: str) -> Column:
    """Cast a field to the given Spark type. Null tokens, malformed numbers and overflows become null."""
    if data_type == "string":
        # The lambda excludes the line's projection from whole-stage code generation, which would put all
        # of its fields into one method, too large for the JIT compiler and so almost twice as slow.
        return get(F.filter(array(field), lambda text: ~text.isin(*NULL_TOKENS)), 0)
    if data_type == "double":
        number = field.try_cast(data_type)
        return when(
            field.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
        )
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast(data_type))
