"""Column expressions for splitting CSV lines, inferring field types and casting fields.

Commas separate fields outside double quotes. Inside quotes, a backslash escapes the next character.
An unterminated quote extends to the end of the line. Whitespace is not trimmed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Possessive quantifiers keep Java's regex engine from recursing once per character of a long field.
_QUOTED_BODY = r'(?:[^"\\]++|\\.?)*+'
_QUOTED = rf'"{_QUOTED_BODY}"?'
_FIELD = rf'(?s),((?:[^,"]++|{_QUOTED})*+)'

_INTEGER = r"^[+-]?[0-9]+\z"
_NUMBER = r"^(?:[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|NaN)\z"
_DOUBLE = r"^(?:[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_BOOLEAN = r"^(?i:true|false)\z"

_TYPE_PATTERNS = (
    (IntegralType, _INTEGER),
    (FractionalType, _DOUBLE),
    (DateType, _DATE),
    ((TimestampType, TimestampNTZType), _TIMESTAMP),
    (BooleanType, _BOOLEAN),
)

# Type widening order. Up to _RANK_DOUBLE, each type widens to any higher rank, and a decimal's rank
# is its precision. Above that, the only widening short of string is from date to timestamp.
_RANK_INT = 1
_RANK_BIGINT = 2
_RANK_WIDEST_DECIMAL = 38
_RANK_DOUBLE = 39
_RANK_DATE = 40
_RANK_TIMESTAMP = 41
_RANK_BOOLEAN = 42
_RANK_STRING = 43


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only whitespace."""
    return ~line.rlike(r"\S")


def field_count(line: Column) -> Column:
    """Count the fields in a line, including empty ones."""
    outside_quotes = when(
        line.contains('"'), regexp_replace(line, f"(?s){_QUOTED}", "")
    ).otherwise(line)
    return (
        octet_length(outside_quotes)
        - octet_length(replace(outside_quotes, lit(",")))
        + 1
    )


def split_raw_fields(line: Column) -> Column:
    """Split a line into an array of fields, preserving their quotes."""
    quote_aware = regexp_extract_all(concat(lit(","), line), lit(_FIELD), 1)
    return when(line.contains('"'), quote_aware).otherwise(split(line, ","))


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a raw field and unescape the text inside them."""
    body = regexp_replace(field, rf'(?s)^"({_QUOTED_BODY})"?\z', "$1")
    return when(
        field.startswith('"'), regexp_replace(body, r'\\(["\\])', "$1")
    ).otherwise(field)


def is_number(text: Column) -> Column:
    """Return whether text is ``NaN`` or digits with an optional sign, fraction and exponent."""
    return text.rlike(_NUMBER)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``, returning null if it does not match the type's format or is out of range."""
    if isinstance(data_type, StringType):
        return text
    for type_class, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_class):
            return when(text.rlike(pattern), text.try_cast(data_type))
    raise ValueError(f"a CSV field cannot hold {data_type.simpleString()}")


def type_rank(text: Column) -> Column:
    """Return the rank of the narrowest type for a non-empty field; :func:`type_name` maps ranks to types."""
    num_digits = length(regexp_replace(text, "^[+-]?0*", ""))
    integer_value = text.try_cast("decimal(38,0)")
    integer_rank = (
        when(
            (octet_length(text) <= 9) | integer_value.between(-(2**31), 2**31 - 1),
            _RANK_INT,
        )
        .when(integer_value.between(-(2**63), 2**63 - 1), _RANK_BIGINT)
        .otherwise(least(num_digits, lit(_RANK_DOUBLE)))
    )
    return (
        when(text.rlike(_INTEGER), integer_rank)
        .when(text.rlike(_DOUBLE), _RANK_DOUBLE)
        .when(parse_field(text, DateType()).isNotNull(), _RANK_DATE)
        .when(parse_field(text, TimestampNTZType()).isNotNull(), _RANK_TIMESTAMP)
        .when(text.rlike(_BOOLEAN), _RANK_BOOLEAN)
        .otherwise(_RANK_STRING)
    )


def type_name(min_rank: Column, max_rank: Column) -> Column:
    """Return the narrowest common type for ranks ``min_rank`` to ``max_rank``, or ``string`` if both are null."""
    return (
        when(max_rank == _RANK_INT, "int")
        .when(max_rank == _RANK_BIGINT, "bigint")
        .when(
            max_rank <= _RANK_WIDEST_DECIMAL, format_string("decimal(%d,0)", max_rank)
        )
        .when(max_rank == _RANK_DOUBLE, "double")
        .when((min_rank >= _RANK_DATE) & (max_rank == _RANK_TIMESTAMP), "timestamp")
        .when(min_rank != max_rank, "string")
        .when(max_rank == _RANK_DATE, "date")
        .when(max_rank == _RANK_BOOLEAN, "boolean")
        .otherwise("string")
    )
