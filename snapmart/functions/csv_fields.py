"""Strict RFC 4180 validation and parsing of CSV records and fields.

Spark's CSV parser tolerates stray quotes and does not report why it rejects a record. Loads are
all-or-nothing per file and need a definite result with a reason, so records are validated with
the regexes below and only valid ones reach the parser. Repeated groups use possessive quantifiers,
so matching takes linear time and constant stack space regardless of field length.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, StringType, StructType

# RFC 4180 quoting. A fixed line separator preserves carriage returns inside values. If unset,
# charToEscapeQuoteEscaping defaults to NUL, which the parser would then drop from quoted values.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}

# The parser reads any value equal to nullValue as null, which by default includes a quoted "".
# With a sentinel that matches no real value, only an unquoted empty field is null.
KEEP_EMPTY_STRING_OPTIONS = {"nullValue": uuid.uuid4().hex}

# Field kinds and the codes that ``infer_field_kind`` returns for them.
FIELD_KINDS = {"missing": 0, "integer": 1, "decimal": 2, "text": 3}

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?>"{_QUOTED_TEXT}"|[^",\r\n]*)'
_INTEGER = r"[+-]?[0-9]+"
_NUMBER = rf"{_INTEGER}(?:\.[0-9]+)?"

# Any number with this many digits fits in a 32-bit integer.
_SAFE_INTEGER_DIGITS = 9


def matches_schema_fast(record: Column, schema: StructType) -> Column:
    """Check whether a record matches a schema, with plain, unquoted numbers that cannot overflow.

    This fast path accepts nearly every record with one regex match. The rest may still be valid
    and need full validation.
    """
    record_pattern = ",".join(_fast_path_pattern(field.dataType) for field in schema)
    return _full_match(record, record_pattern) & F.is_valid_utf8(record)


def is_well_quoted(record: Column) -> Column:
    """Check whether every field is either fully quoted or free of quotes and line breaks."""
    return _full_match(record, f"{_FIELD}(?:,{_FIELD})*+")


def has_odd_quotes(line: Column) -> Column:
    """Check for an odd quote count: the line opens or closes a field, or has a stray quote."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def can_start_multiline_record(line: Column) -> Column:
    """Check whether a line is zero or more complete fields followed by an unclosed quoted one."""
    return _full_match(line, f'(?:{_FIELD},)*+"{_QUOTED_TEXT}')


def can_end_multiline_record(line: Column) -> Column:
    """Check whether a line is the end of a quoted field followed by zero or more complete ones."""
    return _full_match(line, rf'{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?')


def split_fields(record: Column) -> Column:
    """Split a well-quoted record into an array of fields, preserving their quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),")
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def is_valid_number(field: Column, data_type: DataType) -> Column:
    """Check whether a field is null (empty) or a plain number in the range of ``data_type``.

    Extra decimal places are rounded. Exponents are invalid, as is a decimal point in an integer.
    """
    number_pattern = _INTEGER if isinstance(data_type, IntegerType) else _NUMBER
    is_in_range = (
        F.btrim(field, F.lit('" ')).try_cast(data_type.simpleString()).isNotNull()
    )
    return (field == "") | (
        _full_match(field, _padded_pattern(number_pattern)) & is_in_range
    )


def infer_field_kind(field: Column) -> Column:
    """Return a field's ``FIELD_KINDS`` code, ignoring its quotes and surrounding spaces."""
    # The first character identifies most text, and is cheaper to check than a regex.
    is_text = (F.ascii(field) > ord("9")) | ~_full_match(
        field, _padded_pattern(f"(?:{_NUMBER})?")
    )
    return (
        F.when(is_text, FIELD_KINDS["text"])
        .when(field.contains("."), FIELD_KINDS["decimal"])
        .when(field.rlike("[0-9]"), FIELD_KINDS["integer"])
        .when(field.isNotNull(), FIELD_KINDS["missing"])
    )


def parse_string_fields(record: Column, schema: StructType) -> Column:
    """Parse a valid record into a struct with a string for each field of the schema."""
    string_schema = ", ".join(f"{name} string" for name in schema.names)
    return F.from_csv(record, string_schema, CSV_OPTIONS | KEEP_EMPTY_STRING_OPTIONS)


def cast_fields(struct_col: str, schema: StructType) -> list[Column]:
    """Cast the output of ``parse_string_fields`` to the schema's types, trimming only numbers."""

    def build_cast_sql(name: str, data_type: DataType) -> str:
        if isinstance(data_type, StringType):
            return f"{struct_col}.{name}"
        return f"CAST(trim({struct_col}.{name}) AS {data_type.simpleString()})"

    return [F.expr(f"{build_cast_sql(f.name, f.dataType)} AS {f.name}") for f in schema]


def _fast_path_pattern(data_type: DataType) -> str:
    if isinstance(data_type, IntegerType):
        return rf"(?:-?[0-9]{{1,{_SAFE_INTEGER_DIGITS}}})?"
    if isinstance(data_type, DecimalType):
        # Reserve one digit, because rounding can carry into it.
        max_digits = data_type.precision - data_type.scale - 1
        return rf"(?:-?[0-9]{{1,{max_digits}}}(?:\.[0-9]+)?)?"
    return _FIELD


def _padded_pattern(pattern: str) -> str:
    return f'"? *+{pattern} *+"?'


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
