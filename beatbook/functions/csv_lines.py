"""Column expressions for parsing and validating individual lines of the CSV export.

Each record is one RFC 4180 line. An unclosed quote extends to the end of its line. Backslashes, and quotes
inside an unquoted field, are treated as literal characters. Whitespace is not trimmed.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatbook.schema import INCIDENT_COLUMNS, INCIDENT_FIELDS

# Options that make Spark's CSV reader follow RFC 4180 and tolerate malformed lines.
RFC_4180_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "mode": "PERMISSIVE",
}

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"
_FLOAT_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
_NUMERIC_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _FLOAT_PATTERN,
}

_HEADER_PREFIX = f"{INCIDENT_FIELDS[0].header},"
# The reader copies a line to this column if it has too few or too many fields.
_CORRUPT_RECORD_COLUMN = "misfit_line"
# Headroom for maxColumns: the reader fails on any line that exceeds that limit.
_MAX_EXTRA_FIELDS = 1_000

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_BODY = r'"(?:[^"]++|"")*+'
_FIELD_AND_COMMA = rf'(?:(?:{_QUOTED_BODY}"|(?!"))[^,]*+,)'
_ENDS_INSIDE_QUOTES = rf"\A{_FIELD_AND_COMMA}*+{_QUOTED_BODY}\z"


def is_header(line: Column) -> Column:
    """Return whether the line is a header. Concatenated exports also contain headers mid-file."""
    return line.startswith(_HEADER_PREFIX)


def is_record(line: Column) -> Column:
    """Return whether the line is a data row, i.e. neither empty nor a header."""
    return (line != "") & ~is_header(line)


def parse_text_fields(
    line: Column, column_names: Sequence[str] = INCIDENT_COLUMNS
) -> Column:
    """Parse a line into string columns, for use in ``select``. Defaults to the incident columns.

    Empty and missing fields become null and extra fields are ignored, so parsing never fails. A generator
    expression is used because Spark would duplicate a plain ``from_csv`` in each downstream filter on these columns.
    """
    options = RFC_4180_OPTIONS | {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        "maxColumns": str(len(column_names) + _MAX_EXTRA_FIELDS),
    }
    schema = ", ".join(
        f"{name} string" for name in (*column_names, _CORRUPT_RECORD_COLUMN)
    )
    return F.inline(
        F.array(F.from_csv(_sanitize_line(line, len(column_names)), schema, options))
    )


def has_all_fields() -> Column:
    """Return whether the line parsed by `parse_text_fields` has exactly the expected number of fields."""
    return F.col(_CORRUPT_RECORD_COLUMN).isNull()


def has_unpaired_quote(line: Column) -> Column:
    """Return whether the line contains an odd number of quote characters."""
    n_quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    return n_quotes.bitwiseAND(1) == 1


def strict_cast(text: Column, sql_type: str) -> Column:
    """Cast a field to its declared type, returning null if it is malformed or out of range.

    A plain cast is too lenient: it accepts `` 7`` as a number and ``t`` or ``1`` as a boolean.
    """
    if sql_type == "string":
        return text
    if sql_type == "boolean":
        return F.when(F.lower(text) == "false", False).when(
            F.lower(text) == "true", True
        )
    return F.when(text.rlike(_NUMERIC_PATTERNS[sql_type]), text.try_cast(sql_type))


def infer_value_type(text: Column) -> Column:
    """Classify as ``empty``, ``flag``, ``decimal`` or ``text``; integers by size as ``int``, ``bigint`` or ``huge``."""
    numeric_type = (
        F.when(text.contains("."), "decimal")
        .when(text.try_cast("bigint").between(-(2**31), 2**31 - 1), "int")
        .when(text.try_cast("bigint").isNotNull(), "bigint")
        .otherwise("huge")
    )
    return (
        F.when(text.isNull(), "empty")
        .when(text.rlike(_DECIMAL_PATTERN), numeric_type)
        .when(
            (F.octet_length(text) <= len("false"))
            & F.lower(text).isin("true", "false"),
            "flag",
        )
        .otherwise("text")
    )


def _sanitize_line(line: Column, n_fields: int) -> Column:
    """Repair the two cases Spark's CSV reader cannot handle. Cheap pre-checks skip the regexes for most lines.

    If a line has far too many fields, the extras are replaced with a single empty field. If a quoted field
    is truncated right after a quote, a closing quote is appended.
    """
    extra_fields_pattern = rf"(?s)\A({_FIELD_AND_COMMA}{{{n_fields}}}+).*+"
    is_oversized = (F.octet_length(line) >= n_fields + _MAX_EXTRA_FIELDS) & line.rlike(
        extra_fields_pattern
    )
    ends_in_quote = (line == '"') | line.endswith(',"') | line.endswith('""')
    return (
        F.when(is_oversized, F.regexp_extract(line, extra_fields_pattern, 1))
        .when(
            ends_in_quote & line.rlike(_ENDS_INSIDE_QUOTES), F.concat(line, F.lit('"'))
        )
        .otherwise(line)
    )
