"""RFC 4180 validation and parsing of individual CSV lines, plus header normalization.

Spark's CSV reader is lenient about malformed quoting. These expressions validate lines strictly
and support mixed layouts in one DataFrame. Most lines contain no quotes and skip regex matching.
All quantifiers are possessive, so lines of any length can be matched.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_VALID_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_VALID_LINE = rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z"
_VALID_RECORD_PREFIX = (
    rf'\A(?:{_VALID_FIELD},)*+(?:{_VALID_FIELD}\r?+|"{_QUOTED_TEXT})\z'
)

# As in Spark's reader, a quote starts a quoted field only if it is the field's first character.
_ANY_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_ENDS_IN_OPEN_QUOTE = rf'\A(?:{_ANY_FIELD},)*+"{_QUOTED_TEXT}\z'

_INVALID_HEADER_CHARS = "[^a-z0-9_,]"


def field_count(line: Column) -> Column:
    """Count the fields in a line. Return null if it has malformed quoting or a line break."""
    unquoted_text = when(~line.contains('"'), line).when(
        line.rlike(_VALID_LINE), regexp_replace(line, '"[^"]*+"', "")
    )
    has_line_break = line.contains("\n") | line.contains("\r")
    n_delimiters = octet_length(unquoted_text) - octet_length(
        replace(unquoted_text, lit(","))
    )
    return when(~has_line_break, n_delimiters + 1)


def split_fields(line: Column) -> Column:
    """Split a record with no unterminated quotes into fields. Enclosing quotes are removed, and
    fields with a stray quote are left unchanged."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.rlike(rf'\A"{_QUOTED_TEXT}"\z'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_ANY_FIELD})"))
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def malformed_reason(n_fields: Column, n_expected: Column) -> Column:
    """Return the reason a line is malformed given its ``field_count``, or null if it is valid."""
    return (
        when(n_fields.isNull(), "bad_quoting")
        .when(n_fields < n_expected, "too_few_fields")
        .when(n_fields > n_expected, "too_many_fields")
    )


def count_delimiters(line: Column) -> Column:
    """Count unquoted commas in a line that may end mid-field. Return null for malformed quoting."""
    delimiters = regexp_replace(line, r'(?:"[^"]*+"?+|[^",]++)++', "")
    return when(line.rlike(_VALID_RECORD_PREFIX), octet_length(delimiters))


def ends_in_open_quote(line: Column) -> Column:
    """Check whether a line ends inside a quoted field."""
    return line.contains('"') & line.rlike(_ENDS_IN_OPEN_QUOTE)


def parse_header_names(header: Column) -> Column:
    """Split a header on commas into lowercase column names, keeping only a-z, 0-9 and ``_``."""
    return split(regexp_replace(lower(header), _INVALID_HEADER_CHARS, ""), ",")


def normalize_column_name(raw_name: str) -> str:
    """Normalize a single column name using the same rules as ``parse_header_names``."""
    return re.sub(_INVALID_HEADER_CHARS, "", raw_name.lower()).replace(",", "")


def make_unique_column_names(raw_names: list[str]) -> list[str]:
    """Normalize column names and make them unique. The first occurrence of a name gets no suffix."""
    normalized_names = [normalize_column_name(raw_name) for raw_name in raw_names]
    unique_names: list[str] = []
    for position, name in enumerate(normalized_names, start=1):
        if not name or name in unique_names:
            name = f"{name or 'column'}_{position}"
            while name in normalized_names or name in unique_names:
                name += "_"
        unique_names.append(name)
    return unique_names
