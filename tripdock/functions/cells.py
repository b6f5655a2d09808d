"""Missing-value detection, strict parsing and type inference for CSV cells.

Spark's casts are too permissive: they accept ``N`` as a boolean and ``2021`` as a date, and
silently drop time zone offsets, so every cast here is guarded by a regex. The functions take
column names and build SQL strings, which keeps query planning fast for files with many columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripdock.functions.sql_text import identifier, literal

BIGINT = "bigint"
DOUBLE = "double"
BOOLEAN = "boolean"
DATE = "date"
TIMESTAMP = "timestamp_ntz"
STRING = "string"

# Candidate types for inference, in order of preference.
TYPES_WITHOUT_TIMES = (BIGINT, DOUBLE, BOOLEAN)
TYPES_WITH_TIMES = (BIGINT, DOUBLE, BOOLEAN, DATE, TIMESTAMP)

# Strings that represent a missing value in the feeds.
MISSING_MARKERS = ("", "NA", "N/A", "NULL", "NaN")

# Accepted format for each type; the cast must also succeed. Possessive quantifiers keep matching
# time linear on long cells.
_PATTERNS = {
    BIGINT: r"-?+[0-9]{1,18}+",
    DOUBLE: r"-?+(?:[0-9]*+[.])?+[0-9]++(?:[eE][-+]?+[0-9]++)?+",
    BOOLEAN: r"(?i:true|false)",
    DATE: r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    TIMESTAMP: r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]{1,6})?",
}

# Patterns that guarantee a valid value. 29 February is excluded because it depends on the year.
_FAST_PATH_DATE_PATTERN = r"[0-9]{4}-(?!02-(?:29|30)|(?:0[2469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
FAST_PATH_PATTERNS = {
    **_PATTERNS,
    DATE: _FAST_PATH_DATE_PATTERN,
    TIMESTAMP: _FAST_PATH_DATE_PATTERN
    + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:[.][0-9]{1,6}+)?+",
}

_SPARK_TYPES = {
    BIGINT: LongType(),
    DOUBLE: DoubleType(),
    BOOLEAN: BooleanType(),
    DATE: DateType(),
    TIMESTAMP: TimestampNTZType(),
    STRING: StringType(),
}

# One bit per type, so ``bit_or`` can aggregate the types of any number of cells into one bitmask.
_TYPE_BITS = {cell_type: 1 << index for index, cell_type in enumerate(_SPARK_TYPES)}
_COMPATIBLE_TYPE_MASKS = {
    **_TYPE_BITS,
    DOUBLE: _TYPE_BITS[BIGINT] | _TYPE_BITS[DOUBLE],
    STRING: sum(_TYPE_BITS.values()),
}

_MARKERS_SQL = ", ".join(map(literal, MISSING_MARKERS))


def build_schema(column_types: Mapping[str, str]) -> StructType:
    """Build a Spark schema from a mapping of column names to cell types."""
    fields = [
        StructField(name, _SPARK_TYPES[cell_type])
        for name, cell_type in column_types.items()
    ]
    return StructType(fields)


def is_missing(name: str) -> Column:
    """Check whether a cell is null or, after trimming spaces, a missing-value marker."""
    return expr(is_missing_sql(name))


def parse_cell(name: str, cell_type: str) -> Column:
    """Parse a cell as ``cell_type``.

    For non-string types, missing and invalid values become null. Timestamps have no time zone.
    """
    return expr(parse_cell_sql(name, cell_type))


def parse_cell_sql(name: str, cell_type: str, *, null_markers: bool = False) -> str:
    """Build the SQL expression for ``parse_cell``.

    Strings are never trimmed. With ``null_markers``, missing-value markers in string columns
    become null; otherwise strings are kept verbatim and null becomes an empty string.
    """
    cell = identifier(name)
    if cell_type != STRING:
        return _parse_sql(name, cell_type)
    if null_markers:
        return f"IF({cell} IN ({_MARKERS_SQL}), NULL, {cell})"
    return f"coalesce({cell}, '')"


def is_missing_sql(name: str) -> str:
    """Build the SQL expression for ``is_missing``."""
    return f"coalesce(trim({identifier(name)}) IN ({_MARKERS_SQL}), true)"


def blank_as_null(name: str) -> Column:
    """Convert empty strings to null, preserving the column name and markers such as ``NA``."""
    return expr(f"nullif({identifier(name)}, '') AS {identifier(name)}")


def infer_type_bit(name: str) -> Column:
    """Return the bit flag of a cell's narrowest matching type, or null if the cell is missing."""
    cell = identifier(name)

    def first_match_sql(*cell_types: str) -> str:
        when_clauses = " ".join(
            f"WHEN {_is_valid_sql(name, cell_type)} THEN {_TYPE_BITS[cell_type]}"
            for cell_type in cell_types
        )
        return f"CASE {when_clauses} WHEN NOT {is_missing_sql(name)} THEN {_TYPE_BITS[STRING]} END"

    # Cheap character checks narrow the candidate types, so most cells need at most one regex match.
    return expr(
        f"CASE WHEN octet_length({cell}) = 1 AND {cell} BETWEEN '0' AND '9' THEN {_TYPE_BITS[BIGINT]} "
        f"WHEN contains({cell}, ':') THEN {first_match_sql(TIMESTAMP)} "
        f"WHEN contains({cell}, '.') THEN {first_match_sql(DOUBLE)} "
        f"ELSE {first_match_sql(BIGINT, DOUBLE, BOOLEAN, DATE)} END"
    )


def common_type(
    mask_column: str, candidates: Sequence[str] = TYPES_WITH_TIMES
) -> Column:
    """Return the first candidate compatible with every type in a bitmask, defaulting to string."""
    when_clauses = " ".join(
        f"WHEN {_is_compatible_type_sql(cell_type, mask_column)} THEN '{cell_type}'"
        for cell_type in candidates
    )
    return expr(f"CASE {when_clauses} ELSE '{STRING}' END")


def is_compatible_type(type_column: str, mask_column: str) -> Column:
    """Check whether the type named in ``type_column`` accepts every type in ``mask_column``."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {_is_compatible_type_sql(name, mask_column)}"
        for name in _TYPE_BITS
    )
    return expr(f"CASE {identifier(type_column)} {when_clauses} END")


def _matches_sql(name: str, cell_type: str) -> str:
    if cell_type not in _PATTERNS:
        raise ValueError(
            f"A cell can't be parsed as {cell_type}; use one of {list(_PATTERNS)}"
        )
    return f"{identifier(name)} RLIKE " + literal(rf"\A *+{_PATTERNS[cell_type]} *+\z")


def _parse_sql(name: str, cell_type: str) -> str:
    cell = identifier(name)
    guard = _matches_sql(name, cell_type)
    if cell_type in (BIGINT, DOUBLE):
        # Half of all cells are a single digit. Skipping the regex for one-byte cells is safe
        # because the cast rejects any single character that is not a digit.
        guard = f"octet_length({cell}) = 1 OR {guard}"
    return f"IF({guard}, try_cast({cell} AS {cell_type}), NULL)"


def _is_valid_sql(name: str, cell_type: str) -> str:
    if cell_type in (DATE, TIMESTAMP):
        return f"{_parse_sql(name, cell_type)} IS NOT NULL"
    return _matches_sql(name, cell_type)


def _is_compatible_type_sql(cell_type: str, mask_column: str) -> str:
    return f"({identifier(mask_column)} & ~{_COMPATIBLE_TYPE_MASKS[cell_type]}) = 0"
