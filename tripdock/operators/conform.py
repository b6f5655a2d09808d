"""Cast raw string records to a typed schema."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col, concat, lit, size, to_json, when

from tripdock.functions.cells import STRING, TIMESTAMP, is_missing_sql, parse_cell_sql
from tripdock.functions.sql_text import identifier, literal
from tripdock.operators.record_parsing import IS_FAST_PATH, FAST_PATH_RECORD

INVALID_VALUES = "misfits"
RECORD_TEXT = "record_text"

_MAX_FUSED_COLUMNS = 10

# CSV writer options that let a record round-trip unchanged.
LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def parse_columns(
    records: DataFrame, column_types: Mapping[str, str], *, null_markers: bool = False
) -> DataFrame:
    """Cast the given columns to their types. Invalid values become null and no rows are dropped.

    ``null_markers`` controls whether markers such as ``NA`` also become null in string columns, as
    they do in database tables. The data lake stores strings verbatim.
    """
    records, cast_exprs = _build_cast_expressions(records, column_types, null_markers)
    return _project(records, _passthrough_columns(records), cast_exprs)


def conform_to_schema(
    records: DataFrame, column_types: Mapping[str, str], *, null_markers: bool = False
) -> DataFrame:
    """Cast like ``parse_columns`` and add two error columns, which are null for valid records.

    ``misfits`` maps each invalid column's name to its raw value, and ``record_text`` holds the
    full record as a CSV line so that it can be corrected and reloaded.
    """
    # Parse in a separate projection, so each cell is matched against its pattern only once.
    aliases = {name: f"{name} value" for name in column_types}
    records, cast_exprs = _build_cast_expressions(records, column_types, null_markers)
    parsed = _project(
        records,
        _passthrough_columns(records),
        {aliases[name]: cast_exprs[name] for name in cast_exprs},
    )

    has_invalid = " OR ".join(
        f"({identifier(alias)} IS NULL AND NOT {is_missing_sql(name)})"
        for name, alias in aliases.items()
    )
    unparsed = ", ".join(
        f"{literal(name)}, IF({identifier(alias)} IS NULL, {identifier(name)}, NULL)"
        for name, alias in aliases.items()
    )
    invalid_values = (
        f"map_filter(map({unparsed}), (name, text) -> NOT {is_missing_sql('text')})"
    )
    options = ", ".join(map(literal, chain(*LOSSLESS_CSV_OPTIONS.items())))
    record_csv = (
        f"to_csv(struct({', '.join(map(identifier, column_types))}), map({options}))"
    )
    error_expr = f"IF({has_invalid}, struct({invalid_values} AS {INVALID_VALUES}, {record_csv} AS {RECORD_TEXT}), NULL)"
    typed = {name: identifier(alias) for name, alias in aliases.items()}
    validated = _project(
        parsed, _passthrough_columns(records), {**typed, "the finding": error_expr}
    )
    return validated.selectExpr("* EXCEPT (`the finding`)", "`the finding`.*")


def parse_times(
    records: DataFrame, columns: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Parse columns as wall-clock timestamps and count each row's failures in ``n_unreadable``.

    With ``strict``, the first invalid timestamp fails the job that reads it.
    """
    parsed = conform_to_schema(records, dict.fromkeys(columns, TIMESTAMP))
    invalid_values = col(INVALID_VALUES)
    if strict:
        error_message = concat(lit("Unreadable time: "), to_json(invalid_values))
        parsed = parsed.filter(
            assert_true(invalid_values.isNull(), error_message).isNull()
        )
    n_invalid = (
        when(invalid_values.isNull(), 0).otherwise(size(invalid_values)).cast("bigint")
    )
    return parsed.withColumn("n_unreadable", n_invalid).drop(
        INVALID_VALUES, RECORD_TEXT
    )


def _build_cast_expressions(
    records: DataFrame, column_types: Mapping[str, str], null_markers: bool
) -> tuple[DataFrame, dict[str, str]]:
    """Return the DataFrame to select from and a SQL cast expression for each column."""
    cast_exprs = {
        name: parse_cell_sql(name, cell_type, null_markers=null_markers)
        for name, cell_type in column_types.items()
    }
    if len(cast_exprs) > _MAX_FUSED_COLUMNS:
        # A lambda keeps the projection out of whole-stage code generation, which would put all
        # columns into one method that the JVM compiles slowly or not at all.
        first = next(iter(cast_exprs))
        cast_exprs[first] = f"transform(array({cast_exprs[first]}), value -> value)[0]"
    if FAST_PATH_RECORD not in records.columns:
        return records, cast_exprs
    # Fast-path records are already typed. Only their string columns still need the usual parsing.
    string_exprs = {}
    for name, cell_type in column_types.items():
        if cell_type == STRING:
            string_exprs[name] = (
                f"coalesce({identifier(FAST_PATH_RECORD, name)}, {identifier(name)})"
            )
        else:
            cast_exprs[name] = (
                f"coalesce({identifier(FAST_PATH_RECORD, name)}, {cast_exprs[name]})"
            )
    return _project(records, records.columns, string_exprs), cast_exprs


def _passthrough_columns(records: DataFrame) -> list[str]:
    return [
        name for name in records.columns if name not in (FAST_PATH_RECORD, IS_FAST_PATH)
    ]


def _project(
    df: DataFrame, base_columns: Sequence[str], exprs: Mapping[str, str]
) -> DataFrame:
    """Select ``base_columns``, replacing or appending columns with the given SQL expressions."""
    columns = {name: identifier(name) for name in base_columns}
    columns.update(
        {name: f"{sql} AS {identifier(name)}" for name, sql in exprs.items()}
    )
    return df.selectExpr(*columns.values())
