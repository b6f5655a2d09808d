"""Parse CSV records from a text column, with a fast path for clean records.

Validating each cell against its regex costs more than parsing the record. In nearly every record,
however, all cells are clearly valid or blank, which a single regex over the line can confirm. Those
records go straight to Spark's typed CSV parser, and only the rest are validated cell by cell.
"""

from collections.abc import Iterable, Mapping
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_csv, transform, when
from pyspark.sql.types import StructType

from tripdock.functions.cells import FAST_PATH_PATTERNS, STRING, build_schema
from tripdock.functions.csv_lines import ends_in_open_quote, split_fields
from tripdock.functions.sql_text import identifier

MALFORMED = "malformed_text"
FAST_PATH_RECORD = "tidy record"
IS_FAST_PATH = "is tidy"

# Characters that ``from_csv`` drops or treats as a record terminator.
_PARSER_UNSAFE_CHARS = r"\r\n\x00\uFEFF\uFFFF"
_PARSER_OPTIONS = {"escape": '"', "mode": "FAILFAST", "columnPruning": "false"}


def text_schema(names: Iterable[str]) -> StructType:
    return build_schema(dict.fromkeys(names, STRING))


def cell_names(n_columns: int) -> list[str]:
    return [f"cell_{index}" for index in range(n_columns)]


def parse_records(
    lines: DataFrame, column_types: Mapping[str, str], *, strict: bool
) -> DataFrame:
    """Replace ``line`` with string columns named by ``cell_names``, plus ``malformed_text``.

    Unless all columns are strings, fast-path records have nulls in those columns and store their
    values in the ``FAST_PATH_RECORD`` struct, which ``parse_columns`` and ``conform_to_schema``
    read. ``IS_FAST_PATH`` flags those records.
    """
    if set(column_types.values()) != {STRING}:
        is_fast_path = col(IS_FAST_PATH)
        line = col("line")
        typed_record = from_csv(
            when(is_fast_path, line), _to_ddl(column_types), _PARSER_OPTIONS
        )
        lines = lines.withColumn(
            IS_FAST_PATH, line.rlike(_build_fast_path_pattern(column_types))
        )
        lines = lines.withColumns(
            {FAST_PATH_RECORD: typed_record, "line": when(~is_fast_path, line)}
        )
    passthrough_columns = [identifier(name) for name in lines.columns if name != "line"]

    names = cell_names(len(column_types))
    malformed_expr = f"IF(array_size(fields) = {len(names)}, NULL, line)"
    split_df = lines.withColumn("fields", _line_fields_expr(lines.sparkSession))
    if strict:
        error_expr = "raise_error('Malformed CSV record: ' || line)"
        # Use a generator so validation also runs for queries that read no cells, such as a count.
        validated_expr = (
            f"explode(array(IF({malformed_expr} IS NULL, fields, {error_expr})))"
        )
        split_df = split_df.withColumn("fields", expr(validated_expr))
    cell_exprs = [f"get(fields, {index}) AS {name}" for index, name in enumerate(names)]
    return split_df.selectExpr(
        *cell_exprs, f"{malformed_expr} AS {MALFORMED}", *passthrough_columns
    )


def parse_to_array(lines: DataFrame, n_columns: int) -> DataFrame:
    """Replace ``line`` with a ``cells`` array, or with null and ``malformed_text`` if malformed."""
    names = cell_names(n_columns)
    cells_sql = ", ".join(f"coalesce({name}, '')" for name in names)
    parsed_df = parse_records(lines, dict.fromkeys(names, STRING), strict=False)
    cells_array = expr(f"IF({MALFORMED} IS NULL, array({cells_sql}), NULL)")
    return parsed_df.withColumn("cells", cells_array).drop(*names)


@lru_cache(maxsize=1)
def _line_fields_expr(session: SparkSession) -> Column:
    """Split ``line`` into cells, with blanks as null. Cached per session for reuse across files."""
    line = col("line")
    cells = transform(split_fields(line), lambda field: when(field != "", field))
    return when(line.isNotNull() & ~ends_in_open_quote(line), cells)


def _build_fast_path_pattern(column_types: Mapping[str, str]) -> str:
    def build_field_pattern(cell_type: str) -> str:
        if value_pattern := FAST_PATH_PATTERNS.get(cell_type):
            return f'(?>{value_pattern}|"(?:{value_pattern})?+"|)'
        return f'(?>"[^"{_PARSER_UNSAFE_CHARS}]*+"|[^",{_PARSER_UNSAFE_CHARS}]*+)'

    return r"\A" + ",".join(map(build_field_pattern, column_types.values())) + r"\z"


def _to_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(
        f"{identifier(name)} {data_type}" for name, data_type in column_types.items()
    )
