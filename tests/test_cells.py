import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward_data import VALID_CELLS, INVALID_CELLS, MISSING_VALUES
from tests.trip_files import DST_GAP_TIMESTAMP
from tripdock.frames import create_local_df
from tripdock.functions.cells import FAST_PATH_PATTERNS, TYPES_WITHOUT_TIMES, parse_cell
from tripdock.operators.conform import conform_to_schema, parse_columns, parse_times
from tripdock.operators.inference import create_table_statement, infer_column_types
from tripdock.operators.record_parsing import FAST_PATH_RECORD, parse_records

PARSERS = {"bigint": int, "double": float, "timestamp_ntz": datetime.fromisoformat}
NUMBER_PATTERNS = {
    "bigint": "-?[0-9]{1,18}",
    "double": "-?[0-9]*[.]?[0-9]+([eE][-+]?[0-9]+)?",
}


def cells(spark, texts):
    return create_local_df(spark, zip(texts), "cell string")


@pytest.mark.parametrize("cell_type", PARSERS)
def test_conform_distinguishes_valid_missing_and_invalid_cells(spark, cell_type):
    valid_cells = VALID_CELLS[cell_type]
    invalid_cells = INVALID_CELLS[cell_type]
    rows = conform_to_schema(
        cells(spark, valid_cells + MISSING_VALUES + invalid_cells), {"cell": cell_type}
    ).collect()
    assert [(row.cell, row.misfits) for row in rows] == [
        *[(PARSERS[cell_type](text.strip()), None) for text in valid_cells],
        *[(None, None) for _ in MISSING_VALUES],
        *[(None, {"cell": text}) for text in invalid_cells],
    ]


@pytest.mark.parametrize("cell_type", NUMBER_PATTERNS)
@settings(max_examples=8, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text("0123456789.-+eEdf \t", max_size=5), min_size=150, max_size=300
    )
)
def test_numeric_parsing_matches_reference_patterns(spark, cell_type, texts):
    pattern = NUMBER_PATTERNS[cell_type]
    parse = PARSERS[cell_type]
    parsed = cells(spark, texts).select(parse_cell("cell", cell_type)).collect()
    expected = [
        parse(text) if re.fullmatch(pattern, text.strip(" ")) else None
        for text in texts
    ]
    assert [value for (value,) in parsed] == expected


def test_null_markers_apply_to_strings_only_when_enabled(spark):
    raw_df = cells(spark, [None, "", "NA", " NA", "na"])

    def parse_values(null_markers):
        parsed_df = parse_columns(raw_df, {"cell": "string"}, null_markers=null_markers)
        return [row.cell for row in parsed_df.collect()]

    assert parse_values(True) == [None, None, None, " NA", "na"]
    assert parse_values(False) == ["", "", "NA", " NA", "na"]


def test_record_with_invalid_cells_is_preserved_as_csv(spark):
    schema = "n string, s string, d string, id int"
    raw_df = create_local_df(spark, [("x", ' a "b", c', None, 7)], schema)
    (row,) = conform_to_schema(
        raw_df, {"n": "bigint", "s": "string", "d": "double"}
    ).collect()
    assert (row.id, row.misfits, row.record_text) == (7, {"n": "x"}, 'x," a ""b"", c",')


def test_parse_columns_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="decimal"):
        parse_columns(cells(spark, []), {"cell": "decimal"})


def test_invalid_timestamps_are_counted_or_raise_in_strict_mode(spark):
    rows = [("2021-03-14 02:30:00", "NA"), ("2021-02-30 00:00:00", "soon")]
    raw_df = create_local_df(spark, rows, "start string, stop string")
    assert parse_times(raw_df, ["start", "stop"]).collect() == [
        (DST_GAP_TIMESTAMP, None, 0),
        (None, None, 2),
    ]
    assert parse_times(raw_df.limit(1), ["start", "stop"], strict=True).count() == 1
    with pytest.raises(Exception, match="Unreadable time.*soon"):
        parse_times(raw_df, ["stop"], strict=True).count()


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (["1", None, "NA", " 23 "], "bigint"),
        (["1", ".5"], "double"),
        (["1", "1e3"], "double"),
        (["1234567890123456789"], "double"),
        (["true", "FALSE"], "boolean"),
        (["N", "Y"], "string"),
        (["2021-01-31"], "date"),
        (["2021-02-30"], "string"),
        (["2021-01-31 10:00:00.25"], "timestamp_ntz"),
        (["2021-01-31", "2021-01-31 10:00:00"], "string"),
        (["1", "true"], "string"),
        ([None, "NaN"], "string"),
        ([], "string"),
    ],
)
def test_inference_selects_first_type_matching_all_values(spark, texts, expected):
    assert infer_column_types(cells(spark, texts)) == {"cell": expected}


def test_fractional_value_in_last_row_widens_column_to_double(spark):
    raw_df = spark.range(100_001).selectExpr(
        "IF(id = 100000, '1.5', string(id)) AS cell"
    )
    assert infer_column_types(raw_df) == {"cell": "double"}


def test_inference_can_exclude_temporal_types(spark):
    dates_df = cells(spark, ["2021-01-31"])
    assert infer_column_types(dates_df, TYPES_WITHOUT_TIMES) == {"cell": "string"}
    assert parse_columns(dates_df, {"cell": "date"}).first().cell == date(2021, 1, 31)


def test_create_table_statement_preserves_column_order():
    statement = create_table_statement("trips", {"b": "bigint", "a": "timestamp_ntz"})
    assert statement == "CREATE TABLE trips (b BIGINT, a TIMESTAMP_NTZ)"


def test_fast_path_dates_are_valid_in_any_year_and_parse_correctly(spark):
    days = [f"1581-{month:02d}-{day:02d}" for month in range(14) for day in range(33)]
    fast_path_dates = [
        day for day in days if re.fullmatch(FAST_PATH_PATTERNS["date"], day)
    ]
    assert len(fast_path_dates) == 365
    column_types = {"day": "date", "paid": "boolean"}
    lines_df = create_local_df(
        spark, [(f"{day},tRUE",) for day in fast_path_dates], "line string"
    )
    fast_path_rows = (
        parse_records(lines_df, column_types, strict=True)
        .select(FAST_PATH_RECORD)
        .collect()
    )
    assert fast_path_rows == [
        ((date.fromisoformat(day), True),) for day in fast_path_dates
    ]
