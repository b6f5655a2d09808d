import csv
import re
from itertools import product

from pyspark.sql.functions import col, lit, when

from tripdock.frames import create_local_df
from tripdock.functions.csv_lines import (
    field_count,
    parse_header_names,
    normalize_column_name,
    split_fields,
    make_unique_column_names,
)

PLAIN_FIELD = r'("([^"\r\n]|"")*"|[^",\r\n]*)'


def parse_lines(spark, lines):
    line = col("line")
    fields = when(field_count(line).isNotNull(), split_fields(line))
    return (
        create_local_df(spark, zip(lines), "line string")
        .select(field_count(line), fields)
        .collect()
    )


def test_parsing_matches_python_csv_reader_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for size in range(1, 7)
        for chars in product('",a\\', repeat=size)
    ]
    lines += ["a\nb", '"a\rb"', "$1,$2", '"$1",é']

    def parse_with_csv_reader(line):
        if not re.fullmatch(f"{PLAIN_FIELD}(,{PLAIN_FIELD})*", line):
            return None, None
        fields = next(csv.reader([line]))
        return len(fields), fields

    assert parse_lines(spark, lines) == [parse_with_csv_reader(line) for line in lines]


def test_parsing_handles_very_long_lines(spark):
    many_quotes = '"' + 'a""' * 200_000 + '",b'
    many_fields = ",".join(['"a"'] * 200_000)
    assert [
        count
        for count, _ in parse_lines(spark, [many_quotes, many_fields, many_quotes[:-3]])
    ] == [
        2,
        200_000,
        None,
    ]


def test_header_names_ignore_case_quotes_padding_and_byte_order_mark(spark):
    header = '\N{BYTE ORDER MARK}VendorID,"Trip Distance", drop_OFF ,,é1'
    expected = ["vendorid", "tripdistance", "drop_off", "", "1"]
    assert spark.range(1).select(parse_header_names(lit(header))).first()[0] == expected
    assert [
        normalize_column_name(raw_name) for raw_name in header.split(",")
    ] == expected


def test_make_unique_column_names_renames_duplicates_and_preserves_first():
    assert make_unique_column_names(["a", "A", "", "a_2"]) == [
        "a",
        "a_2_",
        "column_3",
        "a_2",
    ]
