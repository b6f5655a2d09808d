"""Compare parallel CSV record parsing with a sequential reference parser.

The random lines are synthetic, and most are intentionally malformed.
"""

import random
import re
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.plans import get_query_plan
from tripdock.audits.raw_files import raw_file_records
from tripdock.sources.csv_files import CsvFiles

QUOTED = r'"(?:[^"]|"")*+"'
VALID_FIELDS = re.compile(rf'(?:,(?:{QUOTED}|[^",\n]*+))++')
ANY_FIELD = re.compile(rf',((?:{QUOTED}|(?!"))[^,]*)')


def parse_fields(text):
    fields = ANY_FIELD.findall(f",{text}")
    if ",".join(fields) != text:
        return []
    return [
        f[1:-1].replace('""', '"') if re.fullmatch(QUOTED, f) else f for f in fields
    ]


def parse_records_sequentially(file_id, lines):
    n_columns, start = lines[0].count(",") + 1, 1
    while start < len(lines):
        text = lines[start].removesuffix("\r")
        end = start + 1
        if text.count('"') % 2:
            last = next(
                (n for n in range(start + 1, len(lines)) if lines[n].count('"') % 2),
                start,
            )
            joined = "\n".join(lines[start : last + 1]).removesuffix("\r")
            if (
                VALID_FIELDS.fullmatch(f",{joined}")
                and len(parse_fields(joined)) == n_columns
            ):
                text, end = joined, last + 1
        if text:
            fields = parse_fields(text)
            yield (
                (file_id, fields, None)
                if len(fields) == n_columns
                else (file_id, None, text)
            )
        start = end


@pytest.fixture(scope="module")
def sample_files(sample_dir) -> dict[int, list[str]]:
    table = pq.read_table(Path(sample_dir, "raw_lines.parquet"))
    rows = table.sort_by(
        [("file_id", "ascending"), ("line_no", "ascending")]
    ).to_pylist()
    files = groupby(rows, lambda row: row["file_id"])
    return {file_id: [row["line_text"] for row in lines] for file_id, lines in files}


def test_sample_line_records_match_sequential_parser(spark, sample_dir, sample_files):
    expected = [
        record
        for file in sample_files.items()
        for record in parse_records_sequentially(*file)
    ]
    assert_same_rows(
        raw_file_records(spark, sample_dir, lines_per_block=50).collect(), expected
    )


def test_split_file_records_match_sequential_parser(
    spark, sample_files, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", 20_000)
    paths, expected = [], []
    for file_id, lines in enumerate(sample_files.values()):
        paths.append(str(tmp_path / f"{file_id}.csv"))
        Path(paths[-1]).write_bytes("".join(f"{line}\n" for line in lines).encode())
        expected += parse_records_sequentially(file_id, lines)
    records_df = CsvFiles.locate(spark, paths).cells(multiline=True).drop("file_name")
    assert_same_rows(records_df.collect(), expected)
    shuffle_keys = re.findall(
        r"hashpartitioning\((\w+)#\w+, (\w+)", get_query_plan(records_df)
    )
    assert set(shuffle_keys) == {("path", "origin")}


@pytest.mark.parametrize(
    ("opening", "added", "stays_in_jvm"),
    [
        ("x,y\n", '1,"a,""b"""', True),
        ("x,y\r\n", "   ", True),
        ("x,y\n", "x,y", False),
        (" \nx,y\n", "1,2", False),
        ("x,y\n", '1,"a\nb"', False),
        ("x,y\n", '1,"' + "no, quotes\n" * 300 + '"', False),
    ],
    ids=[
        "quotes",
        "spaces",
        "second header",
        "late header",
        "line break",
        "cell of many blocks",
    ],
)
def test_split_file_with_single_line_records_is_parsed_in_jvm(
    spark, tmp_path, setting, opening, added, stays_in_jvm
):
    setting("spark.sql.files.maxPartitionBytes", 700)
    body = [
        "0,0",
        *added.split("\n"),
        *(f"{n},{n}" for n in range(300)),
        "",
        "x,y",
        "1,2,3",
    ]
    path = tmp_path / "file.csv"
    path.write_bytes((opening + "\n".join(body)).encode())
    records_df = (
        CsvFiles.locate(spark, [str(path)]).cells(multiline=True).drop("file_name")
    )
    assert_same_rows(
        records_df.collect(), parse_records_sequentially(0, ["x,y", *body])
    )
    assert ("MapInArrow" not in get_query_plan(records_df)) == stays_in_jvm


@pytest.mark.parametrize("lines_per_block", [3, 10_000])
def test_random_line_records_match_sequential_parser(
    spark, tmp_path, setting, lines_per_block
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(1)
    tokens = ['"', '"', ",", ',"', '",', "a", "a", "\r"]
    lines = [
        "x,y",
        *("".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(3000)),
    ]
    table = {
        "file_id": [7] * len(lines),
        "line_no": range(len(lines)),
        "line_text": lines,
    }
    pq.write_table(pa.table(table), tmp_path / "raw_lines.parquet")
    records_df = raw_file_records(spark, str(tmp_path), lines_per_block)
    assert_same_rows(records_df.collect(), parse_records_sequentially(7, lines))
