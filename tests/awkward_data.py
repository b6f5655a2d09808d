"""Small test datasets covering edge cases that are rare in real feeds.

All values are synthetic, and much of the text is intentionally malformed.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tripdock import FHV, GREEN, YELLOW, Feed

MISSING_VALUES = [None, "", " ", "NA", " N/A ", "NULL", "NaN"]

VALID_CELLS = {
    "bigint": ["1", "2", "161", "-7", "007", " 12 ", "-0", "999999999999999999"],
    "double": ["0", "12.5", ".50", "-3.25", " 4.0", "1e2", "2.5E-1", "-.5", "7"],
    "timestamp_ntz": [
        "2021-01-01 00:00:00",
        "2021-01-31 23:59:59.999999",
        " 2021-02-01 07:00:00.5 ",
        "2021-03-14 02:30:00",
        "2020-11-01 01:30:00",
        "1500-02-28 12:00:00",
        "2088-02-29 12:00:00",
    ],
    "string": [
        "N",
        "Y",
        " b001 ",
        "B001",
        "na",
        "straße",
        "#1",
        'said "wait", then left',
        "two\nlines",
        "ends\r\nin CRLF\r",
        "back\\slash\\",
        '"',
        "🚕 " * 4000,
    ],
}

INVALID_CELLS = {
    "bigint": [
        "1.0",
        "+1",
        "x",
        "-",
        "1\n",
        "\t1",
        "1 2",
        "١",
        "1234567890123456789",
        "nan",
    ],
    "double": [
        "1.",
        "+1",
        ".",
        "1,5",
        "1e",
        "1d",
        "Infinity",
        "0x10",
        "null",
        "9" * 5000 + "x",
    ],
    "timestamp_ntz": [
        "2021-02-30 00:00:00",
        "2021-01-01 24:00:00",
        "2021-01-01 23:59:60",
        "2021-01-01",
        "2021-01-01T00:00:00",
        "2021-01-01 00:00:00+01:00",
        "2021-01-01 00:00:00.1234567",
        "2021-1-1 0:0:0",
        "true",
    ],
}

EDGE_CASE_FILE_NAMES = ["", "_hidden", "a/b [1]*.csv", "été %41.csv", "NULL"]

SAMPLE_TIMESTAMPS = [
    None,
    datetime(2020, 10, 30, 17, 59, 59, 999999),
    datetime(2020, 10, 30, 18),
    datetime(2020, 11, 1),
    datetime(2020, 11, 1, 1, 30),
    datetime(2020, 11, 2, 23, 59, 59, 999999),
    datetime(2020, 11, 3),
    datetime(2020, 12, 1),
    datetime(2021, 3, 14, 1, 55),
    datetime(999, 1, 5),
]

SAMPLE_VALUES = {
    "bigint": [None, 1, 1, 1, 2, -3, 2**53, 2**53 + 1],
    "double": [None, 0.0, -0.0, 0.1, 2.5, 7.25, 12.0, 12.0, -4.5, 100.0],
    "string": [None, "", "N", "Y", "n", "N ", "NA", "é", "🚕"],
    "timestamp_ntz": SAMPLE_TIMESTAMPS,
}

DOWNLOADS_SCHEMA = pa.schema(
    {
        "download_id": pa.int64(),
        "url": pa.string(),
        "file_name": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "header_line": pa.string(),
    }
)
LINES_SCHEMA = pa.schema(
    {"download_id": pa.int64(), "line_no": pa.int64(), "line_text": pa.string()}
)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    return _write_tables(output_dir, _generate_tables(random.Random(seed)))


def write_empty_tables(output_dir: Path) -> str:
    return _write_tables(
        output_dir,
        {name: table[:0] for name, table in _generate_tables(random.Random(0)).items()},
    )


def _write_tables(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_tables(rng: random.Random) -> dict[str, pa.Table]:
    downloads, lines = _generate_download_tables(rng)
    yellow = _generate_records(
        rng, YELLOW, ["2020-12", "2021-01", "2021-03", "2021-05"], spoiled="2021-04"
    )
    return {
        "yellow_csv": yellow,
        "green_csv": _generate_records(
            rng, GREEN, ["2021-02", "2021-03"], spoiled="2021-01"
        ),
        "fhv_csv": _generate_records(
            rng, FHV, ["2019-02", "2019-05", "2019-06"], spoiled="2019-01"
        ),
        "yellow_reissue_csv": _generate_reissues(rng, yellow),
        "yellow_lake": _generate_lake_table(rng, YELLOW),
        "green_lake": _generate_lake_table(rng, GREEN),
        "downloads": downloads,
        "download_lines": lines,
    }


def _generate_cell(
    rng: random.Random, cell_type: str, invalid_rate: float
) -> str | None:
    if cell_type != "string" and rng.random() < invalid_rate:
        return rng.choice(INVALID_CELLS[cell_type])
    return rng.choice(MISSING_VALUES if rng.random() < 0.15 else VALID_CELLS[cell_type])


def _generate_records(
    rng: random.Random, feed: Feed, periods: list[str], spoiled: str
) -> pa.Table:
    """Generate raw records for partly invalid, valid, fully invalid and unusually named files.

    The last of ``periods`` has no invalid cells. In the ``spoiled`` period, every non-string
    cell is invalid.
    """
    *dirty_files, clean_file = map(feed.file_name.of, periods)
    malformed_names = [
        clean_file.upper(),
        clean_file + "\n",
        f"{feed}_tripdata_2021-13.csv",
    ]
    file_specs = [(name, 130, 0.03) for name in dirty_files]
    file_specs += [(clean_file, 20, 0.0), (feed.file_name.of(spoiled), 12, 1.0)]
    file_specs += [(name, 3, 0.03) for name in malformed_names + EDGE_CASE_FILE_NAMES]
    rows = []
    for file_name, n_rows, invalid_rate in file_specs:
        for _ in range(n_rows):
            cells = {
                name: _generate_cell(rng, dtype, invalid_rate)
                for name, dtype in feed.column_types.items()
            }
            rows += [{"file_name": file_name, **cells}] * rng.choice([1, 1, 1, 2])
    rows.append({"file_name": dirty_files[-1]})
    schema = {
        "record_id": pa.int64(),
        **dict.fromkeys(["file_name", *feed.columns], pa.string()),
    }
    return _build_table_with_record_ids(rng, rows, pa.schema(schema))


def _generate_reissues(rng: random.Random, originals: pa.Table) -> pa.Table:
    """Generate records for reissued files.

    March has modified rows, May only replaces nulls with empty strings, and February is new.
    """
    rows_by_file = {}
    for row in originals.to_pylist():
        rows_by_file.setdefault(row["file_name"], []).append(row)
    march, may = (
        rows_by_file[YELLOW.file_name.of(period)] for period in ("2021-03", "2021-05")
    )
    rows = march[:6] + march[:2] + [{**row, "tip_amount": "9.99"} for row in march[6:9]]
    rows += [
        {name: "" if cell is None else cell for name, cell in row.items()}
        for row in may
    ]
    rows += [{**row, "file_name": YELLOW.file_name.of("2021-02")} for row in march[:5]]
    rows += [{**rows_by_file[""][0], "vendorid": "x"}]
    return _build_table_with_record_ids(rng, rows, originals.schema)


def _build_table_with_record_ids(
    rng: random.Random, rows: list[dict], schema: pa.Schema
) -> pa.Table:
    ids = rng.sample(range(-(10**15), 10**15), len(rows))
    return pa.Table.from_pylist(
        [{**row, "record_id": record_id} for row, record_id in zip(rows, ids)], schema
    )


def _generate_lake_table(rng: random.Random, feed: Feed) -> pa.Table:
    keys = [
        feed.lake_key.of(period) for period in ("2020-02", "2020-10", "2020-11")
    ] * 8
    keys += [
        keys[0].upper(),
        FHV.lake_key.of("2020-10"),
        GREEN.lake_key.of("2020-12"),
        *EDGE_CASE_FILE_NAMES,
    ]
    rows = []
    for _ in range(400):
        trip = {
            name: rng.choice(SAMPLE_VALUES[dtype])
            for name, dtype in feed.column_types.items()
        }
        if (pickup := trip[feed.pickup_column]) and rng.random() < 0.8:
            seconds = rng.choice([0, 60, 754.5, 10800])
            trip[feed.dropoff_column] = pickup + timedelta(seconds=seconds)
        rows += [
            {"object_key": rng.choice(keys), **trip}
            for _ in range(rng.choice([1, 1, 1, 3]))
        ]
    for value in (math.nan, math.nan, math.inf, -math.inf, 1e9, 1e4):
        amounts = dict.fromkeys(["trip_distance", "fare_amount"], value)
        rows.append(
            {
                "object_key": keys[0],
                feed.pickup_column: SAMPLE_TIMESTAMPS[-1],
                **amounts,
            }
        )
    rows += [{"object_key": "only nulls"}] * 2
    rng.shuffle(rows)
    schema = to_arrow_schema(feed.schema).insert(0, pa.field("object_key", pa.string()))
    return pa.Table.from_pylist(rows, schema)


def _generate_download_tables(rng: random.Random) -> tuple[pa.Table, pa.Table]:
    header = "tpep_pickup_datetime,PULocationID,fare_amount"
    valid_lines = [
        "2019-01-01 00:00:00,1,2.5",
        '"2019-03-10 02:30:00"," 7 ",""',
        ",,",
        "NA,12,NaN",
    ]
    malformed_lines = [
        "",
        " ",
        "1,2",
        "1,2,3,4",
        '1,2"x,3',
        '1,"2,3',
        '1,"2" ,3',
        '1,"a\nb",3',
        "1,2,3\r",
    ]
    line_texts = [
        '"a,""b""",\\,"\\"',
        "#,🚕,\x00",
        header,
        '"' + 'x,""' * 20000 + '",1,2',
    ]
    body = valid_lines + valid_lines[:1]
    attempts = [
        (
            "yellow_tripdata_2019-01.csv",
            1,
            200,
            header,
            valid_lines + malformed_lines + line_texts,
        ),
        ("yellow_tripdata_2019-01.csv", 2, 503, "<html>, busy", ["</html>,"]),
        ("yellow_tripdata_2019-02.csv", 1, 200, header, body),
        ("yellow_tripdata_2019-02.csv", 2, 200, header, body),
        ("yellow_tripdata_2019-02.csv", 3, 200, header, sorted(body)),
        (
            "yellow_tripdata_2019-02.csv",
            4,
            200,
            header,
            valid_lines[1:] + valid_lines[1:2] * 2,
        ),
        ("yellow_tripdata_2019-02.csv", 4, 200, header.upper(), body),
        ("yellow_tripdata_2019-04.csv", 2, 200, header, []),
        ("yellow_tripdata_2019-04.csv", 3, 200, header, []),
        ("yellow_tripdata_2019-04.csv", 1, 200, header, valid_lines),
        (
            "yellow_tripdata_2019-05.csv",
            1,
            200,
            '\N{BYTE ORDER MARK}"PULocationID", Fare_Amount ,fare_amount,,airport_fee,file_no',
            ["12,1,x,true,2019-02-28,1", "1.0,2,y,FALSE,2020-02-29,2"],
        ),
        (
            "yellow_tripdata_2019-06.csv",
            1,
            200,
            '"a,b",`c.d`,İ',
            ["1,2019-02-30,1e3,t", "1,2,3"],
        ),
        ("green_tripdata_2018-11.csv", 1, 200, ",", ["", ""]),
        (
            "green_tripdata_2019-01.csv",
            1,
            200,
            ",".join(GREEN.columns[::-1]),
            ["1," * 19 + "1"],
        ),
        ("green_tripdata_2019-02.csv", 1, None, None, []),
        ("green_tripdata_2019-03.csv", 1, 200, None, valid_lines),
        ("fhv_tripdata_2019-07.csv", 1, 200, "<html>", ["</html>"]),
        ("fhv_tripdata_2019-07.csv", 2, None, header, valid_lines),
        *[
            (name, 1, 200, header, valid_lines + malformed_lines)
            for name in [
                "fhv_tripdata_2019-13.csv",
                "x.CSV",
                "x.csv ",
                "x.csv.d.csv",
                *EDGE_CASE_FILE_NAMES,
            ]
        ],
    ]
    downloads, lines = [], []
    for download_id, (name, day, status, header_line, line_texts) in enumerate(
        attempts, start=-2
    ):
        url = f"https://feeds.example/{name}"
        fetched_at = datetime(2020, 1, day)
        downloads.append((download_id, url, name, fetched_at, status, header_line))
        line_numbers = sorted(
            rng.sample(range(2, rng.choice([100, 2**62])), len(line_texts))
        )
        lines += [
            (download_id, line_no, text)
            for line_no, text in zip(line_numbers, line_texts)
        ]
    rng.shuffle(lines)
    return _table(downloads, DOWNLOADS_SCHEMA), _table(lines, LINES_SCHEMA)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
