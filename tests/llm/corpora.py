"""Small synthetic corpora for tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparison import assert_same_rows
from tripdock.frames import create_local_df

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = [
    "key_id",
    "rest",
    "spans",
    "n_words",
    "Score",
    "fingerprint",
    "start",
    "n",
    "a.b c",
]


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null and duplicate IDs, blank texts, and a very long text and word."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f"),
        (
            903,
            "ÉCOLE Straße\N{NO-BREAK SPACE}日本語 🙂\0x  it's\n\n\nDone.  <|endoftext|> ",
        ),
        (904, generate_text(904, 30_000)),
        (905, "x" * 50_000),
        (906, generate_text(906, 60)),
        (906, generate_text(906, 60)),
        (906, generate_text(907, 60)),
        (None, generate_text(908, 50)),
        (None, None),
        (-(2**63), "least"),
        (2**63 - 1, "Echo " * 200),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame with three partitions and ``CONFLICTING_COLUMNS`` appended."""
    df = create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_unchanged_rows(df: DataFrame, expected: list[tuple]) -> None:
    assert df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_same_rows(df.collect(), [(*row, *CONFLICTING_COLUMNS) for row in expected])


def write_table(
    output_dir: Path, name: str, rows: list[tuple], **column_types: str
) -> str:
    schema = pa.schema(
        {column: pa.type_for_alias(dtype) for column, dtype in column_types.items()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def assert_matches_corpus_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match the DuckDB result on the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(name)
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(df.collect(), expected.fetchall())
