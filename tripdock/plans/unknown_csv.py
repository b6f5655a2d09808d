"""Load CSV files that belong to no known feed, inferring their schemas from all records.

A single job infers the types for all files. Column names come from the header, normalized to
lowercase letters, digits and underscores. Unless a ``rejects`` store is given, a malformed record
raises ``InvalidRecordError`` before anything is written. Without ``multiline``, each line is
validated independently and every comma in the header is treated as a delimiter.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripdock import storage
from tripdock.concurrency import run_jobs_concurrently
from tripdock.errors import InvalidRecordError
from tripdock.frames import create_local_df, filter_without_pushdown
from tripdock.functions.cells import STRING, common_type
from tripdock.functions.sql_text import identifier
from tripdock.operators.conform import parse_columns
from tripdock.operators.inference import aggregate_cell_kinds
from tripdock.operators.record_parsing import MALFORMED
from tripdock.plans.intake import MALFORMED_REASON
from tripdock.sinks.database import Database
from tripdock.sinks.folders import replace_folders
from tripdock.sinks.rejects import REJECT_SCHEMA, RejectStore
from tripdock.sources.csv_files import FILE_NAME, FILE_NO, CsvFiles
from tripdock.sources.csv_location import as_path, parquet_name
from tripdock.sources.parquet import count_rows, widest_type

_CONVERSION_SCHEMA = "file_name string, converted boolean, parquet_name string, n_rows bigint, n_columns bigint"

# This can't collide with a CSV column, because normalized column names contain no spaces.
_ROUTING_COLUMN = "file no"


@dataclass(frozen=True)
class CsvLayout:
    """The inferred schema and record counts from a full scan of a file."""

    column_types: Mapping[str, str]
    n_records: int
    n_malformed: int
    filled_columns: frozenset[str] = field(default=frozenset(), compare=False)


def infer_layouts(files: CsvFiles, *, multiline: bool = True) -> dict[int, CsvLayout]:
    """Infer the layout of each file, keyed by file number."""
    stats_df = aggregate_cell_kinds(
        files.cells(multiline=multiline), col("cells"), [FILE_NO]
    )
    column_stats = stats_df.withColumn("kinds", common_type("kinds")).collect()
    types = {(row.file_no, row.column_no): row.kinds for row in column_stats}
    counts = {(row.file_no, row.column_no): row.n_cells for row in column_stats}
    non_empty = {(row.file_no, row.column_no) for row in column_stats if row.n_values}
    return {
        file_no: CsvLayout(
            column_types={
                name: types.get((file_no, column_no), STRING)
                for column_no, name in enumerate(file.column_names, start=1)
            },
            n_records=counts.get((file_no, 1), 0),
            n_malformed=counts.get((file_no, None), 0),
            filled_columns=frozenset(
                name
                for column_no, name in enumerate(file.column_names, 1)
                if (file_no, column_no) in non_empty
            ),
        )
        for file_no, file in files.files.items()
    }


def load_into_tables(
    database: Database,
    locations: Mapping[str, str],
    rejects: RejectStore | None = None,
    *,
    multiline: bool = True,
) -> dict[str, CsvLayout]:
    """Overwrite each table with the file at its location, and return the layouts by table."""
    spark, tables = database.spark, list(locations)
    with _inspect_files(spark, list(locations.values()), rejects, multiline) as (
        files,
        layouts,
    ):

        def load_file(file_no: int) -> None:
            column_types = layouts[file_no].column_types
            records = _read_records(
                files.only([file_no]), list(column_types), multiline
            ).drop(_ROUTING_COLUMN)
            parsed_df = parse_columns(records, column_types, null_markers=True)
            database.replace(tables[file_no], parsed_df)

        run_jobs_concurrently(spark, load_file, layouts)
    return dict(zip(tables, layouts.values()))


def convert_files(
    spark: SparkSession,
    locations: Mapping[str, str],
    rejects: RejectStore | None = None,
    *,
    multiline: bool = True,
    read_as: Mapping[str, str] | None = None,
) -> dict[str, CsvLayout]:
    """Overwrite each Parquet dataset from its source file, and return the layouts by dataset.

    Files with the same schema are converted in one job. ``read_as`` gives the types that columns
    will be read as downstream. A column whose inferred type can't be widened to its target type is
    stored as a string, so that its values can still be validated individually.
    """
    datasets = list(locations)
    with _inspect_files(spark, list(locations.values()), rejects, multiline) as (
        files,
        layouts,
    ):
        files_by_schema = defaultdict(list)
        for file_no, layout in layouts.items():
            files_by_schema[_resolve_storage_types(layout, read_as or {})].append(
                file_no
            )

        def convert_group(schema: tuple[tuple[str, str], ...]) -> None:
            column_types = dict(schema)
            file_numbers = files_by_schema[schema]
            records = _read_records(
                files.only(file_numbers), list(column_types), multiline
            )
            folders = {file_no: datasets[file_no] for file_no in file_numbers}
            replace_folders(
                parse_columns(records, column_types), _ROUTING_COLUMN, folders
            )

        run_jobs_concurrently(spark, convert_group, files_by_schema)
    return dict(zip(datasets, layouts.values()))


def convert_folder(
    spark: SparkSession,
    source: str,
    destination: str,
    rejects: RejectStore | None = None,
    *,
    multiline: bool = True,
) -> DataFrame:
    """Convert each ``.csv`` file in a folder to Parquet under the same stem, skipping other files.

    Returns one row per file: ``file_name``, ``converted``, ``parquet_name``, ``n_rows`` (counted
    in the written dataset) and ``n_columns``.
    """
    entries = list(storage.list_entries(spark, as_path(source)))
    csv_entries = {
        storage.join(destination, parquet_name(entry.name)): entry
        for entry in entries
        if entry.name.endswith(".csv")
    }
    locations = {dataset: entry.path for dataset, entry in csv_entries.items()}
    layouts = convert_files(spark, locations, rejects, multiline=multiline)
    n_rows = count_rows(spark, list(csv_entries))
    converted = [
        (
            entry.name,
            True,
            parquet_name(entry.name),
            n_rows[dataset],
            len(layouts[dataset].column_types),
        )
        for dataset, entry in csv_entries.items()
    ]
    skipped = [
        (entry.name, False, None, None, None)
        for entry in {*entries} - {*csv_entries.values()}
    ]
    return create_local_df(spark, converted + skipped, _CONVERSION_SCHEMA)


@contextmanager
def _inspect_files(
    spark: SparkSession,
    locations: Sequence[str],
    rejects: RejectStore | None,
    multiline: bool,
) -> Iterator[tuple[CsvFiles, dict[int, CsvLayout]]]:
    """Locate the files, infer their layouts and deal with their malformed records."""
    with CsvFiles.locate(spark, locations, quoted_names=multiline) as files:
        layouts = infer_layouts(files, multiline=multiline)
        malformed_files = files.only(
            file_no for file_no, layout in layouts.items() if layout.n_malformed
        )
        if malformed_files.files and not rejects:
            raise InvalidRecordError(
                f"There are malformed records in {', '.join(malformed_files.names)}"
            )
        yield files, layouts
        if rejects:
            malformed_df = malformed_files.cells(multiline=multiline).filter(
                col(MALFORMED).isNotNull()
            )
            rejected_df = malformed_df.select(
                FILE_NAME, lit(MALFORMED_REASON), MALFORMED
            )
            rejects.replace_files(rejected_df.toDF(*REJECT_SCHEMA.names), files.names)


def _read_records(
    files: CsvFiles, columns: Sequence[str], multiline: bool
) -> DataFrame:
    column_exprs = [
        f"cells[{index}] AS {identifier(name)}" for index, name in enumerate(columns)
    ]
    cells_df = files.cells(multiline=multiline).select("cells", FILE_NO)
    records = filter_without_pushdown(cells_df, col("cells").isNotNull())
    return records.selectExpr(
        *column_exprs, f"{FILE_NO} AS {identifier(_ROUTING_COLUMN)}"
    )


def _resolve_storage_types(
    layout: CsvLayout, read_as: Mapping[str, str]
) -> tuple[tuple[str, str], ...]:
    def resolve_type(name: str, inferred: str) -> str:
        target = read_as.get(name, inferred)
        return (
            inferred if widest_type([inferred, target]) == target != STRING else STRING
        )

    return tuple(
        (name, resolve_type(name, inferred))
        for name, inferred in layout.column_types.items()
    )
