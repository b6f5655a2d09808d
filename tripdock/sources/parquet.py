"""Read multiple Parquet datasets as one DataFrame, handling schema drift."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.types import StructType

from tripdock import storage
from tripdock.concurrency import run_jobs_concurrently
from tripdock.errors import SchemaError
from tripdock.frames import create_local_df, create_lookup_df, union_all
from tripdock.functions.cells import BIGINT, DOUBLE, STRING, parse_cell
from tripdock.functions.sql_text import identifier

DATASET = "dataset"

_URI_COLUMN = "dataset uri"
_INTEGER_TYPES = {"tinyint", "smallint", "int", BIGINT}
_NUMERIC_TYPES = _INTEGER_TYPES | {"float", DOUBLE}


def widest_type(types: Iterable[str]) -> str:
    """Return the common type, widening to bigint, double or string if the types differ."""
    distinct = set(types)
    if len(distinct) == 1:
        return distinct.pop()
    if distinct <= _INTEGER_TYPES:
        return BIGINT
    return DOUBLE if distinct <= _NUMERIC_TYPES else STRING


def read_with_schema_drift(
    spark: SparkSession,
    datasets: Sequence[str],
    column_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Union the datasets by column name, adding each row's source path as ``dataset``.

    Spark's built-in schema merging fails when a column is an integer in one file and a double in
    another. Instead, datasets with the same schema share a scan, and each scan is widened to the
    common types. Missing columns are filled with null. ``column_types`` overrides the target
    columns and types: strings are then parsed per value, and any other narrowing conversion
    raises ``SchemaError``.
    """
    return read_widened(spark, read_schemas(spark, datasets), column_types)


def list_datasets(spark: SparkSession, folder: str) -> list[str]:
    """List the paths in a directory that are files or contain at least one file."""
    entries = storage.list_entries(spark, folder)
    return [
        entry.path for entry in entries if any(storage.list_files(spark, entry.path))
    ]


def read_schemas(spark: SparkSession, datasets: Sequence[str]) -> dict[str, StructType]:
    return run_jobs_concurrently(
        spark, lambda path: _scan(spark.read, [path]).schema, datasets
    )


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge schemas by column name, raising ``SchemaError`` if a column has conflicting types."""
    merged = {}
    for field in chain.from_iterable(schemas):
        existing = merged.setdefault(field.name.lower(), field)
        if existing.dataType != field.dataType:
            type_names = " and as ".join(
                f.dataType.simpleString() for f in (existing, field)
            )
            raise SchemaError(f"{field.name} is stored as {type_names}")
    return StructType(list(merged.values()))


def read_folder_schema(spark: SparkSession, folder: str) -> StructType:
    """Merge the schemas of all files under a directory, in a single job unless they conflict."""
    try:
        return _scan(spark.read.option("mergeSchema", True), [folder]).schema
    except Py4JJavaError:
        # Spark's error prints both schemas in full; merge_schemas names the conflicting column.
        merge_schemas(read_schemas(spark, list_datasets(spark, folder)).values())
        raise


def read_widened(
    spark: SparkSession,
    schemas: Mapping[str, StructType],
    column_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read datasets like ``read_with_schema_drift``, using already known schemas."""
    paths_by_schema: dict[StructType, list[str]] = defaultdict(list)
    for path, schema in schemas.items():
        paths_by_schema[schema].append(path)
    target_types = column_types or _resolve_common_types(paths_by_schema)

    def scan_and_cast(schema: StructType, paths: list[str]) -> DataFrame:
        source_types = {
            field.name.lower(): field.dataType.simpleString() for field in schema
        }
        columns = [
            _cast_column(name, source_types.get(name.lower()), dtype)
            for name, dtype in target_types.items()
        ]
        return _scan_with_uri(spark, paths, schema).select(*columns, _URI_COLUMN)

    if not paths_by_schema:
        fields = [f"{identifier(name)} {dtype}" for name, dtype in target_types.items()]
        return create_local_df(spark, [], ", ".join([*fields, f"{DATASET} string"]))
    df = union_all(
        scan_and_cast(schema, paths) for schema, paths in paths_by_schema.items()
    )
    uris = [(storage.to_uri(spark, path), path) for path in schemas]
    lookup_df = create_lookup_df(
        spark, uris, f"{identifier(_URI_COLUMN)} string, {DATASET} string"
    )
    return df.join(lookup_df, _URI_COLUMN, "left").drop(_URI_COLUMN)


def count_rows(spark: SparkSession, datasets: Sequence[str]) -> dict[str, int]:
    """Count the rows in each dataset, regardless of schema, without reading any columns."""
    if not datasets:
        return {}
    counts = dict(
        _scan_with_uri(spark, datasets, StructType())
        .groupBy(_URI_COLUMN)
        .count()
        .collect()
    )
    return {path: counts.get(storage.to_uri(spark, path), 0) for path in datasets}


def read_datasets(
    spark: SparkSession, datasets: Sequence[str], schema: StructType
) -> DataFrame:
    """Read zero or more datasets that share a schema."""
    if not datasets:
        return create_local_df(spark, [], schema)
    return _scan(spark.read.schema(schema), datasets)


def read_if_present(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read all rows under a directory, or return an empty DataFrame if it doesn't exist yet."""
    return read_datasets(
        spark, [folder] if storage.exists(spark, folder) else [], schema
    )


def _scan(reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
    return reader.parquet(*map(storage.escape_glob, paths), recursiveFileLookup=True)


def _scan_with_uri(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read rows with their dataset URI: the file URI truncated to the dataset's path depth."""
    paths_by_depth = defaultdict(list)
    for path in paths:
        paths_by_depth[storage.depth(storage.qualify(spark, path))].append(path)
    return union_all(
        read_datasets(spark, group, schema).withColumn(
            _URI_COLUMN, substring_index("_metadata.file_path", "/", depth)
        )
        for depth, group in paths_by_depth.items()
    )


def _resolve_common_types(schemas: Iterable[StructType]) -> dict[str, str]:
    canonical_names = {}
    types_by_column = defaultdict(set)
    for field in chain.from_iterable(schemas):
        name = canonical_names.setdefault(field.name.lower(), field.name)
        types_by_column[name].add(field.dataType.simpleString())
    return {name: widest_type(types) for name, types in types_by_column.items()}


def _cast_column(name: str, source_type: str | None, target_type: str) -> Column:
    if source_type is None:
        return lit(None).cast(target_type).alias(name)
    if widest_type([source_type, target_type]) == target_type:
        return col(identifier(name)).cast(target_type).alias(name)
    if source_type == STRING:
        return parse_cell(name, target_type).alias(name)
    raise SchemaError(
        f"{name} is stored as {source_type} and can't be read as {target_type}"
    )
