"""Overwrite Parquet folders at arbitrary paths in a single job, only if that job succeeds.

A plain overwrite clears its folder before writing any rows, and ``partitionBy`` dictates the
folder names. Table partitions, however, can have custom locations, and a dynamic partition
overwrite swaps them when the job commits. The folders are therefore registered as partitions of a
short-lived external table, and the rows are inserted into that table.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, raise_error, when

from tripdock import storage
from tripdock.functions.sql_text import identifier, literal


def replace_folder(df: DataFrame, folder: str) -> None:
    """Overwrite a folder with ``df``, preserving the existing data if the write fails."""
    replace_folders(df.withColumn("only route", lit(0)), "only route", {0: folder})


def replace_folders(
    df: DataFrame,
    route_column: str,
    folders: Mapping[object, str],
    *,
    create_empty: bool = True,
) -> None:
    """Overwrite each folder with the rows whose ``route_column`` value matches its key.

    The routing column is not written. Its values must be keys of ``folders`` and cannot be empty
    strings. A folder that receives no rows becomes an empty dataset; if ``create_empty`` is false,
    this applies only to folders that already held a dataset. The write does not shuffle, and all
    folders must be on the same file system.
    """
    if not folders:
        return
    spark = df.sparkSession
    targets = {str(key): storage.qualify(spark, path) for key, path in folders.items()}
    first_path = next(iter(targets.values()))
    if len(targets) == 1 and create_empty and not storage.exists(spark, first_path):
        # A single new folder needs no routing and has no existing data to protect.
        df.drop(route_column).write.parquet(first_path)
        return

    previous_entries = {
        path: _first_entry_name(spark, path) for path in targets.values()
    }
    _insert_by_route(df, route_column, targets)
    for path, entry in previous_entries.items():
        # Every write generates new file names, so an unchanged entry means no rows were written.
        if _first_entry_name(spark, path) == entry and (entry or create_empty):
            df.drop(route_column).limit(0).write.parquet(path, mode="overwrite")


def _first_entry_name(spark: SparkSession, folder: str) -> str | None:
    return next((entry.name for entry in storage.list_entries(spark, folder)), None)


def _insert_by_route(
    df: DataFrame, route_column: str, targets: Mapping[str, str]
) -> None:
    """Overwrite only the target folders that receive rows."""
    spark = df.sparkSession
    temp_name = f"routes__{storage.unique_suffix()}"
    table = identifier("spark_catalog", "default", temp_name)
    key = col(identifier(route_column)).cast("string")
    route_error = raise_error(format_string("There is no folder for the route %s", key))
    routed = df.withColumn(
        temp_name, when(key.isin(*targets), key).otherwise(route_error)
    ).drop(route_column)
    columns = ", ".join(
        f"{identifier(f.name)} {f.dataType.simpleString()}" for f in routed.schema
    )
    partition_specs = " ".join(
        f"PARTITION ({temp_name} = {literal(value)}) LOCATION {literal(path)}"
        for value, path in targets.items()
    )
    with storage.scratch_folder(
        spark, inside=storage.parent(min(targets.values()))
    ) as staging_dir:
        spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet "
            "OPTIONS (partitionOverwriteMode 'dynamic') "
            f"PARTITIONED BY ({temp_name}) LOCATION {literal(staging_dir)}"
        )
        try:
            spark.sql(f"ALTER TABLE {table} ADD {partition_specs}")
            routed.write.insertInto(table, overwrite=True)
        finally:
            spark.sql(f"DROP TABLE {table}")
