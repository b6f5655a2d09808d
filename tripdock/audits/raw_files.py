"""Parse records from CSV files stored as raw, unmodified lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, greatest, lit, min_by

from tripdock.frames import create_local_df, materialize_to_parquet, union_all
from tripdock.operators.lookups import join_lookup
from tripdock.operators.record_parsing import MALFORMED, parse_to_array
from tripdock.operators.stitching import merge_multiline_records
from tripdock.sources.csv_location import parse_header_fields
from tripdock.sources.data_folder import read_raw_lines

LINES_PER_BLOCK = 20_000


def raw_file_records(
    spark: SparkSession, data_dir: str, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Return one row per record with its ``file_id`` and either ``cells`` or ``malformed_text``.

    Multiline records are merged with the same logic as file loads, so the result shows what a load
    would accept. Each file is partitioned into blocks of about ``lines_per_block`` lines, and only
    the distinct headers are collected to the driver.
    """
    lines_df = read_raw_lines(spark, data_dir)
    min_line_no, max_line_no = (
        agg_func("line_no").cast("double") for agg_func in (F.min, F.max)
    )
    files_df = materialize_to_parquet(
        lines_df.filter(col("line_text").rlike(r"\S"))
        .groupBy("file_id")
        .agg(
            min_by("line_text", "line_no").alias("header"),
            min_line_no.alias("first"),
            (
                (max_line_no - min_line_no + 1) / ceil(count("*") / lines_per_block)
            ).alias("span"),
        )
    )
    block_index = greatest(floor((col("line_no") - col("first")) / col("span")), lit(0))

    def parse_files_with_header(header: str) -> DataFrame:
        matching_files_df = files_df.filter(col("header") == header).drop("header")
        blocks_df = (
            join_lookup(lines_df, matching_files_df, "file_id", "line_no")
            .withColumns({"path": col("file_id").cast("string"), "block": block_index})
            .repartition("path", "block")
            .sortWithinPartitions("path", "block", "line_no")
            .select("path", "block", col("line_text").alias("line"))
        )
        n_fields = len(parse_header_fields(header))
        records_df = merge_multiline_records(blocks_df, header, n_fields)
        return parse_to_array(records_df, n_fields).withColumn(
            "file_id", col("path").cast("bigint")
        )

    empty_df = create_local_df(
        spark, [], f"file_id bigint, cells array<string>, {MALFORMED} string"
    )
    parsed_dfs = [
        parse_files_with_header(header)
        for (header,) in files_df.select("header").distinct().collect()
    ]
    return union_all([empty_df, *parsed_dfs]).select(empty_df.columns)
