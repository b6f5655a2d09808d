"""Reassemble multiline CSV records consistently, regardless of how files are split across tasks.

Lines are merged into one record only if together they are valid RFC 4180 and match the header's
field count. Every other line is a separate record, so an unclosed quote corrupts only its own line.

In a multiline record, only the first and last lines have an odd number of quotes ("odd-quote
lines"). A task can therefore resolve every record contained in its block of the file. To find
cross-block records, a pre-scan reduces the lines containing quotes to a small summary per block.
Only the lines of cross-block records are shuffled. If the pre-scan finds no odd-quote lines, every
line is a record and the read stays inside the JVM.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, chain, groupby, pairwise
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    replace,
    sort_array,
    struct,
    when,
)

from tripdock.errors import SchemaError
from tripdock.functions.csv_lines import normalize_column_name, count_delimiters
from tripdock.partitions import map_partitions

Block = tuple[str, int]

# Sentinel separator count for a line with invalid quoting. It exceeds that of any real record.
_INVALID = 1 << 30
_SUMMARY_SCHEMA = (
    "path string, block bigint, n_odd bigint, leading bigint, trailing bigint, "
    "last_is_free boolean, last_is_free_if_first_closes boolean, header_is_unique boolean"
)


@dataclass(frozen=True)
class CrossBlockRecord:
    """A record from the last of a block's ``n_odd`` odd-quote lines to a later block's first."""

    first_block: int
    n_odd: int
    last_block: int


def filter_data_lines(lines: DataFrame, header: str) -> DataFrame:
    """Return ``path`` and ``line`` for every line except empty lines and file headers.

    ``lines`` has one row per line, split on line feeds only: the file's ``path``, a ``block``
    number that increases from 0 within the file, and the ``line``. A block's lines must be
    contiguous and ordered in one partition. The read fails if a file doesn't start with ``header``.
    """

    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for _, slices in _iter_block_data(batches, header):
            yield from ([batch["path"], batch["line"]] for batch in slices)

    return _strip_line_endings(
        map_partitions(lines, drop_headers, "path string, line string")
    )


def merge_multiline_records(
    lines: DataFrame, header: str, n_columns: int, *, search: bool = True
) -> DataFrame:
    """Filter lines like ``filter_data_lines`` and merge multiline records of ``n_columns`` fields.

    ``search`` enables the pre-scan, which runs eagerly and collects at most one row per block.
    It is unnecessary when each file is a single block.
    """
    if not search:
        return _stitched(lines, header, n_columns, {})
    is_header = (col("block") == 0) & col("line").isin(header, f"{header}\r")
    summaries = _collect_block_summaries(
        lines.withColumn("is_header", is_header), header, n_columns
    )
    if all(summary.header_is_unique and not summary.n_odd for summary in summaries):
        return _strip_line_endings(lines.filter(~is_header))
    summaries_by_file = groupby(sorted(summaries, key=itemgetter(0, 1)), itemgetter(0))
    crossings = {
        path: list(_find_crossings(blocks, n_columns))
        for path, blocks in summaries_by_file
    }
    return _stitched(lines, header, n_columns, crossings)


def _collect_block_summaries(
    lines: DataFrame, header: str, n_columns: int
) -> list[Row]:
    """Collect summaries of each file's first block and of every other block containing a quote.

    ``header_is_unique`` is true when ``is_header`` flags a file's first line and no other.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        header_is_unique = {}

        def track_headers() -> Iterator[pa.RecordBatch]:
            for block, batch in _split_batches_by_block(batches):
                expected_indices = [] if block[1] or block in header_is_unique else [0]
                matches_expected = (
                    np.flatnonzero(batch["is_header"]).tolist() == expected_indices
                )
                header_is_unique[block] = (
                    header_is_unique.get(block, True) and matches_expected
                )
                yield batch

        for block, slices in _iter_block_data(track_headers(), header):
            yield [
                [value]
                for value in (
                    *block,
                    *_summarize_block(slices, n_columns),
                    header_is_unique[block],
                )
            ]

    relevant_lines = lines.filter((col("block") == 0) | col("line").contains('"'))
    return map_partitions(
        _with_separator_counts(relevant_lines), summarize, _SUMMARY_SCHEMA
    ).collect()


def _stitched(
    lines: DataFrame,
    header: str,
    n_columns: int,
    crossings: Mapping[str, Sequence[CrossBlockRecord]],
) -> DataFrame:
    def merge_within_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for (path, block), slices in _iter_block_data(batches, header):
            parts = _split_at_crossings(
                slices, *_get_block_crossings(crossings.get(path, []), block)
            )
            yield from _assemble_records(
                (local_lines for _, local_lines, _ in parts), n_columns
            )

    def extract_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for (path, block), slices in _iter_block_data(batches, header):
            incoming, outgoing = _get_block_crossings(crossings.get(path, []), block)
            for index, (leading, _, trailing) in enumerate(
                _split_at_crossings(slices, incoming, outgoing)
            ):
                for record, batch in ((incoming, leading), (outgoing, trailing)):
                    if len(batch):
                        text = _concat_lines(batch["line"], [0, len(batch)])
                        yield [[path], [record.first_block], [block], [index], text]

    records = map_partitions(
        _with_separator_counts(lines), merge_within_blocks, "path string, line string"
    )
    if any(crossings.values()):
        candidate_lines = _with_separator_counts(
            lines.filter(
                _build_crossing_predicate(chain.from_iterable(crossings.values()))
            )
        )
        schema = "path string, origin bigint, block bigint, place bigint, text string"
        sorted_fragments = sort_array(collect_list(struct("block", "place", "text")))
        fragments = map_partitions(candidate_lines, extract_fragments, schema).groupBy(
            "path", "origin"
        )
        records = records.union(
            fragments.agg(array_join(sorted_fragments["text"], "\n")).drop("origin")
        )
    return _strip_line_endings(records)


def _build_crossing_predicate(crossings: Iterable[CrossBlockRecord]) -> str:
    """Build a SQL predicate that binary-searches the cross-block records' ranges for ``block``."""
    starts, ends = zip(
        *sorted({(record.first_block, record.last_block) for record in crossings})
    )
    max_ends = list(accumulate(ends, max))

    def build_search_expr(low: int, high: int) -> str:
        if high - low == 1:
            return f"block BETWEEN {starts[low]} AND {max_ends[low]}"
        mid = (low + high) // 2
        return f"IF(block < {starts[mid]}, {build_search_expr(low, mid)}, {build_search_expr(mid, high)})"

    return build_search_expr(0, len(starts))


def _get_block_crossings(
    crossings: Sequence[CrossBlockRecord], block: int
) -> tuple[CrossBlockRecord | None, CrossBlockRecord | None]:
    """Return the cross-block record that continues into ``block`` and the one that starts in it."""
    index = bisect_left(crossings, block, key=attrgetter("first_block"))
    has_incoming = index > 0 and block <= crossings[index - 1].last_block
    has_outgoing = index < len(crossings) and block == crossings[index].first_block
    return crossings[index - 1] if has_incoming else None, (
        crossings[index] if has_outgoing else None
    )


def _with_separator_counts(lines: DataFrame) -> DataFrame:
    return lines.withColumns(_separator_count_columns(lines.sparkSession))


@lru_cache(maxsize=1)
def _separator_count_columns(session: SparkSession) -> dict[str, Column]:
    """Count a line's separators as if it ``opens`` a record or ``continues`` a quoted cell.

    ``opens`` is -1 for a line with an even number of quotes. The expressions are cached per session
    for reuse across files.
    """
    line = col("line")
    has_odd_quotes = (
        octet_length(line) - octet_length(replace(line, lit('"')))
    ) % 2 == 1
    opening_count, continuation_count = (
        coalesce(count_delimiters(text), lit(_INVALID))
        for text in (line, concat(lit('"'), line))
    )
    return {
        "opens": when(line.contains('"') & has_odd_quotes, opening_count).otherwise(-1),
        "continues": when(line.contains('"'), continuation_count).otherwise(0),
    }


def _strip_line_endings(records: DataFrame) -> DataFrame:
    stripped_expr = (
        r"IF(endswith(line, '\r'), left(line, length(line) - 1), line) AS line"
    )
    return records.filter(r"line NOT IN ('', '\r')").selectExpr("path", stripped_expr)


def _iter_block_data(
    batches: Iterator[pa.RecordBatch], header: str
) -> Iterator[tuple[Block, Iterator[pa.RecordBatch]]]:
    """Yield each block in a partition with its lines, excluding the header."""
    for (path, block), group in groupby(
        _split_batches_by_block(batches), itemgetter(0)
    ):
        slices = map(itemgetter(1), group)
        yield (path, block), slices if block else _skip_header(slices, path, header)


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Block, pa.RecordBatch]]:
    for batch in filter(len, batches):
        paths, blocks = batch["path"], batch["block"]
        is_boundary = pc.or_(
            pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(blocks[1:], blocks[:-1])
        )
        for start, end in pairwise([0, *(np.flatnonzero(is_boundary) + 1), len(batch)]):
            yield (paths[start].as_py(), blocks[start].as_py()), batch[start:end]


def _skip_header(
    slices: Iterator[pa.RecordBatch], path: str, header: str
) -> Iterator[pa.RecordBatch]:
    def parse_column_names(line: str) -> list[str]:
        return [normalize_column_name(field) for field in line.split(",")]

    for batch in slices:
        for index, raw_line in enumerate(batch["line"].cast(pa.large_binary())):
            if line := raw_line.as_py().decode(errors="replace").strip():
                if parse_column_names(line) != parse_column_names(header):
                    raise SchemaError(f"{path} has another header: {line[:200]!r}")
                yield batch[index + 1 :]
                yield from slices
                return


def _split_at_crossings(
    slices: Iterable[pa.RecordBatch],
    incoming: CrossBlockRecord | None,
    outgoing: CrossBlockRecord | None,
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch, pa.RecordBatch]]:
    """Split each slice into the lines of the incoming, block-local and outgoing records."""
    n_odd = 0
    for batch in slices:
        has_odd_quotes = batch["opens"].to_numpy() >= 0
        running_count = n_odd + np.cumsum(has_odd_quotes)
        start = np.searchsorted(running_count - has_odd_quotes, 1) if incoming else 0
        end = np.searchsorted(running_count, outgoing.n_odd) if outgoing else len(batch)
        yield batch[:start], batch[start:end], batch[end:]
        n_odd += np.count_nonzero(has_odd_quotes)


def _assemble_records(
    slices: Iterable[pa.RecordBatch], n_columns: int
) -> Iterator[list]:
    """Merge lines into records, buffering lines only while they may belong to an open record."""
    buffer = []
    for batch in filter(len, slices):
        if pc.max(batch["opens"]).as_py() < 0:
            if buffer:
                buffer.append(batch)
            else:
                yield [batch["path"], batch["line"]]
            continue
        batch = pa.concat_batches([*buffer, batch])
        odd_quote_indices, opening_counts, running_totals, total = (
            _find_odd_quote_lines([batch])
        )
        closing_indices = _find_closing_lines(opening_counts, running_totals, n_columns)
        is_pending = (
            len(odd_quote_indices) - 1 not in closing_indices
            and opening_counts[-1] + total - running_totals[-1] < n_columns
        )
        end = odd_quote_indices[-1] if is_pending else len(batch)
        starts_record = np.ones(end, bool)
        for index in closing_indices:
            starts_record[
                odd_quote_indices[index - 1] + 1 : odd_quote_indices[index] + 1
            ] = False
        starts = np.flatnonzero(starts_record)
        yield [
            batch["path"].take(starts),
            _concat_lines(batch["line"], np.append(starts, end)),
        ]
        buffer = [batch[end:]] if is_pending else []
    yield from ([batch["path"], batch["line"]] for batch in buffer)


def _find_odd_quote_lines(
    slices: Iterable[pa.RecordBatch],
) -> tuple[list[int], list[int], list[int], int]:
    """Find the lines with an odd number of quotes.

    Returns their indices, their ``opens`` counts, the running total of ``continues`` at each of
    them, and the final total.
    """
    indices = []
    opening_counts = []
    running_totals = []
    row_offset = 0
    total = 0
    for batch in filter(len, slices):
        batch_indices = np.flatnonzero(batch["opens"].to_numpy() >= 0)
        cumulative_counts = total + np.cumsum(
            batch["continues"].to_numpy(), dtype=np.int64
        )
        indices += (row_offset + batch_indices).tolist()
        opening_counts += batch["opens"].to_numpy()[batch_indices].tolist()
        running_totals += cumulative_counts[batch_indices].tolist()
        row_offset = row_offset + len(batch)
        total = int(cumulative_counts[-1])
    return indices, opening_counts, running_totals, total


def _find_closing_lines(
    opening_counts: Sequence[int],
    running_totals: Sequence[int],
    n_columns: int,
    *known_indices: int,
) -> set[int]:
    """Return the indices, among the odd-quote lines, of those that close a record.

    The result includes ``known_indices``. A line that closes a record cannot also open one.
    """
    closing_indices = set(known_indices)
    for index in range(1, len(opening_counts)):
        n_separators = (
            opening_counts[index - 1]
            + running_totals[index]
            - running_totals[index - 1]
        )
        if n_separators == n_columns - 1 and index - 1 not in closing_indices:
            closing_indices.add(index)
    return closing_indices


def _summarize_block(slices: Iterable[pa.RecordBatch], n_columns: int) -> tuple:
    """Summarize a block's odd-quote lines.

    Returns their count, the separator counts up to the first and from the last onward, and two
    flags for whether the last can open a record: if the first does not close one, and if it does.
    """
    odd_quote_indices, opening_counts, running_totals, total = _find_odd_quote_lines(
        slices
    )
    if not odd_quote_indices:
        return 0, total, None, None, None
    can_open_flags = (
        len(odd_quote_indices) - 1
        not in _find_closing_lines(
            opening_counts, running_totals, n_columns, *known_indices
        )
        for known_indices in ([], [0])
    )
    return (
        len(odd_quote_indices),
        running_totals[0],
        opening_counts[-1] + total - running_totals[-1],
        *can_open_flags,
    )


def _find_crossings(
    summaries: Iterable[Row], n_columns: int
) -> Iterator[CrossBlockRecord]:
    """Yield a file's cross-block records, given its block summaries in order."""
    start_summary, n_separators = None, 0
    for summary in summaries:
        n_separators += summary.leading
        if not summary.n_odd:
            continue
        can_open_record = summary.last_is_free
        if start_summary and n_separators == n_columns - 1:
            yield CrossBlockRecord(
                start_summary.block, start_summary.n_odd, summary.block
            )
            can_open_record = summary.last_is_free_if_first_closes
        start_summary = summary if can_open_record else None
        n_separators = summary.trailing


def _concat_lines(lines: pa.Array, offsets: Sequence[int]) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines), "\n"
    )
