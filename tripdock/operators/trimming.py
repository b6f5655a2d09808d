"""Iterative per-group outlier removal (sigma clipping)."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tripdock.frames import cached, create_local_df, create_lookup_df

_RESULT_COLUMNS = (
    "n_values bigint, n_passes bigint, n_kept bigint, "
    "low_value double, high_value double, mean_value double"
)

# Sums of squares lose precision when centered this many standard deviations from the mean.
_FAR_FROM_MEAN = 1_000


@dataclass(frozen=True)
class _TrimState:
    """The bounds of a group's retained values, and the origin used to center their sums."""

    low: float = -math.inf
    high: float = math.inf
    origin: float = 0.0
    n_passes: int = 0


def trim_outliers(df: DataFrame, keys: Sequence[str], max_stddevs: float) -> DataFrame:
    """Drop each ``value`` beyond ``max_stddevs`` of its group's mean, repeating until convergence.

    Returns one row per group: ``n_values``, the ``n_passes`` that dropped values, and ``n_kept``,
    ``low_value``, ``high_value`` and ``mean_value`` for the retained values. Values must be finite,
    and there must be few enough groups to collect one row for each.

    The input is read once and aggregated into counts per distinct value. A group's retained values
    always form an interval, so each pass is one aggregation over those counts and the query plan
    never grows.
    """
    spark = df.sparkSession
    key_ddl = df.select(*keys).schema.toDDL()
    value_counts = df.groupBy(*keys, "value").agg(count("*").alias("weight"))
    results = []
    with cached(value_counts):
        states = {
            tuple(group): _TrimState()
            for group in value_counts.select(*keys).distinct().collect()
        }
        while states:
            for stats in _compute_group_stats(value_counts, keys, key_ddl, states):
                group = tuple(stats[: len(keys)])
                state = states.pop(group)
                if next_state := _next_trim_state(state, stats, max_stddevs):
                    states[group] = next_state
                else:
                    mean = min(max(state.origin + stats.shift, stats.low), stats.high)
                    retained_stats = (stats.n_kept, stats.low, stats.high, mean)
                    results.append(
                        (*group, stats.n_values, state.n_passes, *retained_stats)
                    )
    return create_local_df(spark, results, f"{key_ddl}, {_RESULT_COLUMNS}")


def _compute_group_stats(
    value_counts: DataFrame,
    keys: Sequence[str],
    key_ddl: str,
    states: Mapping[tuple, _TrimState],
) -> list[Row]:
    bounds_df = create_lookup_df(
        value_counts.sparkSession,
        [
            (*group, state.low, state.high, state.origin)
            for group, state in states.items()
        ],
        f"{key_ddl}, low double, high double, origin double",
    )
    retained_value = when(col("value").between(col("low"), col("high")), col("value"))
    weight = col("weight")
    centered_value = retained_value - col("origin")
    n_kept = F.sum(when(retained_value.isNotNull(), weight))
    return (
        value_counts.join(bounds_df, list(keys))
        .groupBy(*keys)
        .agg(
            F.sum(weight).alias("n_values"),
            n_kept.alias("n_kept"),
            F.min(retained_value).alias("low"),
            F.max(retained_value).alias("high"),
            (F.sum(weight * centered_value) / n_kept).alias("shift"),
            (F.sum(weight * centered_value * centered_value) / n_kept).alias(
                "mean_square"
            ),
        )
        .collect()
    )


def _next_trim_state(
    state: _TrimState, stats: Row, max_stddevs: float
) -> _TrimState | None:
    """Return the state for the next pass, or None if the group has no outliers left."""
    if stats.low == stats.high:
        return None
    mean = state.origin + stats.shift
    stddev = math.sqrt(max(stats.mean_square - stats.shift * stats.shift, 0.0))
    if abs(mean - state.origin) > _FAR_FROM_MEAN * stddev:
        return replace(state, origin=mean)
    low = mean - max_stddevs * stddev
    high = mean + max_stddevs * stddev
    if stats.low < low or stats.high > high:
        return _TrimState(
            max(low, stats.low), min(high, stats.high), mean, state.n_passes + 1
        )
    return None
