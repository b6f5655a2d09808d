"""Join a large DataFrame to a lookup table when the join key may be skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

from tripdock.frames import MAX_BROADCAST_ROWS

SALT_BUCKETS = 256


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_by: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join to a lookup table without shuffling all rows of a hot key to one task.

    ``lookup`` should have few, narrow columns. It is counted, then broadcast if it is small.
    Otherwise the join key is salted using ``salt_by``, a column that varies within each key.
    """
    if lookup.count() <= max_broadcast_rows:
        return df.join(broadcast(lookup), join_key)
    salted = df.withColumn("salt", pmod(F.hash(salt_by), lit(SALT_BUCKETS)))
    replicated = lookup.withColumn(
        "salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    return salted.join(replicated, [join_key, "salt"]).drop("salt")
