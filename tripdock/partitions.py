"""Run this library's Python code on the Arrow batches of each partition."""

import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripdock import storage

_SHIPPING_LOCK = threading.Lock()
_SHIPPED_TO: WeakSet[SparkContext] = WeakSet()


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns in ``schema`` order."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to the executors, unless it was imported from an archive.

    The zip is stored with the files that Spark serves to executors for the application's lifetime.
    """
    package_dir = Path(__file__).parent
    with _SHIPPING_LOCK:
        if spark.sparkContext in _SHIPPED_TO or not package_dir.is_dir():
            return
        archive_name = f"{package_dir.name}-{storage.unique_suffix()}.zip"
        archive_path = Path(SparkFiles.getRootDirectory(), "archives", archive_name)
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        spark.sparkContext.addPyFile(str(archive_path))
        _SHIPPED_TO.add(spark.sparkContext)
