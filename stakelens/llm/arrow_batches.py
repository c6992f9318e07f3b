"""Run NumPy work on bounded slices of Arrow batches, and keep intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stakelens.session import shared_dir, ship_package

#: Text bytes handled at once by one task; a single longer text is one slice.
SLICE_BYTES = 1 << 20
#: The same for work whose arrays take many times the text's size, as a worker keeps memory that it once took.
SMALL_SLICE_BYTES = 1 << 17


def slices(batch: pa.RecordBatch, text: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice add up to about ``most_bytes``."""
    column = batch.column(batch.schema.get_field_index(text))
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 64)
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + most_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(rows: DataFrame, work: Callable[[pa.RecordBatch], dict[str, pa.Array]], schema: str | StructType,
              text: str = "text", most_bytes: int = SLICE_BYTES) -> DataFrame:
    """Apply ``work`` to slices of ``rows``; it returns the output columns of a slice by name."""
    ship_package(rows.sparkSession)

    def run(batches):
        for batch in batches:
            for piece in slices(batch, text, most_bytes):
                yield pa.RecordBatch.from_pydict(work(piece))

    return rows.mapInArrow(run, schema)


def texts_of(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """A string column as UTF-8 bytes; null reads as empty."""
    return pc.fill_null(batch.column(batch.schema.get_field_index(name)).cast(pa.binary()), b"").to_pylist()


def stored(rows: DataFrame) -> DataFrame:
    """Write an intermediate table once to the shared folder and read it back.

    Cuts the lineage: what was computed survives lost executors and is not
    computed again.  The folder is new for each call and goes when the
    application ends.
    """
    spark = rows.sparkSession
    path = f"{shared_dir(spark)}/tables/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(rows.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a landed table."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet").select(*columns)
