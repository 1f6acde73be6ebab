"""Run vectorized code inside Spark tasks on size-limited Arrow batches."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from forgetide.llm.columns import text_or_empty
from forgetide.session import new_scratch_path
from forgetide.sources.files import StoragePath

BATCH_BYTES = 4 << 20

_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 2 << 20
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-tasks.zip"
_upload_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it runs from an archive that spark-submit already shipped.

    Both the JVM and Python hold Arrow batches off-heap, so this also sets a small batch size limit if the session has
    none. The setting is not restored, because Spark only reads it when the caller triggers an action.
    """
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    with _upload_lock:
        if _PACKAGE_DIR.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            archive_path = (
                StoragePath(spark, new_scratch_path(spark, "code")) / _ARCHIVE_NAME
            )
            archive_path.create_file(_zip_sources())
            spark.sparkContext.addPyFile(archive_path.uri)


def bounded_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return consecutive slices of ``texts``, each smaller than ``batch_bytes`` excluding its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // batch_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_texts(
    docs: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of size-limited batches.

    Null texts are replaced with empty strings. ``func`` must yield dicts that map column names to arrays.
    """
    prepare_workers(docs.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_type = to_arrow_type(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[part]
            for batch in batches
            for part in bounded_slices(batch["text"], batch_bytes)
        )
        for columns in func(chunks):
            yield pa.RecordBatch.from_struct_array(_as_struct(columns, row_type))

    return docs.withColumn("text", text_or_empty()).mapInArrow(
        process_partition, schema
    )


def annotate(
    docs: DataFrame,
    func: Callable[..., dict],
    schema: str,
    *input_cols: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from size-limited batches of the text column and ``input_cols``.

    ``func`` must return a dict that maps column names to arrays with one value per text. No other column leaves the JVM.
    """
    prepare_workers(docs.sparkSession)
    output_schema = StructType.fromDDL(schema)
    row_type = to_arrow_type(output_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            func(*[array[part] for array in columns])
            for part in bounded_slices(columns[0], batch_bytes)
        ]
        return pa.concat_arrays(
            [
                pa.array([], row_type),
                *[_as_struct(result, row_type) for result in results],
            ]
        )

    # Mark the UDF as nondeterministic so Spark does not duplicate the call in every filter on its result.
    result = F.arrow_udf(process_batch, output_schema).asNondeterministic()(
        text_or_empty(), *input_cols
    )
    temp_col = f"result_{uuid.uuid4().hex}"
    return (
        docs.withColumn(temp_col, result)
        .drop(*output_schema.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def _as_struct(columns: dict, row_type: pa.StructType) -> pa.StructArray:
    arrays = [pa.array(columns[field.name], field.type) for field in row_type]
    return pa.StructArray.from_arrays(arrays, fields=list(row_type))


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
