"""Helpers for running NumPy code on bounded-size chunks inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import gaugelake
from gaugelake.llm.common.arrays import slice_by_weight
from gaugelake.storage.scratch import create_scratch_folder

# Target chunk size, in text bytes or list elements. Rows are never split across chunks.
CHUNK_SIZE = 1 << 20

Columns = Mapping[str, Any]

_contexts_with_package: WeakSet = WeakSet()


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def iter_chunks(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Split an array of texts or lists into chunks of about ``size`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    weights = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + 1
    return (values[chunk_slice] for chunk_slice in slice_by_weight(weights, size))


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to chunks of ``input_col``.

    Only ``input_col`` is serialized to Python. Existing columns with the same names are replaced.
    """
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch):
                yield _to_record_batch(compute(chunk), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not duplicate it in each filter on its result.
    udf = F.arrow_udf(process_batches, spark_schema).asNondeterministic()
    result_col = temp_column_name()
    columns = {name: F.col(result_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(result_col, udf(input_col)).withColumns(columns).drop(result_col)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition and return the resulting rows."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def summarize_texts(
    documents: DataFrame,
    summarize: Callable[[Iterator[pa.Array]], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``summarize`` to each Arrow batch of texts, passed as an iterator of chunks.

    Spark caps the rows and bytes per batch, which bounds the memory needed for each summary.
    """

    def summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            summarize(iter_chunks(batch["text"])) for batch in batches if batch.num_rows
        )

    return map_batches(
        documents.select(sanitize_text().alias("text")), summarize_batches, schema
    )


def write_shared_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Write ``content`` to a uniquely named file in shared scratch storage and return its path."""
    file = (
        create_scratch_folder(spark, "file") / f"gaugelake-{uuid.uuid4().hex}{suffix}"
    )
    file.create_file(content)
    return file.path


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors, so it only needs to be installed on the driver."""
    context = spark.sparkContext
    package_dir = Path(gaugelake.__file__).parent
    if context in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    context.addPyFile(write_shared_file(spark, ".zip", buffer.getvalue()))
    _contexts_with_package.add(context)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)
