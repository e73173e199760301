"""General-purpose DataFrame helpers."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_ROWS = 500_000

# Maximum Bloom filter size in 64-bit words. Each word is one broadcast row.
FILTER_WORDS = 1 << 21


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(null_cols).limit(0)


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return empty_frame(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if the DataFrame has at most ``limit`` rows.

    Expects materialized, narrow, fixed-width rows. Larger inputs fall back to a shuffle join,
    where adaptive query execution handles skewed keys.
    """
    return F.broadcast(rows) if rows.count() <= limit else rows


def with_bloom_filter_flag(
    rows: DataFrame, keys_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add boolean ``flag_col``, true for all rows whose key is in ``keys_df``.

    The keys are broadcast as a bounded-size Bloom filter, so ``rows`` is never shuffled. False
    positives are possible, at a rate of about 7% for ten million keys.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    word_col = f"{flag_col}_word"
    bits_col = f"{flag_col}_bits"
    word_index = (F.shiftrightunsigned(key_hash, 6) % FILTER_WORDS).alias(word_col)
    bit_index = F.pmod(key_hash, F.lit(64)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    # Cast keys to matching types, because equal numbers of different types hash differently.
    key_casts = {
        name: F.col(name).try_cast(rows.schema[name].dataType)
        for name in keys_df.columns
    }
    bloom_df = (
        keys_df.withColumns(key_casts)
        .groupBy(word_index)
        .agg(F.bit_or(mask).alias(bits_col))
    )
    joined_df = rows.select("*", word_index).join(
        F.broadcast(bloom_df), word_col, "left"
    )
    return joined_df.withColumn(
        flag_col, F.bit_get(bits_col, bit_index).eqNullSafe(1)
    ).drop(word_col, bits_col)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def with_column_evaluated_once(
    rows: DataFrame, col_name: str, value: Column
) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of downstream use.

    Spark inlines a plain projection into every filter that it pushes down. Wrapping it in a
    generator prevents this while still allowing predicate pushdown on the other columns.
    """
    return rows.select("*", F.explode(F.array(value)).alias(col_name))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
