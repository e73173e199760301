"""Skew-resistant joins between a large DataFrame and a lookup table with few rows per key.

A single passage, duplicate group or source can account for a third of all rows. These joins salt
hot keys explicitly, so task size does not depend on adaptive query execution or its thresholds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.frames import BROADCAST_ROWS, with_bloom_filter_flag
from gaugelake.llm.common.tasks import temp_column_name
from gaugelake.storage.scratch import materialize

# A key with more narrow rows than this is hot, and is split into salt buckets of about this size.
ROWS_PER_SALT = 100_000

# Hot keys are broadcast, so the bucket size grows as needed to keep their count below this limit.
MAX_HOT_KEYS = 100_000


def look_up(
    df: DataFrame,
    lookup: DataFrame,
    *key: str,
    how: str = "inner",
    limit: int | None = None,
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup`` table with narrow, fixed-width rows.

    The lookup table is broadcast if it has at most ``limit`` rows (default ``BROADCAST_ROWS``).
    Larger tables fall back to ``salted_join``, which gives the same result.
    """
    if lookup.count() <= (BROADCAST_ROWS if limit is None else limit):
        return df.join(F.broadcast(lookup), list(key), how)
    return salted_join(df, lookup, find_hot_keys(df, *key), how)


def join_decisions(
    documents: DataFrame,
    decisions: DataFrame,
    key: str,
    how: str,
    weight: float | None = None,
) -> DataFrame:
    """Join ``documents`` to materialized ``decisions`` for a subset of them, minimizing shuffle.

    A small ``decisions`` table is broadcast; ``weight`` is its size in narrow rows and defaults to
    its row count. Otherwise, only documents that pass a Bloom filter on the join key are shuffled.
    A left or anti join reads the remaining documents in a second scan without shuffling them.
    """
    if (decisions.count() if weight is None else weight) <= BROADCAST_ROWS:
        return documents.join(F.broadcast(decisions), key, how)
    flag_col = temp_column_name()
    flagged = with_bloom_filter_flag(documents, decisions.select(key), flag_col)
    joined = flagged.where(F.col(flag_col)).drop(flag_col).join(decisions, key, how)
    unmatched = flagged.where(~F.col(flag_col)).drop(flag_col)
    return joined.union(unmatched.join(decisions.limit(0), key, how))


def find_hot_keys(df: DataFrame, *key: str, part_rows: int | None = None) -> DataFrame:
    """Materialize the keys with over ``part_rows`` rows and their salt bucket counts (``parts``).

    The bucket size always exceeds ``1 / MAX_HOT_KEYS`` of the total row count, so there are fewer
    than ``MAX_HOT_KEYS`` hot keys.
    """
    bucket_size = max(part_rows or ROWS_PER_SALT, df.count() // MAX_HOT_KEYS + 1)
    n_buckets = F.ceil(F.count(F.lit(1)) / bucket_size).alias("parts")
    return materialize(df.groupBy(*key).agg(n_buckets).where("parts > 1"))


def salted_join(
    df: DataFrame, lookup: DataFrame, hot_keys: DataFrame, how: str = "inner"
) -> DataFrame:
    """Run a salted inner, left, semi or anti join on the key columns of ``hot_keys``.

    ``hot_keys`` comes from ``find_hot_keys``. Rows with a hot key are distributed across its salt
    buckets, and the matching ``lookup`` row is replicated to each bucket. The salt is a hash of all
    columns, so it is stable across task retries. Null keys are also salted but never match.
    """
    key_cols = hot_keys.columns[:-1]
    n_buckets_col = temp_column_name()
    salt_col = temp_column_name()
    hot_key_cols = [temp_column_name() for _ in key_cols]
    hot_keys = F.broadcast(hot_keys.toDF(*hot_key_cols, n_buckets_col))
    is_hot = [
        F.col(left).eqNullSafe(F.col(right))
        for left, right in zip(key_cols, hot_key_cols, strict=True)
    ]
    n_buckets = F.coalesce(n_buckets_col, F.lit(1))

    row_salt = F.pmod(F.xxhash64(*df.columns), n_buckets)
    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), n_buckets - 1))
    salted = df.join(hot_keys, is_hot, "left").select(
        *df.columns, row_salt.alias(salt_col)
    )
    replicated = lookup.join(hot_keys, is_hot, "left").select(
        *lookup.columns, all_salts.alias(salt_col)
    )
    return salted.join(replicated, [*key_cols, salt_col], how).drop(salt_col)
