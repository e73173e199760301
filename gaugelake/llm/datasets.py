"""Corpus datasets: documents, labels, pages and benchmark items stored as ``<name>.parquet``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.llm.bpe import Vocabulary

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from a single Parquet file or a directory of Parquet files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int, fold: int) -> Column:
    """Flag rows whose ``doc_id`` is in the holdout fold, which must be excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,257-token vocabulary from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.load(os.path.join(directory, TOKENIZER_FILE))
