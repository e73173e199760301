"""Five-stage pipeline that converts raw documents into token ids for training.

Toxicity filtering runs first, so deduplication never keeps the only copy of a passage in a document
that is later dropped as toxic. Each stage takes ``(spark, docs, data_dir)`` and processes the full
output of the previous stage. Results are materialized to shared storage, so losing an executor
recomputes at most part of one stage. ``data_dir`` contains the ``documents``, ``labels`` and
``benchmark`` Parquet tables.

Every stage except the last preserves the input columns. Documents with null or empty text pass
through all stages and produce no tokens. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.llm import bpe, cli
from gaugelake.llm.common.joins import join_decisions
from gaugelake.llm.datasets import read_table, load_standard_vocabulary
from gaugelake.llm.decontamination import find_leaks
from gaugelake.llm.jaccard import similarity_classes
from gaugelake.llm.line_dedup import delete_repeated_runs
from gaugelake.llm.queries import TOXICITY_THRESHOLD, train_toxicity_model
from gaugelake.llm.toxicity import score_toxicity
from gaugelake.storage.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on confirmed toxic examples."""
    scored_df = score_toxicity(
        _pack_document(docs), train_toxicity_model(spark, docs, data_dir)
    )
    return scored_df.where(F.col("score") < TOXICITY_THRESHOLD).select("document.*")


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove long runs of duplicate lines, and drop documents left blank as a result.

    If the ``n_chars`` column exists, it is recomputed for modified documents.
    """
    is_modified = F.col("n_deleted_lines") > 0
    deduped_df = delete_repeated_runs(_pack_document(docs)).where(
        ~is_modified | F.col("text").rlike(r"\S")
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(is_modified, length).otherwise(F.col("document.n_chars"))
        document = document.withField("n_chars", n_chars)
    return deduped_df.select(document.alias("document")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per cluster, using 80% Jaccard similarity on 5-word shingles."""
    duplicate_ids_df = (
        similarity_classes(docs).where("doc_id != component_id").select("doc_id")
    )
    deduped_df = join_decisions(
        _pack_document(docs), materialize(duplicate_ids_df), "doc_id", "anti"
    )
    return deduped_df.select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    flagged_df = find_leaks(
        _pack_document(docs), read_table(spark, data_dir, "benchmark")
    )
    return flagged_df.where("NOT contaminated").select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and whether decoding restores the text."""
    texts_df = docs.select("doc_id", "text")
    decoded_df = bpe.round_trip(
        texts_df, bpe.compile_lexicon(texts_df, load_standard_vocabulary())
    )
    return decoded_df.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the documents in the corpus directory ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_document(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``document`` struct to avoid name collisions with operator columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


if __name__ == "__main__":
    cli.run_job(run)
