"""Deduplicate runs of lines using winnowing (Schleimer et al., 2003).

A run is *long* if it has at least ``min_lines`` lines or ``min_words`` words. A window is the
shortest long run starting at a given line, and its minimum line hash is a fingerprint. Every long
run contains a window, so two copies are guaranteed to share a fingerprint at the same offset.

Positions that share a fingerprint are extended in both directions, and those that still match are
duplicates. Matches are found by grouping on a hash of the extended run, never by pairwise
comparison, so a line that appears in a third of all documents costs no more per occurrence than
any other. Only built-in Spark expressions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.frames import let, with_column_evaluated_once
from gaugelake.llm.common.joins import join_decisions, look_up
from gaugelake.llm.common.tasks import temp_column_name
from gaugelake.storage.scratch import materialize

_WHITESPACE = " \t\x0b\x0c\r"

# For broadcast size estimates, this many line numbers count as one narrow row.
_NUMBERS_PER_ROW = 10


@dataclass(frozen=True)
class RunThresholds:
    """The minimum size, in lines or words, at which a duplicate run is deleted."""

    min_lines: int = 3
    min_words: int = 50

    def __post_init__(self) -> None:
        if self.min_lines < 1 or self.min_words < 1:
            raise ValueError(f"{self} needs at least one line and one word")

    @property
    def part_lines(self) -> int:
        """The number of lines in each overlapping segment used to match longer runs."""
        return max(self.min_lines, 2)

    def holds_for(self, lines: Column) -> Column:
        n_words = F.aggregate(
            lines, F.lit(0), lambda total, line: total + line["words"]
        )
        return (F.size(lines) >= self.min_lines) | (n_words >= self.min_words)


def find_repeated_runs(
    documents: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return duplicate long runs as ``doc_id``, ``first_line``, ``last_line``, ``source_id``.

    The rows cover exactly the lines of all long runs that have an earlier occurrence; runs longer
    than ``min_lines`` are returned as overlapping segments. Line numbers are zero-based.
    Occurrences are ordered by ``doc_id``, then line number, and ``source_id`` identifies the
    document with the first one. Lines are compared by hash after trimming whitespace. Blank lines
    neither count towards nor interrupt a run.
    """
    fingerprints = materialize(_compute_fingerprints(documents, thresholds))
    shared = (
        fingerprints.groupBy("fingerprint")
        .count()
        .where("count > 1")
        .select("fingerprint")
    )
    matched = look_up(fingerprints, materialize(shared), "fingerprint", how="semi")
    runs = materialize(_extend_matches(matched, thresholds))

    position = F.struct("doc_id", "first_line")
    occurrences = runs.groupBy("content").agg(
        F.min(position).alias("source"), F.max(position).alias("last")
    )
    sources = materialize(occurrences.where("source < last").drop("last"))
    duplicates = look_up(runs, sources, "content").where(position > F.col("source"))
    return duplicates.selectExpr(
        "doc_id", "first_line", "last_line", "source.doc_id AS source_id"
    )


def delete_repeated_runs(
    documents: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Remove the runs found by ``find_repeated_runs`` from ``text`` and add ``n_deleted_lines``.

    The first occurrence is kept. Blank lines inside a deleted run are removed with it, and all
    other lines are unchanged. A fully duplicated document therefore keeps its row with an empty
    text, unless it is too short to be a long run. Null and empty texts are unchanged, runtime is
    linear in text length, and empty input returns no rows. Rows that share an id are treated as one
    document and get the same deletions. Rows with a null id sort first and are never modified.
    """
    line_numbers = F.explode(F.sequence("first_line", "last_line")).alias("line")
    deletions_col = temp_column_name()
    duplicate_lines = find_repeated_runs(documents, thresholds).select(
        "doc_id", line_numbers
    )
    deletions = materialize(
        duplicate_lines.groupBy("doc_id").agg(
            F.collect_set("line").alias(deletions_col)
        )
    )
    estimated_size = (
        deletions.agg(F.sum(1 + F.size(deletions_col) / _NUMBERS_PER_ROW)).first()[0]
        or 0
    )
    joined = join_decisions(documents, deletions, "doc_id", "left", estimated_size)

    def remove_duplicate_lines(all_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), deletions_col
        )
        return F.array_join(
            F.transform(retained_indices, lambda i: F.get(all_lines, i)), "\n"
        )

    deduplicated_text = F.when(
        F.col(deletions_col).isNotNull(),
        let(F.split("text", "\n"), remove_duplicate_lines),
    )
    updates = {
        "text": F.coalesce(deduplicated_text, "text"),
        "n_deleted_lines": F.coalesce(F.array_size(deletions_col), F.lit(0)).cast(
            "long"
        ),
    }
    return joined.withColumns(updates).drop(deletions_col)


def _hash_lines(text: Column, thresholds: RunThresholds) -> Column:
    """Return ``(hash, number, words)`` per non-blank line, capping word counts at ``min_words``."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        n_words = F.size(F.split(line, r"[\x20\x09-\x0D]+", thresholds.min_words))
        return F.struct(
            F.xxhash64(line).alias("hash"),
            line_number.alias("number"),
            F.when(line != "", n_words).otherwise(0).alias("words"),
        )

    trimmed = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE))
    )
    return F.filter(
        F.transform(trimmed, build_line_struct), lambda line: line["words"] > 0
    )


def _compute_fingerprints(documents: DataFrame, thresholds: RunThresholds) -> DataFrame:
    """Return each window's minimum hash, its context lines (``around``) and its offset (``at``)."""
    lines = F.col("lines")
    span = thresholds.part_lines

    def find_min_hash_index(_: Column, start: Column) -> Column:
        """Return the index of the minimum hash in the window at ``start``, or null if none fits."""
        lengths = F.sequence(F.lit(1), F.lit(span))
        runs = F.transform(lengths, lambda length: F.slice(lines, start + 1, length))
        window = F.get(F.filter(runs, thresholds.holds_for), 0)["hash"]
        return (
            start
            + let(window, lambda hashes: F.array_position(hashes, F.array_min(hashes)))
            - 1
        )

    texts = documents.select("doc_id", "text")
    hashed = with_column_evaluated_once(
        texts, "lines", _hash_lines(F.col("text"), thresholds)
    )
    min_indices = F.array_distinct(
        F.array_compact(F.transform(lines, find_min_hash_index))
    ).cast("array<int>")

    def build_fingerprint_struct(index: Column) -> Column:
        offset = F.least(index, F.lit(span - 1))
        return F.struct(
            F.get(lines, index)["hash"].alias("fingerprint"),
            F.slice(lines, index - offset + 1, offset + span).alias("around"),
            offset.alias("at"),
        )

    return hashed.select(
        "doc_id", F.inline(F.transform(min_indices, build_fingerprint_struct))
    )


def _extend_matches(fingerprints: DataFrame, thresholds: RunThresholds) -> DataFrame:
    """Expand each fingerprint to all long runs of up to ``part_lines`` lines that contain it.

    Longer matches need no extra step, as each segment of that length also has a fingerprint.
    """
    offset = F.col("at")
    lines_before = F.col("back")
    run = F.col("run")
    max_lines_after = F.least(
        F.size("around") - 1 - offset, thresholds.part_lines - 1 - lines_before
    )
    return (
        fingerprints.withColumn("back", F.explode(F.sequence(F.lit(0), offset)))
        .withColumn("on", F.explode(F.sequence(F.lit(0), max_lines_after)))
        .withColumn(
            "run",
            F.slice(
                "around", offset - lines_before + 1, lines_before + F.col("on") + 1
            ),
        )
        .where(thresholds.holds_for(run))
        .select(
            "doc_id",
            F.array_min(run["number"]).alias("first_line"),
            F.array_max(run["number"]).alias("last_line"),
            F.xxhash64(run["hash"]).alias("content"),
        )
    )
