"""Validation rules. Each rule maps a rejection reason to its failure condition."""

from pyspark.sql import Column
from pyspark.sql import functions as F

Rules = dict[str, Column]

# Rejection reasons stored in the bad table, in evaluation order.
BAD_DATE = "eventtime not parseable"
NULL_DATATYPE = "datatype is null"
NULL_STATION = "station is null"
NULL_VALUE = "value is null"
NON_INTEGER_VALUE = "value not an integer"
NEGATIVE_VALUE = "value < 0"

# Field formats documented by the source.
PUBLISHED_DATATYPES = ("RAIN", "LEVEL")
PUBLISHED_STATION = r"\AGAUGE:[0-9]{8}\z"
PUBLISHED_ATTRIBUTES = r"\A[^,]*+,[^,]*+,[^,]*+\z"

_INTEGER = r"\A *[+-]?[0-9]+ *\z"


def is_integer_text(text: Column) -> Column:
    """Check whether ``text`` is an integer of any length, optionally signed and space-padded."""
    return text.rlike(_INTEGER)


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a 32-bit integer, returning null on invalid input or overflow."""
    return F.when(is_integer_text(text), text.try_cast("int"))


def basic_rules(delivered_value: str = "value") -> Rules:
    """Return the rules that route records to the good or bad table.

    ``delivered_value`` is the name of the raw value column. If it is a string column, it
    distinguishes null values from values that failed to parse.
    """
    return {
        BAD_DATE: F.col("eventtime").isNull(),
        NULL_DATATYPE: F.col("datatype").isNull(),
        NULL_STATION: F.col("station").isNull(),
        NULL_VALUE: F.col(delivered_value).isNull(),
        NON_INTEGER_VALUE: F.col("value").isNull(),
        NEGATIVE_VALUE: F.col("value") < 0,
    }


def published_format_rules() -> Rules:
    """Return stricter rules that enforce the source's documented field formats."""
    return {
        "unknown datatype": ~F.col("datatype").isin(*PUBLISHED_DATATYPES),
        "malformed station": ~F.col("station").rlike(PUBLISHED_STATION),
        "malformed attributes": ~F.col("attributes").rlike(PUBLISHED_ATTRIBUTES),
    }


def first_failed_rule(rules: Rules) -> Column:
    """Return the rejection reason of the first failed rule, or null if none fail."""
    return F.coalesce(
        *[F.when(condition, reason) for reason, condition in rules.items()]
    )
