"""Landing zone for raw responses, stored as one JSON line per request attempt.

The body is stored as an opaque string alongside the attempt's metadata. A malformed body therefore
cannot corrupt its file, and all downstream data can be rebuilt without calling the service again.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugelake.schemas import RESPONSE
from gaugelake.sources.datasets import FILES_PER_BATCH

_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}
_READ_OPTIONS = {**_FORMAT_OPTIONS, "mode": "FAILFAST", "recursiveFileLookup": "true"}


def land_responses(responses: DataFrame, path: str) -> None:
    """Append ``responses`` to the landing directory at ``path``."""
    writer = responses.select(RESPONSE.names).write.mode("append")
    writer.options(**_FORMAT_OPTIONS, compression="lz4").json(path)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read all responses in the landing directory and its subdirectories."""
    return spark.read.schema(RESPONSE).options(**_READ_OPTIONS).json(path)


def stream_responses(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream responses from the landing directory as they arrive."""
    reader = spark.readStream.schema(RESPONSE).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.options(**_READ_OPTIONS).json(path)
