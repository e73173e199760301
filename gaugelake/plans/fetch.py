"""Download every page of a set of requests into the landing folder."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.domain import FIRST_ERROR_STATUS
from gaugelake.frames import empty_frame
from gaugelake.operators.pages import (
    ATTEMPT_ORDER,
    attempt_log,
    completeness,
    missing_pages,
)
from gaugelake.plans.progress import ProgressCallback, log_progress
from gaugelake.schemas import PAGE_KEY, RESPONSE
from gaugelake.sources.landing import land_responses, read_responses
from gaugelake.sources.service import Service, fetch_pages
from gaugelake.storage.location import Location
from gaugelake.storage.scratch import materialize

BATCH_LANDED = "portion landed"


def download(
    requests: DataFrame,
    service: Service,
    landing_path: str,
    sweeps: int = 4,
    pages_per_batch: int = 50_000,
    progress: ProgressCallback = log_progress,
) -> DataFrame:
    """Fetch the pages missing from the landing folder and return each request's completeness.

    Runs up to ``sweeps`` passes, each of which fetches all known missing pages and persists every
    attempt. The first pass reads the record counts from the first pages, the second fetches the
    rest, and later passes retry unavailable or malformed pages. Pages that the service rejects or
    defers with a long retry delay are only retried by the next call, which may use a new token.

    Responses are written in batches and downloaded pages are never refetched, so an interruption
    loses at most one batch of work.
    """
    landing = Location(requests.sparkSession, landing_path)
    attempts = _read_attempt_log(landing)
    deferred = empty_frame(landing.spark, RESPONSE).select(PAGE_KEY)
    pending = missing = materialize(
        missing_pages(requests, attempts, service.page_size)
    )
    for _ in range(sweeps):
        num_batches = math.ceil(pending.count() / pages_per_batch)
        if not num_batches:
            break
        pass_dir = landing / f"sweep-{len(landing.names()):06d}"
        first_id = (attempts.agg(F.max("page_id")).first()[0] or 0) + 1
        for batch_id in range(num_batches):
            batch_dir = pass_dir / f"portion-{batch_id:06d}"
            pages = pending.where(
                F.pmod(F.xxhash64(*PAGE_KEY), F.lit(num_batches)) == batch_id
            )
            page_id = (
                first_id + F.monotonically_increasing_id() * num_batches + batch_id
            )
            land_responses(
                fetch_pages(pages, service).withColumn("page_id", page_id),
                batch_dir.path,
            )
            progress(BATCH_LANDED, batch_dir.path)
        new_attempts = _read_attempt_log(pass_dir)
        attempts = attempts.unionByName(new_attempts)
        deferred = deferred.union(_get_deferred_pages(new_attempts, service))
        missing = materialize(missing_pages(requests, attempts, service.page_size))
        pending = missing.where("retryable").join(deferred, PAGE_KEY, "left_anti")
    return completeness(requests, attempts, missing)


def _get_deferred_pages(attempts: DataFrame, service: Service) -> DataFrame:
    """Return the pages whose last attempt in a pass was an HTTP error with retries remaining."""
    is_error = F.col("http_status") >= FIRST_ERROR_STATUS
    has_retries_left = F.count_if(is_error) <= service.retry.after_error_status
    is_deferred = (
        F.max_by(is_error, F.struct(*ATTEMPT_ORDER)) & has_retries_left
    ).alias("put_off")
    return attempts.groupBy(PAGE_KEY).agg(is_deferred).where("put_off").select(PAGE_KEY)


def _read_attempt_log(folder: Location) -> DataFrame:
    """Return the attempt log for ``folder``, materialised so each response body is read once."""
    if not folder.names():
        return attempt_log(empty_frame(folder.spark, RESPONSE))
    return materialize(attempt_log(read_responses(folder.spark, folder.path)))
