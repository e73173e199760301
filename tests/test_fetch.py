"""Tests for downloading from a stub service. The URL, token and responses are dummy test values."""

import io
import urllib.request
from email.message import Message
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import TaskContext
from gaugelake.plans.fetch import download
from gaugelake.sources.landing import land_responses, read_responses
from gaugelake.sources.service import Reply, RetryPolicy, Service, http_get
from tests.samples import (
    collect_column,
    may_date,
    make_page_body,
    make_record,
    make_requests_df,
    make_response,
    make_responses_df,
    collect_rows,
)

URL = "https://gauges.example/data"
TOKEN = "made-up-token"


def service(get) -> Service:
    """Build a service with two records per page and no retry backoff."""
    retry_policy = RetryPolicy(first_pause_s=0)
    return Service(
        URL, "RAIN", TOKEN, page_size=2, connections=2, retry=retry_policy, get=get
    )


def make_scripted_service(*replies: Reply) -> Service:
    remaining = iter(replies)
    return service(lambda *_: next(remaining))


def sound_answer(url: str, *_) -> Reply:
    """Return a valid page of results, where area n contains the values 1 to n."""
    query = dict(parse_qsl(urlsplit(url).query))
    count, offset, limit = (int(query[name]) for name in ("areaid", "offset", "limit"))
    values = range(offset, min(offset + limit, count + 1))
    return Reply(
        200,
        make_page_body(*[make_record(value=value) for value in values], count=count),
    )


def troubled_answer(url: str, *_) -> Reply:
    """Return a truncated body for the second page and HTTP 400 for the third."""
    if "offset=3" in url:
        return Reply(200, sound_answer(url).body[:-5])
    return Reply(400, "refused") if "offset=5" in url else sound_answer(url)


def crashing_answer(url: str, *_) -> Reply:
    """Fail the first attempt of the Spark task that fetches the last page."""
    if "offset=9" in url and TaskContext.get().attemptNumber() == 0:
        raise RuntimeError("task lost")
    return sound_answer(url)


def test_page_url_includes_query_params_and_repr_hides_token():
    source = Service(URL, "RAIN", TOKEN)
    assert source.page_url(None, may_date(1), may_date(7), 1001) == (
        f"{URL}?datasetid=RAIN&startdate=2010-05-01&enddate=2010-05-07&offset=1001&limit=1000"
    )
    assert TOKEN not in repr(source)


@pytest.mark.parametrize(
    ("statuses", "attempts"),
    [([None, 429, 503, 200, 200], 4), ([404, 200], 1), ([500] * 9, 6), ([None] * 9, 4)],
)
def test_retries_stop_on_non_retryable_status_or_retry_limit(statuses, attempts):
    replies = make_scripted_service(*map(Reply, statuses)).attempts(URL)
    assert [reply.status for reply in replies] == statuses[:attempts]


def test_uses_exponential_backoff_unless_retry_after_is_valid():
    policy = RetryPolicy()
    assert [policy.pause_s(failures, None) for failures in (1, 2, 3, 20)] == [
        0.5,
        1,
        2,
        120,
    ]
    assert policy.pause_s(1, "30") == 30
    assert policy.pause_s(1, "Sat, 01 May 2010 00:00:00 GMT") == 0
    assert policy.pause_s(1, "soon") == 0.5


def test_http_get_passes_token_and_timeout_and_returns_http_error_as_reply(monkeypatch):
    def raise_http_error(request, timeout):
        assert (request.get_header("Token"), timeout) == (TOKEN, 5)
        headers = Message()
        headers["Retry-After"] = "7"
        raise HTTPError(
            URL, 429, "Too Many Requests", headers, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get(URL, TOKEN, 5) == Reply(429, "slow down", "7")


def test_http_get_returns_reply_without_status_on_timeout(monkeypatch):
    def raise_timeout(request, timeout):
        raise TimeoutError

    monkeypatch.setattr(urllib.request, "urlopen", raise_timeout)
    assert http_get(URL, TOKEN, 5) == Reply()


def test_responses_round_trip_through_landing_directory(spark, tmp_path):
    bodies = [None, "", '{\r\n"cut', "é\U0001f327\x00 ", make_page_body(make_record())]
    responses_df = make_responses_df(
        *[make_response(n, body, status=None) for n, body in enumerate(bodies)]
    )
    land_responses(responses_df, str(tmp_path))
    assert collect_rows(read_responses(spark, str(tmp_path))) == collect_rows(
        responses_df
    )


def test_retries_truncated_page_on_next_sweep_and_client_error_on_next_download(
    tmp_path,
):
    report_cols = ["attempts", "pages_landed", "pages_missing", "complete"]
    report_df = download(
        make_requests_df(5), service(troubled_answer), str(tmp_path), sweeps=3
    )
    assert collect_rows(report_df, *report_cols) == [(4, 1, 2, False)]
    report_df = download(make_requests_df(5), service(sound_answer), str(tmp_path))
    assert collect_rows(report_df, *report_cols) == [(6, 3, 0, True)]


def test_long_retry_after_defers_page_to_later_download(tmp_path):
    report_df = download(
        make_requests_df(1), service(lambda *_: Reply(429, "", "86400")), str(tmp_path)
    )
    assert collect_rows(report_df, "attempts", "complete") == [(1, False)]
    report_df = download(make_requests_df(1), service(sound_answer), str(tmp_path))
    assert collect_rows(report_df, "attempts", "complete") == [(2, True)]


def test_task_retry_does_not_duplicate_pages(spark, tmp_path):
    download(make_requests_df(9), service(crashing_answer), str(tmp_path))
    assert collect_column(read_responses(spark, str(tmp_path)), "page_offset") == [
        1,
        3,
        5,
        7,
        9,
    ]
