"""Tests for URL rules and the fallback character n-gram models. All URLs are synthetic."""

import math
from collections import Counter

import pytest

from gaugelake.llm.queries import URL_RULES
from gaugelake.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModelSettings,
    UrlRule,
    apply_url_rules,
    filter_urls,
    compute_ngram_log_ratios,
)
from gaugelake.schemas import LONG, TEXT, columns
from tests.llm.corpus import collect_by_id, values, with_conflicting_columns
from tests.samples import make_df, collect_rows

EXPECTED_RULE_MATCHES = {
    "https://WWW.Example.ORG/es/1?x#y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", BLOCK),
    "http://example.org/ES/1": ("example.org", "/ES/1", "org/", ALLOW),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
    "http://example.org?q=/es/": ("example.org", "", None, None),
    "http://a.org:80/": ("a.org:80", "/", None, None),
    "://com/de/http://b.org/": ("com", "/de/http://b.org/", "com/de/", BLOCK),
    "x://É.com/fr/\n🌧#/": ("É.com", "/fr/\n🌧", "com/fr/", ALLOW),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_pages_df(urls):
    return make_df(columns(page_id=LONG, url=TEXT), enumerate(urls))


def test_applies_longest_rule_matching_host_or_parent_domain():
    rows = collect_by_id(
        apply_url_rules(
            with_conflicting_columns(
                make_pages_df(EXPECTED_RULE_MATCHES), "host", "rule"
            ),
            URL_RULES,
        ),
        "page_id",
    )
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows.values()] == list(
        EXPECTED_RULE_MATCHES.values()
    )


def test_block_rule_takes_precedence_on_tie():
    rules = [UrlRule(ALLOW, "a.net", "/"), UrlRule(BLOCK, "net", "/ab")]
    assert (
        apply_url_rules(make_pages_df(["http://a.net/abc"]), rules).first().verdict
        == BLOCK
    )


def test_unmatched_urls_are_classified_by_ngram_model():
    rules = [UrlRule(ALLOW, "good.example"), UrlRule(BLOCK, "bad.example")]
    urls = [
        "http://win-casino.test/free-bonus/7",
        "http://library.test/articles/history/7",
    ]
    urls += [
        "http://casino-win.good.example/free-bonus",
        urls[0],
        f"http://a.test/{'é' * 50_000}",
    ]
    urls += [f"http://casino-win{n}.bad.example/free-bonus/{n}" for n in range(100)]
    urls += [f"http://library{n}.good.example/articles/history/{n}" for n in range(100)]
    results = filter_urls(
        with_conflicting_columns(
            make_pages_df([*urls, *EXPECTED_RULE_MATCHES]), "gram", "verdict"
        ),
        rules,
    )
    results = list(collect_by_id(results, "page_id").values())
    assert [row.verdict for row in results[:4]] == [BLOCK, ALLOW, ALLOW, BLOCK]
    assert len(results) == len(urls) + len(EXPECTED_RULE_MATCHES)
    assert all(
        row.verdict in (ALLOW, BLOCK) and 0 <= row.block_probability <= 1
        for row in results
    )


def test_interpolates_ngram_orders_and_skips_rare_contexts():
    texts = {ALLOW: "abracadabra abracadabra", BLOCK: "cabaret candelabra"}
    ngrams = {
        label: Counter(t[n : n + 3] for n in range(len(t) - 2))
        for label, t in texts.items()
    }

    def probability(label, ngram):
        estimate = 1 / 256
        for context in ("", ngram[1], ngram[:2]):
            next_chars = Counter(
                g[2] for g in ngrams[label].elements() if g[:2].endswith(context)
            )
            if next_chars.total() >= 2:
                estimate = (next_chars[ngram[2]] + len(next_chars) * estimate) / (
                    next_chars.total() + len(next_chars)
                )
        return estimate

    vocabulary = {*ngrams[ALLOW], *ngrams[BLOCK], "xyz", "abz"}
    counts = [
        (ngram, ngrams[ALLOW][ngram], ngrams[BLOCK][ngram]) for ngram in vocabulary
    ]
    counts = make_df(columns(gram=TEXT, allow=LONG, block=LONG), counts)
    log_ratios_df = compute_ngram_log_ratios(
        counts, UrlModelSettings(max_order=2, min_context=2)
    )
    assert dict(collect_rows(log_ratios_df)) == pytest.approx(
        {
            ngram: math.log(probability(BLOCK, ngram) / probability(ALLOW, ngram))
            for ngram in vocabulary
        }
    )


@pytest.mark.parametrize(
    "urls", [[], [None, "http://a.test/"]], ids=["no rows", "no examples"]
)
def test_allows_all_urls_without_training_examples(urls):
    assert values(filter_urls(make_pages_df(urls), []), "verdict", "page_id") == [
        ALLOW
    ] * len(urls)
