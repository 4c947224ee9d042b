"""Test URL rules against SQL, and character n-gram models against a reference model. All hosts are synthetic."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr, lit

from tallyhouse.llm import queries, sql
from tallyhouse.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    predict_missing_verdicts,
)
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    table,
    write_tables,
)

EDGE_CASE_URLS = {
    None: ("", "", None),
    "": ("", "", None),
    "example.com/en/": ("", "", None),
    "https://example.com": ("example.com", "", None),
    "HTTP://WWW.Example.COM/en/A?b#c": (
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
    ),
    "://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/"),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/"),
    "http://net/fr/\n😀": ("net", "/fr/\n😀", "net/fr/"),
    "http://É.net:80/es/": ("É.net:80", "/es/", None),
    "http://a.org?to=http://b.com/": ("a.org", "", None),
    "http://a.org/" + "long/" * 20_000: ("a.org", "/" + "long/" * 20_000, None),
}


def make_pages(spark, urls):
    return table(spark, "page_id bigint, url string", enumerate(urls))


def mean_log_probability(url, train_urls, order=5):
    def extract_ngrams(text):
        padded = "\x02" * (order - 1) + text + "\x03"
        return [
            ([padded[i - size : i] for size in range(order)], padded[i])
            for i in range(order - 1, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    log_probs = []
    for contexts, character in (
        ngram for text in train_urls for ngram in extract_ngrams(text)
    ):
        for context in contexts:
            counts_by_context[context][character] += 1
    for contexts, character in extract_ngrams(url):
        probability = 1 / 256
        for counts in filter(None, map(counts_by_context.get, contexts)):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_probs.append(math.log(probability))
    return sum(log_probs) / len(log_probs)


def test_edge_case_urls_are_blocked_only_by_rules_with_too_few_examples(
    spark, tmp_path
):
    pages_df = with_conflicting_columns(make_pages(spark, EDGE_CASE_URLS)).withColumn(
        "verdict", lit("theirs")
    )
    folder = write_tables(tmp_path, pages=pages_df.union(pages_df))
    verdicts_df = queries.url_verdicts(spark, folder)
    assert_rows(
        verdicts_df.select("host", "path", "rule"), [*EDGE_CASE_URLS.values()] * 2
    )
    assert_rows(
        verdicts_df.filter("verdict != 'allow'").select("page_id"), [(5,), (8,)] * 2
    )
    assert_matches_sql(
        verdicts_df.select("page_id", "host", "path", "rule"), sql.URL_RULES, folder
    )


def test_log_ratio_matches_reference_and_generalizes_to_unmatched_hosts(spark):
    names = prose("hosts", 200).split()
    paths_by_tld = {"bad": "casino-bonus/win", "good": "library/article"}
    urls = [
        f"http://{name}.{tld}/{path}"
        for name in names[:90]
        for tld, path in paths_by_tld.items()
    ]
    urls += [
        f"http://{name}.org/{path}"
        for name in names[90:95]
        for path in paths_by_tld.values()
    ]
    verdicts_df = predict_missing_verdicts(
        apply_rules(
            make_pages(spark, urls + urls[:1] * 50),
            [Rule(BLOCK, "bad"), Rule(ALLOW, "good")],
        )
    )
    rows = verdicts_df.withColumn(
        "held_out", expr("pmod(xxhash64(host || path), 5) = 0")
    ).collect()
    blocked_urls, allowed_urls = (
        {row.host + row.path for row in rows if row.rule == rule and not row.held_out}
        for rule in ("bad/", "good/")
    )
    for row in (row for row in rows if row.rule is None):
        url = row.host + row.path
        assert row.log_ratio == pytest.approx(
            mean_log_probability(url, blocked_urls)
            - mean_log_probability(url, allowed_urls)
        )
        assert row.verdict == (BLOCK if "casino" in url else ALLOW)


def test_query_matches_sql_and_uses_no_python_udfs(spark, sample):
    verdicts_df = queries.url_verdicts(spark, sample)
    assert_matches_sql(
        verdicts_df.select("page_id", "host", "path", "rule"), sql.URL_RULES, sample
    )
    assert not any(
        keyword in get_physical_plan(verdicts_df)
        for keyword in ("Python", "Arrow", "html")
    )
