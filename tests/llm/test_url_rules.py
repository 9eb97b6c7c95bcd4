"""Test URL rule matching against a brute-force check of every rule on every URL."""

import random
import re

from pyspark.sql import functions as F

from duecourse.llm.jobs import url_verdicts
from duecourse.llm.jobs_sql import URL_VERDICTS_SQL
from duecourse.llm.url_rules import apply_url_rules
from tests.llm.corpus import PAGES, write_corpus, run_sql
from tests.support import assert_same_table, make_df, sorted_rows

RULES = {"host": "string", "path": "string", "verdict": "string"}

# Synthetic URLs, some deliberately malformed.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://net/",
    "http://a.net?x=/",
    "http://a.net:80/",
    "http://internet/",
    "HTTP://WWW.Example.NET/en/1",
    "http://example.net/EN/",
    "http://myexample.net/en/",
    "http://É.example.com/de/\n#x",
    "http://a.org/fr",
    "http://a.org/fr/?next=http://b.net/",
    "http://a.org/fr/" + "\U0010ffff" * 50_000,
]


def _expected_verdict(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if (not rule_host or f".{host}".endswith(f".{rule_host}"))
        and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("block", None))
    return rule, verdict


def test_nested_rules_match_brute_force(spark):
    rng = random.Random(0)

    def random_host(min_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(min_labels, 4))
        )

    def random_path():
        return "".join(rng.choices(["/", "/x", "/xy", "/é"], k=rng.randint(0, 3)))

    rules = [
        (random_host(1), random_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    rules += [("", "/x/", "allow"), ("a.a", "/", "allow"), ("a.a", "/", "block")]
    urls = [f"http://{random_host(0)}{random_path()}?q" for _ in range(1500)]
    pages = make_df(spark, PAGES, list(enumerate(urls))).withColumn("Verdict", F.lit(1))
    ignored_rules = [("a", "/", "maybe"), ("b", "/", None), ("a", "/?q", "block")]
    result = apply_url_rules(
        pages, make_df(spark, RULES, rules + ignored_rules), default="block"
    )
    assert result.columns == [*PAGES, "host", "path", "rule", "verdict"]
    expected = [(n, *_expected_verdict(url, rules)) for n, url in enumerate(urls)]
    assert sorted_rows(result, "page_id", "rule", "verdict") == expected


def test_edge_case_urls_match_sql(spark, tmp_path):
    data_dir = write_corpus(tmp_path, pages=list(enumerate(EDGE_CASE_URLS * 2)))
    assert_same_table(
        url_verdicts(spark, data_dir), run_sql(data_dir, URL_VERDICTS_SQL)
    )


def test_handles_empty_pages_or_rules(spark):
    pages = [(None, "http://a/")] * 2
    rules = [(None, None, "block")]
    result = apply_url_rules(make_df(spark, PAGES, pages), make_df(spark, RULES, []))
    assert sorted_rows(result, "rule", "verdict") == [(None, "allow")] * 2
    assert (
        apply_url_rules(
            make_df(spark, PAGES, []), make_df(spark, RULES, rules)
        ).collect()
        == []
    )
