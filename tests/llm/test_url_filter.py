"""Tests that trie-based URL filtering matches a linear scan of the rules. The URLs are synthetic."""

import random

import duckdb
import pytest

from stallbook.llm import queries, url_filter
from stallbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    build_trie,
    classify_urls,
    find_longest_match,
)
from stallbook.runtime import create_local_dataframe


def test_trie_lookup_matches_linear_scan():
    rng = random.Random(4)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "/".join(
            ["", *rng.choices(["", "x", "xy", "y"], k=rng.randint(0, 3))]
        )

    rules = [(rng.choice([ALLOW, BLOCK]), *random_host_and_path()) for _ in range(80)]
    trie = build_trie((verdict, host + path) for verdict, host, path in rules)
    for host, path in (random_host_and_path() for _ in range(3000)):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        longest = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
            default=None,
        )
        assert find_longest_match(trie, host, path) == (
            longest and (longest[1] + longest[2], longest[0])
        )


def test_handles_edge_case_urls_duplicates_and_conflicting_columns(spark):
    long_path = "/es/" + "x/" * 100_000
    expected = [
        (None, "", "", None, ALLOW),
        ("example.org/es/", "", "", None, ALLOW),
        (
            "HTTP://WWW.Example.ORG/en/12?q=/es/#x",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("x://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("x://É.org?u=y://a.com/de/", "É.org", "", None, ALLOW),
        ("://a.com:80/de/\n", "a.com:80", "/de/\n", None, ALLOW),
        *[
            (
                f"x://example.org{long_path}",
                "example.org",
                long_path,
                "example.org/es/",
                BLOCK,
            )
        ]
        * 2,
    ]
    pages_df = create_local_dataframe(
        spark, [(row[0], 1, 2) for row in expected], "url string, host int, verdict int"
    )
    classified_df = classify_urls(pages_df, queries.URL_RULES).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert classified_df.collect() == expected
    assert classify_urls(pages_df.limit(0), queries.URL_RULES).collect() == []
    assert {
        row.verdict for row in classify_urls(pages_df, [], default=BLOCK).collect()
    } == {BLOCK}


def test_rejects_rules_that_are_invalid_or_exceed_broadcast_limit(monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_RULE_CHARACTERS", 10)
    for rules in ([(BLOCK, "example.org/")], [(BLOCK, "/path")], [("maybe", "org/")]):
        with pytest.raises(ValueError):
            build_trie(rules)


def test_sample_page_verdicts_match_reference_sql(spark, corpus_dir):
    db = duckdb.connect()
    db.execute(f"CREATE VIEW pages AS FROM '{corpus_dir}/pages.parquet'")
    expected = db.execute(queries.URL_VERDICTS_SQL).fetchall()
    assert sorted(queries.url_verdicts(spark, corpus_dir).collect()) == sorted(expected)
