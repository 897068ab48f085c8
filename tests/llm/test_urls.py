"""Test URL rules against regex and SQL reference implementations. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import duckdb
import pyarrow as pa

from tallystar.llm.queries import SITE_RULES_SQL, SITES, url_verdicts
from tallystar.llm.urls import GlobAutomaton, Rule, classify_urls
from tallystar.sources.frames import local_frame
from tests.comparing import assert_same_rows
from tests.llm.corpora import with_conflicting_columns

GLOB_TO_REGEX = {
    "**": ".*",
    "*": "[^/]*",
    "?": "[^/]",
    r"\*": r"\*",
    "a": "a",
    "b": "b",
    "/": "/",
    "💳": "💳",
}


def test_multiword_glob_automaton_matches_regex_reference():
    rng = random.Random(1)
    globs = [
        "a".join(rng.choices(list(GLOB_TO_REGEX), k=rng.randint(3, 5)))
        for _ in range(150)
    ]
    globs += ["a" * 70 + "?", ""]
    token_pattern = re.compile("|".join(map(re.escape, GLOB_TO_REGEX)))
    patterns = [
        re.compile(token_pattern.sub(lambda match: GLOB_TO_REGEX[match[0]], glob))
        for glob in globs
    ]
    texts = [
        "".join(rng.choices("aaab/*💳z", k=rng.randrange(10))) for _ in range(3000)
    ] + ["a" * 71]
    expected = [
        next((i for i, pattern in enumerate(patterns) if pattern.fullmatch(text)), -1)
        for text in texts
    ]
    assert GlobAutomaton(globs).first_match(pa.array(texts)).tolist() == expected
    assert GlobAutomaton(["b", globs[-2]]).first_match(
        pa.array(["a" * 71, "a" * 70])
    ).tolist() == [1, -1]


def test_applies_longest_site_rule_and_falls_back_to_patterns(spark, tmp_path):
    cases = {
        "https://WWW.Example.NET/en/a?x=/b": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
            None,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block", None),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block", None),
        "http://net/": ("net", "/", "net/", "block", None),
        "http://a.net?/en/": ("a.net", "", None, "block", "net/"),
        "http://a.net:80/": ("a.net:80", "/", None, "block", "net/"),
        "http://a.com/b%2Eexe": ("a.com", "/b%2Eexe", None, "block", ".exe"),
        "http://É.com/x.net/#://b.net/": ("É.com", "/x.net/", None, "allow", None),
        "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow", None),
        "http://free-bets.com/": ("free-bets.com", "/", None, "block", "bets"),
        "http://alphabets.com/bets.": ("alphabets.com", "/bets.", None, "allow", None),
        "http://a.com/"
        + "b" * 20_000
        + ".exe": ("a.com", "/" + "b" * 20_000 + ".exe", None, "block", ".exe"),
        **dict.fromkeys(["example.net/en/", "", None], ("", "", None, "allow", None)),
    }
    pages_df = with_conflicting_columns(
        local_frame(spark, [*enumerate(cases)] * 2, "page_id long, url string")
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    expected = [(page_id, *verdict) for page_id, verdict in enumerate(cases.values())]
    assert_same_rows(url_verdicts(spark, str(tmp_path)).collect(), expected * 2)


def test_url_normalisation_prevents_rule_bypass(spark):
    url_variants = [
        "u:p@a.com/de/",
        "a.com:8080/de/",
        "a.com./de/",
        "%41.com/%64e/x",
        "a.com//de/",
        "a.com/./de/.",
    ]
    url_variants += ["a.com/en/../../de/x/..", "a.com/en/%2e%2E/de/"]
    unmatched_urls = [
        "a.com@b.com/de/",
        "a.com/de%2Fx",
        "a.com/%2564e/",
        "a.com/de",
        "a.com/%",
        "[::1]:80",
        "",
    ]
    traversal_url = "a.com/de/../en/"
    pages_df = local_frame(
        spark,
        [(f"http://{url}",) for url in [*url_variants, *unmatched_urls, traversal_url]],
        "url string",
    )

    def get_blocked_urls(normalise: bool) -> list[str]:
        classified_df = classify_urls(
            pages_df, [Rule.for_site("a.com", "/de/", "block")], normalise=normalise
        )
        return [
            row.url.removeprefix("http://")
            for row in classified_df.filter("verdict = 'block'").collect()
        ]

    assert (get_blocked_urls(True), get_blocked_urls(False)) == (
        url_variants,
        [traversal_url],
    )


def test_sample_page_verdicts_match_sql_definition(spark, medium_dir):
    expected = duckdb.sql(
        f"WITH pages AS (FROM '{medium_dir}/pages.parquet') {SITE_RULES_SQL}"
    )
    classified_df = url_verdicts(spark, medium_dir)
    assert_same_rows(
        classified_df.select(expected.columns).collect(), expected.fetchall()
    )
    matched_df = classified_df.filter("rule IS NOT NULL").select("rule", "verdict")
    assert set(matched_df.collect()) == {
        (host + path, verdict) for host, path, verdict in SITES
    }


def test_handles_empty_rules_literal_asterisk_and_empty_input(spark):
    pages_df = local_frame(
        spark, [("http://a.com/*",), ("http://a.com/b",)], "url string"
    )
    assert [
        row.verdict for row in classify_urls(pages_df, [], default="block").collect()
    ] == ["block", "block"]
    literal_asterisk_rules = [Rule.for_site("a.com", "/*", "block")]
    assert [
        row.verdict for row in classify_urls(pages_df, literal_asterisk_rules).collect()
    ] == ["block", "allow"]
    assert classify_urls(pages_df.limit(0), literal_asterisk_rules).collect() == []
