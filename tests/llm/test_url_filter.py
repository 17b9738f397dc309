import random
import re

import pyarrow as pa
import pytest

from keelwatch.llm import url_filter
from keelwatch.llm.queries import SITE_RULES, url_verdicts
from keelwatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    SPAM_RULES,
    GlobAutomaton,
    UrlRule,
    classify_urls,
)
from tests.llm.samples import by_id, stored


def test_glob_automaton_matches_regex_reference():
    rng = random.Random(1)
    globs = [
        "".join(rng.choices("abé*?#", k=rng.randint(4, 12))) for _ in range(120)
    ] + ["a" * 130, "", "*"]
    texts = [
        "".join(rng.choices("abé😀#", k=rng.randint(0, 9))) for _ in range(3_000)
    ] + ["a" * 130]
    patterns = [
        re.compile(glob.replace("?", "[^#]").replace("*", "[^#]*")) for glob in globs
    ]
    expected = [
        next(
            (
                index
                for index, pattern in enumerate(patterns)
                if pattern.fullmatch(text)
            ),
            -1,
        )
        for text in texts
    ]
    automaton = GlobAutomaton([glob.encode() for glob in globs])
    assert len(automaton.start) > 10 and len(set(expected)) > 20
    assert automaton.first_match(pa.array(texts)).tolist() == expected


def test_longest_matching_site_rule_takes_precedence(spark, tables):
    actual = by_id(url_verdicts(spark, tables), "page_id")
    for page_id, url in stored(tables, "pages", "page_id", "url").items():
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            r
            for r in SITE_RULES
            if f".{host.lower()}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda r: len(r.name), default=None)
        verdict = (
            rule.verdict
            if rule
            else BLOCK if re.search("casino|pills|bets", host) else ALLOW
        )
        assert list(actual.pop(page_id).values())[:4] == [
            host.lower(),
            path,
            rule and rule.name,
            verdict,
        ]
    assert not actual


def test_handles_url_edge_cases_duplicate_rows_and_conflicting_columns(spark):
    cases = {
        None: ("", "", None, BLOCK),
        "example.org/fr/": ("", "", None, BLOCK),
        "http://NET/": ("net", "/", "net/", BLOCK),
        "http://a.net": ("a.net", "", None, ALLOW),
        "http://a.net:80/": ("a.net:80", "/", None, ALLOW),
        "http://internet/": ("internet", "/", None, ALLOW),
        "x://É.Example.NET/en/é?q=://": (
            "É.example.net",
            "/en/é",
            "example.net/en/",
            ALLOW,
        ),
        "x://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "x://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "x://a.com/b.net/#c.net/": ("a.com", "/b.net/", None, ALLOW),
        "x://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", ALLOW),
        "x://a.com/casino\n": ("a.com", "/casino\n", None, ALLOW),
        f"x://a.com/{'a' * 50_000}.mp3": (
            "a.com",
            f"/{'a' * 50_000}.mp3",
            "**.mp?$",
            BLOCK,
        ),
    }
    pages_df = spark.createDataFrame(
        [(url, 1, 2) for url in cases] * 2, "url string, host int, verdict int"
    )
    classified_rows = classify_urls(pages_df, SITE_RULES + SPAM_RULES).collect()
    assert len(classified_rows) == 2 * len(cases)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in classified_rows
    } == cases
    assert {
        row.verdict for row in classify_urls(pages_df, [], otherwise=BLOCK).collect()
    } == {BLOCK}


def test_large_rule_list_is_evaluated_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_STATES", 100)
    rules = [
        UrlRule(ALLOW, "com"),
        *(UrlRule(BLOCK, f"site{site_id}.com") for site_id in range(0, 200, 2)),
    ]
    pages_df = spark.createDataFrame(
        [(site_id, f"x://site{site_id}.com/") for site_id in range(200)],
        "id int, url string",
    )
    for site_id, row in by_id(classify_urls(pages_df, rules), "id").items():
        assert row["rule"] == ("com" if site_id % 2 else f"site{site_id}.com")


def test_rule_rejects_invalid_verdict():
    with pytest.raises(ValueError):
        UrlRule("maybe", "example.com")
