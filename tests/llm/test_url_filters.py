"""Tests for URL classification, checked against a scan of every rule. All URLs are synthetic."""

import random
import re

import pyarrow as pa
import pytest

from routebook.llm.bloom_cascade import build_cascade
from routebook.llm.queries import URL_RULES
from routebook.llm.url_filters import classify_urls
from routebook.workspace import scratch
from tests.compare import assert_same_rows
from tests.llm.corpus import add_conflicting_columns

RULES_SCHEMA = "host string, path string, verdict string"
BLOCKLIST_SCHEMA = "kind string, value string"


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def reference_url_verdict(url, rules, default="allow"):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, rest = host_and_path.partition("/")
    host, path = lower(host), slash + rest
    matching_rules = [
        (
            len(rule_host + path_prefix),
            len(rule_host),
            verdict,
            lower(rule_host) + path_prefix,
        )
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{lower(rule_host)}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return url, host, path, rule, verdict


def reference_blocklist_verdict(url, rules, entries):
    url, host, path, rule, verdict = reference_url_verdict(url, rules)
    host_words = "".join(c if c.isalpha() else " " for c in host).split()
    hits = []
    for kind, value in entries:
        entry_host, slash, rest = (value or "").partition("/")
        value = lower(entry_host) + slash + rest
        matches_by_kind = {
            "domain": f".{host}".endswith(f".{value}"),
            "page": value == host + path,
            "word": value in host_words,
        }
        if value and matches_by_kind.get(kind):
            hits.append(f"{kind}:{value}")
    return (
        url,
        host,
        path,
        rule,
        "block" if hits and not rule else verdict,
        min(hits, default=None),
    )


def run_url_filter(spark, urls, rules, **kwargs):
    pages = spark.createDataFrame(list(zip(urls)), "url string")
    return classify_urls(pages, spark.createDataFrame(rules, RULES_SCHEMA), **kwargs)


def test_bloom_cascade_is_compact_and_exact_on_its_universe(spark):
    universe = spark.range(120_000).selectExpr("'key ' || id % 100000 AS key")
    member_keys = spark.range(0, 150_000, 50).selectExpr("'key ' || id AS key")
    with scratch(spark) as scratch_dir:
        cascade = build_cascade(member_keys, universe, scratch_dir)
    key_ids = [*range(100_000), *range(100_000, 150_000, 50)]
    actual = cascade.lists(pa.array([f"key {key_id}" for key_id in key_ids]))
    assert actual.tolist() == [key_id % 50 == 0 for key_id in key_ids]
    assert len(cascade.levels) >= 4 and cascade.size < 2 * member_keys.count()


def test_edge_case_urls(spark):
    urls = [
        None,
        "",
        "a.net/",
        "://net/",
        "http://net",
        "http://net?/",
        "http://planet/",
    ]
    urls += [
        "HTTP://M.Example.NET/en/1?x=/y#z",
        "http://example.net/EN/",
        "http://example.net/en",
    ]
    urls += [
        "http://a.net:80/",
        "http://a.com/?to=http://a.net/",
        "http://İ.org/fr/\n\U0001f68c#",
    ]
    urls += [
        "x://notexample.com/de/",
        "x://example.com/de/",
        "x://..net/",
        "x://a.net./",
        "x:///",
    ]
    urls += [f"http://{'a.' * 100_000}example.net/en/{'b/' * 100_000}", *urls[:9]]
    assert_same_rows(
        run_url_filter(spark, urls, URL_RULES),
        [reference_url_verdict(url, URL_RULES) for url in urls],
    )


@pytest.mark.parametrize(
    ("default", "rules_per_pass"), [("allow", 10**6), ("block", 150)]
)
def test_many_overlapping_rules(spark, default, rules_per_pass):
    rng = random.Random(3)

    def random_host(max_labels):
        return ".".join(
            rng.choices(["a", "B", "ab", "c", "é"], k=rng.randint(2, max_labels))
        )

    def random_path(max_segments):
        return "".join(
            rng.choices(["/", "/a", "/ab", "/B"], k=rng.randint(0, max_segments))
        )

    rules = [
        (random_host(4), random_path(3), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    urls = [f"https://{random_host(5)}{random_path(5)}" for _ in range(3000)]
    actual = run_url_filter(
        spark, urls, rules, default=default, rules_per_pass=rules_per_pass
    )
    assert_same_rows(
        actual, [reference_url_verdict(url, rules, default) for url in urls]
    )


def test_edge_case_rules_and_conflicting_columns(spark, capsys):
    rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("a.org", "/", None),
        ("a.org", "/", "warn"),
    ]
    rules += [
        ("a.or", "g/", "block"),
        ("a.org/", "", "block"),
        ("b.org", None, "block"),
    ] * 2
    pages = spark.createDataFrame(
        [["x://a.org/"], ["x://b.org"], ["x:///"]], "url string"
    )
    pages = add_conflicting_columns(pages).selectExpr(
        "*", "1 AS Rule", "'mine' AS keys", "'mine' AS best"
    )
    actual = classify_urls(pages, spark.createDataFrame(rules, RULES_SCHEMA))
    assert actual.columns == [
        *pages.drop("Rule").columns,
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert_same_rows(
        actual.select("host", "rule", "verdict", "keys", "best"),
        [
            (*row, "mine", "mine")
            for row in [
                ("a.org", None, "allow"),
                ("b.org", "b.org", "block"),
                ("", None, "allow"),
            ]
        ],
    )
    actual.explain()
    assert not re.search("Join|Exchange", capsys.readouterr().out)


def test_empty_pages_or_rules(spark):
    assert run_url_filter(spark, [], URL_RULES).collect() == []
    assert_same_rows(
        run_url_filter(spark, ["x://a/b"], []), [("x://a/b", "a", "/b", None, "allow")]
    )


@pytest.mark.parametrize("rules_per_pass", [10**6, 60])
def test_blocklist_applies_when_no_rule_matches(spark, capsys, rules_per_pass):
    rng = random.Random(8)

    def random_host_and_path():
        labels = rng.choices(
            ["a", "B", "é-ads", "roads", "ads7", "c"], k=rng.randint(2, 4)
        )
        return ".".join(labels) + rng.choice(["", "/", "/a", "/A", "/ads"])

    entries = [("page", random_host_and_path()) for _ in range(70)] + [
        ("word", "ADS")
    ] * 2
    entries += [("domain", random_host_and_path().partition("/")[0]) for _ in range(20)]
    entries += [
        (None, "a"),
        ("word", None),
        ("page", ""),
        ("host", "c"),
        ("domain", "c/"),
    ]
    urls = [
        f"http://{random_host_and_path()}{rng.choice(['', '?ads', '#x'])}"
        for _ in range(2000)
    ]
    urls += [None, "", "ads", "x://", f"http://{'a.' * 50_000}ads/"]
    rules = [("a", "/a", "allow"), ("c", "", "block")]
    blocklist = spark.createDataFrame(entries, BLOCKLIST_SCHEMA)
    actual = run_url_filter(
        spark, urls, rules, rules_per_pass=rules_per_pass, blocklist=blocklist
    )
    expected = [reference_blocklist_verdict(url, rules, entries) for url in urls]
    assert_same_rows(actual, expected)
    assert {row[5].partition(":")[0] for row in expected if row[5]} == {
        "domain",
        "page",
        "word",
    }
    assert any(
        blocklist_hit and verdict == "allow" for *_, verdict, blocklist_hit in expected
    )
    actual.explain()
    assert not re.search("Join|Exchange", capsys.readouterr().out)


def test_empty_blocklist(spark):
    actual = run_url_filter(
        spark, ["x://a/b"], [], blocklist=spark.createDataFrame([], BLOCKLIST_SCHEMA)
    )
    assert_same_rows(actual, [("x://a/b", "a", "/b", None, "allow", None)])
