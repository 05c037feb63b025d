"""Tests for URL filtering with static rules and mined association rules."""

import random
import re
from collections import Counter
from itertools import combinations, product

import pytest

from quotemill.llm.queries import STATIC_URL_RULES
from quotemill.llm.url_filter import RULE_SCHEMA, classify_urls, mine_rules
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"


def make_labelled_urls():
    """Generate (url, blocked) rows that block casino URLs and shop URLs under /pills, with 1% label noise."""
    rng, rows = random.Random(1), []
    for i in range(600):
        host = rng.choice(["casino", "shop", "news", "wiki"])
        topic = rng.choice(["pills", "books", "maps"])
        is_blocked = host == "casino" or (host, topic) == ("shop", "pills")
        rows.append((f"http://{host}.test/{topic}/{i}", is_blocked != (i % 100 == 0)))
    return rows


def collect_rules(spark, rows, **options):
    rule_rows = mine_rules(make_df(spark, LABELLED, rows), **options).collect()
    rules = {tuple(row.antecedent): (row.support, row.confidence) for row in rule_rows}
    assert len(rules) == len(rule_rows)
    return rules


def test_longest_matching_static_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.ORG/es/x?q=/1#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?x=/es/": ("example.org", "", None, "allow"),
        "x://É.com/de/\n://org/": ("É.com", "/de/\n://org/", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES, list(enumerate(cases)) * 2)
    )
    classified_df = classify_urls(
        pages_df, STATIC_URL_RULES, make_df(spark, RULE_SCHEMA, [])
    )
    assert classified_df.columns == [*pages_df.columns, "mined_rule"]
    rows = collect_sorted_rows(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert (
        [row[1:] for row in rows[::2]]
        == [row[1:] for row in rows[1::2]]
        == list(cases.values())
    )


def test_mined_rules_match_brute_force_minimal_rules(spark):
    rows = make_labelled_urls()
    total_counts = Counter()
    blocked_counts = Counter()
    for url, is_blocked in rows:
        host, domain, *path = re.findall(r"\w+", url)[1:]
        tokens = sorted(
            [f"host:{host}", f"host:{domain}", *[f"path:{part}" for part in path]]
        )
        itemsets = [
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets if is_blocked else [])
    strong_rules = [
        rule
        for rule, n in blocked_counts.items()
        if n >= 5 and n / total_counts[rule] >= 0.95
    ]
    minimal_rules = [
        rule
        for rule in strong_rules
        if not any(set(other) < set(rule) for other in strong_rules)
    ]

    labelled_df = make_df(
        spark, LABELLED, [*rows, *rows[:50], (None, True), ("a://b", None)]
    )
    rules_df = mine_rules(with_conflicting_columns(labelled_df))
    actual = {
        tuple(row.antecedent): (row.support, row.confidence)
        for row in rules_df.collect()
    }
    assert actual == {
        rule: (
            blocked_counts[rule] / len(rows),
            blocked_counts[rule] / total_counts[rule],
        )
        for rule in minimal_rules
    }

    urls = [
        "x://casino.new/",
        "x://shop.new/a/PILLS",
        "x://shop.new/",
        "x://wiki.new/pills/casino",
        "x://casino.org/",
    ]
    classified_df = classify_urls(
        make_df(spark, PAGES, enumerate(urls)), STATIC_URL_RULES, rules_df
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            classified_df, "page_id", "verdict", "mined_rule"
        )
    ] == [
        ("block", "host:casino"),
        ("block", "host:shop & path:pills"),
        ("allow", None),
        ("allow", None),
        ("allow", "host:casino"),
    ]


def test_tracking_parameters_do_not_mask_multi_token_rules(spark):
    # These URLs are synthetic.
    query = "?utm_source=feed&utm_medium=mail&utm_campaign=spring&ref=home&view=full&sort=new"
    rows = [(f"x://shop.example.com/de/{n}{query}", True) for n in range(300)]
    rows += [
        (f"x://{prefix}/{n}", False)
        for prefix in ("shop.example.com/fr", "wiki.example.org/de")
        for n in range(300)
    ]
    rows += [(f"x://wiki.example.org/fr/{n}{query}", False) for n in range(100)]
    tracking_rules = product(
        ["host:com", "host:shop", "path:de"],
        [f"query:{word}" for word in re.findall("[a-z]+", query)],
    )
    expected = [("host:com", "path:de"), ("host:shop", "path:de"), *tracking_rules]
    assert collect_rules(spark, rows) == dict.fromkeys(expected, (0.3, 1.0))


def test_long_urls_do_not_cause_combinatorial_explosion(spark):
    long_path = "/".join(f"part{i}" for i in range(2_000))
    rows = [(f"x://spam.test/{long_path}/{n}", True) for n in range(20)]
    rows += [(f"x://ok.test/{n}", False) for n in range(20)]
    labelled_df = make_df(spark, LABELLED, rows)
    classified_df = classify_urls(labelled_df, [], mine_rules(labelled_df))
    assert set(collect_sorted_rows(classified_df, "blocked", "verdict")) == {
        (True, "block"),
        (False, "allow"),
    }


@pytest.mark.parametrize("basket_tokens", [0, 5, 12])
def test_mines_rules_of_any_length_regardless_of_basket_size(spark, basket_tokens):
    rng = random.Random(2)
    rows = []
    total_counts = Counter()
    blocked_counts = Counter()
    for i in range(600):
        parts = [part for part in "abcdefgh" if rng.random() < 0.6]
        is_blocked = (
            set("abcd") <= set(parts)
            or set("defgh") <= set(parts)
            or rng.random() < 0.1
        )
        rows.append((f"x:///{'/'.join(parts)}#{i}", is_blocked))
        itemsets = [
            itemset
            for size in range(1, 9)
            for itemset in combinations([f"path:{p}" for p in parts], size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets if is_blocked else [])
    strong_rules = [
        rule
        for rule, n in blocked_counts.items()
        if n >= 5 and n / total_counts[rule] >= 0.95
    ]
    minimal_rules = [
        rule
        for rule in strong_rules
        if not any(set(other) < set(rule) for other in strong_rules)
    ]
    assert {4, 5} <= set(map(len, minimal_rules))
    expected = {
        rule: (
            blocked_counts[rule] / len(rows),
            blocked_counts[rule] / total_counts[rule],
        )
        for rule in minimal_rules
    }
    assert collect_rules(spark, rows, basket_tokens=basket_tokens) == expected


def test_empty_input_returns_no_rules_or_classifications(spark):
    rules_df = mine_rules(make_df(spark, LABELLED, []))
    assert (
        rules_df.collect()
        == classify_urls(
            make_df(spark, PAGES, []), STATIC_URL_RULES, rules_df
        ).collect()
        == []
    )
