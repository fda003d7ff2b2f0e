import random
import re

import pytest
from pyspark.sql import functions as F

from keelstar.llm.queries import URL_RULES
from keelstar.llm.url_filter import filter_urls, index_rules, build_rule_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    keeps_clashing_columns,
    get_physical_plan,
    with_clashing_columns,
)


def pages(spark, urls, ids=None):
    return spark.createDataFrame(
        list(zip(ids or range(len(urls)), urls)), "page_id long, url string"
    )


def collect_url_verdicts(spark, urls, rules_df):
    result_df = filter_urls(pages(spark, urls), rules_df)
    return [
        row[1:]
        for row in collect_sorted_rows(
            result_df, "page_id", "host", "path", "rule", "verdict"
        )
    ]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "http://A.Example.NET/en/1?q=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/#/en/": ("net", "/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://planet/net/": ("planet", "/net/", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "x://Ü\n.example.com/de/a://b.org/fr/": (
            "Ü\n.example.com",
            "/de/a://b.org/fr/",
            "example.com/de/",
            "block",
        ),
        "example.net/en/": ("", "", None, "allow"),
        f"http://a.net/{'x/' * 100_000}": (
            "a.net",
            f"/{'x/' * 100_000}",
            "net/",
            "block",
        ),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert collect_url_verdicts(
        spark, list(expected), build_rule_table(spark, URL_RULES)
    ) == list(expected.values())


@pytest.mark.parametrize(
    "unused_rules", [0, 20_000], ids=["few rules", "too many to broadcast"]
)
def test_indexed_rule_lookup_matches_brute_force(
    spark, without_broadcasts, unused_rules
):
    rng = random.Random(1)

    def make_url_component(parts, separators):
        return "".join(
            rng.choice(parts) + rng.choice(separators) for _ in range(rng.randint(1, 2))
        )[:-1]

    url_parts = ["a", "ab", "b", "c1"]
    rule_parts = ["a", "ab", "b", "c1", "*", "a*", "*b"]
    host_paths = [
        (
            make_url_component(url_parts, ".-"),
            f"/{make_url_component(url_parts, '/.+')}",
        )
        for _ in range(300)
    ]
    rules = {
        f"{make_url_component(rule_parts, '.-')}/{make_url_component(rule_parts, '/.+')}": rng.choice(
            ["allow", "block"]
        )
        for _ in range(60)
    }
    rules |= {"/c1/": "block", "c1.a": "block"}

    def get_expected_verdict(host, path):
        def matches(rule):
            rule_host, slash, rule_path = (
                re.escape(rule).replace(r"\*", ".*").partition("/")
            )
            return re.fullmatch(rf"(.*\.)?{rule_host or '.*'}", host) and re.match(
                slash + rule_path, path
            )

        best_rule = min(
            filter(matches, rules),
            key=lambda rule: (-len(rule), rules[rule] == "allow", rule),
            default=None,
        )
        return host, path, best_rule, rules.get(best_rule, "allow")

    unused_rules_df = spark.range(unused_rules).selectExpr(
        "concat('host', id, '.test/') AS rule", "'block' AS verdict"
    )
    actual = collect_url_verdicts(
        spark,
        [f"https://{host}{path}" for host, path in host_paths],
        build_rule_table(spark, rules).union(unused_rules_df),
    )
    assert actual == [get_expected_verdict(*host_path) for host_path in host_paths]
    assert len({rule for _, _, rule, _ in actual}) > 15


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = spark.range(1).select(
        F.explode(F.lit([""] * 9 + ["com"] * 5 + ["shop"] * 2 + ["de"])).alias("token")
    )
    rules_df = build_rule_table(
        spark,
        dict.fromkeys(["shop.com/de/", "shop.com/de", "shop*.com/", "*/ad"], "block"),
    )
    token_by_rule = dict(
        collect_sorted_rows(index_rules(rules_df, tokens_df), "rule", "token")
    )
    assert token_by_rule == {
        "shop.com/de/": "de",
        "shop.com/de": "shop",
        "shop*.com/": "com",
        "*/ad": "",
    }


def test_block_takes_precedence_on_conflict_and_invalid_rules_are_ignored(spark):
    rows = [
        ("a.org/", "allow"),
        ("a.org/", "block"),
        ("a.org/", "block"),
        (None, "allow"),
        ("a.org/x", None),
    ]
    rules_df = spark.createDataFrame(rows, "rule string, verdict string")
    assert collect_url_verdicts(spark, ["http://a.org/x"], rules_df) == [
        ("a.org", "/x", "a.org/", "block")
    ]


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    input_df = with_clashing_columns(
        pages(spark, ["http://a.net/"] * 3, [1, 1, None]), "host", "verdict", "rule"
    )
    rows = filter_urls(input_df, build_rule_table(spark, URL_RULES)).collect()
    assert [(row.host, row.verdict) for row in rows] == [("a.net", "block")] * 3
    assert keeps_clashing_columns(rows)


def test_empty_rules_use_default_verdict_and_empty_input_returns_no_rows(spark):
    default_block_df = filter_urls(
        pages(spark, ["http://a.net/"]), build_rule_table(spark, {}), default="block"
    )
    assert collect_sorted_rows(default_block_df, "rule", "verdict") == [(None, "block")]
    empty_df = filter_urls(pages(spark, []), build_rule_table(spark, URL_RULES))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(empty_df)
    )
    assert empty_df.collect() == []
