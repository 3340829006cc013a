"""Compare indexed URL rule matching with brute-force matching. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest

from sensorloom.llm import jobs
from sensorloom.llm.url_filter import (
    UrlRule,
    compile_rules,
    apply_url_rules,
    create_rule_table,
)
from tests.llm.support import (
    collect_by_id,
    kept_clashing_columns,
    shuffled_joins,
    with_conflicting_columns,
)

SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")


def match_site_rules(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (h + p, verdict)
        for h, p, verdict in SITE_RULES
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None,)),
    )


def test_filter_urls_prioritises_site_rules_over_patterns(spark, folder, table):
    urls = [row["url"] for row in table("pages")]
    urls += [
        None,
        "",
        "example.net/en/",
        "x://",
        "http://net",
        "http://NET/",
        "http://a.EXAMPLE.net/en/?q=#",
    ]
    urls += [
        "http://example.net/EN/",
        "http://badexample.com/de/",
        "http://example.com:80/de/",
        "http://É.org/fr/\n",
    ]
    urls += [
        "http://a.com/x.net/",
        "http://a.com?u=http://b.net/",
        "http://casino.org/fr/",
        f"a://{'x.' * 50_000}net/",
    ]
    pages(spark, urls).write.parquet(f"{folder}/pages.parquet")
    rows_by_id = collect_by_id(jobs.filter_urls(spark, folder), "page_id")
    for page_id, url in enumerate(urls):
        expected = match_site_rules(url)
        if expected[2] is None:
            expected += (
                (
                    "block"
                    if re.search(r"\b(casino|xxx|porn)\b|//ads\.", url or "")
                    else "allow"
                ),
            )
        assert rows_by_id[page_id][1:5] == expected, url


def matches(pattern: str, target: str) -> bool:
    wildcard_regexes = {"*": ".*", "^": "(?:[^A-Za-z0-9]|^|$)"}
    body = "".join(
        wildcard_regexes.get(char, re.escape(char))
        for char in pattern.removeprefix("||")
    )
    return bool(
        re.search(
            (r"^(?:[^/?]*\.)?" if pattern.startswith("||") else "") + body, target
        )
    )


@pytest.mark.parametrize("large", [False, True])
def test_rule_index_matches_brute_force(spark, large, request):
    if large:
        request.getfixturevalue("at_scale")
    rng = random.Random(0)
    parts = ["a", "ab", "b", "7", ".", "/", "-", "+"]
    urls = [
        f"http://{''.join(rng.choices(parts, k=rng.randint(0, 9)))}" for _ in range(300)
    ]
    bodies = [
        "".join(rng.choices([*parts, "*", "^"], k=rng.randint(3, 6)))
        for _ in range(200)
    ]
    patterns = [rng.choice(["", "||"]) + body for body in bodies]
    rules = [
        UrlRule(pattern, rng.choice(["allow", "block"]), rng.randint(0, 1))
        for pattern in patterns
    ]
    rows_by_id = collect_by_id(
        apply_url_rules(pages(spark, urls), create_rule_table(spark, rules)), "page_id"
    )
    for page_id, url in enumerate(urls):
        matching_rules = [
            rule for rule in rules if matches(rule.pattern, url.removeprefix("http://"))
        ]
        best_rule = max(
            matching_rules,
            key=lambda r: (r.priority, len(r.pattern), r.verdict, r.pattern),
            default=(None, "allow"),
        )
        assert (rows_by_id[page_id].pattern, rows_by_id[page_id].verdict) == best_rule[
            :2
        ]


def test_rules_are_indexed_by_complete_tokens_only(spark):
    compiled_df = compile_rules(
        create_rule_table(
            spark, map(UrlRule, ["||Ads.example/x", "ad*s/banner^gif", "track"])
        )
    )
    assert sorted(row.tokens for row in compiled_df.collect()) == [
        [],
        ["ads", "example"],
        ["banner"],
    ]


def test_handles_invalid_rules_ties_and_duplicate_rows(spark):
    rules = [
        UrlRule(None),
        UrlRule(""),
        UrlRule("a", "maybe"),
        UrlRule("/x", "allow", None),
        *[UrlRule("/x")] * 2,
    ]
    pages_df = with_conflicting_columns(
        pages(spark, ["http://a/x", "http://a/x", "http://a/y"]), "verdict"
    )
    actual = apply_url_rules(pages_df, create_rule_table(spark, rules)).collect()
    assert sorted(row.verdict for row in actual if kept_clashing_columns(row)) == [
        "allow",
        "block",
        "block",
    ]


def test_skewed_url_is_distributed_across_tasks(spark, at_scale):
    pages_df = with_conflicting_columns(
        pages(spark, ["http://a/x"] * 200 + [f"http://a/{n}" for n in range(100)])
    )
    result_df = apply_url_rules(pages_df, create_rule_table(spark, [UrlRule("/x")]))
    with shuffled_joins(spark):
        actual = result_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert len(actual) == 300 and all(map(kept_clashing_columns, actual))
    blocked_by_task = Counter(row.task for row in actual if row.verdict == "block")
    assert blocked_by_task.total() == 200 and max(blocked_by_task.values()) < 150


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            pages(spark, ["http://a/"]), create_rule_table(spark, []), default="block"
        )
        .first()
        .verdict
        == "block"
    )
    assert (
        apply_url_rules(
            pages(spark, []), create_rule_table(spark, [UrlRule("a")])
        ).collect()
        == []
    )
