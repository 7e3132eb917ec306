from collections import Counter
from itertools import product
from random import Random

import pytest

from tallyhouse.llm.plans import URL_RULES
from tallyhouse.llm.url_filter import classify_urls, build_rule_table
from tests.llm.corpora import physical_plan, table, with_conflicting_columns
from tests.support import values

RULE_SCHEMA = "host string, path string, verdict string"


def pages(spark, urls):
    return with_conflicting_columns(
        table(spark, [(url,) for url in urls], "url string"), "host", "prefix"
    )


def test_classifies_example_urls(spark):
    long_host = "a." * 20_000 + "com"
    long_path = "/de/" + "x" * 200_000
    expected = {
        "https://WWW.Example.ORG/en/12?x=/es/": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2#1": ("example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
        "http://É.com/de/\n": ("É.com", "/de/\n", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        f"ftp://{long_host}{long_path}": (long_host, long_path, "com/de/", "block"),
        "a.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        pages(spark, [*expected] * 2), build_rule_table(spark, URL_RULES)
    )
    actual = values(classified_df, "url", "host", "path", "rule", "verdict")
    assert (
        len(actual) == 2 * len(expected)
        and {row[0]: row[1:] for row in actual} == expected
    )
    assert set(values(classified_df, "prefix")) == {"theirs"}
    assert "Python" not in physical_plan(
        classified_df
    ) and "Arrow" not in physical_plan(classified_df)


@pytest.mark.parametrize(("prefix_bytes", "broadcast_bytes"), [(4, 1 << 20), (1, 0)])
def test_many_rules_match_brute_force_despite_prefix_collisions(
    spark, spread_out, prefix_bytes, broadcast_bytes
):
    random = Random(7)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in product(["a", "b", "ab"], repeat=n)
    ]
    paths = [
        "",
        *(
            "/" + "".join(letters)
            for n in range(4)
            for letters in product("x/", repeat=n)
        ),
    ]
    host_paths = list(product(hosts, paths))
    rules = [
        (*random.choice(host_paths), random.choice(["allow", "block"]))
        for _ in range(150)
    ]

    def brute_force_classify(host, path):
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        return host, path, *max(matching_rules, default=(None, "block"))[-2:]

    invalid_rules = [
        (None, "/", "allow"),
        ("", "", "allow"),
        ("a", "", None),
        ("b", None, "maybe"),
    ]
    rules_df = table(spark, rules + invalid_rules, RULE_SCHEMA)
    urls_df = pages(spark, [f"http://{host}{path}" for host, path in host_paths])
    classified_df = classify_urls(
        urls_df, rules_df, "block", prefix_bytes, broadcast_bytes
    )
    expected = sorted(brute_force_classify(*host_path) for host_path in host_paths)
    assert values(classified_df, "host", "path", "rule", "verdict") == expected


def test_skewed_url_rows_are_distributed_across_tasks(spark, setting, spread_out):
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    crawl_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "concat('http://a.com/de/', if(id % 10 = 0, id, 1)) AS url",
        "md5(string(id)) AS html",
    )
    classified_df = classify_urls(crawl_df, build_rule_table(spark, URL_RULES))
    rows = classified_df.selectExpr(
        "spark_partition_id() AS task", "html", "verdict"
    ).collect()
    assert Counter(row.verdict for row in rows) == {"block": 40_000}
    assert max(Counter(row.task for row in rows).values()) < 10_000


def test_handles_empty_url_and_rule_tables(spark):
    assert (
        classify_urls(pages(spark, []), build_rule_table(spark, URL_RULES)).count() == 0
    )
    classified_df = classify_urls(
        pages(spark, ["http://a/"]), build_rule_table(spark, {})
    )
    assert values(classified_df, "verdict") == ["allow"]
