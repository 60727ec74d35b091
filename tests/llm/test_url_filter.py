"""Test URL rules and the Bloom filter cascade. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import array, col, lit, md5, unhex

from tests.comparing import assert_rows_equal
from tillhouse.llm.bloom import build_cascade
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.url_filter import RULES_SCHEMA, apply_url_rules


def make_pages_df(spark, urls):
    df = spark.createDataFrame(list(urls), "page_id long, url string").coalesce(2)
    return df.withColumns(dict.fromkeys(("host", "path", "best", "keys"), lit("extra")))


def test_multi_level_cascade_is_exact_on_its_universe(spark):
    universe_df = spark.range(0, 60_000, numPartitions=2).withColumn(
        "digest", unhex(md5(col("id").cast("string")))
    )
    cascade = build_cascade(universe_df.filter("id % 10 = 0"), universe_df)
    membership_df = universe_df.select(
        "id", cascade.lists(array("digest"))[0].alias("listed")
    )
    assert (
        len(cascade.levels) >= 3
        and sum(level.size for level in cascade.levels) < 16 * 6_000
    )
    assert membership_df.filter("listed != (id % 10 = 0)").count() == 0


def test_edge_case_urls(spark):
    cases = [
        (
            1,
            "https://A.Example.NET/en/x?y#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        (2, "http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        (3, "http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        (4, "http://example.net?next=/en/", "example.net", "", None, "allow"),
        (
            5,
            "x://example.com/de/\nhttp://org/fr/",
            "example.com",
            "/de/\nhttp://org/fr/",
            "example.com/de/",
            "block",
        ),
        (6, "http://Ä.net:80/", "Ä.net:80", "/", None, "allow"),
        (7, "example.net/en/", "", "", None, "allow"),
        (7, "example.net/en/", "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
        (
            8,
            "://" + "a." * 20_000 + "org/fr/",
            "a." * 20_000 + "org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
    ]
    result_df = apply_url_rules(
        make_pages_df(spark, (case[:2] for case in cases)),
        spark.createDataFrame(URL_RULES, RULES_SCHEMA),
    )
    assert "Join" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert_rows_equal(
        result_df, [(page_id, *expected) for page_id, _, *expected in cases]
    )


@pytest.mark.parametrize("rules_per_cascade", [1000, 30])
def test_random_rules_match_brute_force(spark, rules_per_cascade):
    rng = random.Random(1)

    def make_host_and_path(max_labels, path_length):
        return ".".join(
            rng.choices("abc", k=rng.randint(1, max_labels))
        ), "/" + "".join(rng.choices("x/", k=path_length))

    rules = [
        (rng.choice(["allow", "block"]), *make_host_and_path(3, rng.randint(0, 3)))
        for _ in range(50)
    ]
    urls = [make_host_and_path(4, 4) for _ in range(400)]

    def find_longest_match(host, path):
        matching_rules = (
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        )
        candidates = [
            (len(domain + prefix), action, domain + prefix)
            for action, domain, prefix in matching_rules
        ]
        return max(candidates, default=(0, "block", None))[:0:-1]

    invalid_rules = [(None, "a", "/"), ("block", None, "/"), ("ignore", "b", "/")]
    rules_df = spark.createDataFrame(rules + invalid_rules, RULES_SCHEMA).coalesce(1)
    result_df = apply_url_rules(
        make_pages_df(spark, enumerate(f"http://{h}{p}" for h, p in urls)),
        rules_df,
        "block",
        rules_per_cascade,
    )
    assert_rows_equal(
        result_df,
        [
            (page_id, *url, *find_longest_match(*url))
            for page_id, url in enumerate(urls)
        ],
    )


def test_default_action_applies_without_rules(spark):
    result_df = apply_url_rules(
        make_pages_df(spark, [(1, "http://a.net/")]),
        spark.createDataFrame([], RULES_SCHEMA),
    )
    assert_rows_equal(result_df, [(1, "a.net", "/", None, "allow")])
