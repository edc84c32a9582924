"""URL rules through a Bloom filter cascade. All addresses are made up for the tests."""

import random
import re

import pytest

from tallyforge.llm import jobs, jobs_sql
from tallyforge.llm.bloom_cascade import build_cascades, hash_key, is_listed
from tallyforge.llm.url_filter import classify_urls
from tallyforge.runtime import create_local_df
from tests.llm.corpus import ascii_lower
from tests.support import assert_matches_sql, assert_rows

RULE_SCHEMA = "host string, path string, verdict string"

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://com/",
    "http://.com/x",
    "http://example.com?/en/",
    "http://example.com/en",
    "http://EXAMPLE.Com/en/",
    "http://example.com/EN/",
    "http://badexample.com/en/",
    "http://a.www.example.com/en/b#c",
    "http://example.com:80/en/",
    "http://É.net/es/é\n?q=http://example.com/en/",
    "x?y://a.net/fr/://z",
    "http://" + "a." * 5000 + "net/fr/" + "b" * 100_000,
]


def expected_filter_result(url: str | None, rules: list[tuple], default: str) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = ascii_lower(host), slash + path
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (
        host,
        path,
        best_rule and best_rule[0] + best_rule[1],
        best_rule[2] if best_rule else default,
    )


def test_cascade_eliminates_single_filter_false_positives(spark):
    universe_df = spark.range(60_000, numPartitions=3).selectExpr(
        "string(id % 30000) AS key"
    )
    (levels,) = build_cascades(
        [spark.range(0, 36_000, 12, 2).selectExpr("string(id) AS key")], universe_df
    )
    hashes = (
        spark.range(30_000)
        .selectExpr(hash_key("string(id)"))
        .toArrow()
        .column(0)
        .combine_chunks()
    )
    expected = [key % 12 == 0 for key in range(30_000)]
    assert is_listed(levels, hashes).tolist() == expected
    assert len(levels) > 2 and is_listed(levels[:1], hashes).tolist() != expected
    assert sum(words.nbytes for _, words in levels) < 2 * 3_000


def test_building_multiple_cascades_scans_universe_only_twice(spark):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    keys_df = spark.range(3_000, numPartitions=2).selectExpr("string(id) AS key")
    member_dfs = [
        keys_df.where("key % 5 = 0"),
        keys_df.limit(0),
        keys_df.where("key % 7 = 0"),
    ]
    mod5_cascade, empty_cascade, mod7_cascade = build_cascades(
        member_dfs, keys_df.mapInArrow(count_rows, "key string")
    )
    hashes = keys_df.selectExpr(hash_key("key")).toArrow().column(0).combine_chunks()
    for levels, divisor in ((mod5_cascade, 5), (mod7_cascade, 7)):
        assert is_listed(levels, hashes).tolist() == [
            key % divisor == 0 for key in range(3_000)
        ]
    assert empty_cascade == [] and n_read.value == 2 * 3_000


def test_handles_edge_case_urls_and_rules(spark):
    rows = [(url, "old", 0, 0) for url in EDGE_CASE_URLS * 2]
    pages_df = create_local_df(
        spark, rows, "url string, host string, keys int, best int"
    )
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("com", "x", "block"),
        ("com/", "", "block"),
        ("com", "", None),
    ]
    rules_df = create_local_df(
        spark,
        [*jobs.URL_RULES, *jobs.URL_RULES, *invalid_rules, ("A.NET", None, "allow")],
        RULE_SCHEMA,
    )
    effective_rules = [*jobs.URL_RULES, ("a.net", "", "allow")]
    expected = [
        (url, 0, 0, *expected_filter_result(url, effective_rules, "block"))
        for url in EDGE_CASE_URLS * 2
    ]
    assert_rows(classify_urls(pages_df, rules_df, default="block"), expected)


@pytest.mark.parametrize("rules_per_pass", [10_000, 150])
def test_large_rule_sets_match_linear_search(spark, rules_per_pass):
    rng = random.Random(0)

    def generate_host_and_path(max_labels: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abcdefg", k=rng.randint(2, max_labels)))
        return host, "".join(
            f"/{segment}"
            for segment in rng.choices("xyz", k=rng.randint(0, max_labels - 1))
        )

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    urls = ["https://" + "".join(generate_host_and_path(4)) for _ in range(2_000)]
    pages_df = create_local_df(spark, zip(urls), "url string").repartition(2)
    classified_df = classify_urls(
        pages_df,
        create_local_df(spark, rules, RULE_SCHEMA),
        rules_per_pass=rules_per_pass,
    )
    assert_rows(
        classified_df,
        [(url, *expected_filter_result(url, rules, "allow")) for url in urls],
    )


def test_handles_empty_pages_or_rules(spark):
    assert classify_urls(
        create_local_df(spark, [], "url string"),
        create_local_df(spark, jobs.URL_RULES, RULE_SCHEMA),
    ).isEmpty()
    classified_df = classify_urls(
        create_local_df(spark, [["a://b/c"]], "url string"),
        create_local_df(spark, [], RULE_SCHEMA),
    )
    assert_rows(classified_df, [("a://b/c", "b", "/c", None, "allow")])


def test_job_matches_reference_sql_without_join_or_shuffle(spark, sample):
    classified_df = jobs.filter_urls(spark, sample.dir)
    assert_matches_sql(classified_df, sample, jobs_sql.URL_VERDICTS_SQL)
    assert not re.search(
        "Join|Exchange", classified_df._jdf.queryExecution().executedPlan().toString()
    )
