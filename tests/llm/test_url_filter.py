"""URL rule matching and blocklist filtering. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, format_string

from claimsift.llm.queries import URL_RULES
from claimsift.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    build_blocklist,
    canonical_url,
    filter_urls,
)
from tests.helpers import collect_by_key, make_df, get_physical_plan
from tests.llm.corpora import make_edge_case_documents, collect_and_check_passthrough


def urls(spark, values):
    return make_df(spark, [(value,) for value in values], "url string")


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    expected = {
        "http://A.Example.ORG/es/x?q#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://example.org?to=/es/": ("example.org", "", None, ALLOW),
        "x://É.com/de/y://z": ("É.com", "/de/y://z", "com/de/", BLOCK),
        "http://listed.example.com/fr/": (
            "listed.example.com",
            "/fr/",
            "com/fr/",
            ALLOW,
        ),
        "https://www.listed.test/a/#top": ("www.listed.test", "/a/", None, BLOCK),
        "http://tie.test/": ("tie.test", "/", "tie.test/", BLOCK),
        "example.org/es/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rules = [*URL_RULES, UrlRule(ALLOW, "tie.test"), UrlRule(BLOCK, "tie.test")]
    blocklist_df = urls(
        spark,
        ["http://listed.example.com/fr/", *["http://listed.test/a"] * 2, None, ""],
    )
    result_df = filter_urls(urls(spark, expected), rules, build_blocklist(blocklist_df))
    assert (
        collect_by_key(result_df, "url", "host", "path", "rule", "verdict") == expected
    )


def test_url_variants_are_normalized_to_canonical_form(spark):
    expected = {
        "HTTP://user@WWW.Site.test.:80/Path//?b=2&utm_source=x&a=1#top": "site.test/Path?a=1&b=2",
        "https://site.test:443/?ref=x": "site.test",
        "http://site.test:8080/?reference=x": "site.test:8080?reference=x",
        "http:///path": None,
    }
    canonical_df = urls(spark, expected).withColumn(
        "canonical", canonical_url(col("url"))
    )
    assert collect_by_key(canonical_df, "url", "canonical") == expected


@pytest.mark.parametrize(
    "max_filter_bytes, most_suspects", [(2**20, 2_200), (64, 20_000)]
)
def test_prefilter_false_positives_are_not_blocked(
    spark, max_filter_bytes, most_suspects
):
    pages_df = spark.range(20_000).withColumn(
        "url", format_string("http://site.test/%d", "id")
    )
    blocklist = build_blocklist(
        pages_df.filter("id % 10 = 0"), max_filter_bytes=max_filter_bytes
    )
    screened_df = blocklist.screen(
        pages_df.withColumn("canonical_url", canonical_url(col("url")))
    )
    assert 2_000 < screened_df.filter("suspect").count() <= most_suspects
    blocked_df = filter_urls(pages_df, [], blocklist).filter(col("verdict") == BLOCK)
    assert sorted(row.id for row in blocked_df.collect()) == list(range(0, 20_000, 10))
    assert "ShuffledHashJoin" in get_physical_plan(blocked_df)


def test_preserves_edge_case_rows_with_skewed_urls(spark, as_if_huge):
    long_url = "http://site.test" + "/" * 200_000 + "a"
    values = [None, "", "://", long_url, f"{long_url}b", *["http://hot.test/"] * 30]
    pages_df = make_edge_case_documents(spark, values).withColumnRenamed("text", "url")
    result_df = filter_urls(
        pages_df, URL_RULES, build_blocklist(urls(spark, [long_url, values[-1]]))
    )
    verdicts = [row.verdict for row in collect_and_check_passthrough(result_df, "host")]
    assert verdicts == [ALLOW, ALLOW, ALLOW, BLOCK, ALLOW, *[BLOCK] * 30]


def test_handles_empty_input_or_empty_blocklist(spark):
    empty_df = urls(spark, [])
    single_url_df = urls(spark, ["http://site.test/"])
    assert (
        filter_urls(empty_df, URL_RULES, build_blocklist(single_url_df)).collect() == []
    )
    assert (
        filter_urls(single_url_df, [], build_blocklist(empty_df)).first().verdict
        == ALLOW
    )
