from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from tallyline.llm.jobs import URL_RULES, url_verdicts
from tallyline.llm.url_filter import ALLOW, BLOCK, Rule, RuleTrie, apply_url_rules
from tests.llm.support import assert_matches_sql, add_extra_columns
from tests.support import assert_same_rows

hosts = st.text("ab.", max_size=4)
paths = st.text("a/", max_size=4)


@given(
    st.lists(
        st.builds(Rule, st.sampled_from([ALLOW, BLOCK]), hosts, paths), max_size=40
    ),
    hosts,
    paths,
)
def test_trie_lookup_matches_linear_scan(rules, host_prefix, path_suffix):
    trie = RuleTrie(rules)
    for host, path in (
        (host_prefix + rule.host, rule.path + path_suffix) for rule in rules
    ):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        assert trie.match(host, path) == max(matches, key=Rule.precedence, default=None)


def test_edge_case_urls(spark):
    long_path = "/en" * 200_000
    cases = [
        (
            "https://Blog.EXAMPLE.com/en/1?to=http://x/#y",
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://example.com/en", "example.com", "/en", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", ALLOW),
        ("http://example.com?/en/", "example.com", "", None, ALLOW),
        ("://É.net/fr/\n", "É.net", "/fr/\n", "net/fr/", BLOCK),
        ("http://x.net:80/fr/", "x.net:80", "/fr/", None, ALLOW),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            BLOCK,
        ),
        ("example.net/fr/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ] * 2
    pages = add_extra_columns(
        spark.createDataFrame([case[:1] for case in cases], "url string"),
        "host",
        "verdict",
    )
    assert_same_rows(
        apply_url_rules(pages, URL_RULES).select(
            "url", "host", "path", "rule", "verdict"
        ),
        cases,
    )
    assert apply_url_rules(pages.filter("false"), URL_RULES).collect() == []


def test_bare_hosts_strips_port_and_userinfo_and_ties_resolve_to_block(spark):
    pages = spark.createDataFrame(
        [("http://me@x.net.:80/fr/",), ("http://y.org/",)], "url string"
    )
    rules = [Rule(ALLOW, "x.net"), Rule(BLOCK, "X.net"), Rule(ALLOW, "x.net")]
    verdicts_df = apply_url_rules(pages, rules, bare_hosts=True, default=BLOCK)
    assert_same_rows(
        verdicts_df.select("host", "rule", "verdict"),
        [("x.net", "X.net", BLOCK), ("y.org", None, BLOCK)],
    )


def test_url_verdicts_job_matches_reference_sql(spark, medium_tables):
    assert_matches_sql(
        url_verdicts(spark, medium_tables), "url_verdicts", medium_tables
    )
