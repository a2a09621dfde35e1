"""Tests for URL rules and verdict propagation through redirects and canonical links. All URLs are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_df_from_ddl
from tests.support.rows import assert_rows, read_rows
from tracklake.llm import queries
from tracklake.llm.url_filter import apply_url_rules, extract_page_links

PAGES = "page_id bigint, url string"
LINKS = "url string, target string"


def expected_verdict_row(page_id: int | None, url: str | None) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (domain + path_prefix, verdict)
        for domain, path_prefix, verdict in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
        None,
    )


@pytest.mark.parametrize(
    "urls",
    [
        [
            *(
                "https://WWW.Example.COM/en/x",
                "https://a.www.example.com/en/",
                "http://example.com/en/x?y#z",
            ),
            *(
                "https://example.com/EN/",
                "https://notexample.com/en/",
                "https://example.com",
                "x://com/",
            ),
            *(
                "http://a.net/es/",
                "http://a.net?/es/",
                "http://É.net/fr/\n",
                "http://a.org/?to=http://b.net/es/",
            ),
            *(
                None,
                "",
                "example.com/en/",
                "://",
                f"http://{'a.' * 5000}net/fr/{'x' * 100_000}",
            ),
        ],
        [],
    ],
    ids=["odd", "empty"],
)
def test_longest_matching_rule_takes_precedence(spark, urls):
    rows = [*enumerate(urls), *enumerate(urls[:2]), *((None, url) for url in urls[:3])]
    pages_df = create_df_from_ddl(spark, PAGES, rows).withColumns(
        dict.fromkeys(["host", "rule", "node", "own"], F.lit("extra"))
    )
    result_df = apply_url_rules(
        pages_df,
        queries.create_url_rules_df(spark),
        create_df_from_ddl(spark, LINKS, []),
    )
    assert_rows(result_df, [expected_verdict_row(*row) for row in rows])


def test_block_propagates_to_all_aliases_unless_one_is_explicitly_allowed(spark):
    rules = [
        ("bad.test", "/", "block"),
        ("good.test", "", "allow"),
        ("tie.test", "/", "block"),
    ]
    rules += [("TIE.test", "/", "allow"), (None, "/", "block"), ("test", None, "block")]
    redirect_chain = [f"http://hop{hop}.test/" for hop in range(12)]
    links = [
        *zip(redirect_chain, [*redirect_chain[1:], "https://bad.test/gone"]),
        ("http://bad.test/gone#top", "http://mirror.test/"),
    ]
    links += [
        ("http://both.test/", "http://bad.test/page"),
        ("http://both.test/", "http://good.test"),
    ]
    links += [
        ("http://loop.test/a", "http://loop.test/b"),
        ("http://loop.test/b", "http://loop.test/a"),
    ]
    links += [(None, "http://bad.test/"), ("nowhere", "http://bad.test/")]
    expected = {
        redirect_chain[0]: ("block", "bad.test/"),
        "https://MIRROR.test:443?utm_source=feed": ("block", "bad.test/"),
        "http://mirror.test/?page=2": ("allow", None),
        "http://both.test/": ("allow", "good.test"),
        "http://bad.test/page": ("block", None),
        "http://good.test/": ("allow", None),
        "http://loop.test/a": ("allow", None),
        "http://tie.test/": ("allow", None),
        "nowhere": ("allow", None),
        None: ("allow", None),
    }
    result_df = apply_url_rules(
        create_df_from_ddl(spark, PAGES, enumerate(expected)),
        create_df_from_ddl(spark, "host string, path string, verdict string", rules),
        create_df_from_ddl(spark, LINKS, links),
    )
    expected_rows = [
        (page_id, *outcome) for page_id, outcome in enumerate(expected.values())
    ]
    assert_rows(result_df.select("page_id", "verdict", "alias_rule"), expected_rows)


def test_extracts_canonical_links_and_meta_refreshes_from_html(spark):
    targets_by_html = {
        '<LINK href="../b?x=1&amp;y=2" REL="Canonical"><link rel=stylesheet href=c.css>': [
            "http://a.test/b?x=1&y=2"
        ],
        "<link rel=canonical href=//b.test/ ><meta http-equiv='Refresh' content='0; URL=next'>": [
            "http://b.test/",
            "http://a.test/dir/next",
        ],
        "<!-- <link rel=canonical href=/no> --><script>'<link rel=canonical href=/no>'</script>": [],
        '<meta http-equiv="refresh" content="30"><link rel="canonical"><link rel=canonical href="http://[">': [],
        f"{'<p>text</p>' * 50_000}<link rel='canonical' href='/late'/>": [
            "http://a.test/late"
        ],
        None: [],
    }
    url = "http://a.test/dir/page"
    result_df = extract_page_links(
        create_df_from_ddl(
            spark, "url string, html string", [(url, html) for html in targets_by_html]
        )
    )
    assert_rows(
        result_df,
        [(url, target) for targets in targets_by_html.values() for target in targets],
    )


def test_sample_page_verdicts_match_reference(spark, sample_dir):
    expected = [
        expected_verdict_row(row["page_id"], row["url"])
        for row in read_rows(sample_dir, "pages")
    ]
    assert_rows(queries.page_verdicts(spark, sample_dir), expected)
