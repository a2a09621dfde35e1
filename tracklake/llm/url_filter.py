"""Apply allow and block rules to URLs and propagate the verdicts to aliases of the same page.

Aliases are the connected components of the graph of redirects and canonical links. A URL that matches a rule keeps
that rule's verdict. An unmatched URL is blocked if its component has a blocked URL and no explicitly allowed one.
"""

from collections.abc import Iterator
from contextlib import suppress
from html import unescape
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.tasks import flat_map
from tracklake.llm.text import lower_ascii, null_to_empty
from tracklake.operators.graph import connected_components, build_undirected_graph
from tracklake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that track visitors and do not affect page content.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
# Also match comments and scripts so that tags inside them are skipped.
_HTML_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)


def apply_url_rules(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `alias_rule` for each row of `pages` (`page_id`, `url`).

    `rules` has `host`, `path` and `verdict`. A rule matches URLs on its host or any subdomain by path prefix.
    The longest matching rule takes precedence, and allow rules win ties. Rules with a null field are ignored.
    `links` has `url` and `target`, e.g. from `extract_page_links` or crawler redirects; neither has to be in `pages`.
    `alias_rule` is the rule inherited from an alias when the URL has no direct match.

    A URL that is null or lacks `://` has an empty host and path, has no aliases, and is allowed. Duplicate rows and
    rows with null ids are each evaluated by their own URL.
    """
    links = materialize(
        links.select("url", "target").filter(
            (host("url") != "") & (host("target") != "")
        )
    )
    link_urls = links.select(
        F.explode(F.array("url", "target")).alias("url")
    ).distinct()
    urls = pages.select("page_id", "url", F.lit(True).alias("is_page")).unionByName(
        link_urls, allowMissingColumns=True
    )
    parsed = urls.select(
        "page_id",
        "is_page",
        host("url").alias("host"),
        path("url").alias("path"),
        normalize_url("url").alias("node"),
    )

    edges = links.select(
        normalize_url("url").alias("from"), normalize_url("target").alias("to")
    )
    components = connected_components(
        build_undirected_graph(edges.filter(F.col("from") != F.col("to")))
    )
    urls_with_rules = materialize(
        _with_best_rule(materialize(parsed), rules)
        .join(materialize(components), "node", "left")
        .select(
            "page_id",
            "is_page",
            "host",
            "path",
            "own",
            F.coalesce("component", "node").alias("class"),
        )
    )
    # Allow rules sort after all block rules, so `max` prefers them.
    precedence = F.struct("own.allows", "own.length", "own.rule")
    alias_rules = (
        urls_with_rules.filter(F.col("own").isNotNull())
        .groupBy("class")
        .agg(F.max(precedence).alias("inherited"))
    )
    is_allowed = F.coalesce("own.allows", "inherited.allows", F.lit(True))
    return (
        urls_with_rules.filter("is_page")
        .join(materialize(alias_rules), "class", "left")
        .select(
            "page_id",
            "host",
            "path",
            "own.rule",
            F.when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict"),
            F.when(F.col("own").isNull(), F.col("inherited.rule")).alias("alias_rule"),
        )
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return `url` and an absolute `target` for each canonical link and meta refresh in the `html` of `pages`."""
    tag = F.col("tag")
    is_canonical = tag.rlike("(?i)^link") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(^|\s)canonical(\s|$)"
    )
    is_refresh = tag.rlike("(?i)^meta") & (
        F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
    )
    target = F.when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh,
        F.regexp_extract(
            _extract_attribute(tag, "content"), r"""(?i)\burl\s*=\s*["']?([^"']*)""", 1
        ),
    )
    raw_links = (
        pages.select(
            "url",
            F.explode(F.regexp_extract_all("html", F.lit(_HTML_TAG_PATTERN), 1)).alias(
                "tag"
            ),
        )
        .select("url", F.trim(target).alias("target"))
        .filter(F.col("url").isNotNull() & (F.col("target") != ""))
    )
    return flat_map(raw_links, _resolve_url, "url string, target string")


def host(url: Column | str) -> Column:
    """Extract the text after the first `://` up to `/`, `?`, `#` or the end, lowercasing ASCII letters."""
    return lower_ascii(
        F.regexp_extract(null_to_empty(url), _HOST_PATH_QUERY_PATTERN, 1)
    )


def path(url: Column | str) -> Column:
    """Extract the text after the host up to `?`, `#` or the end."""
    return F.regexp_extract(null_to_empty(url), _HOST_PATH_QUERY_PATTERN, 2)


def normalize_url(url: Column | str) -> Column:
    """Strip the scheme, default port, tracking parameters and fragment, which are assumed not to affect the page."""
    parameters = F.split(
        F.regexp_extract(null_to_empty(url), _HOST_PATH_QUERY_PATTERN, 3), "&"
    )
    query = F.array_join(
        F.filter(
            parameters, lambda parameter: ~parameter.rlike(_TRACKING_PARAM_PATTERN)
        ),
        "&",
    )
    host_and_path = F.concat(
        F.regexp_replace(host(url), ":(80|443)$", ""),
        F.regexp_replace(path(url), "^$", "/"),
    )
    return F.concat_ws("?", host_and_path, F.nullif(query, F.lit("")))


def _with_best_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `own`, the best matching rule or null. Joining rules to distinct hosts supports rule lists of any size."""
    rule_host = lower_ascii(F.col("host"))
    rule = F.concat(rule_host, "path")
    priority = F.struct(
        F.length(rule).alias("length"),
        (F.col("verdict") == ALLOW).alias("allows"),
        rule.alias("rule"),
    )
    valid_rules = (
        rules.select("host", "path", "verdict").dropna().filter(F.col("host") != "")
    )
    domain_rules = valid_rules.select(
        rule_host.alias("domain"),
        F.struct(priority.alias("ranked"), "path").alias("candidate"),
    )
    # A domain name has at most 127 labels, so longer suffixes cannot match a rule.
    labels = F.split("host", r"\.", 127)
    dot = F.lit(".")
    domains = F.transform(
        labels,
        lambda _, index: F.call_function(
            "substring_index", F.col("host"), dot, -index - 1
        ),
    )
    host_rules = materialize(
        urls.select("host")
        .distinct()
        .withColumn("domain", F.explode(domains))
        .join(domain_rules, "domain")
        .groupBy("host")
        .agg(F.collect_set("candidate").alias("candidates"))
    )
    matches = F.filter(
        "candidates", lambda candidate: F.startswith("path", candidate["path"])
    )
    return (
        urls.join(host_rules, "host", "left")
        .withColumn("own", F.array_max(matches["ranked"]))
        .drop("candidates")
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    """Extract a single-quoted, double-quoted or unquoted attribute value, or an empty string if it is missing."""
    pattern = rf"""(?is)\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))"""
    return F.concat(*(F.regexp_extract(tag, pattern, group) for group in (1, 2, 3)))


def _resolve_url(url: str, target: str) -> Iterator[tuple[str, str]]:
    """Yield `url` and the `target` resolved against it, skipping URLs that cannot be parsed."""
    with suppress(ValueError):
        yield url, urljoin(url, unescape(target))
