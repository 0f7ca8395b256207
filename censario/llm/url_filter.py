"""URL filtering with allow and block rules, where blocks propagate to a page's aliases.

Redirects and canonical links mark two URLs as aliases of the same page. Aliases are grouped into
connected components, and a block on any URL in a component applies to all of them, except those
that a rule explicitly allows.
"""

import re
from contextlib import suppress
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censario.llm.tasks import ship_library, sanitize_text
from censario.operators.components import connected_components
from censario.operators.skew import broadcast_if_small, join_summary
from censario.storage import materialise

ALLOW, BLOCK = "allow", "block"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_PATH_QUERY_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Also match comments and scripts, so that tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*>))"
)
_ALIAS_KEYWORD_PATTERN = "(?i)canonical|refresh"
_META_REFRESH_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)""", re.IGNORECASE
)


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return one row per page: ``page_id, host, path, rule, verdict, inherited_rule``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches pages on its host or
    any subdomain whose path starts with the rule's path. The longest match becomes the page's
    ``rule`` and sets the verdict; allow wins ties. A page with no matching rule is blocked if any
    of its aliases is blocked, even one that is not in ``pages``, and ``inherited_rule`` then holds
    that alias's rule.

    Aliases come from the pages' canonical links and meta refreshes, and from the ``source`` and
    ``target`` columns of ``redirects``. URLs that differ only in scheme or fragment are equivalent.

    A null URL, or one without ``://``, has an empty host and path and no aliases, and is allowed.
    Null HTML has no links, and a null rule path is treated as empty. Duplicate rows are preserved,
    extra columns are ignored, and empty input returns an empty result.
    """
    ship_library(pages.sparkSession)
    rules = _validate_rules(rules)
    tags = F.regexp_extract_all(sanitize_text(html_column), F.lit(_TAG_PATTERN))
    parsed = pages.select(
        F.col(id_column).alias("page_id"),
        sanitize_text(url_column).alias("url"),
        F.filter(tags, lambda tag: tag.rlike(_ALIAS_KEYWORD_PATTERN)).alias("tags"),
    )
    parsed = materialise(parsed, "pages")

    target = F.arrow_udf(_resolve_alias_urls, "string")("source", "tag")
    edges = parsed.select(F.col("url").alias("source"), F.explode("tags").alias("tag"))
    edges = edges.select("source", target.alias("target"))
    if redirects is not None:
        edges = edges.unionByName(redirects.select("source", "target"))
    inherited_blocks = _propagate_block_rules(materialise(edges, "aliases"), rules)

    direct_matches = _with_matching_rule(
        parsed.select("page_id", *_parse_url(F.col("url"))), rules
    )
    joined = join_summary(direct_matches, inherited_blocks, ["address"], "left")
    inherited_rule = F.when(F.col("rule").isNull(), F.col("inherited_rule"))
    verdict = F.coalesce(
        "verdict", F.when(inherited_rule.isNull(), ALLOW).otherwise(BLOCK)
    )
    verdict_columns = verdict.alias("verdict"), inherited_rule.alias("inherited_rule")
    return joined.select("page_id", "host", "path", "rule", *verdict_columns)


def _validate_rules(rules: DataFrame) -> DataFrame:
    verdict = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict"))
    return rules.select(
        _ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        verdict.otherwise(F.raise_error("a rule's verdict is allow or block")).alias(
            "verdict"
        ),
    ).distinct()


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _parse_url(url: Column) -> list[Column]:
    """Return the ``host``, ``path`` and ``address`` (hash of the normalised URL) columns."""
    host, path, query = (
        F.regexp_extract(url, _HOST_PATH_QUERY_PATTERN, group) for group in (1, 2, 3)
    )
    normalized_url = F.concat(
        _ascii_lower(host), F.when(path == "", "/").otherwise(path), query
    )
    url_hash = F.when(host != "", F.unhex(F.sha2(normalized_url, 256)).substr(1, 16))
    return [
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        url_hash.alias("address"),
    ]


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching ``rule`` for each host and path, and its ``verdict``.

    Hosts are exploded into their parent domains, and paths are truncated to each prefix length in
    the domain's rules. Both joins are then equi-joins, which avoids a cross product of a domain's
    pages and rules.
    """
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    parent_domains = F.array(
        *(F.substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
    )
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    matches = (
        urls.select(
            "host", "path", F.explode(F.array_distinct(parent_domains)).alias("domain")
        )
        .join(broadcast_if_small(prefix_lengths), "domain")
        .select("host", "path", "domain", F.explode("lengths").alias("length"))
        .withColumn("prefix", F.left("path", "length"))
        .join(broadcast_if_small(rules), ["domain", "prefix"])
    )
    rule = F.concat("domain", "prefix").alias("rule")
    verdict = F.col("verdict")
    best = F.max(F.struct(F.length(rule), verdict == ALLOW, rule, verdict)).alias(
        "best"
    )
    best_matches = matches.groupBy("host", "path").agg(best)
    best_matches = best_matches.select("host", "path", "best.rule", "best.verdict")
    return join_summary(urls, best_matches, ["host", "path"], "left")


def _propagate_block_rules(edges: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(address, inherited_rule)`` for every URL in a component with a blocked URL."""
    parsed_edges = edges.select(
        *(
            F.struct(*_parse_url(F.col(column))).alias(column)
            for column in edges.columns
        )
    )
    parsed_edges = parsed_edges.filter(
        F.col("source.address") != F.col("target.address")
    )
    roots = connected_components(parsed_edges, "source.address", "target.address").toDF(
        "address", "root"
    )
    urls = parsed_edges.select(F.inline(F.array("source", "target"))).distinct()
    members = urls.join(roots, "address", "left").withColumn(
        "root", F.coalesce("root", "address")
    )
    members = materialise(members, "alias-classes")

    blocked = _with_matching_rule(members, rules).filter(F.col("verdict") == BLOCK)
    blocked_components = blocked.groupBy("root").agg(
        F.min("rule").alias("inherited_rule")
    )
    addresses = members.select("address", "root").distinct()
    return join_summary(addresses, blocked_components, ["root"]).drop("root")


class _AliasTagParser(HTMLParser):
    """Extracts the ``target`` URL from a single canonical link or meta refresh tag."""

    target: str | None = None

    def handle_starttag(self, tag, attrs):
        attributes = {name: value or "" for name, value in reversed(attrs)}
        if tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
            self.target = attributes.get("href")
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            refresh_match = _META_REFRESH_PATTERN.match(attributes.get("content", ""))
            self.target = refresh_match and refresh_match[1]


def _resolve_alias_urls(urls: pa.Array, tags: pa.Array) -> pa.Array:
    return pa.array(
        map(_resolve_alias_url, urls.to_pylist(), tags.to_pylist()), pa.string()
    )


def _resolve_alias_url(url: str, tag: str) -> str | None:
    """Return the absolute URL that a tag points to, or None if either URL is malformed."""
    parser = _AliasTagParser()
    parser.feed("<" + tag)
    with suppress(ValueError):
        return parser.target and urljoin(url, parser.target.strip())
    return None
