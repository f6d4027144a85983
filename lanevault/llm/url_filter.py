"""Block and allow rules for crawled URLs, carried over to their aliases.

A page is often known under several addresses: mobile and ``www`` hosts,
tracking parameters, redirects, and canonical links in its HTML. Blocking one
address of such a group blocks them all, unless an allow rule names one of
them.

A rule is ``host/path``. It fits the host and its subdomains where the URL's
path starts with the rule's path; the longest fitting rule decides, and allow
wins between rules of equal length.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanevault.operators.components import connected_components

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

CANONICAL_TAG = r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
REFRESH_TAG = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
LINK_TARGET = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH_TARGET = r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)"""

#: Query parameters that only record where a visitor came from.
TRACKING = r"(^|&)(utm_[a-z]+|ref|fbclid|gclid)=[^&]*"


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The deciding rule as ``struct<rule, verdict>``, null where none fits.

    ``rules`` is a hand-kept policy: it becomes one expression, tried from the
    longest rule to the shortest.
    """
    ordered = sorted(rules.items(), key=lambda item: (-len(item[0]), item[1] != ALLOW, item[0]))
    none = F.lit(None).cast("struct<rule: string, verdict: string>")

    def choose(otherwise: Column, item: tuple[str, str]) -> Column:
        rule, verdict = item
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        return F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(otherwise)

    return reduce(choose, reversed(ordered), none)


def address(url: Column) -> Column:
    """A URL without scheme and fragment, its host in lower case: the name under which links find a page."""
    return F.concat(host_of(url), F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^#]*)", 1))


def canonical_address(name: Column) -> Column:
    """The address without mobile or ``www`` host, tracking parameters and closing slash."""
    bare = F.regexp_replace(name, r"^(www|m)\.(?=[^/?]+\.)", "")
    query = F.regexp_replace(F.regexp_replace(F.regexp_extract(bare, r"\?(.*)$", 1), TRACKING, ""), "^&+|&+$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^([^?]*)", 1), r"/+$", "")
    return F.when(query == "", path).otherwise(F.concat(path, F.lit("?"), query))


def _without_dots(path: Column) -> Column:
    """An absolute path with its ``.`` and ``..`` segments carried out; ``..`` never leaves the root."""
    segments = F.split(F.regexp_replace(path, r"(^|/)(\.\.?)$", "$1$2/"), "/")

    def follow(done: Column, segment: Column) -> Column:
        up = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(segment == "..", up).when(segment == ".", done).otherwise(F.concat(done, F.array(segment)))

    followed = F.aggregate(F.slice(segments, 2, F.size(segments)), F.array(F.lit("")), follow)
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.array_join(followed, "/")).otherwise(path)


def _absolute(target: Column, url: Column) -> Column:
    """The URL that a link target in the HTML of the page ``url`` leads to; null for an empty target or one outside the web."""
    target = F.regexp_replace(target, "(?i)&(amp|#0*38|#x0*26);", "&")
    page_path = F.when(path_of(url) == "", "/").otherwise(path_of(url))
    path, rest = F.regexp_extract(target, r"^([^?#]*)", 1), F.regexp_extract(target, r"^[^?#]*(.*)$", 1)
    page_query = F.regexp_extract(_after_scheme(url), r"^[^?#]*(\?[^#]*)", 1)
    full = (
        F.when(path.startswith("/"), _without_dots(path))
        .when(path != "", _without_dots(F.concat(F.regexp_extract(page_path, r"^(.*/)", 1), path)))
        .when(rest.startswith("?"), path_of(url))
        .otherwise(F.concat(path_of(url), page_query))
    )
    return (
        F.when((target == "") | (host_of(url) == ""), None)
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .otherwise(F.concat(F.lit("http://"), host_of(url), full, rest))
    )


def link_edges(pages: DataFrame) -> DataFrame:
    """``(a, b)`` addresses of one page: canonical links and refresh redirects in ``html``, and canonical forms."""
    url, html = F.col("url"), F.col("html")
    canonical = F.regexp_extract(F.regexp_extract(html, CANONICAL_TAG, 0), LINK_TARGET, 1)
    refresh = F.regexp_extract(F.regexp_extract(html, REFRESH_TAG, 0), REFRESH_TARGET, 1)
    own = address(url)
    links = pages.select("url", canonical.alias("canonical"), refresh.alias("refresh"))
    found = F.array(address(_absolute(F.col("canonical"), url)), address(_absolute(F.col("refresh"), url)), canonical_address(own))
    return links.select(own.alias("a"), F.explode(found).alias("b")).where("a <> b")


def judge_urls(pages: DataFrame, rules: Mapping[str, str], redirects: DataFrame | None = None) -> DataFrame:
    """One row per row of ``pages(page_id, url, html)``: ``page_id, host, path, rule, verdict``.

    ``redirects(from_url, to_url)`` adds redirects seen by the crawler. A page
    with a rule of its own follows it. Any other page is blocked if a rule
    blocks one of its aliases and none allows one, and allowed otherwise. A
    null URL, or one without ``://``, has an empty host and path, no alias and
    is allowed. Repeated rows give repeated results.
    """
    edges = link_edges(pages)
    if redirects is not None:
        edges = edges.union(redirects.select(address(F.col("from_url")), address(F.col("to_url"))))
    aliases = connected_components(edges)
    node_url = F.concat(F.lit("http://"), F.col("node"))
    ruled = aliases.withColumn("verdict", matching_rule(host_of(node_url), path_of(node_url), rules)["verdict"])
    blocked_groups = (
        ruled.groupBy("component")
        .agg(F.max(F.col("verdict") == BLOCK).alias("blocks"), F.max(F.col("verdict") == ALLOW).alias("allows"))
        .where("blocks and not allows")
        .select("component")
    )
    blocked = ruled.where("verdict is null").join(blocked_groups, "component", "left_semi")
    blocked = blocked.select(F.col("node").alias("address"), F.lit(BLOCK).alias("alias_verdict"))

    url = F.col("url")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), address(url).alias("address"))
    judged = judged.withColumn("own", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.join(blocked, "address", "left").select(
        "page_id",
        "host",
        "path",
        F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "alias_verdict", F.lit(ALLOW)).alias("verdict"),
    )
