"""Allow and block rules for web addresses, carried over to their aliases.

A page whose address no rule fits is judged by its aliases: addresses that
redirect to it or that name the same canonical address. Aliases are the
connected components of all such links. An allowed alias outweighs blocked
ones; a page that a rule fits keeps that rule's verdict.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.tables import SharedTables

ALLOW, BLOCK = "allow", "block"
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Host prefixes and query parameters that lead to the same page.
SAME_HOST = r"^(www|m|mobile|amp)\."
TRACKING = r"(^|&)(utm_[^=&]*|ref|fbclid|gclid)(=[^&]*)?(?=&|$)"
CANONICAL_TAG = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH_TAG = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


def url_part(url: Column, group: int) -> Column:
    """Host (1), path (2) or query (3) of an address; empty if it is null or has no ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?", group)
    return F.coalesce(F.translate(found, ASCII_UPPER, ASCII_LOWER) if group == 1 else found, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null.

    ``rules`` is a configured list of (verdict, host/path). A rule fits its host
    and all subdomains where the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[0] == ALLOW)):
        rule_host, _, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rule_path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def canonical_address(url: Column) -> Column:
    """What an address usually redirects to: without scheme, fragment, tracking, www or mobile host, file ending and last slash."""
    host = F.regexp_replace(url_part(url, 1), SAME_HOST, "")
    path = F.regexp_replace(url_part(url, 2), r"(/index)?(\.html?)?/*$", "")
    query = F.regexp_replace(F.regexp_replace(url_part(url, 3), TRACKING, ""), "^&", "")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def whole_target(url: str, target: str) -> str | None:
    """The address that a link on the page ``url`` leads to; null if either can't be read."""
    try:
        return urljoin(url, target)
    except ValueError:
        return None


def page_links(pages: DataFrame) -> DataFrame:
    """Alias links (a, b) of ``pages`` (url, html): to the canonical address, the canonical-link tag's and the refresh tag's.

    Relative targets are resolved against the page's own address.
    """
    def resolved(urls: pa.Array, targets: pa.Array) -> pa.Array:
        return pa.array([whole_target(*pair) for pair in zip(urls.to_pylist(), targets.to_pylist())], pa.string())

    known = pages.where(F.col("url").contains("://"))
    canonical = F.regexp_extract(F.regexp_extract("html", CANONICAL_TAG, 0), r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(F.regexp_extract("html", REFRESH_TAG, 0), r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    tagged = (known.select(F.col("url").alias("a"), F.explode(F.array(canonical, refresh)).alias("target")).where("target != ''")
              .withColumn("target", F.arrow_udf(resolved, "string")("a", "target")).where(F.col("target").contains("://")))
    return known.select(F.col("url").alias("a"), F.col("url").alias("target")).unionByName(tagged).select("a", canonical_address(F.col("target")).alias("b"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], tables: SharedTables,
                redirects: DataFrame | None = None) -> DataFrame:
    """Verdict for every row of ``pages`` (page_id, url, html): page_id, host, path, rule, verdict, by_alias.

    ``redirects`` may add known redirects (from_url, to_url). ``by_alias`` tells
    that only an alias's rule decided. A page that neither a rule nor an alias
    decides is allowed, such as one without an address.
    """
    url = F.col("url")
    judged = tables.store(pages.select("page_id", "url", url_part(url, 1).alias("host"), url_part(url, 2).alias("path"))
                          .withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)))
    links = page_links(pages.select("url", "html"))
    if redirects is not None:
        links = links.unionByName(redirects.select(F.col("from_url").alias("a"), canonical_address(F.col("to_url")).alias("b")))
    aliases = tables.store(connected_components(links, tables).withColumnRenamed("node", "url"))
    by_url = judged.where("found is not null").select("url", "found.verdict").distinct()
    decided = (by_url.join(aliases, "url").groupBy("component")
               .agg(F.when(F.max((F.col("verdict") == ALLOW).cast("int")) == 1, ALLOW).otherwise(BLOCK).alias("alias_verdict")))
    of_url = aliases.join(decided, "component").select("url", "alias_verdict")
    return (judged.join(of_url, "url", "left")
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", "alias_verdict", F.lit(ALLOW)).alias("verdict"),
                    (F.col("found").isNull() & F.col("alias_verdict").isNotNull()).alias("by_alias")))
