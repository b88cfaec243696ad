"""URL filter: allow and block rules, carried over to aliases of a blocked address.

Rules match a host with its subdomains and a path prefix; the longest rule
wins. Addresses without a rule of their own take the decision of the addresses
they redirect to, are redirected from, or share a canonical link with: a group
of aliases is blocked if a rule blocks one of them, unless a rule explicitly
allows one of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from proscenium.llm.components import connected_components


@dataclass(frozen=True)
class UrlRule:
    """``target`` is a host, a slash and the start of a path, such as ``example.org/es/``."""

    verdict: str
    target: str


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty without one or for null."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path after the host, up to ``?``, ``#`` or the end; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_address(url: Column) -> Column:
    """Host, path and query, without the fragment; empty without a host part."""
    return F.concat(url_host(url), F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^#]*)", 1))


def match_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, null where none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.target)):
        domain, slash, rest = rule.target.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule.target).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def filter_urls(pages: DataFrame, links: DataFrame, rules: list[UrlRule], key: str = "page_id", url: str = "url") -> DataFrame:
    """(key, host, path, rule, verdict, inherited) for every row of ``pages``.

    ``links`` holds redirects and canonical links as (from_url, to_url). Addresses
    with different queries are different pages; rules see host and path only, and
    fragments never count. Null addresses, and addresses without
    ``://``, have an empty host and path, match no rule, have no aliases and
    are allowed. Repeated rows are judged alike; other columns are ignored.
    """
    judged = pages.select(
        F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"), url_address(F.col(url)).alias("_address")
    ).withColumn("_own", match_rule(F.col("host"), F.col("path"), rules))
    groups = connected_components(
        links.select(url_address(F.col("from_url")).alias("a"), url_address(F.col("to_url")).alias("b")).where("a <> '' and b <> ''")
    )
    # Decisions of a group come from all its addresses, crawled or not.
    host, path = F.regexp_extract("node", "^[^/?]*", 0), F.regexp_extract("node", "^[^/?]*([^?]*)", 1)
    decided = (
        groups.withColumn("_v", match_rule(host, path, rules)["verdict"])
        .groupBy("component")
        .agg(F.coalesce(F.bool_or(F.col("_v") == "block"), F.lit(False)).alias("_block"),
             F.coalesce(F.bool_or(F.col("_v") == "allow"), F.lit(False)).alias("_allow"))
        .where("_block and not _allow")
        .select("component")
    )
    blocked = groups.join(decided, "component", "left_semi").select(F.col("node").alias("_address"), F.lit(True).alias("inherited"))
    return (
        judged.withColumn("_address", F.when(F.col("_own").isNull(), F.col("_address")))
        .join(blocked, "_address", "left")
        .select(
            key, "host", "path", F.col("_own.rule").alias("rule"),
            F.coalesce(F.col("_own.verdict"), F.when(F.col("inherited"), "block").otherwise("allow")).alias("verdict"),
            F.coalesce("inherited", F.lit(False)).alias("inherited"),
        )
    )
