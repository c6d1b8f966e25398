"""Allow and block decisions for URLs that also hold for their aliases.

A rule names a host and a path prefix and fits the host's subdomains too; the
longest fitting rule decides.  A URL that no rule fits takes the decision of its
aliases: URLs are equivalent if one redirects to the other or names it as its
canonical address, or if they differ only in scheme, default port, fragment or
tracking parameters.  Equivalence spreads through connected components.  If the
aliases disagree, an explicit allow wins.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantrail.llm.columns import text_or_empty
from quantrail.llm.components import connected_components
from quantrail.session import materialize


class Rule(NamedTuple):
    """``action`` is ``allow`` or ``block``; ``path`` starts with a slash."""

    action: str
    host: str
    path: str


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str | Column) -> Column:
    """The host after the first ``://``, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(text_or_empty(url), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: str | Column) -> Column:
    """The path after the host, up to a query or fragment; else empty."""
    return F.regexp_extract(text_or_empty(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """A struct with the longest rule that fits, or null.

    Length counts host and path together; among equals an allow rule wins.  The
    rules are configuration and become part of the plan.
    """
    known = [
        F.struct(
            F.lit(len(r.host) + len(r.path)).alias("length"),
            F.lit(r.action != "allow").alias("blocks"),
            F.lit(r.host).alias("host"),
            F.lit(r.path).alias("path"),
            F.lit(r.action).alias("action"),
        )
        for r in rules
    ]
    if not known:
        return F.lit(None).cast("struct<length:int,blocks:boolean,host:string,path:string,action:string>")
    fits = lambda r: ((host == r["host"]) | F.endswith(host, F.concat(F.lit("."), r["host"]))) & F.startswith(path, r["path"])
    return F.get(F.array_sort(F.filter(F.array(*known), fits), lambda a, b: order(a, b)), F.lit(0))


def order(a: Column, b: Column) -> Column:
    """Longer rules first, allow before block."""
    by_length = b["length"] - a["length"]
    return F.when(by_length != 0, by_length).otherwise(a["blocks"].cast("int") - b["blocks"].cast("int"))


def canonical(url: Column) -> Column:
    """The URL without what never changes the page: scheme, default port,
    fragment and tracking parameters."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(r"^(?:utm_\w+|gclid|fbclid|msclkid)(?:=|$)"))
    path = path_of(url)
    return F.concat(
        F.regexp_replace(host_of(url), r":(?:80|443)$", ""),
        F.when(path == "", F.lit("/")).otherwise(path),
        F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(F.lit("")),
    )


def alias_targets(url: Column, html: Column) -> Column:
    """The addresses a page redirects to or names as canonical, made absolute."""
    tags = F.regexp_extract_all(text_or_empty(html), F.lit(r"(?i)<(?:link|meta)\b[^>]*+>"), F.lit(0))
    plain = lambda tag: F.regexp_replace(tag, "&amp;", "&")
    value = lambda tag, name: F.regexp_extract(plain(tag), rf"""(?i)\b{name}\s*=\s*["']?\s*([^"'\s>]+)""", 1)

    def target(tag: Column) -> Column:
        return (
            F.when(tag.rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b"), value(tag, "href"))
            .when(tag.rlike(r"(?i)\bhttp-equiv\s*=\s*[\"']?refresh\b"), F.regexp_extract(plain(tag), r"""(?i)\burl\s*=\s*["']?\s*([^"'\s>]+)""", 1))
            .when(tag.rlike(r"(?i)\bproperty\s*=\s*[\"']?og:url\b"), value(tag, "content"))
            .otherwise(F.lit(""))
        )

    site = F.concat(F.lit("http://"), host_of(url))

    def absolute(address: Column) -> Column:
        return (
            F.when(F.contains(address, F.lit("://")), address)
            .when(F.startswith(address, F.lit("//")), F.concat(F.lit("http:"), address))
            .when(F.startswith(address, F.lit("/")), F.concat(site, address))
            .otherwise(F.concat(site, F.regexp_replace(path_of(url), r"[^/]*$", ""), address))
        )

    return F.transform(F.filter(F.transform(tags, target), lambda a: a != ""), absolute)


def judge(pages: DataFrame, rules: list[Rule], url: str = "url", html: str = "html", keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """One row per page: the ``keep`` columns, ``host, path, rule, verdict``.

    ``rule`` is the fitting rule's host and path, null if none fits; the verdict
    is then that of the aliases, and ``allow`` without any.  Aliases include
    addresses that pages redirect to or name as canonical, whether or not they are
    pages of the table.  A null URL, or one without ``://``, has an empty host and
    path, no rule and no alias.  Repeated rows are judged alike, each once.  A
    ``keep`` column with the name of a result column is left out.
    """
    address = text_or_empty(url)
    kept = [c for c in keep if c.lower() not in ("host", "path", "rule", "verdict")]

    def described(target: Column) -> Column:
        return F.struct(canonical(target).alias("key"), rule_for(host_of(target), path_of(target), rules)["action"].alias("action"))

    judged = materialize(
        pages.select(
            F.struct(*kept).alias("_kept") if kept else F.lit(None).alias("_kept"),
            host_of(address).alias("host"),
            path_of(address).alias("path"),
            rule_for(host_of(address), path_of(address), rules).alias("_rule"),
            F.when(F.contains(address, F.lit("://")), canonical(address)).alias("_key"),
            F.transform(alias_targets(address, F.col(html)), described).alias("_targets"),
        ),
        "urls",
    )
    edges = judged.select("_key", F.explode("_targets").alias("_target"))
    aliases = materialize(connected_components(edges.select("_key", "_target.key"), "_key", "key"), "aliases")
    named = judged.join(aliases, judged["_key"] == aliases["node"], "left").withColumn("_group", F.coalesce("component", "_key"))
    targets = edges.join(aliases, F.col("_target.key") == F.col("node"), "left")
    actions = named.select("_group", F.col("_rule.action").alias("_action")).union(
        targets.select(F.coalesce("component", "_target.key"), "_target.action")
    )
    decided = (
        actions.where(F.col("_action").isNotNull())
        .groupBy(F.col("_group").alias("_decided"))
        .agg(F.min("_action").alias("_action"))  # "allow" sorts before "block"
    )
    own = F.col("_rule.action")
    return named.join(decided, F.when(own.isNull(), F.col("_group")) == F.col("_decided"), "left").select(
        *[F.col("_kept")[c].alias(c) for c in kept],
        "host",
        "path",
        F.concat("_rule.host", "_rule.path").alias("rule"),
        F.coalesce(own, "_action", F.lit("allow")).alias("verdict"),
    )
