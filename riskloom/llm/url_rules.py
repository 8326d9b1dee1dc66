"""Allow and block rules for urls, passed on to the aliases of a page.

Pages are aliases if they share an address: their own, the canonical one they
name, or the one they redirect to.  A page without a rule of its own follows
its aliases: it is blocked if one of them is, unless another is allowed by name.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.components import connected_components
from riskloom.llm.tables import written


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    at = F.instr(url, "://")
    return F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """Up to the path, query or fragment, with A-Z lower-cased; a port stays."""
    return lower_ascii(F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), r"(?s)^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), r"(?s)^[^/?#]*([^?#]*)", 1)


def url_address(url: Column) -> Column:
    """What a url says about the page: no scheme, fragment, or campaign parameters; null without a host."""
    rest = F.regexp_replace(F.substring_index(_after_scheme(url), "#", 1), r"(?<=[?&])utm_[^&]*(&|$)", "")
    path = F.regexp_replace(F.regexp_replace(rest, r"(?s)^[^/?]*", ""), r"[?&/]+$", "")
    return F.when(url_host(url) != "", F.concat(url_host(url), path))


def best_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits as (length, allow, rule), or null; of equally long ones, one that allows.

    The rules are part of the plan: a list that people keep, not a table.
    """
    options = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                      F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.verdict == "allow").alias("allow"),
                               F.lit(r.host + r.path).alias("rule"))) for r in rules]
    kind = "array<struct<length: int, allow: boolean, rule: string>>"
    return F.array_max(F.array_compact(F.array(*options).cast(kind)))


def _resolved(target: Column, url: Column) -> Column:
    """``target`` as a whole url, seen from the page at ``url``."""
    site = F.concat(F.lit("http://"), url_host(url))
    folder = F.regexp_replace(url_path(url), r"[^/]*$", "")
    beside = F.concat(F.when(folder == "", "/").otherwise(folder), target)
    steps = F.split(F.regexp_extract(beside, r"(?s)^[^?#]*", 0), "/")
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: F.when(
        step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(
        step == ".", done).otherwise(F.concat(done, F.array(step))))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(target.startswith("/"), F.concat(site, target))
            .when(target.startswith("?"), F.concat(site, url_path(url), target))
            .otherwise(F.concat(site, F.array_join(walked, "/"), F.regexp_extract(target, r"(?s)[?#].*", 0))))


def linked_addresses(html: Column, url: Column) -> Column:
    """Addresses that a page names as its canonical one or redirects to; relative ones start from the page's own."""
    def tags(name: str, attribute: str, value: str) -> Column:
        found = F.regexp_extract_all(html, F.lit(rf"(?is)<{name}\b[^>]*>"), F.lit(0))
        return F.filter(found, lambda tag: tag.rlike(rf"(?is)\b{attribute}\s*=\s*[\"']?\s*{value}\b"))

    def target(tag: Column, name: str) -> Column:
        return F.regexp_extract(tag, rf"(?is)\b{name}\s*=\s*[\"']?\s*([^\"'\s>]+)", 1)

    targets = F.concat(F.transform(tags("link", "rel", "canonical"), lambda tag: target(tag, "href")),
                       F.transform(tags("meta", "http-equiv", "refresh"), lambda tag: target(tag, "url")))
    named = F.filter(F.transform(targets, lambda t: F.replace(t, F.lit("&amp;"), F.lit("&"))), lambda t: t != "")
    return F.transform(named, lambda t: url_address(_resolved(t, url)))


def judge_pages(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Judge the url of every page.

    ``pages`` has page_id, url and html, besides any other columns.  Returns
    page_id, host, path, rule (null if none fits), verdict (allow or block) and
    alias_of (the smallest page_id among the page's aliases, itself included).
    A null url, or one without ``://``, has an empty host and path, no rule and
    no address.  Pages without a page_id have no aliases.
    """
    page = F.col("page_id").cast("long")
    judged = pages.select(page.alias("page_id"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = written(judged.withColumn("best", best_rule(F.col("host"), F.col("path"), rules)), "judged-pages")

    own = F.array(url_address(F.col("url")))
    named = F.coalesce(linked_addresses(F.col("html"), F.col("url")), F.expr("array() :: array<string>"))
    addresses = written(pages.where("page_id is not null").select(
        page.alias("a"), F.explode(F.array_distinct(F.array_compact(F.concat(own, named)))).alias("address")),
        "page-addresses")
    shared = addresses.groupBy("address").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last")
    groups = connected_components(addresses.join(shared, "address").select("a", "b")).withColumnRenamed("node", "page_id")

    members = judged.join(groups, "page_id", "left")
    ruled = members.where("component is not null").groupBy("component").agg(
        F.max("best.allow").alias("any_allowed"), F.min("best.allow").alias("all_allowed"))
    follows = F.when(~F.col("all_allowed") & ~F.col("any_allowed"), "block").otherwise("allow")
    return members.join(ruled, "component", "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.when(F.col("best.allow"), "allow").when(~F.col("best.allow"), "block").otherwise(follows).alias("verdict"),
        F.coalesce("component", "page_id").alias("alias_of"))
