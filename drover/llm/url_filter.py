"""Allow and block pages by URL rules, and carry decisions over to the aliases of a page.

A page often answers at several addresses: it redirects, or it names its
canonical address. Redirects and canonical links are edges between addresses;
all addresses that they connect are one page, so a block of one address holds
for every alias, unless one of them is explicitly allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drover.llm.common import connected_components, lower_ascii, stored


class Rule(NamedTuple):
    """``action`` (allow or block) for a host, its subdomains, and the paths that start with ``path``."""

    action: str
    host: str
    path: str


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")


def host_of(url: Column) -> Column:
    """Host of ``url`` with A-Z in lower case; empty without ``://`` or for null."""
    return F.coalesce(lower_ascii(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)), F.lit(""))


def path_of(url: Column) -> Column:
    """Path of ``url`` without query and fragment; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """Host, path and query: what tells two pages apart whatever the scheme and fragment; null if there is no host."""
    rest = F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^#]*)", 1)
    host = host_of(url)
    return F.when(host != "", F.concat(host, F.when(rest == "", F.lit("/")).otherwise(rest)))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``action``; null if none does. Allow wins a tie."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.action != "allow"))
    found = F.lit(None).cast("struct<rule:string,action:string>")
    for r in reversed(ordered):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.action).alias("action"))).otherwise(found)
    return found


def resolved(target: Column, page: Column) -> Column:
    """Full URL that ``target`` means on ``page``; null for other schemes, such as mailto, and places on the page itself."""
    path = F.when(path_of(page) == "", F.lit("/")).otherwise(path_of(page))
    folder = F.regexp_extract(path, r"^(?s)(.*/)?", 0)
    query = F.regexp_extract(target, r"(?s)[?#].*$", 0)
    local = F.regexp_extract(target, r"^[^?#]*", 0)
    parts = F.split(F.when(local.startswith("/"), local).otherwise(F.concat(folder, local)), "/")
    # "." stays in a folder and ".." leaves it; as the last part both mean a folder.
    up = lambda done: F.when(F.size(done) > 1, F.slice(done, F.lit(1), F.greatest(F.lit(0), F.size(done) - 1))).otherwise(done)
    walk = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: F.when(part == "..", up(done)).when(part == ".", done).otherwise(F.concat(done, F.array(part))))
    walked = F.concat(F.array_join(walk, "/"), F.when(F.element_at(parts, -1).isin(".", ".."), F.lit("/")).otherwise(""))
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:|^#|^$"), F.lit(None).cast("string"))
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .otherwise(F.concat(F.lit("http://"), host_of(page), F.when(local == "", path).otherwise(walked), query))
    )


def alias_edges(pages: DataFrame) -> DataFrame:
    """Edges from each page's address to the addresses that its canonical links and refresh redirects name.

    Reads ``url`` and ``html``; relative targets are resolved against the page.
    """
    tags = F.regexp_extract_all("html", F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), 0)
    named = F.filter(tags, lambda t: t.rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b|http-equiv\s*=\s*[\"']?refresh\b"))
    found = pages.where(F.col("html").rlike(r"(?i)canonical|refresh")).select("url", F.explode(named).alias("tag"))
    target = F.regexp_extract("tag", r"(?i)\b(?:href|url)\s*=\s*[\"']?([^\"'\s>]+)", 1)
    found = found.select("url", F.replace(target, F.lit("&amp;"), F.lit("&")).alias("to"))
    to = resolved(F.col("to"), F.col("url"))
    return found.select(address_of(F.col("url")).alias("a"), address_of(to).alias("b")).where("a <> b")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], redirects: DataFrame | None = None) -> DataFrame:
    """Verdict on every page of ``pages`` (``url``, ``html`` and any other columns).

    Adds ``host``, ``path``, ``rule`` (the longest fitting rule, or null),
    ``verdict`` (allow or block) and ``decided_by`` (rule, alias or default).
    A fitting rule decides. Without one, a page is blocked if an address that
    redirects or canonical links connect with its own is blocked and none of
    them is allowed by a rule; all else is allowed. ``redirects`` may add edges
    seen while crawling: two columns of full URLs.

    Null or malformed URLs have empty host and path and are allowed by default;
    repeated pages each get their row; an empty table gives an empty result.
    """
    edges = alias_edges(pages)
    if redirects is not None:
        source, target = redirects.columns
        edges = edges.union(redirects.select(address_of(F.col(source)), address_of(F.col(target))))
    members = connected_components(edges)
    url = F.concat(F.lit("http://"), F.col("node"))
    ruled = members.withColumn("action", matching_rule(host_of(url), path_of(url), rules)["action"])
    groups = ruled.groupBy("component").agg(
        F.bool_or(F.col("action") == "allow").alias("allowed"), F.bool_or(F.col("action") == "block").alias("blocked")
    )
    blocked = groups.where("blocked and not coalesce(allowed, false)").select("component")
    aliases = stored(ruled.where("action is null").join(blocked, "component").select(F.col("node").alias("_address")), "aliases")

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "decided_by", "html")]
    url = F.col("url")
    judged = pages.select(F.struct(*kept).alias("_row"), host_of(url).alias("host"), path_of(url).alias("path"), address_of(url).alias("_address"))
    judged = judged.withColumn("_found", matching_rule(F.col("host"), F.col("path"), rules))
    judged = judged.join(aliases.withColumn("_alias", F.lit(True)), "_address", "left")
    by_alias = F.col("_found").isNull() & F.col("_alias").isNotNull()
    return judged.select(
        "_row.*", "host", "path", F.col("_found")["rule"].alias("rule"),
        F.coalesce(F.col("_found")["action"], F.when(by_alias, "block"), F.lit("allow")).alias("verdict"),
        F.when(F.col("_found").isNotNull(), "rule").when(by_alias, "alias").otherwise("default").alias("decided_by"),
    )
