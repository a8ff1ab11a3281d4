"""Allow and block addresses by rule, and carry the decisions over redirects and canonical links.

A rule names a host and a path, such as ``example.net/en/``. It fits that host and its subdomains
where the address's path starts with the rule's; the longest fitting rule decides. Addresses that
no rule fits take the decision of their aliases: all addresses connected by redirects and canonical
links. An allowed alias outweighs a blocked one, and without either the address is allowed.

Defined cases: an address that is null or has no ``://`` has an empty host and path; scheme, query
and fragment don't tell addresses apart; links with an unreadable end are ignored;
relative links start from their page's address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components

# (decision, rule)
Rules = list[tuple[str, str]]


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, upper.lower())


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Rules, give: str) -> Column:
    """The longest rule that fits (``give="rule"``) or its decision (``give="decision"``), else null."""
    found = F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda r: (len(r[1]), r[0] == "allow")):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.lit(rule if give == "rule" else decision)).otherwise(found)
    return found


def resolve(url: Column, link: Column) -> Column:
    """The address that ``link`` means on the page ``url``, as browsers read it."""
    site = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    rest = F.regexp_extract(link, r"(?s)^[^?#]*(.*)$", 1)
    path = F.regexp_extract(link, r"(?s)^[^?#]*", 0)
    folder = F.regexp_extract(path_of(url), r"(?s)^.*/", 0)
    full = F.when(path == "", path_of(url)).when(path.startswith("/"), path).otherwise(
        F.concat(F.when(folder == "", "/").otherwise(folder), path))
    steps = F.split(F.regexp_replace(F.regexp_replace(full, "^/", ""), r"(^|/)(\.\.?)$", "$1$2/"), "/")
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: F.when(step == ".", done).when(
        step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))).otherwise(F.concat(done, F.array(step))))
    return (F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
            .when(link.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), link))
            .when(site != "", F.concat(site, F.lit("/"), F.array_join(walked, "/"), rest)))


def page_links(pages: DataFrame) -> DataFrame:
    """(from_url, to_url) of each page's canonical link and refresh redirect."""
    tag = lambda pattern: F.regexp_extract("html", rf"(?is)<{pattern}[^>]*>", 0)
    canonical = F.regexp_extract(tag(r"link\b[^>]*\brel\s*=\s*[\"']?canonical\b"), r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(tag(r"meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b"), r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    links = pages.select(F.col("url").alias("from_url"), F.explode(F.array(canonical, refresh)).alias("target"))
    return links.where(F.col("target") != "").select("from_url", resolve(F.col("from_url"), F.col("target")).alias("to_url"))


def judge_urls(pages: DataFrame, rules: Rules, redirects: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page; ``redirects`` has from_url and to_url.

    Each row of ``pages`` is judged, repeated ones too.
    """
    name = lambda url: F.concat(host_of(F.col(url)), path_of(F.col(url)))
    readable = F.col("from_url").contains("://") & F.col("to_url").contains("://")
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("from_url", "to_url"))
    links = links.where(readable)
    decided = lambda url: fitting_rule(host_of(F.col(url)), path_of(F.col(url)), rules, "decision")
    ends = F.explode(F.array(*[F.struct(name(u).alias("node"), decided(u).alias("decision")) for u in ("from_url", "to_url")]))
    nodes = links.select(ends.alias("end")).select("end.*").distinct()
    aliases = connected_components(nodes, links.select(name("from_url").alias("src"), name("to_url").alias("dst")))
    # "allow" sorts before "block", so the smallest decision of a component is the one that counts.
    verdicts = aliases.join(nodes, "node").groupBy("component").agg(F.min("decision").alias("shared"))
    shared = aliases.join(verdicts.where(F.col("shared").isNotNull()), "component").select("node", "shared")

    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    own = lambda give: fitting_rule(F.col("host"), F.col("path"), rules, give)
    judged = judged.select("*", own("rule").alias("rule"), own("decision").alias("own"),
                           F.concat("host", "path").alias("node"))
    return judged.join(shared, "node", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("own", "shared", F.lit("allow")).alias("verdict"))
