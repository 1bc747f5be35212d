"""URL filter with redirects: a blocked address stays blocked under its other names.

Rules name a host and the start of a path, and fit that host and all its subdomains; of
the rules that fit an address the longest decides, and of equally long ones an allowing one.
Addresses that no rule fits take the verdict of their aliases: canonical links and
redirects found in the pages connect addresses, and in each connected component an
address that is explicitly allowed allows the rest, else a blocked one blocks it. All others
are allowed.

Rules are joined by host, each address offering its host's parent domains, so neither
their number nor a host with a third of all pages matters. Components are found by
distributed label propagation. Pages with a null url, or one without "://", have an empty
host and path, fit no rule and have no aliases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.llm.components import connected_components
from roadworthy.llm.exact_copies import normalised
from roadworthy.llm.storage import numbered, stored
from roadworthy.sources.tables import read_table

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"
TAG = r"(?is)<(?:link|meta)\s[^>]*>"
CANONICAL = r"(?is)\srel\s*=\s*[\"']?canonical\b"
REFRESH = r"(?is)\shttp-equiv\s*=\s*[\"']?refresh\b"
TARGET = r"(?is)(?:\shref\s*=\s*[\"']?|\burl\s*=\s*[\"']?)([^\"'\s>]+)"


def host_of(url: Column) -> Column:
    return normalised(F.regexp_extract(url, ADDRESS, 1))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def without_dots(path: Column) -> Column:
    """The path with its ``.`` and ``..`` steps taken; it never leads above the top."""
    parts = F.split(path, "/")
    step = lambda taken, part: F.when(part == "..", F.slice(taken, 1, F.greatest(F.size(taken) - 1, F.lit(1)))).when(
        part == ".", taken
    ).otherwise(F.concat(taken, F.array(part)))
    taken = F.aggregate(F.slice(parts, 2, F.size(parts)), F.slice(parts, 1, 1), step)
    # A last step that names a folder leaves its slash.
    return F.when(path.contains("/."), F.concat(F.array_join(taken, "/"), F.when(path.rlike(r"/\.\.?$"), "/").otherwise(""))).otherwise(path)


def address_of(url: Column) -> Column:
    """The url without scheme and fragment, an empty path as ``/``; null if it has no host."""
    host, path = host_of(url), F.regexp_extract(url, ADDRESS, 2)
    path = F.when(path == "", "/").otherwise(without_dots(path))
    return F.when(host != "", F.concat(host, path, F.regexp_extract(url, ADDRESS, 3)))


def resolved(target: Column, url: Column) -> Column:
    """The full url that ``target`` means on the page ``url``; null for other schemes, such as mailto."""
    site = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    path = path_of(url)
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.rlike(r"^[?#]"), F.concat(site, path, target))
        .otherwise(F.concat(site, F.when(path == "", "/").otherwise(F.regexp_replace(path, r"[^/]*$", "")), target))
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """(a, b): addresses of pages and of what their canonical links and redirects point to."""
    named = F.filter(
        F.regexp_extract_all("html", F.lit(TAG), F.lit(0)), lambda tag: tag.rlike(CANONICAL) | tag.rlike(REFRESH)
    )
    target = F.replace(F.regexp_extract("tag", TARGET, 1), F.lit("&amp;"), F.lit("&"))
    links = pages.select("url", F.explode(named).alias("tag")).select("url", target.alias("target"))
    links = links.where("target != ''").select("url", resolved(F.col("target"), F.col("url")).alias("full"))
    links = links.select(address_of(F.col("url")).alias("a"), address_of(F.col("full")).alias("b"))
    return links.where("a is not null and b is not null and a != b").distinct()


def fitting_rules(addresses: DataFrame, key: str, rules: DataFrame) -> DataFrame:
    """(key, rule, verdict) for the rows (key, host, path) that a rule fits."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    cut = F.instr("rule", "/")
    by_host = rules.select(
        "rule", "verdict", F.substring("rule", F.lit(1), cut - 1).alias("domain"), F.substring("rule", cut, F.length("rule")).alias("start")
    )
    best = F.max(F.struct(F.length("rule").alias("n"), (F.col("verdict") == "allow").alias("allow"), "rule", "verdict"))
    return (
        addresses.where("host != ''")
        .select(key, "path", F.explode(domains).alias("domain"))
        .join(by_host, "domain")
        .where(F.col("path").startswith(F.col("start")))
        .groupBy(key)
        .agg(best.alias("best"))
        .select(key, "best.rule", "best.verdict")
    )


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """(page_id, url, host, path, rule, verdict) for every row of ``pages``.

    ``rules``: (rule, verdict), a rule being host and path, such as ``example.org/shop/``, and a
    verdict ``allow`` or ``block``. ``links``: (a, b), addresses that are the same page.
    """
    url = F.col("url")
    seen = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"), address_of(url).alias("_address"))
    seen = numbered(seen)
    judged = seen.join(fitting_rules(seen, "_corpus_row", rules), "_corpus_row", "left")

    groups = connected_components(links)
    address = F.concat(F.lit("://"), F.col("node"))
    members = groups.select("node", host_of(address).alias("host"), path_of(address).alias("path"))
    verdicts = groups.join(fitting_rules(members, "node", rules), "node").groupBy("component").agg(F.min("verdict").alias("_inherited"))
    inherited = groups.join(verdicts, "component").select(F.col("node").alias("_address"), "_inherited")
    return judged.join(inherited, "_address", "left").select(
        "page_id", "url", "host", "path", "rule", F.coalesce("verdict", "_inherited", F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the rule that decides on its address, and the verdict."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    return judge_pages(pages, rules, stored(alias_links(pages), "aliases")).drop("url")
