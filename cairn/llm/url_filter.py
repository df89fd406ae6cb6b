"""Allow or block pages by their address: written rules first, then the reputation of the host.

Rules judge the pages they fit. These verdicts are the labelled outcomes from
which every host gets a reputation, its share of blocked pages. Most hosts
have few labelled pages, so the share is shrunk: a host's is drawn towards its
registered domain's, that towards its suffix's, and that towards the share of
all pages. How strongly is read from the data (empirical Bayes): the more the
members of a level differ among themselves, the less they are shrunk. A host is
blocked if, at the chosen certainty, its share is above ``most_blocked``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Public suffixes of two labels under which names are registered, beside all suffixes of one label.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.jp", "ne.jp", "co.kr", "co.nz",
                      "co.za", "com.br", "com.cn", "com.mx", "com.tr", "com.tw", "co.in")
#: A level's members count as at least this and at most this many labelled pages of their parent.
STRENGTH = (1.0, 1000.0)


class Rule(NamedTuple):
    """Fits a host, its subdomains, and paths that begin with the rule's path."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of an address; both empty without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    rest = F.coalesce(F.regexp_extract(rest, r"(?s)^[^?#]*", 0), F.lit(""))
    host = F.substring_index(rest, "/", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.substring(rest, F.length(host) + 1, F.length(rest))


def fitting_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of verdict and name; null if none does."""
    found = F.lit(None).cast("struct<verdict:string,name:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.name).alias("name"))).otherwise(found)
    return found


def domain_and_suffix(host: Column) -> tuple[Column, Column]:
    """Registered domain and public suffix; a numeric address is its own domain and has no suffix."""
    name = F.regexp_replace(F.regexp_replace(host, r"^.*@", ""), r":[0-9]*$", "")
    numeric = name.rlike(r"^[0-9.]+$|^\[")
    labels = F.when(F.substring_index(name, ".", -2).isin(*TWO_LABEL_SUFFIXES), 2).otherwise(1)
    last = lambda n: F.reverse(F.substring_index(F.reverse(name), ".", n))
    two, three = last(2), last(3)
    domain = F.when(numeric, name).when(labels == 2, three).otherwise(two)
    suffix = F.when(numeric, F.lit("")).when(labels == 2, two).otherwise(last(1))
    return domain, suffix


def _strength(members: DataFrame, parent: Sequence[str]) -> DataFrame:
    """How many labelled pages a parent's share is worth to its members: one row.

    The variance among members beyond that of coin tosses gives their
    correlation rho, and a beta prior of strength (1 - rho) / rho has it.
    """
    share = F.try_divide("blocked", "labelled")
    within = members.where("labelled > 0").groupBy(*parent).agg(
        F.count(F.lit(1)).alias("j"), F.sum("labelled").alias("n"), F.sum("blocked").alias("k"),
        F.sum(F.col("labelled").cast("double") ** 2).alias("squares"), F.sum(F.col("blocked") * share).alias("k_share"))
    # Sums of squares around the parent's share, over all parents.
    total = within.agg(
        F.sum(F.col("k_share") - F.col("k") * F.col("k") / F.col("n")).alias("between"), F.sum(F.col("k") - F.col("k_share")).alias("inside"),
        F.sum(F.col("j") - 1).alias("members"), F.sum(F.col("n") - F.col("j")).alias("pages"), F.sum(F.col("n") - F.col("squares") / F.col("n")).alias("spread"))
    between, inside = F.try_divide("between", "members"), F.try_divide("inside", "pages")
    size = F.try_divide("spread", "members")
    rho = F.try_divide(between - inside, between + (size - 1) * inside)
    strength = F.when(rho <= 0, STRENGTH[1]).otherwise(F.try_divide(1 - rho, rho))
    return total.select(F.greatest(F.lit(STRENGTH[0]), F.least(F.lit(STRENGTH[1]), F.coalesce(strength, F.lit(STRENGTH[0])))).alias("strength"))


def host_reputation(hosts: DataFrame, certainty: float = 0.9) -> DataFrame:
    """Each host's blocked share and its lower bound, from ``host``, ``labelled`` and ``blocked`` (one row per host).

    Columns: host, labelled, blocked, share, least_share (the share is above it with
    probability ``certainty``). A host without labelled pages has its domain's share.
    """
    domain, suffix = domain_and_suffix(F.col("host"))
    levels = [["host", "domain", "suffix"], ["domain", "suffix"], ["suffix"], []]
    tables = [hosts.withColumns({"domain": domain, "suffix": suffix})]
    for columns in levels[1:]:
        tables.append(tables[-1].groupBy(*columns).agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")))
    count = lambda name: F.coalesce(F.col(name), F.lit(0))
    found = tables[-1].select(((count("blocked") + 1) / (count("labelled") + 2)).alias("prior"))
    for columns, members in zip(levels[-2::-1], tables[-2::-1]):
        parent = columns[1:]
        # The root and the strength are single rows; other parents are joined by name.
        joined = members.join(found, parent) if parent else members.crossJoin(F.broadcast(found))
        shrunk = (F.col("blocked") + F.col("strength") * F.col("prior")) / (F.col("labelled") + F.col("strength"))
        found = joined.crossJoin(F.broadcast(_strength(members, parent))).select(
            *columns, "labelled", "blocked", shrunk.alias("prior"), (F.col("labelled") + F.col("strength")).alias("weight"))
        if columns != levels[0]:
            found = found.select(*columns, "prior")
    share = F.col("prior")
    spread = F.sqrt(share * (1 - share) / (F.col("weight") + 1))  # the deviation of a beta distribution
    return found.select("host", "labelled", "blocked", share.alias("share"),
                        F.greatest(share - NormalDist().inv_cdf(certainty) * spread, F.lit(0.0)).alias("least_share"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, url: str = "url", most_blocked: float = 0.5,
               certainty: float = 0.9, into: str = "address") -> DataFrame:
    """``pages`` with a struct column ``into``: host, path, rule, verdict and least_share.

    ``verdict`` is the rule's, else ``block`` where the host's ``least_share`` is above
    ``most_blocked``, else ``allow``. A null address, or one without ``://``, has an
    empty host and path; such pages share one reputation. Without rules or outcomes
    every page is allowed. Repeated rows count each. An existing column ``into`` is
    replaced; ``_host``, ``_path`` and ``_rule`` are reserved names.
    """
    names = [c for c in pages.columns if c != into]
    host, path = host_and_path(F.col(url))
    rows = pages.withColumns({"_host": host, "_path": path})
    rows = rows.withColumn("_rule", fitting_rule(rules, F.col("_host"), F.col("_path")))
    # Counts are combined before the shuffle, so a host with a third of all pages is one row per task.
    counts = rows.groupBy(F.col("_host").alias("host")).agg(
        F.count("_rule").alias("labelled"), F.count_if(F.col("_rule.verdict") == "block").alias("blocked"))
    reputation = host_reputation(counts, certainty).select(F.col("host").alias("_host"), "least_share")
    judged = F.coalesce(F.col("_rule.verdict"), F.when(F.col("least_share") > most_blocked, "block").otherwise("allow"))
    parts = {"host": F.col("_host"), "path": F.col("_path"), "rule": F.col("_rule.name"), "verdict": judged, "least_share": F.col("least_share")}
    return rows.join(reputation, "_host").select(*names, F.struct(*[c.alias(n) for n, c in parts.items()]).alias(into))


def url_report(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on every page's address, with the rule that gave it."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", *[F.col("address")[n].alias(n) for n in ("host", "path", "rule", "verdict", "least_share")])
