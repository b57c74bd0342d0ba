"""URL filtering by the reputation of hosts, shrunk towards their domain and suffix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.storage import stored
from cinder.sources.tables import load_table

# (verdict, host followed by the beginning of a path)
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
# A host passes if its share of good pages is above MINIMUM with the certainty of DEVIATIONS standard deviations.
MINIMUM, DEVIATIONS = 0.5, 1.645
# Second-level labels under which country suffixes register names, as in co.uk.
SHARED_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_part(url: str, group: int) -> Column:
    """The host (1) or the path (2) after the first ``://``, empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def longest_rule(rules: Sequence[tuple[str, str]], value: int) -> Column:
    """The verdict (0) or the text (1) of the longest rule that fits ``host`` and ``path``, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        host, slash, path = rule[1].partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(rule[value])).otherwise(found)
    return found


def registered_names(host: str = "host") -> tuple[Column, Column]:
    """The registered domain and the public suffix of a host without its user and port."""
    labels = F.split(F.regexp_replace(F.regexp_replace(host, r"^.*@", ""), r":[0-9]*$", ""), r"\.")
    last, second = F.element_at(labels, -1), F.try_element_at(labels, F.lit(-2))
    long = (F.length(last) == 2) & second.isin(*SHARED_LABELS)
    tail = lambda n: F.array_join(F.slice(labels, -F.least(F.size(labels), n), F.least(F.size(labels), n)), ".")
    return tail(F.when(long, 3).otherwise(2)), tail(F.when(long, 2).otherwise(1))


def strength(groups: DataFrame) -> float:
    """How many outcomes the prior is worth, by the spread of ``good`` of ``n`` around ``prior``.

    The method of moments for beta-binomial counts, kept between 1 and 1000.
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    extra = F.sum(F.pow(F.col("good") - F.col("n") * F.col("prior"), 2) - F.col("n") * spread)
    row = groups.agg(extra.alias("extra"), F.sum(F.col("n") * (F.col("n") - 1) * spread).alias("pairs")).first()
    share = (row["extra"] or 0.0) / row["pairs"] if row["pairs"] else 0.0
    return min(1000.0, max(1.0, 1 / share - 1)) if share > 0 else 1000.0


def host_reputation(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``host, n, good, expected, bound`` for every host of ``pages``.

    ``pages`` needs ``page_id`` and ``host``, ``outcomes`` needs ``page_id``
    and ``good`` (0 or 1); several outcomes of a page count as their mean.
    The share of good pages is shrunk in steps: suffixes towards all pages,
    registered domains towards their suffix, hosts towards their domain. Each
    step's prior weight comes from the spread between its groups. ``bound`` is
    the lower limit of the host's posterior. Hosts without outcomes keep
    their domain's value, and without any outcome the share is taken as 0.5.
    """
    judged = outcomes.filter("page_id IS NOT NULL AND good IS NOT NULL").groupBy("page_id").agg(F.avg("good").alias("good"))
    domain, suffix = registered_names()
    level = stored(pages.join(judged, "page_id", "left").groupBy("host")
                   .agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0.0)).alias("good"))
                   .withColumns({"domain": domain, "suffix": suffix}), "hosts")
    total = level.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    prior = None
    for name, above in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        groups = level.groupBy(*filter(None, (name, above))).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        if above:
            groups = groups.join(prior, above)
        else:
            groups = groups.withColumn("prior", F.lit(total["good"] / total["n"] if total["n"] else 0.5))
        weight = strength(groups)
        share = (F.col("good") + weight * F.col("prior")) / (F.col("n") + weight)
        deviation = F.sqrt(share * (1 - share) / (F.col("n") + weight + 1))
        prior = groups.select(name, share.alias("prior"))
    return groups.select("host", "n", "good", share.alias("expected"), (share - DEVIATIONS * deviation).alias("bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               minimum: float = MINIMUM) -> DataFrame:
    """``page_id, host, path, rule, verdict, expected, bound`` for every row of ``pages``.

    The longest rule that fits a URL decides, for its host and all subdomains.
    Where none fits, the URL is allowed if its host's ``bound`` reaches
    ``minimum``. A null URL or one without ``://`` has an empty host and path,
    which form a host of their own. Rows with equal ids or URLs are judged alike.
    """
    parts = pages.select("page_id", F.translate(url_part("url", 1), UPPER, LOWER).alias("host"),
                         url_part("url", 2).alias("path"))
    known = host_reputation(parts, outcomes).select("host", "expected", "bound")
    return parts.join(known, "host", "left").select(
        "page_id", "host", "path", longest_rule(rules, 1).alias("rule"),
        F.coalesce(longest_rule(rules, 0), F.when(F.col("bound") >= minimum, "allow").otherwise("block")).alias("verdict"),
        "expected", "bound")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all page URLs; a page's outcome is the label stored under its id: good, and not toxic."""
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    outcomes = load_table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), good.alias("good"))
    return judge_urls(load_table(spark, folder, "pages").select("page_id", "url"), outcomes)
