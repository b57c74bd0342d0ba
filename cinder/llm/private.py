"""Personal data in text: fixed patterns, and identifiers that appear where known ones do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.llm.storage import stored
from cinder.sources.tables import load_table

KINDS = ("email", "ip", "card", "phone")
# What a text must contain for a pattern to be tried, and the pattern. Quantifiers are possessive and
# matches start where a run of their first characters does, so long runs are read once.
PATTERNS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": ("", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]"),
    # Further identifiers are sought among the words that have a digit, an at sign or another sign between letters.
    "other": ("", r"(?<!\S)(?=\S*?(?:[0-9@]|[A-Za-z][^\sA-Za-z'\x{80}-\x{10FFFF}-]+[A-Za-z]))\S++"),
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
ROUNDS, SUPPORT, CONFIDENCE = 3, 3, 0.8


def found(kind: str) -> Column:
    """All matches of a kind in ``text``: their number, the characters since the last one, its context, the match."""
    needle, pattern = PATTERNS[kind]
    worth = F.col("text").contains(needle)
    if kind not in ("email", "other"):
        worth &= F.col("text").rlike("[0-9]")
    gaps, matches = F.split("text", pattern, -1), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    context = lambda gap: F.lower(F.regexp_extract(gap, r"(?<!\S)(\S++\s++\S++)\s++$", 1))
    listed = F.transform(F.arrays_zip(gaps.alias("gap"), matches.alias("match")), lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), F.length(x["gap"]).alias("gap"), context(x["gap"]).alias("context"),
        x["match"].alias("match")))
    return F.when(worth, F.filter(listed, lambda x: x["match"].isNotNull()))


def valid(kind: str = "kind", match: str = "match") -> Column:
    """Whether a match passes the test of its kind: byte values, the number of digits, the Luhn sum."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.try_to_number(d, F.lit("9")).cast("int") * (1 + i % 2))
    luhn = F.aggregate(places, F.lit(0), lambda total, d: total + F.floor(d / 10).cast("int") + d % 10) % 10 == 0
    return (F.when(F.col(kind) == "ip", F.col(match).rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
            .when(F.col(kind) == "card", F.when(F.length(digits).between(14, 19), luhn).otherwise(False))
            .when(F.col(kind) == "phone", F.length(digits).between(10, 15)).otherwise(F.col(kind) == "email"))


def scan(docs: DataFrame) -> DataFrame:
    """``row, doc_id, kind, start, end, context, match``: every match, and one row with null kind for texts without any."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    every = F.filter(F.array(*[found(kind) for kind in PATTERNS]), lambda x: x.isNotNull())
    matches = rows.select("row", "doc_id", F.explode_outer(F.flatten(every)).alias("m")).select("row", "doc_id", "m.*")
    before = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.length("match")).over(before)
    return matches.select("row", "doc_id", "kind", (end - F.length("match")).alias("start"), end.alias("end"), "context", "match")


def bootstrap(spans: DataFrame, rounds: int = ROUNDS, support: int = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """``match, kind``: identifiers among the words of kind ``other``, learned from where the known ones stand.

    A lexical pattern is the two words before a match. Patterns and matches
    form a graph. A pattern's confidence in a kind is the mean score of the
    different matches that follow it, with one more that scores 0, and it
    counts from ``support`` scored matches on. A match scores 1 if it is known, else
    1 minus the product of its patterns' doubts. Each round scores patterns
    by matches and then matches by patterns, so new identifiers lend weight
    to further patterns. Those that reach ``confidence`` are returned.
    """
    edges = stored(spans.filter("context <> ''").select("context", "match", "kind").distinct(), "contexts")
    known = edges.filter("kind <> 'other'").select("match", "kind", F.lit(1.0).alias("score")).distinct()
    sizes = edges.groupBy("context").agg(F.count_distinct("match").alias("size"))
    scores = known
    for _ in range(rounds):
        trusted = (edges.select("context", "match").distinct().join(scores, "match").groupBy("context", "kind")
                   .agg(F.sum("score").alias("sum"), F.count(F.lit(1)).alias("n")).filter(F.col("n") >= support)
                   .join(sizes, "context").select("context", "kind", (F.col("sum") / (F.col("size") + 1)).alias("trust"))
                   .filter(F.col("trust") >= confidence / 2))
        doubt = F.exp(F.sum(F.log(1 - F.col("trust"))))
        new = (edges.filter("kind = 'other'").select("context", "match").join(trusted, "context")
               .groupBy("match", "kind").agg((1 - doubt).alias("score")).filter(F.col("score") >= confidence))
        learned = stored(new, "identifiers")
        scores = known.unionByName(learned)
    return learned.groupBy("match").agg(F.max_by("kind", F.struct("score", "kind")).alias("found"))


def personal_spans(docs: DataFrame) -> DataFrame:
    """``row, doc_id, kind, start, end, match, base``: personal data in every text, one row for each find.

    Positions count characters, and the end is exclusive. ``base`` tells the
    matches of the fixed patterns from identifiers learned by context, which
    never overlap one. A text without finds has one row with null ``kind``,
    and so has a null text. Repeated rows are searched each. ``docs`` must
    give its rows in the same order whenever it is read.
    """
    spans = stored(scan(docs), "spans")
    checked = spans.withColumn("base", valid()).filter("base OR kind = 'other'")
    # A word that touches a base match is no find of its own.
    last = F.max(F.when(F.col("base"), F.col("end"))).over(Window.partitionBy("row").orderBy("start"))
    after = F.min(F.when(F.col("base"), F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start")))
    free = (F.coalesce(last, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    apart = stored(checked.withColumn("free", free).filter("base OR free"), "finds")
    kind = F.when(F.col("kind") == "other", F.col("found")).otherwise(F.col("kind"))
    finds = apart.join(bootstrap(apart), "match", "left").select(
        "row", kind.alias("kind"), "start", "end", "match", "base").filter("kind IS NOT NULL")
    return spans.select("row", "doc_id").distinct().join(finds, "row", "left").select(
        "row", "doc_id", "kind", "start", "end", "match", F.coalesce("base", F.lit(False)).alias("base"))


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document has personal data, and how many matches of the fixed patterns by kind."""
    spans = personal_spans(load_table(spark, folder, "documents"))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    text = F.concat_ws(":", "kind", "start", "end")
    listed = lambda wanted: F.array_join(F.transform(F.array_sort(F.collect_list(
        F.when(wanted, F.struct("start", rank.alias("rank"), "end", text.alias("text"))))), lambda x: x["text"]), ",")
    counts = [F.count(F.when(F.col("base") & (F.col("kind") == kind), 1)).alias(f"n_{kind}") for kind in KINDS]
    return spans.groupBy("row", "doc_id").agg(
        *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.col("kind").isNotNull()).alias("spans")).drop("row")
