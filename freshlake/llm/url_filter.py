"""Judging URLs by given rules and by token combinations mined from what the rules decided.

A given rule names a host and the start of a path, and allows or blocks what lies there. The URLs that
such rules decide are labels for the rest: frequent-pattern growth finds combinations of URL tokens
that go with a verdict. Combinations below a least support or confidence are pruned. To judge a URL,
an inverted index leads from its tokens to the combinations filed under them; the most confident
combination that the URL holds in full decides, and URLs without one are allowed.

Tokens are the host's last label ("end:org"), the words of the other labels ("host:shop"), the words of
the path ("path:en") and the number of its levels. Numbers in a path count as one token, "path:#".

Defined results: a null URL, or one without "://", has an empty host and path, no tokens, and is
allowed. Rows are judged one by one; repeated URLs weigh once in mining. Without URLs that given rules
decide, nothing is mined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlake.session import stored


ALLOW, BLOCK = "allow", "block"

#: Share of the labelled URLs that must hold a combination, and of those that must have its verdict.
LEAST_SUPPORT, LEAST_CONFIDENCE = 0.001, 0.95

#: Labelled URLs that must hold a combination; fewer prove nothing.
LEAST_URLS = 8


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A to Z lower-cased, and path; both empty without "://"."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    body = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(body, parts, 1), upper, upper.lower()), F.regexp_extract(body, parts, 2)


def given_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of its name and verdict; null where none does."""
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.name))
    named = [F.when(fits(r), F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*named, F.lit(None).cast("struct<name:string,verdict:string>"))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL."""
    words = lambda text: F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    labelled = lambda kind, found: F.transform(found, lambda w: F.concat(F.lit(kind), w))
    end = F.regexp_extract(host, r"([^.]+)$", 1)
    rest = F.regexp_replace(host, r"[^.]+$", "")
    numbers = F.transform(words(path), lambda w: F.when(w.rlike("^[0-9]+$"), "#").otherwise(w))
    depth = F.array(F.concat(F.lit("levels:"), (F.size(F.split(path, "/")) - 1).cast("string")))
    found = F.array_distinct(F.concat(labelled("end:", F.array(end)), labelled("host:", words(rest)), labelled("path:", numbers), depth))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(found)


def mine_rules(labelled: DataFrame, least_support: float = LEAST_SUPPORT, least_confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Token combinations that go with a verdict: ``combination``, ``verdict``, ``confidence``, ``support``.
    ``labelled`` has ``tokens`` and ``verdict``."""
    verdict = lambda name: "verdict:" + name
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(baskets)
    found = model.associationRules.where(F.col("consequent")[0].isin(verdict(ALLOW), verdict(BLOCK)))
    return found.select(F.col("antecedent").alias("combination"), F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"), "confidence", "support")


def filed_rules(mined: DataFrame) -> DataFrame:
    """``mined`` with the ``token`` under which a combination is filed: its first one other than the host's end or
    a level count, as those are shared by most URLs, or else its first token."""
    telling = F.filter("combination", lambda t: ~t.startswith("end:") & ~t.startswith("levels:"))
    return mined.withColumn("token", F.coalesce(F.get(telling, F.lit(0)), F.col("combination")[0]))


def needed_rules(mined: DataFrame) -> DataFrame:
    """``mined`` (stored) without combinations that a part of theirs makes needless: one with the same verdict and no less
    confidence. A URL that holds the whole holds the part, so no verdict changes."""
    parts = filed_rules(mined).select("token", "verdict", F.col("combination").alias("part"), F.col("confidence").alias("part_confidence"))
    wholes = mined.select("combination", "verdict", "confidence", F.explode("combination").alias("token")).join(parts, ["token", "verdict"])
    shorter = (F.size("part") < F.size("combination")) & (F.size(F.array_intersect("part", "combination")) == F.size("part"))
    needless = wholes.where(shorter & (F.col("part_confidence") >= F.col("confidence"))).select("combination", "verdict").distinct()
    return mined.join(needless, ["combination", "verdict"], "left_anti")


def matched_verdicts(urls: DataFrame, mined: DataFrame) -> DataFrame:
    """``url`` and ``mined_verdict`` for each of ``urls`` (distinct, with ``tokens``) that holds a mined combination."""
    index = filed_rules(mined).select("token", "combination", F.struct("confidence", "support", F.size("combination").alias("n"), "verdict").alias("rule"))
    met = urls.select("url", "tokens", F.explode("tokens").alias("token")).join(index, "token")
    held = met.where(F.size(F.array_intersect("tokens", "combination")) == F.size("combination"))
    return held.groupBy("url").agg(F.max("rule").alias("rule")).select("url", F.col("rule.verdict").alias("mined_verdict"))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """All columns of ``pages`` inside the struct ``page``, with ``host``, ``path``, ``rule`` (the given rule
    that decides, or null) and ``verdict`` for its ``url``."""
    host, path = host_and_path(F.col("url"))
    urls = pages.select("url").distinct().select("url", host.alias("host"), path.alias("path"))
    urls = stored(urls.select("url", given_rule(rules, F.col("host"), F.col("path")).alias("given"), url_tokens(F.col("host"), F.col("path")).alias("tokens")), "urls")
    labelled = urls.where("given IS NOT NULL").select("tokens", "given.verdict")
    n, mined = labelled.count(), None
    if n:
        support = min(1.0, max(LEAST_SUPPORT, LEAST_URLS / n))
        mined = stored(needed_rules(stored(mine_rules(labelled, support), "mined-rules")), "url-rules")
    rows = pages.select(F.struct("*").alias("page"), "url", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("given", given_rule(rules, F.col("host"), F.col("path")))
    if mined is None:
        rows = rows.withColumn("mined_verdict", F.lit(None).cast("string"))
    else:
        rows = rows.join(matched_verdicts(urls.where("given IS NULL"), mined), "url", "left")
    verdict = F.coalesce("given.verdict", "mined_verdict", F.lit(ALLOW)).alias("verdict")
    return rows.select("page", "host", "path", F.col("given.name").alias("rule"), verdict)


RULES = [
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every row of the ``pages`` table."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, RULES).select("page.page_id", "host", "path", "rule", "verdict")
