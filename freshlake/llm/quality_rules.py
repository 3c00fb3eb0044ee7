"""Quality rules: repeated wording, and statistics that stand out among documents of their kind.

Every document gets counts of words, symbols, repeated lines and repeated wording. Two fixed rules
reject very short and very repetitive texts. The rest are judged against their peers: for each
language and source, a minimum-covariance-determinant estimate finds the centre and spread of the
most concentrated three quarters of the documents, and a document far from that centre (by
Mahalanobis distance) is rejected.

All work is done with DataFrame functions. Statistics are rounded to hundredths, so documents with
equal statistics merge into one weighted row before the estimation starts: its passes run over
distinct vectors, not over documents, and all sums are exact, so reruns agree.

Defined results: a null or blank text has no words and fails the word-count rule. Null languages
and sources form groups of their own. Groups with fewer than ``min_rows`` documents are pooled, first
within their language, then altogether; if that pool is still too small, its documents are judged by an
estimate over all documents. Only where there are fewer than ``min_rows`` in all does none apply.
Repeated rows are judged one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshlake.llm.text import WHITE_SPACE, let, words
from freshlake.session import stored

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Least standard deviation of each transformed statistic, in hundredths. It keeps statistics that
#: are constant in a group (such as no symbols at all) from rejecting the first document that differs.
LEAST_SPREAD = {"word_length": 12.0, "symbols": 15.0, "repeated_lines": 8.0, "repeated_words": 5.0, "capitals": 5.0}
FEATURES = tuple(LEAST_SPREAD)

#: Share of a group that the estimate rests on, and the factor that makes the covariance of the
#: central three quarters of a five-dimensional normal distribution estimate that of the whole.
CORE_SHARE = 0.75
CORE_FACTOR = 1.41

#: Shares of a group below the centres that the estimate starts from.
STARTS = (0.5, 0.25, 0.75)

#: Squared distance beyond which a document is rejected.
CUTOFF = 40.0


def _repeated_words(w: Column) -> Column:
    """Words in windows of five that occur twice or more in the text. Windows are compared by
    64-bit hash. Linear for texts without repeats; a sort of the windows otherwise."""
    places = F.sequence(F.lit(0), F.size(w) - WINDOW)
    windows = lambda h: F.transform(places, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))
    hashes = let(F.transform(w, lambda x: F.xxhash64(x)), windows)

    def covered(ranked: Column) -> Column:
        same = lambda p, i: ((i > 0) & (F.get(ranked, i - 1)["h"] == p["h"])) | F.coalesce(F.get(ranked, i + 1)["h"] == p["h"], F.lit(False))
        places = F.sort_array(F.transform(F.filter(ranked, same), lambda p: p["at"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        step = lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n"))
        return F.aggregate(places, start, step)["n"]

    def count(h: Column) -> Column:
        ranked = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(ranked, covered))

    return F.when(F.size(w) <= WINDOW, 0).otherwise(let(hashes, count))


def text_statistics(text: Column) -> Column:
    """Struct of the counts that the rules use, for one text."""
    body = F.coalesce(text, F.lit(""))
    occurrences = lambda pattern: (F.size(F.split(body, pattern)) - 1).cast("long")
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    of_words = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
    ))
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ))
    both = F.struct(of_words.alias("w"), of_lines.alias("l"))
    return let(both, lambda s: F.struct(
        s["w"]["n_words"].alias("n_words"), s["w"]["word_chars"].alias("word_chars"),
        occurrences(r"[#*$%&|<>]").alias("n_symbols"), s["l"]["n_dup_lines"].alias("n_dup_lines"),
        s["w"]["n_repeat_words"].alias("n_repeat_words"), s["l"]["n_lines"].alias("n_lines"),
        occurrences(r"\p{Lu}").alias("n_capitals"),
    ))


def fails_fixed_rules(stats: Column) -> Column:
    """Whether the text is too short or too repetitive, whatever its peers look like."""
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"])


def _vector(stats: Column) -> list[Column]:
    """The transformed statistics in whole hundredths, in the order of ``FEATURES``."""
    per_word = lambda name: stats[name] / F.greatest(stats["n_words"], F.lit(1))
    values = [
        F.log(F.greatest(per_word("word_chars"), F.lit(1.0))),
        F.log1p(5 * per_word("n_symbols")),
        stats["n_dup_lines"] / F.greatest(stats["n_lines"], F.lit(1)),
        per_word("n_repeat_words"),
        stats["n_capitals"] / F.greatest(stats["word_chars"], F.lit(1)),
    ]
    return [F.round(100 * v).cast("long").alias(name) for v, name in zip(values, FEATURES)]


def _groups(counts: DataFrame, min_rows: int) -> DataFrame:
    """Which estimate each (lang, source) uses: its own, its language's pool, or the common one.
    ``counts`` has one row per (lang, source)."""
    large = F.col("n") >= min_rows
    pooled = counts.withColumn("in_lang", F.sum(F.when(large, 0).otherwise(F.col("n"))).over(Window.partitionBy("lang", large)))
    level = F.when(large, 2).when(F.col("in_lang") >= min_rows, 1).otherwise(0)
    return pooled.select("lang", "source", F.struct(
        level.alias("level"), F.when(level > 0, F.col("lang")).alias("lang"), F.when(level == 2, F.col("source")).alias("source")
    ).alias("peers"))


def _squared_distance() -> Column:
    """Mahalanobis distance of a vector from ``mean`` by the Cholesky factor in ``c<i>_<j>``."""
    solved: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = reduce(lambda a, k: a - F.col(f"c{i}_{k}") * solved[k], range(i), F.col(name) - F.col(f"m{i}"))
        solved.append(rest / F.col(f"c{i}_{i}"))
    return reduce(lambda a, b: a + b, [z * z for z in solved])


def _estimate(core: DataFrame, by: tuple[str, ...] = ("peers",)) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group's weighted rows."""
    k = range(len(FEATURES))
    sums = [F.sum(F.col("n") * F.col(FEATURES[i])).alias(f"s{i}") for i in k]
    products = [F.sum(F.col("n") * F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"p{i}_{j}") for i in k for j in range(i + 1)]
    out = core.groupBy(*by).agg(F.sum("n").alias("rows"), *sums, *products)
    out = out.withColumns({f"m{i}": F.col(f"s{i}") / F.col("rows") for i in k})
    for j in k:  # column by column; each needs those before it
        def rest(i: int) -> Column:
            spread = F.lit(LEAST_SPREAD[FEATURES[i]] ** 2 if i == j else 0.0)
            covariance = CORE_FACTOR * (F.col(f"p{i}_{j}") / F.col("rows") - F.col(f"m{i}") * F.col(f"m{j}")) + spread
            return reduce(lambda a, h: a - F.col(f"c{i}_{h}") * F.col(f"c{j}_{h}"), range(j), covariance)

        out = out.withColumn(f"c{j}_{j}", F.sqrt(rest(j)))
        out = out.withColumns({f"c{i}_{j}": rest(i) / F.col(f"c{j}_{j}") for i in k if i > j})
    return out.select(*by, *[f"m{i}" for i in k], *[f"c{i}_{j}" for i in k for j in range(i + 1)])


def fit_peers(stats: DataFrame, min_rows: int = 50, steps: int = 3) -> DataFrame:
    """One row per (lang, source) with the centre and spread of its peers.

    ``stats`` has columns ``lang``, ``source`` and ``stats`` (``text_statistics``). The estimate
    starts from quartiles and median deviations and takes ``steps`` concentration steps: keep the
    three quarters of a group nearest to the centre, then estimate anew from them.
    """
    judged = stats.where(~fails_fixed_rules(F.col("stats"))).select("lang", "source", *_vector(F.col("stats")))
    cells = stored(judged.groupBy("lang", "source", *FEATURES).agg(F.count("*").alias("n")), "quality-cells")
    groups = _groups(cells.groupBy("lang", "source").agg(F.sum("n").alias("n")), min_rows)
    same = lambda a, b: a["lang"].eqNullSafe(b["lang"]) & a["source"].eqNullSafe(b["source"])
    merged = cells.alias("a").join(groups.alias("b"), same(_of("a"), _of("b"))).groupBy("peers", *FEATURES).agg(F.sum("n").alias("n"))
    rest = merged.where("peers.level = 0").agg(F.sum("n")).first()[0]
    if rest and rest < min_rows:  # too few for an estimate of their own
        common = F.struct(F.lit(0).alias("level"), *[F.lit(None).cast(cells.schema[x].dataType).alias(x) for x in ("lang", "source")])
        everyone = cells.groupBy(*FEATURES).agg(F.sum("n").alias("n")).withColumn("peers", common)
        merged = merged.where("peers.level > 0").unionByName(everyone)
    large = merged.groupBy("peers").agg(F.sum("n").alias("rows")).where(F.col("rows") >= min_rows).select("peers")
    cells = stored(merged.join(large, "peers"), "quality-peers")

    return stored(groups.join(least_determinant(cells, steps), "peers", "left").drop("peers"), "quality-model")


def least_determinant(cells: DataFrame, steps: int = 3) -> DataFrame:
    """Centre and spread of the most concentrated three quarters of each group of weighted rows: of the
    estimates that all ``STARTS`` lead to, the one whose covariance has the least determinant."""
    k, by = range(len(FEATURES)), ("peers", "start")
    middle = lambda value, share: F.percentile(value, F.lit(share), F.col("n"))
    centres = F.array(*[F.struct(F.lit(i).alias("start"), *[middle(F.col(x), share).alias(f"m{j}") for j, x in enumerate(FEATURES)]) for i, share in enumerate(STARTS)])
    centre = cells.groupBy("peers").agg(centres.alias("starts"), *[middle(F.col(x), 0.5).alias(f"_{x}") for x in FEATURES])
    away = [F.greatest(1.4826 * middle(F.abs(F.col(x) - F.col(f"_{x}")), 0.5), F.lit(LEAST_SPREAD[x])).alias(f"c{i}_{i}") for i, x in enumerate(FEATURES)]
    spread = cells.join(centre, "peers").groupBy("peers").agg(F.first("starts").alias("starts"), *away)
    model = spread.select("peers", F.explode("starts").alias("s"), *[f"c{i}_{i}" for i in k]).select("peers", "s.*", *[f"c{i}_{i}" for i in k])
    model = model.withColumns({f"c{i}_{j}": F.lit(0.0) for i in k for j in range(i)})
    for _ in range(steps):
        # Distances are told apart to a thousandth, so that counting them takes the same memory for any group.
        apart = F.round(1000 * F.log1p(_squared_distance())).alias("distance")
        far = cells.join(stored(model, "quality-model"), "peers").select(*by, "n", *FEATURES, apart)
        edge = far.groupBy(*by).agg(F.percentile("distance", F.lit(CORE_SHARE), F.col("n")).alias("edge"))
        model = _estimate(far.join(edge, list(by)).where("distance <= edge"), by)
    volume = reduce(lambda a, b: a + b, [F.log(F.col(f"c{i}_{i}")) for i in k])
    values = [c for c in model.columns if c not in by]
    return model.groupBy("peers").agg(F.min_by(F.struct(*values), F.struct(F.round(volume, 9), "start")).alias("best")).select("peers", "best.*")


def _of(alias: str):
    return {name: F.col(f"{alias}.{name}") for name in ("lang", "source")}


def judge(rows: DataFrame, peers: DataFrame) -> DataFrame:
    """Adds ``base_failed``, ``distance`` (null where a group has no estimate) and ``kept`` to rows
    with columns ``lang``, ``source`` and ``stats``."""
    model = peers.withColumnsRenamed({"lang": "peer_lang", "source": "peer_source"})
    known = rows.join(model, F.col("lang").eqNullSafe(F.col("peer_lang")) & F.col("source").eqNullSafe(F.col("peer_source")), "left")
    vector = known.select(*rows.columns, *[c for c in model.columns if c[0] in "mc"], *_vector(F.col("stats")))
    out = vector.select(*rows.columns, fails_fixed_rules(F.col("stats")).alias("base_failed"), _squared_distance().alias("distance"))
    return out.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(True)))


def quality_verdicts(docs: DataFrame, min_rows: int = 50) -> DataFrame:
    """One row per document: its id, statistics and verdict.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; further columns are ignored. The
    texts are read once; what follows works on the stored statistics.
    """
    stats = stored(docs.select("doc_id", "lang", "source", text_statistics(F.col("text")).alias("stats")), "text-statistics")
    return judge(stats, fit_peers(stats, min_rows)).select("doc_id", "stats.*", "base_failed", "kept", "distance")


def keep_good(docs: DataFrame, min_rows: int = 50) -> DataFrame:
    """The documents that pass, with all their columns. They are stored together with their statistics, so that
    each text is examined once."""
    rows = docs.select("lang", "source", text_statistics(F.col("text")).alias("stats"), F.struct("*").alias("document"))
    rows = stored(rows, "documents-with-statistics")
    return judge(rows, fit_peers(rows.drop("document"), min_rows)).where("kept").select("document.*")


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Quality verdict of every document of the ``documents`` table."""
    out = quality_verdicts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
