"""Quality rules whose cutoffs are certified to reject few good documents.

A document fails outright when it has hardly any words or mostly repeats itself.
Beyond that, each rule rejects documents whose measure exceeds a cutoff, and the
cutoffs are chosen from fixed lists with labelled documents: for each stratum
(language) and rule, exact binomial tests ask from the loosest cutoff to the
strictest whether the share of good documents above it is less than ``RISK``, up to
the first that fails. The last certified cutoff is used. As each sequence ends at its
first failure, ``ERROR`` is divided by the number of sequences only, and the
probability that any cutoff in use is wrong is at most ``ERROR``.

A stratum with too few good documents for that uses cutoffs certified on all strata
together, as far as its own good documents speak for them: no more than ``RISK`` of
them lie above, and a share of ``STRATUM_RISK`` is ruled out by the same kind of tests,
for which ``SHARED_PART`` of ``ERROR`` is set aside. Where that fails too, as in a language without labels, the rule rejects nothing.

Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log, pi

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decklens.llm.tables import broadcast_if_small
from decklens.sources.sinks import materialize

SPACE = r"[\x20\x09-\x0D]+"
LEAST_WORDS, MOST_REPEATED = 10, 20
WINDOW = 5
#: Greatest share of a stratum's good documents that one rule may reject, and the probability that any rule rejects more.
RISK, ERROR = 0.002, 0.05
#: Share of a stratum's good documents that must be ruled out before it uses a cutoff certified on all strata together.
STRATUM_RISK = 0.03
#: Part of ``ERROR`` that is kept for these tests.
SHARED_PART = 0.1

#: What each rule measures (more is worse), and the cutoffs it may get.
RULES: dict[str, tuple[Callable[[], Column], list[float]]] = {
    "symbols": (lambda: F.col("n_symbols") / F.greatest("word_chars", F.lit(1)), [0.01 * k for k in range(1, 31)]),
    "repeated_words": (lambda: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)), [0.01 * k for k in range(1, 20)]),
    "repeated_lines": (lambda: F.col("n_dup_lines") / F.greatest("n_words", F.lit(1)), [0.01 * k for k in range(1, 21)]),
    "long_words": (lambda: F.col("word_chars") / F.greatest("n_words", F.lit(1)), [float(k) for k in range(6, 31)]),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed only once, however often it occurs there."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside runs of ``WINDOW`` words that occur twice or more in the text."""

    def of_windows(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

        def starts(p: Column) -> Column:
            same = lambda s, j: F.coalesce(F.get(p, j)["w"] == s["w"], F.lit(False))
            twice = F.filter(p, lambda s, j: same(s, j - 1) | same(s, j + 1))
            return F.array_sort(F.transform(twice, lambda s: s["i"]))

        covered = lambda at: F.aggregate(
            F.transform(at, lambda i, j: F.least(F.lit(WINDOW), F.coalesce(F.get(at, j + 1) - i, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(let(placed, starts), covered))

    def of_hashes(h: Column) -> Column:
        run = lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW)))
        return F.when(F.size(h) > WINDOW, let(F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), run), of_windows)).otherwise(0)

    return let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def measures(text: Column) -> Column:
    """A text's counts: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    repeated_lines = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        repeated_lines.cast("long").alias("n_dup_lines"), _repeated_words(w).cast("long").alias("n_repeat_words")))


def _log_factorial(n: Column) -> Column:
    """Stirling's series at n + 11, brought back to n."""
    z = n + 11.0
    series = (z - 0.5) * F.log(z) - z + 0.5 * log(2 * pi) + 1 / (12 * z) - 1 / (360 * z * z * z) + 1 / (1260 * z * z * z * z * z)
    return series - sum((F.log(n + float(k)) for k in range(1, 11)), F.lit(0.0))


def binomial_tail(k: Column, n: Column, share: float) -> Column:
    """Probability of at most ``k`` hits in ``n`` draws that each hit with probability ``share``; 1 if ``k`` is not below the mean."""
    k, n = k.cast("double"), n.cast("double")
    top = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * log(share) + (n - k) * log(1 - share)
    # Terms shrink from k down; those beyond some twenty standard deviations add nothing.
    terms = F.sequence(F.lit(0), F.least(k, 50 + 20 * F.sqrt(k)).cast("int"))
    first = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum"))
    step = lambda a, i: F.struct(
        (a["term"] * (k - i) * (1 - share) / ((n - k + i + 1) * share)).alias("term"), (a["sum"] + a["term"]).alias("sum"))
    total = F.aggregate(terms, first, step, lambda a: a["sum"])
    return F.when(k >= n * share, 1.0).otherwise(F.exp(top) * total)


def certified_cutoffs(good: DataFrame, strata: Column) -> DataFrame:
    """``stratum`` and one column ``<rule>_cutoff`` per rule, null where none is certified, from measures of good documents."""
    def passed(measure: Column, cutoffs: list[float]) -> Column:
        return sum(((measure > c).cast("int") for c in cutoffs), F.lit(0))

    level = [F.struct(F.lit(rule).alias("rule"), passed(measure(), cutoffs).alias("level")) for rule, (measure, cutoffs) in RULES.items()]
    counts = good.select(strata.alias("stratum"), F.explode(F.array(*level)).alias("x")).groupBy("stratum", "x.rule", "x.level").agg(F.count("*").alias("n"))
    counts = counts.withColumn("pooled", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn("stratum", F.when(~F.col("pooled"), F.col("stratum")))
    grid = F.create_map(*(F.lit(x) for rule, (_, cutoffs) in RULES.items() for x in (rule, cutoffs)))
    sums = counts.groupBy("pooled", "stratum", "rule").agg(F.sum("n").alias("n"), F.collect_list(F.struct("level", "n")).alias("levels"))
    sums = sums.withColumn("sequences", F.count("*").over(Window.partitionBy(F.lit(0))))
    tried = sums.select("pooled", "stratum", "rule", "n", "levels", "sequences", F.posexplode(grid[F.col("rule")]).alias("place", "cutoff"))
    tried = tried.withColumn("rejected", F.aggregate(
        F.filter("levels", lambda x: x["level"] > F.col("place")), F.lit(0).cast("long"), lambda a, x: a + x["n"]))
    # A stricter cutoff never rejects fewer, so the certified ones are those before the first failure.
    tried = tried.withColumn("certified", binomial_tail(F.col("rejected"), F.col("n"), RISK) <= (1 - SHARED_PART) * ERROR / F.col("sequences"))
    everywhere = F.min(F.when(F.col("pooled") & F.col("certified"), F.col("cutoff"))).over(Window.partitionBy("rule"))
    borne_out = (F.col("rejected") <= RISK * F.col("n")) & (binomial_tail(F.col("rejected"), F.col("n"), STRATUM_RISK) <= SHARED_PART * ERROR / F.col("sequences"))
    tried = tried.withColumn("shared", (F.col("cutoff") >= everywhere) & borne_out).where("not pooled and (certified or shared)")
    least = lambda rule, kind: F.min(F.when((F.col("rule") == rule) & F.col(kind), F.col("cutoff")))
    return tried.groupBy("stratum").agg(*(F.coalesce(least(rule, "certified"), least(rule, "shared")).alias(f"{rule}_cutoff") for rule in RULES))


def judge_quality(spark: SparkSession, documents: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts and verdict for every row of ``documents(doc_id, text, <stratum>)``.

    Returns ``doc_id``, the counts of ``measures``, ``base_failed``, ``kept`` and
    ``rejected_by`` (the rules whose cutoff it exceeds). Repeated rows are judged each; other columns are left out. ``labels(doc_id, quality)`` tells
    good documents (quality 1); without labels only the fixed rule rejects. A null
    text has no words. A missing stratum is one of its own.
    """
    counted = documents.select(F.col("doc_id"), F.col(stratum).alias("stratum"), measures(F.col("text")).alias("m"))
    counted = materialize(spark, counted.select("doc_id", "stratum", "m.*"), "quality-measures")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    good = counted.where("not base_failed").join(good, "doc_id", "left_semi")
    cutoffs = materialize(spark, certified_cutoffs(good, F.col("stratum")), "quality-cutoffs")
    cutoffs = broadcast_if_small(cutoffs.withColumnRenamed("stratum", "_of"))
    judged = counted.join(cutoffs, F.col("stratum").eqNullSafe(F.col("_of")), "left")
    exceeded = [F.when(measure() > F.col(f"{rule}_cutoff"), F.lit(rule)) for rule, (measure, _) in RULES.items()]
    judged = judged.withColumn("rejected_by", F.array_compact(F.array(*exceeded)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.size("rejected_by") == 0)).alias("kept"), "rejected_by")
