"""Quality rules whose cutoffs are held to a limit on false rejections.

Every text gets a ``severity``: 0 where its worst measure reaches what ordinary
text hardly ever shows, 1 where it is certainly junk. How severe a text may be
is decided for each stratum (such as a source) from labelled documents. Cutoffs
are tried from lenient to strict; one is taken only if an exact binomial bound
says that it rejects at most ``most_false`` of the stratum's good documents, and
the first that fails ends the trial. Tried in a fixed order, the cutoffs of a
stratum need no correction among themselves; between strata the error
probability ``error`` is divided evenly (Bonferroni). So all strata together
keep their limit with probability ``1 - error``. A stratum with too few labels
for such a promise rejects nothing by severity.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import staged

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

# Measure: value at severity 0, value at severity 1.
MEASURES = {
    "symbols_per_char": (0.02, 0.3),
    "duplicate_line_share": (0.4, 0.9),
    "chars_per_word": (10.0, 20.0),
}
CUTOFFS = [step / 10 for step in range(10, -1, -1)]


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "source") -> DataFrame:
    """Counts over each whole text, with its severity.

    Returns ``id, stratum, n_words, word_chars, n_symbols, n_lines,
    n_dup_lines, n_repeat_words, base_failed, severity``, one row per input row.
    Words are runs of anything but ASCII white space, lines those with a word.
    ``n_dup_lines`` counts lines that equal an earlier one, ``n_repeat_words``
    the words inside five-word windows that stand in the text more than once.
    Texts of less than ten words, or with over a fifth of repeated words, fail
    the base rules. A null text has no words.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"), F.coalesce(text_col, F.lit("")).alias("text"))
    counted = rows.select(
        "id",
        "stratum",
        F.char_length(F.regexp_replace("text", SPACE, "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.transform(F.filter(F.split("text", SPACE), lambda word: word != ""), lambda word: F.xxhash64(word)).alias("words"),
    )
    measured = counted.select(
        "id",
        "stratum",
        F.size("words").cast("bigint").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _windows(F.col("words")).alias("windows"),
    )
    measured = _repeated_words(measured)
    n_words, n_chars, n_lines = (F.greatest(c, F.lit(1)) for c in ("n_words", "word_chars", "n_lines"))
    values = {
        "symbols_per_char": F.col("n_symbols") / n_chars,
        "duplicate_line_share": F.col("n_dup_lines") / n_lines,
        "chars_per_word": F.col("word_chars") / n_words,
    }
    severity = F.greatest(*[(values[name] - low) / (high - low) for name, (low, high) in MEASURES.items()])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumns({"base_failed": failed, "severity": severity})


def _windows(words: Column) -> Column:
    """Hash of the window that starts at each word."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    return F.transform(starts, lambda first, i: F.xxhash64(first, *[F.get(words, i + step) for step in range(1, WINDOW)]))


def _repeated_words(measured: DataFrame) -> DataFrame:
    """Replaces ``windows`` by the number of words in repeated ones."""
    windows, pairs = F.col("windows"), F.col("pairs")
    kept = [c for c in measured.columns if c != "windows"]
    # Sorted by hash, equal windows are neighbours. Most texts repeat none.
    by_hash = F.sort_array(F.transform(windows, lambda window, i: F.struct(window.alias("hash"), i.alias("at"))))
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    paired = measured.select(*kept, F.when(repeats, by_hash).alias("pairs"))

    def start(pair: Column, i: Column) -> Column:
        same = (F.get(pairs, i - 1)["hash"] == pair["hash"]) | (F.get(pairs, i + 1)["hash"] == pair["hash"])
        return F.when(same, pair["at"])

    def cover(done: Column, at: Column) -> Column:
        end = at + WINDOW
        return F.struct((done["words"] + end - F.greatest(done["end"], at)).alias("words"), end.alias("end"))

    starts = F.sort_array(F.array_compact(F.transform(pairs, start)))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), cover)["words"]
    return paired.select(*kept, F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def ln_factorial(n: Column) -> Column:
    """Natural logarithm of n!, by Stirling's series from n + 8 on."""
    z = n + 8.0
    series = (z - 0.5) * F.ln(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return series - F.ln(reduce(lambda a, b: a * b, [n + float(k) for k in range(1, 8)]))


def binomial_tail(k: Column, n: Column, share: float) -> Column:
    """Probability of at most ``k`` hits in ``n`` trials that each hit with
    probability ``share``; exact for ``k`` below the mean, else 1."""
    odds = (1 - share) / share
    most_likely = F.exp(ln_factorial(n) - ln_factorial(k) - ln_factorial(n - k) + k * math.log(share) + (n - k) * math.log(1 - share))

    def add(state: Column, step: Column) -> Column:
        j = k - step
        term = state["term"] * (j + 1) / (n - j) * odds
        return F.struct(term.alias("term"), (state["sum"] + term).alias("sum"))

    # Terms shrink from k downwards; those beyond 6 roots of n are below 1e-30.
    steps = F.least(k, F.ceil(6 * F.sqrt(n)) + 1).cast("int")
    one = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))
    terms = F.when(steps > 0, F.sequence(F.lit(1), steps)).otherwise(F.array().cast("array<int>"))
    return F.when(k >= n * share, 1.0).otherwise(most_likely * F.aggregate(terms, one, add)["sum"])


def fit_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    label_col: str = "quality",
    most_false: float = 0.05,
    error: float = 0.05,
) -> DataFrame:
    """The strictest safe cutoff of each stratum, from all labelled documents.

    Good documents have label 1; those that fail the base rules don't count.
    Returns ``stratum, n_good, n_rejected, cutoff`` for the strata with good
    documents; ``cutoff`` is null where no cutoff is safe.
    """
    good = labels.where(F.col(label_col) == 1).select(F.col(id_col).alias("id"))
    held = measured.where(~F.col("base_failed")).select("id", "stratum", "severity").join(good, "id")
    rejected = [F.count_if(F.col("severity") > cutoff).alias(f"over_{i}") for i, cutoff in enumerate(CUTOFFS)]
    counts = staged(held.groupBy("stratum").agg(F.count("*").alias("n_good"), *rejected), "strata")
    trials = F.array(*[F.struct(F.lit(c).alias("cutoff"), F.col(f"over_{i}").alias("n_rejected")) for i, c in enumerate(CUTOFFS)])
    tried = counts.select("stratum", "n_good", F.inline(trials))
    safe = binomial_tail(F.col("n_rejected"), F.col("n_good"), most_false) <= error / max(counts.count(), 1)
    so_far = Window.partitionBy("stratum").orderBy(F.desc("cutoff"))
    last = F.when(F.col("safe"), F.struct(-F.col("cutoff"), "n_rejected", "cutoff"))
    return (
        tried.withColumn("safe", F.min(safe).over(so_far))
        .groupBy("stratum", "n_good")
        .agg(F.max(last).alias("last"))
        .select("stratum", "n_good", "last.n_rejected", "last.cutoff")
    )


def judge_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "source", **limits) -> DataFrame:
    """Counts, severity and verdict of each document.

    The columns of ``measure_texts`` with ``cutoff`` and ``kept``, one row per
    input row. A document is kept if it passes the base rules and isn't more
    severe than its stratum's cutoff allows. Strata may be null; where a stratum
    has no safe cutoff, the base rules alone decide. ``limits`` are those of
    ``fit_cutoffs``.
    """
    measured = staged(measure_texts(docs, id_col, text_col, stratum_col), "measured")
    cutoffs = fit_cutoffs(measured, labels, id_col, **limits).select(F.col("stratum").alias("of"), "cutoff")
    judged = measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left").drop("of")
    too_severe = F.coalesce(F.col("severity") > F.col("cutoff"), F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~too_severe)
