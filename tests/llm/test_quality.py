"""Quality rules against brute-force counts and exact binomial sums. All texts
are made up for the tests."""

import math
import random
import re

from pyspark.sql import functions as F

from tests.llm.test_operators import DOCS, ODD
from tillroll.llm.quality import binomial_tail, judge_texts, measure_texts

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    places = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i : i + 5]), []).append(i)
    repeated = {i + step for starts in places.values() if len(starts) > 1 for i in starts for step in range(5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_counts_match_their_definition(spark):
    rng = random.Random(3)
    texts = [r[1] for r in ODD] + ["a b c d e a b c d e a b", "𝔘𝔫 é x # |\n \n#|\r\n#|\r\n", "\n\na\n\na\n"]
    texts += [" ".join(rng.choices("abc", k=rng.randint(5, 60))) + "\n" * rng.randint(0, 2) + "a  b\ta" for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("source", F.lit(None).cast("string"))
    for row in measure_texts(rows).collect():
        assert tuple(row[c] for c in COUNTS) == counts(texts[row.id]), texts[row.id]


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (3, 200), (9, 200), (10, 200), (0, 1), (400, 10_000), (0, 0)]
    got = spark.createDataFrame(cases, "k long, n long").select("k", "n", binomial_tail(F.col("k"), F.col("n"), 0.05).alias("p"))
    for k, n, p in got.collect():
        exact = math.fsum(math.exp(math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1) + j * math.log(0.05) + (n - j) * math.log(0.95)) for j in range(k + 1))
        assert k >= 0.05 * n and p == 1 or math.isclose(p, exact, rel_tol=1e-8)


def test_cutoffs_spare_good_texts_of_each_stratum(spark):
    rng = random.Random(4)

    def text(symbols):
        return " ".join("".join(rng.choices("abcdefgh", k=5)) + "#" * (rng.random() < symbols) for _ in range(60))

    # In "code" good texts hold many symbols too; "few" has too few labels.
    docs = [(i, text(0.8 if i % 10 == 0 or source == "code" else 0), source) for i, source in enumerate(["prose", "code"] * 400)]
    docs += [(i, text(0.8), "few") for i in range(900, 920)] + [(950, text(0.8), None)]
    labels = [(i, int(not (i % 10 == 0 and source == "prose"))) for i, _, source in docs]
    judged = judge_texts(spark.createDataFrame(docs, "doc_id long, text string, source string"), spark.createDataFrame(labels, "doc_id long, quality int"))
    rows = {r.id: r for r in judged.collect()}
    assert len(rows) == len(docs)
    for i, _, source in docs:
        assert rows[i].kept == (source != "prose" or i % 10 != 0), rows[i]
    assert rows[900].cutoff is None and rows[0].cutoff == 0 and rows[1].cutoff > 0.4


def test_odd_and_empty_tables(spark):
    odd = spark.createDataFrame(ODD, DOCS)
    labels = spark.createDataFrame([(4, 1), (5, None), (None, 1)], "doc_id long, quality int")
    assert judge_texts(odd, labels).count() == len(ODD)
    assert judge_texts(odd, labels.limit(0)).count() == len(ODD)
    assert judge_texts(odd.limit(0), labels).count() == 0
