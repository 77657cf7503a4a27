"""Language of texts by a string kernel.

Two texts are similar when they share character n-grams: for each length the
number of n-grams that both contain, over the geometric mean of how many each
has (a blended spectrum of presence kernels). A sample of labelled texts is
compared with fewer landmark texts (Nyström), and kernel ridge regression
learns one language against the rest. As the kernel is linear in what a text
contains, the landmarks fold into one weight for each n-gram and language.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import staged, unused

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST = 4
BINS = 1 << 14
STRETCH = 1 << 13
CHARS_AT_ONCE = 1 << 20
STRETCHES_AT_ONCE = 64
UNKNOWN = "und"


def letters_of(text: str | None) -> str:
    """The letters of a text in lower case, with one space for whatever stands
    between words and at either end; empty if there are none."""
    letters = " ".join(LETTERS.findall((text or "").lower()))
    return f" {letters} " if any(map(str.isalpha, letters)) else ""


def grams(letters: str) -> np.ndarray:
    """Which hashed n-grams of 1 to 4 characters occur, as a table of booleans
    for each length."""
    seen = np.zeros((LONGEST, BINS), bool)
    for start in range(0, len(letters), CHARS_AT_ONCE):
        piece = letters[start : start + CHARS_AT_ONCE + LONGEST - 1]
        points = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        hashed = points
        for n in range(LONGEST):
            if n:
                hashed = hashed[:-1] * np.uint64(0x100000001B3) + points[n:]
            seen[n, (hashed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(50)] = True
    return seen


def stretches(letters: str) -> list[str]:
    """``letters`` in equal parts of at most ``STRETCH``: over a longer text
    nearly every n-gram occurs, whatever its language."""
    parts = -(-len(letters) // STRETCH)
    return [letters[len(letters) * i // parts : len(letters) * (i + 1) // parts + LONGEST - 1] for i in range(parts)]


@dataclass
class LanguageModel:
    """Weights by n-gram length, n-gram and language."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Regression output for each text and language, and whether the text
        has letters. A long text has the average of its stretches. These are
        multiplied with the weights in blocks."""
        out = np.zeros((len(texts), len(self.languages)), np.float32)
        parts = np.zeros(len(texts), int)
        pieces = ((i, part) for i, text in enumerate(texts) for part in stretches(letters_of(text)))
        while block := list(islice(pieces, STRETCHES_AT_ONCE)):
            seen = np.stack([grams(part) for _, part in block])
            result = np.zeros((len(block), len(self.languages)), np.float32)
            for n in range(LONGEST):
                size = np.sqrt(np.maximum(seen[:, n].sum(1, keepdims=True), 1))
                result += seen[:, n].astype(np.float32) @ self.weights[n] / size
            owners = [i for i, _ in block]
            np.add.at(out, owners, result)
            np.add.at(parts, owners, 1)
        return out / np.maximum(parts, 1)[:, None], parts > 0


def _kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Kernel between packed texts ``a`` and ``b``, by blocks of ``a``."""

    def unpacked(rows: np.ndarray, n: int) -> np.ndarray:
        bits = np.unpackbits(rows[:, n], axis=1).astype(np.float32)
        return bits / np.sqrt(np.maximum(bits.sum(1, keepdims=True), 1))

    out = np.zeros((len(a), len(b)))
    for n in range(LONGEST):
        right = unpacked(b, n)
        for start in range(0, len(a), 500):
            out[start : start + 500] += unpacked(a[start : start + 500], n) @ right.T
    return out


def sample_texts(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 300) -> pd.DataFrame:
    """About ``texts_per_language`` different texts with letters of each language,
    as ``(lang, place, grams)`` in the order of a hash of the text."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
    share = rows.groupBy("lang").agg((texts_per_language / F.approx_count_distinct(F.xxhash64("text"))).alias("share"))
    share = staged(share, "languages")
    place = F.xxhash64("text", F.lit("sample")) / 2.0**64 + 0.5

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(grams(letters_of(t)), axis=1).tobytes() for t in texts], dtype="object")

    picked = rows.join(share, "lang").where(place < F.col("share")).select("lang", "text").distinct()
    sample = picked.select("lang", place.alias("place"), packed("text").alias("grams")).toPandas()
    return sample[sample["grams"].map(any).astype(bool)].sort_values(["lang", "place", "grams"])


def fit_languages(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 300,
    landmarks_per_language: int = 50,
    ridge: float = 1e-3,
) -> LanguageModel | None:
    """Learn from rows with a language; None if no such row has letters.

    About ``texts_per_language`` different texts of each language, picked by a
    hash of the text, are reduced to their n-grams by the tasks and gathered on
    the driver (8 KB each). Languages count equally, however many rows they have.
    """
    sample = sample_texts(labelled, text_col, lang_col, texts_per_language)
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    texts = np.frombuffer(b"".join(sample["grams"]), np.uint8).reshape(len(sample), LONGEST, BINS // 8)
    marks = texts[(sample.groupby("lang").cumcount() < landmarks_per_language).to_numpy()]

    values, vectors = np.linalg.eigh(_kernel(marks, marks))
    kept = values > 1e-6 * values.max()
    to_features = vectors[:, kept] / np.sqrt(values[kept])
    features = _kernel(texts, marks) @ to_features
    wanted = np.where(sample["lang"].to_numpy()[:, None] == np.array(languages, object)[None], 1.0, -1.0)
    gram = features.T @ features + ridge * len(features) * np.eye(features.shape[1])
    by_mark = to_features @ np.linalg.solve(gram, features.T @ wanted)

    weights = np.zeros((LONGEST, BINS, len(languages)), np.float32)
    for n in range(LONGEST):
        bits = np.unpackbits(marks[:, n], axis=1).astype(np.float32)
        weights[n] = (bits / np.sqrt(np.maximum(bits.sum(1, keepdims=True), 1))).T @ by_mark
    return LanguageModel(languages, weights)


def _language(docs: DataFrame, model: LanguageModel | None, text_col: str) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        if shared.value is None:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
        scores, known = shared.value.scores(texts)
        best = np.array(shared.value.languages, object)[scores.argmax(1)]
        return pd.DataFrame({
            "lang": np.where(known, best, UNKNOWN),
            "score": np.where(known, np.clip((scores.max(1) + 1) / 2, 0, 1), 0).astype(float),
        })

    return predicted(F.col(text_col))


def with_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1), which replace
    columns of those names. Texts that are null or have no letters, and all
    texts if there is no model, are ``und`` with a score of 0."""
    both = unused(docs, "language")
    told = docs.withColumn(both, _language(docs, model, text_col))
    return told.withColumns({"lang_pred": F.col(both)["lang"], "lang_score": F.col(both)["score"]}).drop(both)


def drop_unidentified(
    docs: DataFrame, model: LanguageModel | None, text_col: str = "text", least_score: float = 0.45
) -> DataFrame:
    """``docs`` without texts that have no language: those without letters, and
    those that no language claims, such as codes or texts in several languages.

    At a score of 0.5 the best language's own test is undecided; ``least_score``
    lies below it, so that doubtful texts stay. Columns stay as they are.
    Without a model nothing can be told, so every row stays.
    """
    if model is None:
        return docs
    told = _language(docs, model, text_col)
    return docs.where(F.when(told["lang"] != UNKNOWN, told["score"]).otherwise(0.0) >= least_score)
