"""Toxicity of texts by a weighted grammar over clauses.

Words are read as symbols: an insult, a word of harm, a target, a negation, a
verb of speech. Four transducers rewrite them: harm to a target becomes a threat,
insults and threats are denied or reported by what stands before them, and
insults are aimed by targets around them. Composed into one, they read a clause
in a single pass. Insults and their weights are learned from labelled texts, and
so is what each kind of match counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tillroll.llm.common import staged

TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n|]")
CLAUSE_END = frozenset(".!?;:\n|")

# Symbols of common words in English, German, French and Spanish.
SYMBOLS = {
    "target": "you your yourself he him she her they them du dich dir ihr euch sie tu te toi vous ils elles tú ti usted ustedes ellos",
    "not": "not never no nobody without nicht nie kein keine ohne pas jamais sans aucun nunca jamás sin ningún",
    "say": "said says say called calls wrote quoted claimed sagte sagt schrieb nannte dit disait écrit appelle dijo dice escribió llamó",
    "harm": "kill hurt destroy shoot stab strangle töten umbringen verletzen erschießen tuer frapper détruire matar golpear destruir",
}
SYMBOL_OF = {word: symbol for symbol, words in SYMBOLS.items() for word in words.split()}



@dataclass(frozen=True)
class Transducer:
    """Rewrites a clause symbol by symbol. ``arcs`` lead from (state, symbol) to
    (state, what the symbol becomes); ``*`` stands for any other symbol, which
    stays as it is. Without an arc, state and symbol stay. The start is ``""``."""

    arcs: dict[tuple[str, str], tuple[str, str]]

    def step(self, state: str, symbol: str) -> tuple[str, str]:
        if (state, symbol) in self.arcs:
            return self.arcs[state, symbol]
        return self.arcs.get((state, "*"), (state, "*"))[0], symbol


def compose(first: Transducer, second: Transducer, symbols: Iterable[str]) -> Transducer:
    """One transducer that does what ``second`` makes of ``first``'s output.
    States are pairs; only those that can be reached are built."""
    arcs, seen, open_states = {}, {("", "")}, [("", "")]

    def name(pair: tuple[str, str]) -> str:
        return "/".join(pair) if any(pair) else ""

    while open_states:
        state = open_states.pop()
        for symbol in symbols:
            left, between = first.step(state[0], symbol)
            right, result = second.step(state[1], between)
            arcs[name(state), symbol] = name((left, right)), result
            if (left, right) not in seen:
                seen.add((left, right))
                open_states.append((left, right))
    return Transducer(arcs)


# A word of harm and a target at most two words on are a threat.
THREAT = Transducer(
    {("", "harm"): ("2", "harm"), ("2", "*"): ("1", "*"), ("1", "*"): ("", "*"), ("1", "harm"): ("2", "harm")}
    | {(state, "target"): ("", "threat") for state in "21"}
)
# A denial reaches three words ahead.
DENIAL = Transducer(
    {("", "not"): ("3", "not"), ("3", "*"): ("2", "*"), ("2", "*"): ("1", "*"), ("1", "*"): ("", "*")}
    | {(state, "not"): ("3", "not") for state in "321"}
    | {(state, "insult"): ("3", "denied insult") for state in "321"}
    | {(state, "threat"): ("", "denied threat") for state in "321"}
)
# What follows a verb of speech, up to the end of the clause, is another's word.
SPEECH = Transducer(
    {("", "say"): ("said", "say")}
    | {("said", f"{denied}{kind}"): ("said", f"reported {kind}") for denied in ("", "denied ") for kind in ("insult", "threat")}
)
# An insult is aimed at a target before it, or by one that comes later.
AIM = Transducer(
    {("", "target"): ("aimed", "target"), ("", "insult"): ("insulted", "insult"), ("insulted", "target"): ("aimed", "late target")}
    | {("aimed", "insult"): ("aimed", "aimed insult")}
)
WORDS = ("insult", "harm", "target", "not", "say", "other")
GRAMMAR = reduce(lambda first, second: compose(first, second, WORDS), (THREAT, DENIAL, SPEECH, AIM))

MATCHES = (
    "insult", "aimed insult", "denied insult", "reported insult", "threat", "denied threat", "reported threat",
)
# What a match counts before labels say otherwise; first the bias.
PRIOR = np.array([-3.0, 2.0, 2.5, 0.5, 0.5, 2.5, 0.5, 0.5])
THREAT_WEIGHT = 3.0


def clause_matches(words: list[str], insults: dict[str, float]) -> list[tuple[str, float]]:
    """What the grammar finds in one clause, with the weight of each match."""
    state, found = "", []
    for word in words:
        state, result = GRAMMAR.arcs[state, "insult" if word in insults else SYMBOL_OF.get(word, "other")]
        if result == "late target":
            found = [("aimed insult" if match == "insult" else match, weight) for match, weight in found]
        elif result in MATCHES:
            found.append((result, insults.get(word, THREAT_WEIGHT)))
    return found


def text_features(text: str | None, insults: dict[str, float]) -> np.ndarray:
    """1, then the weight of each kind of match, on a logarithmic scale."""
    totals = np.zeros(len(PRIOR))
    tokens = TOKEN.findall((text or "").lower())
    telling = [i for i, t in enumerate(tokens) if t in insults or SYMBOL_OF.get(t) == "harm"]
    done = -1
    for i in telling:
        if i <= done:
            continue
        first = i
        while first and tokens[first - 1] not in CLAUSE_END:
            first -= 1
        done = i
        while done < len(tokens) and tokens[done] not in CLAUSE_END:
            done += 1
        for match, weight in clause_matches(tokens[first:done], insults):
            totals[1 + MATCHES.index(match)] += weight
    totals = np.log1p(totals)
    totals[0] = 1
    return totals


@dataclass
class ToxicityModel:
    """Weights of insults, and of each kind of match."""

    insults: dict[str, float]
    weights: np.ndarray

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-text_features(text, self.insults) @ self.weights)))


@F.pandas_udf(ArrayType(StringType()))
def _word_uses(texts: pd.Series) -> pd.Series:
    """Each text's words followed by their neighbours where they are first used.
    Words that the grammar reads as other symbols are left out."""
    found = []
    for text in texts:
        words = [w for w in TOKEN.findall(text.lower()) if w not in CLAUSE_END]
        uses: dict[str, str] = {}
        for before, word, after in zip(["", *words], words, [*words[1:], ""], strict=False):
            if word not in SYMBOL_OF:
                uses.setdefault(word, f"{word} {before} {after}")
        found.append(list(uses.values()))
    return pd.Series(found)


def learn_insults(sample: DataFrame, least_evidence: float = 20.0) -> dict[str, float]:
    """Words that mark toxic texts, with their log odds.

    ``sample`` has ``text`` and ``toxic`` (0 or 1). A word counts once for each
    text, and once for all texts in which it first stands between the same
    words, so that copies and shared passages, however many, add nothing.
    Evidence is the likelihood ratio statistic against the word falling on toxic
    texts by chance; at 20, that happens to one word in 100,000.
    """
    uses = (
        sample.select("toxic", F.explode(_word_uses("text")).alias("use"))
        .select("toxic", F.substring_index("use", " ", 1).alias("word"), F.xxhash64("use").alias("use"))
        .distinct()
    )
    counts = staged(uses.groupBy("word").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")), "words")
    toxic, clean = counts.agg(F.sum("a"), F.sum("b")).first()
    if not toxic or not clean:
        return {}
    share = toxic / (toxic + clean)
    n, a, b = F.col("a") + F.col("b"), F.col("a"), F.col("b")
    evidence = 2 * (a * F.ln(a / (n * share)) + F.when(b > 0, b * F.ln(b / (n * (1 - share)))).otherwise(0))
    odds = F.ln((a + 0.5) / (b + 0.5)) - float(np.log(toxic / clean))
    telling = counts.where((a > 0) & (evidence >= least_evidence) & (odds >= 2)).select("word", odds.alias("weight"))
    return {r["word"]: r["weight"] for r in telling.collect()}


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most_texts: int = 12_000
) -> ToxicityModel:
    """Learn from about ``most_texts`` labelled documents, picked by a hash of
    their id. Rows without a label or an id don't count. Without toxic and
    clean examples, only threats score."""
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)").distinct()
    share = most_texts / max(1, rows.count())
    picked = staged(rows.where(F.xxhash64("id", F.lit("sample")) / 2.0**64 + 0.5 < share), "labels")
    sample = staged(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(picked, "id").select("text", "toxic").where("text is not null"), "labelled"
    )
    insults = learn_insults(sample)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t, insults) for t in texts])

    rows = sample.select("toxic", features("text").alias("x")).toPandas()
    if rows.empty:
        return ToxicityModel(insults, PRIOR)
    return ToxicityModel(insults, fit_weights(np.stack(rows["x"].to_numpy()), rows["toxic"].to_numpy(float)))


def fit_weights(x: np.ndarray, y: np.ndarray, pull: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps, held near the prior weights."""
    w = PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + pull * (w - PRIOR)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(len(w)), slope)
        w = w - np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return w


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, a score from 0 to 1, which replaces a column
    of that name. Null and empty texts score as texts without a match."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn("toxicity", scored(F.col(text_col)))
