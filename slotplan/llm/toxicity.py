"""Toxicity: a weighted finite-state grammar over clauses.

A lexicon turns words into symbols: insults (word stems learned from labelled documents), threats,
targets, negations and reporting verbs. Five small transducers each follow one of these through a
clause; their composition is a single automaton whose final state says what the clause does, such
as insulting a target or reporting an insult. Documents are scored by their matched clauses.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotplan.llm.labelled import held_out, labelled_sample

#: Words of each symbol in English, German, French and Spanish.
THREATS = "kill murder destroy hurt töten umbringen tuer détruire matar destruir".split()
TARGETS = "you your yourself he she they them du dich dein ihr sie tu toi vous ton tú te usted ustedes".split()
NEGATIONS = "not never no isn't aren't don't nicht kein keine nie ne pas jamais nunca ni".split()
REPORTS = "said says wrote writes quoted claimed reported sagte schrieb dit écrit dijo escribió".split()
INSULT, THREAT, TARGET, NEGATION, REPORT = range(5)
CLAUSE_END = re.compile(r"[.,;:!?\n]")

#: Transducers by symbol: {(state, symbol): state}. All start in state 0; other symbols change nothing.
INSULTS = {(0, INSULT): 1}
TARGETED = {(0, TARGET): 1}
THREATENS = {(0, THREAT): 1, (1, TARGET): 2}  # a threat needs a target after it
NEGATED = {(0, NEGATION): 1, (1, INSULT): 2, (1, THREAT): 2}  # only what follows is negated
REPORTED = {(0, REPORT): 1}
PARTS = (INSULTS, TARGETED, THREATENS, NEGATED, REPORTED)

#: What is summed over matched clauses, with the weight it has before labels are seen.
CLAUSES = {"insult": 3.0, "threat": 3.0, "targeted": 0.5, "negated": -1.5, "reported": -1.0}
LENGTH, BIAS = -0.5, -3.0  # of a thousand characters (as a logarithm), and of every document
STEM_LENGTHS = range(3, 13)
MAX_ARC = 6.0


def compose(parts: tuple[dict[tuple[int, int], int], ...]) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """One automaton that runs all ``parts`` at once: next state by state and symbol, and their states."""
    states = list(product(*[range(1 + max(part.values())) for part in parts]))
    number = {state: i for i, state in enumerate(states)}
    step = np.zeros((len(states), 5), int)
    for state, symbol in product(states, range(5)):
        after = tuple(part.get((s, symbol), s) for s, part in zip(state, parts, strict=True))
        step[number[state], symbol] = number[after]
    return step, states


class Grammar(NamedTuple):
    stems: dict[str, float]  # weight of the insult arc of each stem
    weights: np.ndarray  # by clause kind, then length and bias


class Matcher:
    """Finds insulting and threatening clauses with the composed automaton."""

    def __init__(self, stems: dict[str, float]) -> None:
        self.stems = stems
        self.longest = max(map(len, stems), default=0)
        insults = [re.escape(s.removesuffix("$")) + (r"\b" if s.endswith("$") else r"\w*") for s in sorted(stems)]
        kinds = ["|".join(insults) or r"(?!)"]
        kinds += [r"(?:%s)\b" % "|".join(words) for words in (THREATS, TARGETS, NEGATIONS, REPORTS)]
        self.trigger = re.compile(r"\b(?:%s|%s)" % (kinds[INSULT], kinds[THREAT]))
        self.symbols = re.compile(r"\b(?:%s)" % "|".join(f"({kind})" for kind in kinds))
        self.step, states = compose(PARTS)
        self.effects = []
        for insult, target, threat, negated, report in states:
            hit = bool(insult or threat == 2)
            self.effects.append((0, threat == 2, hit and target, hit and negated == 2, hit and report))

    def arc(self, word: str) -> float:
        """Weight of the insult arc that reads ``word``."""
        known = [self.stems.get(word + "$", 0.0), *(self.stems.get(word[:n], 0.0) for n in range(1, min(len(word), self.longest) + 1))]
        return max(known)

    def features(self, text: str) -> np.ndarray:
        """Sums over the matched clauses of a text as logarithms, its length, and 1."""
        found, text, end = np.zeros(len(CLAUSES)), text.lower(), 0
        while trigger := self.trigger.search(text, end):
            start = max(end, *(text.rfind(mark, end, trigger.start()) + 1 for mark in ".,;:!?\n"))
            close = CLAUSE_END.search(text, trigger.end())
            end, state = close.end() if close else len(text), 0
            for word in self.symbols.finditer(text, start, end):
                symbol = word.lastindex - 1
                state = self.step[state, symbol]
                if symbol == INSULT:
                    found[INSULT] += self.arc(word[0])
            found += self.effects[state]
        return np.concatenate([np.log1p(found), [np.log1p(len(text) / 1000), 1.0]])


def learn_stems(texts: list[str], toxic: list[int], least: float = 0.01, ratio: float = 10.0) -> dict[str, float]:
    """Word beginnings (and whole words, marked with $) that are typical of toxic documents.

    A stem must be in a share ``least`` of the toxic documents, and its rate among their words ``ratio``
    times that among other words. The arc's weight is the logarithm of that ratio. Of nested beginnings
    that nearly the same toxic documents have, the longest is kept.
    """
    uses: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
    size, held = [1, 1], Counter()
    for text, label in zip(texts, toxic, strict=True):
        words = Counter(re.findall(r"\w+", text.lower()))
        own: Counter[str] = Counter()
        for word, times in words.items():
            own[word + "$"] += times
            for n in STEM_LENGTHS:
                if n <= len(word):
                    own[word[:n]] += times
        uses[label].update(own)
        size[label] += words.total()
        if label:
            held.update(own.keys())
    rates = {}
    for stem, docs in held.items():
        if docs >= max(3, least * sum(toxic)):
            rate = (uses[1][stem] / size[1]) / ((uses[0][stem] + 0.5) / size[0])
            if rate >= ratio:
                rates[stem] = min(MAX_ARC, float(np.log(rate)))
    covered = {s[:n] for s in rates for n in range(3, len(s)) if held[s] >= 0.9 * held[s[:n]]}
    chosen = rates.keys() - covered
    return {s: rates[s] for s in sorted(chosen) if not any(s[:n] in chosen for n in range(3, len(s)))}


def fit_weights(x: np.ndarray, toxic: np.ndarray, strength: float = 0.05) -> np.ndarray:
    """Logistic regression on the features of documents, drawn towards the weights set above."""
    prior = np.array([*CLAUSES.values(), LENGTH, BIAS])
    weights = prior.copy()
    for _ in range(50):  # damped Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - toxic) + strength * (weights - prior)
        curvature = (x.T * (p * (1 - p))) @ x + strength * np.eye(len(prior))
        weights = weights - np.clip(np.linalg.solve(curvature, gradient), -1, 1)
    return weights


def train(docs: DataFrame, labels: DataFrame, rows_per_class: int = 3_000) -> Grammar:
    """Learn stems and weights from ``labels.toxic`` of at most ``rows_per_class`` documents of either class."""
    sample = labelled_sample(docs, labels, "toxic", rows_per_class).where("text is not null").collect()
    sample = sorted(sample, key=lambda r: (r.doc_id, r.text))
    texts, toxic = [r.text for r in sample], [r.target for r in sample]
    stems = learn_stems(texts, toxic)
    matcher = Matcher(stems)
    x = np.array([matcher.features(t) for t in texts]).reshape(len(texts), len(CLAUSES) + 2)
    return Grammar(stems, fit_weights(x, np.array(toxic, float)))


def _scores(texts: pa.Array, matcher: Matcher, weights: np.ndarray) -> np.ndarray:
    total = np.array([matcher.features(t.as_py() or "") @ weights for t in texts], float)
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def drop_toxic(docs: DataFrame, grammar: Grammar, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose toxicity score is below ``threshold``."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(grammar.stems)
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch["text"], matcher, grammar.weights) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def score_toxicity(docs: DataFrame, grammar: Grammar, threshold: float = 0.5) -> DataFrame:
    """Toxicity score of every document.

    Returns doc_id, held_out (never used in training), score (0 to 1, higher is more toxic) and predicted (1
    if the score reaches ``threshold``). A null or empty text has no clauses and gets the score of the
    bias alone. Repeated rows are scored one by one; other columns of ``docs`` are ignored.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(grammar.stems)
        for batch in batches:
            value = pa.array(_scores(batch["text"], matcher, grammar.weights))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], value], ["doc_id", "score"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    scores = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {ids}, score double")
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", predicted)
