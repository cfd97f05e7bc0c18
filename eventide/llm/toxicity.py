"""Toxicity by a weighted finite-state grammar over clauses.

Small transducers read a clause word by word: one for insults, one for
threats, one that remembers a target ("you"), one for the scope of a negation,
one for reported speech.  Their composition labels every insult or threat with
the way it is meant, and each such pattern has its own weight.  A text is
scored by its matched patterns, not by isolated words.

Insulting words and stems, and the weights, are learned from labelled
documents; without labels, a short list and prior weights remain.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.llm.samples import held_out, labelled_texts
from eventide.llm.words import Lookup, Ranges, lower_latin, shingles, slices, utf8, word_bounds
from eventide.session import ship_package

#: Labelled documents learned from, for either label.
SAMPLE = 2_000

# Common words of the classes that the transducers read.
INSULTS = "idiot moron stupid scum imbecile loser pathetic worthless disgusting trash clown"
THREATS = "kill hurt strangle stab shoot destroy"
TARGETS = "you your you're u he she him her they them du dich dir ihr euch tu toi vous él tú ti usted ustedes"
NEGATIONS = "not never no isn't aren't wasn't don't doesn't nicht kein keine nie pas jamais nunca"
REPORTS = "said says say called calls claimed wrote quoted reported sagte nannte dit dijo"
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)

OUTSIDE = np.ones(256, dtype=bool)  # byte values between words
OUTSIDE[65:91] = OUTSIDE[97:123] = OUTSIDE[128:] = OUTSIDE[39] = False
ENDS = np.zeros(256, dtype=bool)  # byte values that end a clause
ENDS[[10, 33, 46, 58, 59, 63]] = True
STEMS = (4, 5, 6)
#: Words after a negation that it reaches.
SCOPE = 3


def composed() -> tuple[np.ndarray, np.ndarray]:
    """The product of the transducers: next state and pattern (-1: none) by
    state and word class.  Patterns: insult or threat, with a target or not,
    negated or not, reported or not."""
    states = [(t, n, r) for t in (0, 1) for n in range(SCOPE + 1) for r in (0, 1)]
    after = np.zeros((len(states), 6), np.int64)
    pattern = np.full((len(states), 6), -1)
    for i, (target, scope, report) in enumerate(states):
        for word in range(6):
            after[i, word] = states.index((int(target or word == TARGET), SCOPE if word == NEGATION else max(0, scope - 1),
                                           int(report or word == REPORT)))
        for word in (INSULT, THREAT):
            pattern[i, word] = (word - INSULT) * 8 + target * 4 + (scope > 0) * 2 + report
    return after, pattern


AFTER, PATTERN = composed()
#: Weights before any label is seen: an offset, then one for each pattern.
PRIOR = np.array([-3.0] + [5.0 - 3 * threat + 2 * target * (1 + threat) - 3 * negated - 2 * reported
                           for threat in (0, 1) for target in (0, 1) for negated in (0, 1) for reported in (0, 1)])


def _hashes(words: list[str]) -> np.ndarray:
    data, offsets = utf8(pa.array(words, pa.string()))
    return Ranges(data)(offsets[:-1], offsets[1:])


class Grammar:
    """Word classes and insult weights (0 to 1), and the pattern weights."""

    def __init__(self, insults: dict[str, float], stems: dict[str, float]):
        lists = [(THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)]
        insults = dict.fromkeys(INSULTS.split(), 1.0) | insults
        listed = {w: (kind, 1.0) for kind, words in lists for w in words.split()} | {w: (INSULT, x) for w, x in insults.items()}
        self.kind = np.array([k for k, _ in listed.values()])
        self.strength = np.array([x for _, x in listed.values()])
        self.words = Lookup(_hashes(list(listed)))
        self.stem_strength = np.array(list(stems.values()))
        self.stems = Lookup(_hashes(list(stems)))
        self.weights = PRIOR

    def patterns(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Strength of each pattern in each row, after a 1 for the offset."""
        data = lower_latin(data)
        starts, ends, rows = word_bounds(data, offsets, OUTSIDE)
        found = np.zeros((len(offsets) - 1, len(PRIOR)))
        found[:, 0] = 1
        ranges = Ranges(data)
        kind, strength = np.zeros(len(starts), np.int64), np.zeros(len(starts))
        for size in STEMS:
            long = np.flatnonzero(ends - starts >= size)
            at, stem = self.stems(ranges(starts[long], starts[long] + size))
            kind[long[at]] = INSULT
            strength[long[at]] = np.maximum(strength[long[at]], self.stem_strength[stem])
        at, word = self.words(ranges(starts, ends))
        kind[at], strength[at] = self.kind[word], self.strength[word]
        matched = np.flatnonzero((kind == INSULT) | (kind == THREAT))
        clause = np.cumsum(ENDS[data])[starts] if len(matched) else starts
        row_of = np.searchsorted(rows, matched, "right") - 1
        done = -1
        for word, row in zip(matched.tolist(), row_of.tolist(), strict=True):
            if word <= done:
                continue
            first = max(int(np.searchsorted(clause, clause[word])), int(rows[row]))
            done = min(int(np.searchsorted(clause, clause[word], "right")), int(rows[row + 1])) - 1
            state = 0
            for i in range(first, done + 1):
                if (pattern := PATTERN[state, kind[i]]) >= 0:
                    found[row, 1 + pattern] += strength[i]
                state = AFTER[state, kind[i]]
        found[:, 1:] = np.log1p(found[:, 1:])
        return found

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.patterns(data, offsets) @ self.weights, -30, 30)))


def _telling(counts: list[Counter], share: float) -> dict[str, float]:
    """Terms found in toxic texts far more often than chance explains, with
    strengths up to 1, from the texts of either label that hold each term."""
    surprise = {t: -n * np.log(share) for t, n in counts[1].items() if counts[0][t] * 50 <= n}
    return {t.decode("utf-8", "ignore"): min(1.0, 0.5 + s / 60) for t, s in surprise.items() if s > 14}


def learn(labelled: pd.DataFrame) -> Grammar:
    """A grammar from rows with ``text`` and ``toxic`` (0 or 1)."""
    if labelled["toxic"].nunique() < 2:
        return Grammar({}, {})
    leasts = []  # equal for most copies of a text, of which one is enough
    for at, end, data, offsets in slices(pa.array(labelled["text"], pa.string())):
        hashes, own = shingles(data, offsets)
        leasts += [int(hashes[own[i]]) if own[i] < own[i + 1] else -at - i - 1 for i in range(end - at)]
    labelled = labelled[~pd.Series(leasts, index=labelled.index, dtype=object).duplicated()]
    toxic = labelled["toxic"].to_numpy()
    words, stems = [Counter(), Counter()], [Counter(), Counter()]
    for text, label in zip(labelled["text"], toxic.tolist(), strict=True):
        data = lower_latin(np.frombuffer(text.encode(), np.uint8))
        starts, ends, _ = word_bounds(data, np.array([0, len(data)]), OUTSIDE)
        raw = data.tobytes()
        found = {raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)}
        words[label].update(found)
        stems[label].update({w[:k] for w in found for k in STEMS if len(w) >= k})
    grammar = Grammar(_telling(words, toxic.mean()), _telling(stems, toxic.mean()))
    features = np.concatenate([grammar.patterns(data, offsets) for _, _, data, offsets in slices(pa.array(labelled["text"], pa.string()))])
    weights = PRIOR.copy()
    for _ in range(30):  # Newton steps of a logistic regression drawn to the prior weights
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (p - toxic) + 0.5 * (weights - PRIOR)
        curve = (features * (p * (1 - p))[:, None]).T @ features + 0.5 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1, 2 / np.abs(step).max())
    grammar.weights = weights
    return grammar


def score_toxicity(docs: DataFrame, labels: DataFrame, carry: str | Column = "doc_id", sample: int = SAMPLE,
                   with_text: bool = False) -> DataFrame:
    """``row`` (the value of ``carry``), ``held_out``, ``score`` (0 to 1, higher: more likely toxic)
    and ``predicted`` (1 from 0.5) for every row, from its whole text.  With
    ``with_text``, ``text`` as well: a filter that needs it leaves it out of
    ``carry``, and each text then travels only once.

    Learns from about ``sample`` labelled documents of either label, none held
    out.  Null and empty texts match no pattern and get the offset's score.
    Repeated rows stay repeated; labels with null or repeated ids do no harm.
    """
    ship_package(docs.sparkSession)
    known = labels.where("toxic is not null").where(~held_out(5)).select("doc_id", "toxic")
    grammar = learn(labelled_texts(docs, known, "toxic", sample))

    kept = ["row", "held_out", "text"] if with_text else ["row", "held_out"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, data, offsets in slices(batch["text"]):
                yield pa.RecordBatch.from_arrays([*(batch[c][at:end] for c in kept), pa.array(grammar.scores(data, offsets))], [*kept, "score"])

    rows = docs.select((F.col(carry) if isinstance(carry, str) else carry).alias("row"), held_out(5).alias("held_out"), "text")
    found = rows.mapInArrow(run, StructType(rows.schema.fields[:len(kept)]).add("score", "double"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
