"""Language identification by prediction by partial matching.

For each language, a tree of byte contexts of up to three bytes holds how
often each byte followed.  A byte not yet seen in a context costs an escape to
the next shorter one.  The statistics are frozen after learning, so every
context and byte has one code length per language, and a text's score is a sum
of table entries over all its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.samples import held_out, labelled_sample
from eventide.llm.words import slices, utf8
from eventide.session import ship_package

#: Documents learned from, for each language.
SAMPLE = 300
#: Three-byte contexts seen less often are left out of the trees.
LEAST = 16


class Contexts:
    """Code lengths in bits of every byte, given up to three bytes before it."""

    def __init__(self, texts: dict[str, pa.Array]):
        self.languages = sorted(texts)
        whole = {k: utf8(texts[k]) for k in self.languages}
        used = np.unique(np.concatenate([data for data, _ in whole.values()] + [np.array([32], np.uint8)]))
        self.symbol = np.zeros(256, np.int64)  # 0: any byte never seen, all of which cost the same
        self.symbol[used] = np.arange(1, len(used) + 1)
        self.n = n = len(used) + 1
        codes = {k: self.codes(*whole[k]) for k in self.languages}
        three = sum(np.bincount(context, minlength=n ** 3) for context, _ in codes.values())
        long = np.flatnonzero(three >= LEAST)
        self.row = np.arange(n ** 3) % n ** 2  # by default, the last two bytes
        self.row[long] = n ** 2 + np.arange(len(long))
        self.row = self.row.astype(np.int32)
        self.bits = np.empty((n ** 2 + len(long), n, len(self.languages)), np.float32)
        for i, k in enumerate(self.languages):
            context, byte = codes[k]
            zero = self.blend(np.bincount(byte, minlength=n)[None, :], np.full((1, n), 1 / n))
            one = self.blend(np.bincount(context % n * n + byte, minlength=n ** 2).reshape(n, n), zero)
            two = self.blend(np.bincount(context % n ** 2 * n + byte, minlength=n ** 3).reshape(n * n, n), np.tile(one, (n, 1)))
            own = self.row[context] >= n ** 2
            seen = np.bincount((self.row[context[own]].astype(np.int64) - n ** 2) * n + byte[own], minlength=len(long) * n)
            self.bits[:n ** 2, :, i] = -np.log2(two)
            self.bits[n ** 2:, :, i] = -np.log2(self.blend(seen.reshape(-1, n), two[long % n ** 2]))
        self.bits = self.bits.reshape(-1, len(self.languages))

    @staticmethod
    def blend(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Probabilities of a context's bytes: counts, and an escape as likely
        as there are distinct bytes, which falls back on the shorter context."""
        total = counts.sum(axis=1, keepdims=True)
        kinds = (counts > 0).sum(axis=1, keepdims=True)
        escape = np.where(total > 0, kinds / np.maximum(1, total + kinds), 1.0)
        return np.where(counts > 0, counts / np.maximum(1, total + kinds), 0) + escape * shorter

    def codes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each byte's context and symbol; a text starts as after blanks."""
        byte = self.symbol[data]
        context = np.zeros(len(data), np.int64)
        begins = offsets[:-1]
        for back in (3, 2, 1):
            before = np.full(len(data), self.symbol[32])
            before[back:] = byte[:-back] if len(data) > back else byte[:0]
            for k in range(back):
                at = begins + k
                before[at[at < offsets[1:]]] = self.symbol[32]
            context = context * self.n + before
        return context, byte

    def lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of each row in each language."""
        context, byte = self.codes(data, offsets)
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        some = np.flatnonzero(np.diff(offsets))
        if len(some):
            total[some] = np.add.reduceat(self.bits[self.row[context].astype(np.int64) * self.n + byte], offsets[:-1][some], axis=0, dtype=np.float64)
        return total


def identify_languages(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (the posterior
    probability of that language, 0 to 1) for every row, from its whole text.

    Learns from ``text`` and non-null ``lang`` of about ``sample`` documents
    of each language, none of them held out.  A text that is null or has no
    letter gets ``und`` and 0, as does every text if there is nothing to learn
    from.  Repeated rows stay repeated.
    """
    ship_package(docs.sparkSession)
    learned = labelled_sample(docs.where(~held_out(5)), "lang", sample)
    learned = learned[learned["text"] != ""]
    model = Contexts({k: pa.array(g["text"]) for k, g in learned.groupby("lang")}) if len(learned) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, data, offsets in slices(batch["text"]):
                names, scores = ["und"] * (end - at), np.zeros(end - at)
                if model:
                    bits = model.lengths(data, offsets)
                    best = bits.argmin(axis=1)
                    names = [model.languages[i] for i in best]
                    scores = 1 / np.exp2(np.maximum(-1000, bits.min(axis=1, keepdims=True) - bits)).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch[c][at:end] for c in ("doc_id", "held_out", "letters")] + [pa.array(names, pa.string()), pa.array(scores)],
                    ["doc_id", "held_out", "letters", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), held_out(5).alias("held_out"),
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"), "text")
    found = rows.mapInArrow(run, "doc_id long, held_out boolean, letters boolean, lang_pred string, score double")
    return found.select("doc_id", "held_out", F.when(F.col("letters"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))
