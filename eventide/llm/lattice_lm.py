"""Text likelihood by a subword lattice.

An existing vocabulary of word pieces spans a lattice over each word.  The
word's probability sums over all ways to cut it into pieces, by a forward
recursion in log space.  Piece probabilities start from the vocabulary's own
scores and are refined on the distinct words of the training documents.  Words
seen in training mix that probability with their own frequency.

Every distinct word is scored once.  Scores of the most frequent words, a
bounded table, go to all tasks; those of the rest come by a join.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.graph import saved
from eventide.llm.samples import held_out
from eventide.llm.segments import ragged
from eventide.llm.words import LOWER, Ranges, slices, utf8, word_bounds
from eventide.session import ship_package

#: Distinct words whose scores all tasks hold, 24 bytes each.
FREQUENT = 500_000
#: Times that piece probabilities are refined.
ROUNDS = 2
SLICE = 1 << 22


def read_pieces(path: str | None = None) -> dict[bytes, float]:
    """Pieces of a sentencepiece model and their scores as natural logs of
    probabilities; by default ``piece_bpe_32k.model`` in the folder that
    ``TOKENIZER_DIR`` names.  A blank starts a word.  The scores of merged
    pieces are ranks, which Zipf's law turns into frequencies."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = {}
    for i in range(model.get_piece_size()):
        if model.is_byte(i):
            pieces.setdefault(bytes([int(model.id_to_piece(i)[3:-1], 16)]), -float(model.get_piece_size()))
        elif not model.is_control(i) and not model.is_unknown(i):
            pieces[model.id_to_piece(i).replace("▁", " ").encode()] = model.get_score(i)
    score = np.array(list(pieces.values()))
    weight = 1 / (10 - score) if score.min() < -100 else np.exp(score)
    return dict(zip(pieces, np.log(weight / weight.sum()).tolist(), strict=True))


class Lattice:
    """A trie of pieces that scores many words of equal length at once."""

    def __init__(self, pieces: dict[bytes, float]):
        self.logs = np.array([-np.inf, *pieces.values()])  # of piece i + 1
        used = sorted({b for p in pieces for b in p})
        self.symbol = np.zeros(256, np.int64)
        self.symbol[used] = np.arange(1, len(used) + 1)
        after, self.longest = [{}], max(map(len, pieces))
        ends = [0]
        for i, piece in enumerate(pieces, 1):
            state = 0
            for b in piece:
                if (to := after[state].get(b)) is None:
                    to = after[state][b] = len(after)
                    after.append({})
                    ends.append(0)
                state = to
            ends[state] = i
        self.after = np.zeros((len(after), len(used) + 1), np.int32)
        for state, to in enumerate(after):
            for b, x in to.items():
                self.after[state, self.symbol[b]] = x
        self.piece = np.array(ends, np.int32)

    def forward(self, words: np.ndarray, edges: list | None = None) -> np.ndarray:
        """Log probability of every prefix of the rows of ``words``; the pieces
        used are added to ``edges`` as (start, end, rows, pieces)."""
        n, size = words.shape
        symbols = self.symbol[words]
        total = np.full((size + 1, n), -np.inf)
        total[0] = 0
        for start in range(size):
            rows, state = np.arange(n), np.zeros(n, np.int32)
            for end in range(start + 1, min(size, start + self.longest) + 1):
                state = self.after[state, symbols[rows, end - 1]]
                alive = state > 0
                if not alive.all():
                    rows, state = rows[alive], state[alive]
                if not len(rows):
                    break
                piece = self.piece[state]
                whole = piece > 0
                at, piece = rows[whole], piece[whole]
                total[end, at] = np.logaddexp(total[end, at], total[start, at] + self.logs[piece])
                if edges is not None and len(at):
                    edges.append((start, end, at, piece))
        return total

    def uses(self, words: np.ndarray) -> np.ndarray:
        """Expected number of times that each piece occurs in the words."""
        edges: list = []
        total = self.forward(words, edges)
        back = np.full_like(total, -np.inf)
        back[-1] = 0
        found = np.zeros(len(self.logs))
        for start, end, at, piece in reversed(edges):
            along = self.logs[piece] + back[end, at]
            back[start, at] = np.logaddexp(back[start, at], along)
        for start, end, at, piece in edges:
            share = np.exp(total[start, at] + self.logs[piece] + back[end, at] - total[-1, at])
            found += np.bincount(piece, share, len(found))
        return found

    def by_length(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of words of equal length in ``column``, and their bytes after
        a leading blank."""
        data, offsets = utf8(column)
        sizes = np.diff(offsets)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            for part in np.array_split(at, -(-len(at) * (int(size) + 1) // 400_000)):
                words = np.full((len(part), size + 1), 32, np.uint8)
                words[:, 1:] = data[offsets[part][:, None] + np.arange(size)]
                yield part, words


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        learn = batch["learn"].to_numpy(zero_copy_only=False)
        for at, end, data, offsets in slices(batch["text"], SLICE):
            data = LOWER[data]
            starts, ends, rows = word_bounds(data, offsets)
            names, first, back = np.unique(Ranges(data)(starts, ends), return_index=True, return_inverse=True)
            known = np.bincount(back, np.repeat(learn[at:end], np.diff(rows)), len(names)).astype(np.int64)
            sizes = (ends - starts)[first]
            own = ragged(data, starts[first], sizes)
            words = pa.Array.from_buffers(pa.large_binary(), len(names), [None, pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int64)), pa.py_buffer(own)])
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), words.cast(pa.binary()), pa.array(known), pa.array(np.bincount(back, minlength=len(names)))],
                                             ["name", "word", "learned", "n"])


def _uses(pieces: dict[bytes, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces)
        total = np.zeros(len(lattice.logs))
        for batch in batches:
            for _, words in lattice.by_length(batch["word"]):
                total += lattice.uses(words)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["piece", "n"])

    return run


def _score(pieces: dict[bytes, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces)
        for batch in batches:
            logs = np.zeros(len(batch))
            for at, words in lattice.by_length(batch["word"]):
                logs[at] = lattice.forward(words)[-1]
            yield pa.RecordBatch.from_arrays([batch["name"], batch["learned"], batch["n"], pa.array(logs)], ["name", "learned", "n", "log"])

    return run


def _texts(names: np.ndarray, known: np.ndarray, base: np.ndarray, score: np.ndarray):
    """Sums over each text's frequent words, and the names of its others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, data, offsets in slices(batch["text"]):
                data = LOWER[data]
                starts, ends, rows = word_bounds(data, offsets)
                words = Ranges(data)(starts, ends)
                place = np.searchsorted(names, words)
                place[place == len(names)] = 0
                frequent = names[place] == words if len(names) else np.zeros(len(words), bool)
                row = np.repeat(np.arange(end - at), np.diff(rows))
                place, own = place[frequent], row[frequent]
                sums = [np.bincount(own, x[place], end - at).astype(np.float64) for x in (known, base, score)]
                rare = np.append(0, np.cumsum(np.bincount(row[~frequent], minlength=end - at))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c][at:end] for c in ("doc_id", "held_out")), pa.array(np.diff(rows)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]),
                     pa.ListArray.from_arrays(pa.array(rare), pa.array(words[~frequent].view(np.int64)))],
                    ["doc_id", "held_out", "n_words", "n_known", "base", "score", "rare"])

    return run


def score_texts(docs: DataFrame, pieces: dict[bytes, float], folds: int = 10, frequent: int = FREQUENT, rounds: int = ROUNDS) -> DataFrame:
    """Log10 probability of every whole text, learned from all documents but
    one in ``folds``.

    Tokens are lower-cased words and one end per text.  Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (smoothed word frequencies alone) and
    ``score`` (the lattice model).  Null and empty texts are one end; repeated
    rows count and stay repeated; with nothing to learn from, the vocabulary's
    own scores remain.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), held_out(folds).alias("held_out"), "text")
    words = docs.select("text", (~F.col("held_out")).alias("learn")).mapInArrow(_count, "name long, word binary, learned long, n long")
    words = saved(words.groupBy("name", "word").agg(F.sum("learned").alias("learned"), F.sum("n").alias("n")), "words")
    ends = docs.where(~F.col("held_out")).count()
    tokens, kinds, once = words.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(F.col("learned") > 0), F.count_if(F.col("learned") == 1)).first()
    tokens, kinds = tokens + ends, kinds + (ends > 0)

    for _ in range(rounds if tokens > ends else 0):
        uses = words.where("learned > 0").mapInArrow(_uses(pieces), "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        count = np.full(len(pieces) + 1, 0.01)  # a row for each piece at most
        count[uses["piece"].to_numpy()] += uses["n"].to_numpy()
        pieces = dict(zip(pieces, np.log(count[1:] / count[1:].sum()).tolist(), strict=True))

    new = (once + 1) / (tokens + 1)  # chance that the next token is a new word
    base = lambda c: F.log10((c + 0.1) / (tokens + 0.1 * (kinds + 1)))
    seen = lambda c: c * ((1 - new) / max(1, tokens))
    log = F.col("log") + float(np.log(new))
    mixed = F.greatest(log, F.log(seen(F.col("learned"))))  # added in log space: long words underflow
    mixed = F.when(F.col("learned") > 0, mixed + F.log1p(F.exp(-F.abs(log - F.log(seen(F.col("learned"))))))).otherwise(log)
    scored = saved(words.mapInArrow(_score(pieces), "name long, learned long, n long, log double").select(
        "name", "n", (F.col("learned") > 0).cast("long").alias("known"), base(F.col("learned")).alias("base"), (mixed / float(np.log(10))).alias("score")), "scores")

    level = F.floor(4 * F.log2("n"))
    least, room = 1 << 20, frequent
    for row in sorted(scored.groupBy(level.alias("level")).agg(F.count("*").alias("words")).collect(), reverse=True):  # a few hundred at most
        if row.words > room:
            break
        room, least = room - row.words, row.level
    common = scored.where(level >= least).toArrow()
    names = common["name"].to_numpy().view(np.uint64)
    order = np.argsort(names)
    table = [names[order], *(common[c].to_numpy()[order] for c in ("known", "base", "score"))]

    found = saved(docs.mapInArrow(_texts(*table), "doc_id long, held_out boolean, n_words long, n_known long, base double, score double, rare array<long>"), "texts")
    found = found.withColumn("row", F.monotonically_increasing_id())
    rare = found.select("row", F.explode("rare").alias("name")).join(scored.where(level < least).drop("n"), "name")
    rare = rare.groupBy("row").agg(*(F.sum(c).alias(f"rare_{c}") for c in ("known", "base", "score")))
    add = lambda c, rest, end: (F.col(c) + F.coalesce(F.col(f"rare_{rest}"), F.lit(0)) + end)
    end_base = float(np.log10((ends + 0.1) / (tokens + 0.1 * (kinds + 1))))
    end_score = float(np.log10(max(ends, 1) / max(1, tokens + (ends == 0))))
    return found.join(rare, "row", "left").select(
        "doc_id", "held_out", (F.col("n_words") + 1).alias("n_tokens"), add("n_known", "known", int(ends > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), add("base", "base", end_base).alias("base_score"), add("score", "score", end_score).alias("score"))
