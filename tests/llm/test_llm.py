"""Training-data operators against brute-force versions, on rows made up for
the tests.  They include nulls, empty and long texts, ties, repeated rows and
columns whose names clash with those of the operators."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import byte_bpe, contamination, language_id, lattice_lm, near_duplicates, nearest
from eventide.llm import personal_data, repeated_text, samples, tagger, token_files, toxicity

SCHEMA = "doc_id long, text string, lang string, score string, row long"
EMPTY = "doc_id long, text string, lang string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(["ba", "ri", "to", "né", "lu", "sem"]) for _ in range(rng.randint(1, 4))) for _ in range(words)]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    base = prose(1, 120)
    near = [base[:i] + ["other"] + base[i + 1:] for i in (0, 60, 119)]
    far = [base[:60] + prose(2, 60)]
    rows = [" ".join(w) for w in [base, base, *near, *far, prose(3, 4), prose(4, 30_000)]]
    rows += [re.sub("[a-z]+", lambda m: m.group().upper(), rows[0]), None, "", " \t\n", "x", "x", "one two three four"]
    rows = [(i, t, "l", "s", 7) for i, t in enumerate(rows)]
    return rows + [rows[0], (None, rows[0][1], None, None, None), (None, "only here is this text found", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], EMPTY)


def words_of(text: str | None) -> list[str]:
    """Only A-Z are lower-cased."""
    return WORD.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))


def shingles(text: str | None) -> set:
    words = words_of(text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(docs, texts, nothing):
    got = near_duplicates.near_duplicates(docs, 85).collect()
    assert len(got) == len(texts)
    ids = {i: shingles(t) for i, t, *_ in texts if i is not None}
    group = {i: i for i in ids}
    for _ in ids:
        for a, x in ids.items():
            for b, y in ids.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    for r in got:
        if r.doc_id is not None:
            assert (r.component_id, r.n_shingles, r.kept) == (group[r.doc_id], len(ids[r.doc_id]), r.doc_id == group[r.doc_id])
    assert sorted((r.component_id is None, r.n_shingles) for r in got if r.doc_id is None) == [(False, 116), (True, 2)]
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_links_connect_blocks():
    sets = [np.unique(np.array(s, np.uint64)) for s in ([1, 2, 3, 4, 5], [1, 2, 3, 4, 5, 6], [2, 3, 4, 5, 6, 7], [9])]
    assert near_duplicates.linked(sets, 80) == [(0, 1)]
    assert near_duplicates.linked(sets, 71) == [(0, 1), (1, 2)]


def test_contained_items(spark, docs, texts, nothing):
    long = texts[7][1].split()
    items = [(1, " ".join(long[20_000:20_030])), (2, " ".join(long[5:30] + prose(8, 30))), (3, None), (4, ""), (5, "x"), (6, "never seen in any text at all")]
    items = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contamination.contained_items(docs, items).collect()}
    assert got == {(7, 1), (12, 5), (13, 5)}
    assert contamination.contained_items(nothing, items).count() == 0
    assert contamination.contained_items(docs, items.limit(0)).count() == 0


def test_packed_values_round_trip():
    rows = [[], [0], [255, 256, 65_535, 65_536, 2 ** 24, 2 ** 32 - 1, 1], [5] * 9]
    offsets = np.append(0, np.cumsum([len(r) for r in rows]))
    control, data = token_files.pack(np.array(sum(rows, []), np.uint32), offsets)
    assert [token_files.unpack(c, d, len(r)).tolist() for c, d, r in zip(control.to_pylist(), data.to_pylist(), rows, strict=True)] == rows


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return byte_bpe.read_ranks()


def test_byte_bpe_equals_whole_texts(docs, texts, nothing, ranks):
    own = byte_bpe.codec(ranks)
    import base64

    import tiktoken
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=table, special_tokens={})
    want = sorted(np.array(plain.encode_ordinary(t or ""), "<u4").tobytes() for _, t, *_ in texts)
    for chunk in (byte_bpe.CHUNK, 500):
        got = byte_bpe.decode(byte_bpe.encode(docs, ranks, chunk, 60), ranks).collect()
        assert sorted(got, key=str) == sorted(byte_bpe.encode(docs, ranks, chunk, 60, decoded=True).collect(), key=str)
        assert sorted(bytes(r.ids) for r in got) == want
        assert sorted(bytes(r.decoded).decode() for r in got) == sorted(t or "" for _, t, *_ in texts)
    odd = ["a   b", "it's  'tis", "x" * 3000, "né  ,.;' 12.5\r\n\r\n z ", "\x1c a\x85 b", "日本語 です。", "<|endoftext|>"]
    for text in odd:
        data = np.frombuffer(text.encode(), np.uint8)
        assert own.encode(data, np.array([0, len(data)]))[0].tolist() == plain.encode_ordinary(text)
    assert byte_bpe.encode(nothing, ranks).count() == 0


def test_top_scores(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(90)] + [(20, [0.5] * 6), (95, [0.5] * 6), (96, [0.5] * 6)]
    rows += [(40, None), (None, [1.0, 2.0]), (60, [float("nan")] * 6), (80, [None] * 6), (97, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted((r.query_id, r["rank"], r.score) for r in nearest.top_scores(table, 20, 5).collect())
    good = [(i, np.floor(64 * np.array(v + [0.0] * (6 - len(v))))) for i, v in rows if v is not None and None not in v and not np.isnan(v).any()]
    want = []
    for k, (i, v) in enumerate(good):
        if i is not None and i % 20 == 0:
            best = sorted((-int(v @ w) for j, (_, w) in enumerate(good) if j != k))[:5]
            want += [(i, n + 1, -s) for n, s in enumerate(best)]
    assert got == sorted(want)
    assert nearest.top_scores(table.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [1, 40])
def test_best_scores_of_queries_that_share_tiles(monkeypatch, spread):
    """Made-up vectors around a few centres: equal ones, equal ids, and queries that are candidates too."""
    monkeypatch.setattr(nearest, "TILE", 16)
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(5, 3))[rng.integers(0, 5, 400)] * spread * 10 + rng.normal(size=(400, 3)) * 3)
    pivots = np.sqrt(((vectors[:, None] - vectors[:4]) ** 2).sum(axis=2)).astype(np.float32)
    table = {"row": np.arange(400), "vec_id": np.arange(400) // 2, "vector": vectors, "pivots": pivots}
    others = nearest._by_pivot(table)
    queries = {name: column[:50] for name, column in table.items()}
    found = list(nearest.best(queries, others, 7))
    assert len(found) == -(-50 // nearest.TOGETHER)
    asked, at, score = map(np.concatenate, zip(*found))
    for i in range(50):
        want = sorted((-int(vectors[i] @ v), j // 2) for j, v in enumerate(vectors) if j != i)[:7]
        mine = asked == i
        assert list(zip(-score[mine], others["vec_id"][at[mine]])) == want


def test_lattice_sums_all_segmentations():
    pieces = {b" a": -1.0, b" ab": -2.0, b"b": -1.5, b"bc": -2.5, b"c": -0.5}
    lattice = lattice_lm.Lattice(pieces)
    words = np.frombuffer(b" abc", np.uint8)[None, :]
    ways = [-1.0 - 1.5 - 0.5, -1.0 - 2.5, -2.0 - 0.5]
    assert lattice.forward(words)[-1, 0] == pytest.approx(np.log(np.exp(ways).sum()))
    assert lattice.uses(words).sum() == pytest.approx(sum(n * np.exp(w) for n, w in zip((3, 2, 2), ways, strict=True)) / np.exp(ways).sum())


def test_text_scores(docs, texts, nothing):
    pieces = {bytes([b]): -5.5 for b in range(256)} | {b" ba": -3.0, b"ri": -3.0}
    learned = [words_of(t) + [None] for i, t, *_ in texts if i is not None and zlib.crc32(str(i).encode()) % 10]
    flat = [w for text in learned for w in text]
    for frequent in (10 ** 6, 3):  # all words in every task, or nearly all by the join
        got = lattice_lm.score_texts(docs, pieces, frequent=frequent, rounds=1).collect()
        for r in got:
            if r.doc_id is not None:
                words = words_of(texts[r.doc_id][1]) + [None]
                counts = {w: flat.count(w) for w in set(words)} if len(words) < 200 else None
                assert (r.n_tokens, r.train_tokens) == (len(words), len(flat)) and r.score < 0
                if counts:
                    base = sum(np.log10((counts[w] + 0.1) / (len(flat) + 0.1 * (len(set(flat)) + 1))) for w in words)
                    assert r.base_score == pytest.approx(base) and r.n_known == sum(counts[w] > 0 for w in words)
    assert lattice_lm.score_texts(nothing, pieces).count() == 0


def test_toxicity_grammar(spark, docs, texts, nothing):
    grammar = toxicity.Grammar({}, {})
    score = lambda t: grammar.scores(*toxicity.utf8(pa.array([t])))[0]
    assert score("You are an idiot.") > 0.8 > score("You are not an idiot.") and score("He said you idiot") < score("you idiot")
    assert score("I will kill you") < score("You I will kill") and score("") == score("A clean text.") < 0.1
    rows = [(i, " ".join(prose(i, 40) + (["you", "grumblefrotz"] if i % 2 else [])), None) for i in range(200)]
    made = spark.createDataFrame(rows, EMPTY)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (3, 1), (4, None)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(made, labels).where("held_out").collect()
    assert got and all(r.predicted == r.row % 2 for r in got)
    assert toxicity.score_toxicity(docs, labels.limit(0)).count() == len(texts)
    assert toxicity.score_toxicity(nothing, labels).count() == 0


def test_tagger_gradients():
    rng = np.random.default_rng(0)
    own = tagger.Tagger(7, 3, 4)
    own.weights = {k: w.astype(np.float64) for k, w in own.weights.items()}
    text, tags = rng.integers(0, 7, (3, 6)), rng.integers(0, 3, (3, 6))
    _, grads = own.gradients(text, tags)
    for k, w in own.weights.items():
        at = tuple(rng.integers(0, s) for s in w.shape)
        w[at] += 1e-3
        more, _ = own.gradients(text, tags)
        w[at] -= 2e-3
        less, _ = own.gradients(text, tags)
        w[at] += 1e-3
        assert (more - less) / 2e-3 == pytest.approx(grads[k][at], abs=1e-4)


def test_personal_data(spark, texts, nothing):
    found = ["a.b@c1.example.org", "10.20.30.255", "4111 1111 1111 1111", "+1 (202) 555-0143"]  # made up
    rows = [(i, f"ñandú {v} end") for i, v in enumerate(found)]
    rows += [(4, None), (5, ""), (6, "10.20.30.256 or 4111 1111 1111 1112"), (7, "no sign"), (8, f"{'word ' * 30_000}{found[0]}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.row: r for r in personal_data.find_personal_data(docs, mask=True).collect()}
    for i, kind in enumerate(personal_data.KINDS):
        assert [tuple(s) for s in got[i].base] == [(kind, 6, 6 + len(found[i]))]
        assert got[i].masked == f"ñandú [{kind}] end"
    assert [len(got[i].base) for i in range(4, 9)] == [0, 0, 0, 0, 1]
    assert got[4].masked is None and got[7].masked == "no sign"
    assert personal_data.find_personal_data(nothing).count() == 0


def test_long_texts_in_any_script_are_stitched_as_the_library_encodes_them():
    import tiktoken

    own = byte_bpe.Codec(byte_bpe.read_ranks())
    library = tiktoken.Encoding("t", pat_str=byte_bpe.PATTERN, mergeable_ranks=own.table(), special_tokens={})
    rng = random.Random(4)
    for letters in ("日本語のテキスト、。，ー々", "русский текст, ёж. ", "a1Zé9+/", "x", "漢 字'sカ\n\t!、 。", "‑ἀ中٣ب ،。"):
        text = "".join(rng.choices(letters, k=6_000))
        chunks = []
        for begin in range(0, len(text) - 100, 500):
            data = np.frombuffer(text[begin:begin + 600].encode(), np.uint8)
            ids, _, at, sizes = own.encode(data, np.array([0, len(data)]))
            chunks.append((ids, begin + np.cumsum((data & 0xC0) != 0x80)[at] - 1, sizes))
        assert byte_bpe.stitched(chunks, own).tolist() == library.encode_ordinary(text), letters


def test_plain_forms_are_the_leftmost_matches():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(8)
    for _ in range(5_000):
        text = "".join(rng.choices("a1é.@- +25(", k=rng.randint(0, 40)))
        want = [(m.start(), i, m.end()) for i, (k, p) in enumerate(plain.items()) for m in re.finditer(p, text)
                if k == "email" or personal_data.passes(k, m.group())]
        assert [(a, personal_data.KINDS.index(k), b) for k, a, b in personal_data.by_patterns(text)] == sorted(want)


@pytest.mark.parametrize("text", ["a" * 1_000_000 + "@", "1" * 1_000_000, "a@" * 300_000])
def test_long_runs_take_linear_time(text):
    start = time.process_time()
    assert personal_data.by_patterns(text) == []
    assert time.process_time() - start < 5


def test_tagger_adds_unusual_forms_though_the_sample_is_full_of_them(spark):
    rng = random.Random(6)
    digits = lambda k: "".join(rng.choices("0123456789", k=k))
    rows, spans = [], {}
    for i in range(300):  # made-up numbers and addresses
        name, host = (word.replace("é", "e") for word in prose(1_000 + i, 2))
        span = f"({digits(3)}) {digits(3)}-{digits(4)}" if i % 3 else f"{name} (at) {host} (dot) org"
        before = " ".join(prose(i, 12))
        rows.append((i, f"{before} {span} {' '.join(prose(-i, 12))}"))
        spans[i] = ("phone" if i % 3 else "email", len(before) + 1, len(before) + 1 + len(span))
    got = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.base == [] for r in got)
    for kind in ("phone", "email"):
        right = [spans[r.row] in [tuple(s) for s in r.spans] for r in got if spans[r.row][0] == kind]
        assert sum(right) >= 0.8 * len(right), (kind, sum(right), len(right))


def test_remove_repeats(docs, texts, nothing):
    first: dict[bytes, int] = {}
    known = [(i, (t or "").encode()) for i, t, *_ in texts if i is not None]
    for i, t in sorted(known, reverse=True):
        first.update((t[k:k + 50], i) for k in range(len(t) - 49))
    want = []
    for i, t in known:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 49):
            if first[t[k:k + 50]] < i:
                gone[k:k + 50] = True
        want.append((i, len(t), int(gone.sum()), bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    got = repeated_text.remove_repeats(docs).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in got if r.doc_id is not None) == sorted(want)
    assert all(r.n_removed == 0 for r in got if r.doc_id is None)
    assert repeated_text.remove_repeats(nothing).count() == 0


def test_short_common_phrases_need_no_string_comparison():
    """Made-up texts around one phrase: only a long phrase gives anchors a side that several texts share."""
    rng, everything = np.random.default_rng(3), np.full(1 << 14, ~np.uint64(0))
    for size, some in ((30, False), (60, True)):
        phrase = rng.integers(97, 123, size, np.uint8)
        data = np.concatenate([np.concatenate([rng.integers(97, 123, 80, np.uint8), phrase, rng.integers(97, 123, 80, np.uint8)]) for _ in range(40)])
        doc, offsets = np.arange(40), np.arange(41) * (160 + size)
        ranks, low, high = repeated_text._sides(everything)(doc, doc, data, offsets)
        assert (low < high).any() == some
        bits = np.zeros(1 << 14, np.uint64)
        at = ranks[low < high] & np.uint64(64 * len(bits) - 1)
        np.bitwise_or.at(bits, at >> np.uint64(6), np.uint64(1) << (at & np.uint64(63)))
        strings, low, high = repeated_text._halves(everything, bits)(doc, doc, data, offsets)
        texts = [{data[a + k:a + k + 50].tobytes() for k in range(111 + size)} for a in offsets[:-1]]
        assert (low < high).sum() == sum(n > 1 for n in Counter(t for own in texts for t in own).values())
        assert len(strings) < 40 * 30


def test_languages(spark, nothing):
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["schr", "ung", "ü"], "cc": ["eau", "oi", "é"]}
    rng = random.Random(5)
    rows = [(i, " ".join("".join(rng.choices(sounds[k], k=3)) for _ in range(30)), k) for i in range(150) for k in [list(sounds)[i % 3]]]
    rows += [(200, None, "aa"), (201, "12 34 !", "bb"), (202, "", None)]
    got = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(rows, EMPTY)).collect()}
    assert all(got[i].lang_pred == k and 0.9 < got[i].score <= 1 for i, _, k in rows[:150])
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (200, 201, 202))
    assert language_id.identify_languages(nothing).count() == 0


def test_token_files_hold_what_the_library_encodes(spark, docs, texts, nothing, tmp_path):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        text = file.read()
    own = Tokenizer.from_str(text)
    own.encode_special_tokens = True
    token_files.write_tokens(docs, f"{tmp_path}/all", text)
    got = token_files.with_starts(token_files.read_tokens(spark, f"{tmp_path}/all")).orderBy("start").collect()
    ids = [i for i, *_ in texts]
    assert [r.doc_id for r in got] == sorted(ids, key=lambda i: -1 if i is None else i)
    want = Counter((i, np.array([*own.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for i, t, *_ in texts)
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == want
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    token_files.write_tokens(nothing, f"{tmp_path}/none", text)
    assert token_files.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_labelled_texts_follow_the_labels(spark):
    docs = spark.createDataFrame([(i % 50, f"text {i % 50}") for i in range(60)] + [(50, None), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 3 // 2) for i in range(50)] + [(3, 1), (50, 1), (99, 0)], "doc_id long, toxic int")
    got = samples.labelled_texts(docs, labels, "toxic", 1_000)
    assert sorted(zip(got["text"], got["toxic"])) == sorted((f"text {i}", 1 if i == 3 else i % 3 // 2) for i in range(50))
    assert 0 < len(samples.labelled_texts(docs, labels, "toxic", 8)) < 40
    assert not len(samples.labelled_texts(docs, labels.limit(0), "toxic", 8))
