"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the plain forms.  A character-level tagger adds spans in
other forms, such as phone numbers without a country code or addresses written
to hide from patterns.  It is trained on labelled spans: those that patterns
find in a sample of the documents, and made ones set into its sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from eventide.llm.samples import labelled_sample
from eventide.llm.tagger import Tagger
from eventide.llm.words import slices
from eventide.session import ship_package

KINDS = ("email", "ip", "card", "phone")
#: An e-mail address is these characters, an ``@`` and a domain.
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: The other plain forms.  Whole runs of digits are taken, so that long ones are read once.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]++([\x20-][0-9]++)*+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
DIGITS = re.compile("[0-9]+")
#: An address in words, such as "name at host dot org" or "name [at] host [dot] org".
SPELLED = re.compile(r"[\w.%+-]+\W{1,3}at\W{1,3}[\w-]+(\W{1,3}dot\W{1,3}[\w-]+)+", re.IGNORECASE)
NAME = re.compile("[A-Za-z0-9._%+-]*")
#: Anything that may be a number of a person, whatever its form.
NUMBER = re.compile(r"[0-9][0-9\x20()\[\]./-]*[0-9]")
#: Documents that the tagger learns from, and made spans.
SAMPLE = 400
MADE = 1_600
#: Characters of a window, and from one window to the next.
WINDOW, STEP = 64, 32
SPANS = ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer"))

SIGN = np.zeros(256, dtype=bool)
SIGN[48:58] = SIGN[64] = True
LETTER = np.zeros(256, dtype=bool)
LETTER[65:91] = LETTER[97:123] = True


def signs(data: np.ndarray) -> np.ndarray:
    """Places of digits, ``@`` and the word "dot" in ASCII codes; every span
    holds one of them."""
    low = data | 32
    dots = np.flatnonzero((low[:-2] == 100) & (low[1:-1] == 111) & (low[2:] == 116))
    dots = dots[(dots > 0) & (dots + 3 < len(data))]
    dots = dots[~LETTER[data[dots - 1]] & ~LETTER[data[np.minimum(dots + 3, len(data) - 1)]]]
    return np.union1d(np.flatnonzero(SIGN[data]), dots)


def passes(kind: str, found: str) -> bool:
    """Whether what a pattern found is of its kind."""
    digits = "".join(DIGITS.findall(found))
    if kind == "ip":
        return all(len(p) < 20 and int(p) <= 255 for p in found.split("."))
    if kind == "card":
        if not 14 <= len(digits) <= 19:
            return False
        doubled = [int(d) * 2 for d in digits[-2::-2]]
        return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0
    return 10 <= len(digits) <= 15


def addresses(text: str) -> list[tuple[str, int, int]]:
    """Plain e-mail addresses, searched outwards from each ``@``."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def by_patterns(text: str) -> list[tuple[str, int, int]]:
    """Spans of the plain forms, by start and then kind."""
    found = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in p.finditer(text) if passes(k, m.group())]
    found += addresses(text)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def symbols(text: str) -> np.ndarray:
    """1 to 95 for printed ASCII, 96 for white space, 97 for all others."""
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where((code > 32) & (code < 127), code - 31, np.where(code <= 32, 96, 97)).astype(np.int64)


def made_spans(n: int) -> list[tuple[str | None, str]]:
    """Invented spans in plain and unusual forms, and look-alikes (None)."""
    rng = np.random.default_rng(3)
    digits = lambda k: "".join(map(str, rng.integers(0, 10, k)))
    word = lambda: "".join(rng.choice(list("abcdefghijklmnoprstuvw"), rng.integers(3, 9)))
    hexed = lambda k: "".join(rng.choice(list("0123456789abcdef"), k))
    made = []
    for _ in range(n):
        a, b, c, numbers = digits(3), digits(3), digits(4), [str(rng.integers(1, 256)) for _ in range(4)]
        four = [digits(4) for _ in range(4)]
        user, host = word() + str(rng.choice(["", "." + digits(2)])), word() + str(rng.choice(["", digits(1)])) + str(rng.choice([".", ".example."])) + str(rng.choice(["com", "org", "net"]))
        name, end = str(rng.choice([word(), user])), str(rng.choice(["com", "org", "net", "example dot com"]))
        forms = [("phone", f"+1 ({a}) {b}-{c}"), ("phone", f"({a}) {b}-{c}"), ("phone", f"{a}-{b}-{c}"), ("phone", f"{a}.{b}.{c}"),
                 ("email", f"{user}@{host}"), ("email", f"{user} @ {host}"), ("email", f"{user}[@]{host}"),
                 *[("email", f"{name}{at}{word()}{dot}{end}") for at, dot in ((" at ", " dot "), (" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"))],
                 ("ip", ".".join(numbers)), ("ip", "[.]".join(numbers)), ("card", "".join(four)), ("card", ".".join(four)), ("card", "/".join(four)),
                 (None, f"password={hexed(18)}"), (None, f'token = "{hexed(40)}"'), (None, "AKIA" + hexed(16).upper()), (None, digits(int(rng.integers(1, 9)))),
                 (None, f"20{digits(2)}-0{1 + int(c) % 9}-1{digits(1)}"), (None, f"{digits(2)}.{digits(2)}"), (None, f"v{digits(1)}.{digits(1)}.{digits(2)}"), (None, f"{digits(2)}:{digits(2)}"),
                 (None, f"20{digits(2)}-0{1 + int(c) % 9}-1{digits(1)} {digits(2)}:{digits(2)}:{digits(2)}")]
        made.append(forms[int(rng.integers(len(forms)))])
    return made


def train(texts: list[str]) -> Tagger:
    """A tagger from sample texts; tag 0 is outside, and each kind has a tag
    for its first character and one for the rest.  Windows with a long number
    that no pattern explains are left out: nobody knows whose it is."""
    rng = np.random.default_rng(17)
    rows, tags = [], []

    def add(text: str, spans: list[tuple[str, int, int]], at: int) -> None:
        own = np.zeros(len(text), np.int64)
        for kind, start, end in spans:
            own[start:end] = 2 + 2 * KINDS.index(kind)
            own[start] -= 1
        at = max(0, at)
        row, tag = np.full(WINDOW, 96), np.zeros(WINDOW, np.int64)
        part = symbols(text[at:at + WINDOW])
        row[:len(part)], tag[:len(part)] = part, own[at:at + WINDOW]
        rows.append(row)
        tags.append(tag)

    texts = texts or ["the words of a text that holds nothing else "]
    for text in texts:
        places = [m.start() for m in re.finditer("[0-9@]", text)]
        for at in rng.choice(places, min(2, len(places)), replace=False) if places else []:
            low = max(0, int(at) - 200)
            near, start = text[low:int(at) + 200], int(at) - low - int(rng.integers(0, WINDOW))
            spans = by_patterns(near)
            numbers = [m.span() for m in NUMBER.finditer(near) if sum(map(str.isdigit, m.group())) >= 10 or len(m.group().split(".")) == 4]
            if all(b <= start or a >= start + WINDOW or any(c < b and a < d for _, c, d in spans) for a, b in numbers):
                add(near, spans, start)
    for kind, span in made_spans(MADE):
        text = re.sub(r"[0-9@]|\b[Dd]ot\b", "", texts[int(rng.integers(len(texts)))][:20_000])
        cut = int(rng.integers(0, max(1, len(text) - 80)))
        before, after = text[cut:cut + 40].rpartition(" ")[0], text[cut + 40:cut + 80].partition(" ")[2]
        start = len(before) + 1
        add(f"{before} {span} {after}", [(kind, start, start + len(span))] if kind else [], start - int(rng.integers(0, 30)))
    tagger = Tagger(98, 1 + 2 * len(KINDS))
    tagger.fit(np.array(rows), np.array(tags), epochs=8, rate=0.04)
    return tagger


def whole_address(text: str, a: int, b: int) -> tuple[int, int]:
    """A tagged part of an address up to the ends of its words, or of the
    address in words that it belongs to."""
    low = max(0, a - WINDOW)
    for m in SPELLED.finditer(text, low, b + WINDOW) if b - a <= WINDOW else ():
        if m.start() < b and m.end() > a:
            return m.span()
    return a - len(NAME.match(text[low:a][::-1]).group()), b + len(NAME.match(text, b, b + WINDOW).group().rstrip("."))


def by_tagger(tagger: Tagger, texts: list[str]) -> list[list[tuple[str, int, int]]]:
    """Spans that the tagger sees in each text.

    Windows overlap by half and cover everything near one of the ``signs``.  Their
    scores are added where they overlap, and each covered region is decoded as
    a whole.
    """
    coded, regions = [symbols(t) for t in texts], []
    for i, code in enumerate(coded):
        near = signs(code + 31) // STEP
        blocks = np.unique(np.concatenate([near - 1, near, near + 1]))
        blocks = blocks[(blocks >= 0) & (blocks * STEP < len(code))]
        for run in np.split(blocks, np.flatnonzero(np.diff(blocks) > 1) + 1):
            if len(run):
                regions.append((i, int(run[0]) * STEP, int(run[-1] + 1) * STEP))
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    regions.sort(key=lambda r: r[2] - r[1])
    at = 0
    while at < len(regions):
        longest = regions[at][2] - regions[at][1]
        part = []
        while at < len(regions) and (not part or (len(part) + 1) * (regions[at][2] - regions[at][1]) <= 65_536):
            longest = regions[at][2] - regions[at][1]
            part.append(regions[at])
            at += 1
        text = np.full((len(part), longest + 2 * STEP), 96)
        for k, (i, start, end) in enumerate(part):
            low = max(0, start - STEP)
            own = coded[i][low:end + STEP]
            text[k, low - start + STEP:low - start + STEP + len(own)] = own
        starts = range(0, longest + STEP, STEP)
        windows = np.concatenate([text[:, s:s + WINDOW] for s in starts])
        score = np.zeros((text.shape[1], len(part), 1 + 2 * len(KINDS)), np.float32)
        for k, s in enumerate(starts):
            score[s:s + WINDOW] += 0.5 * tagger.emissions(windows[k * len(part):(k + 1) * len(part)])
        tags = tagger.decode(score[STEP:-STEP], np.array([end - start for _, start, end in part]))
        for (i, start, _), row in zip(part, tags, strict=True):
            for first in np.flatnonzero(row % 2 == 1).tolist():
                end = first + 1
                while end < len(row) and row[end] == row[first] + 1:
                    end += 1
                kind, a, b = KINDS[row[first] // 2], start + first, min(len(coded[i]), start + end)
                found[i].append((kind, *(whole_address(texts[i], a, b) if kind == "email" else (a, b))))
    return found


def plausible(kind: str, found: str) -> bool:
    """Whether a tagged span has what its kind needs."""
    parts = DIGITS.findall(found)
    digits = sum(map(len, parts))
    if kind == "email":
        return ("@" in found and "." in found.rpartition("@")[2] and len(found) >= 6) or bool(SPELLED.fullmatch(found))
    if kind == "card":
        return passes(kind, "".join(parts)) and not re.search("[A-Za-z]", found)
    if kind == "ip":
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    return 10 <= digits <= 15 and len(parts) >= 3 and not re.search("[A-Za-z]", found)


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with the kind's name in place of each span, or of the spans
    that overlap."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_personal_data(docs: DataFrame, carry: str | Column = "doc_id", mask: bool = False, sample: int = SAMPLE) -> DataFrame:
    """Spans of personal data in the whole text of every row.

    Returns ``row`` (the value of ``carry``), ``base`` (spans of the plain
    forms) and ``spans`` (those and what the tagger adds without touching
    them): arrays of kind, start and end in code points, end exclusive, by
    start and then kind.  With ``mask``, ``masked`` is the text with the names
    of the kinds in their place.  Null and empty texts have no spans and stay
    as they are; repeated rows stay repeated.

    Learns from about ``sample`` documents with a digit or ``@``.
    """
    ship_package(docs.sparkSession)
    signed = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id", "text", F.lit(1).alias("signed"))
    tagger = train(labelled_sample(signed, "signed", sample)["text"].tolist())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, data, offsets in slices(batch["text"]):
                base: list[list] = [[] for _ in range(end - at)]
                more = list(base)
                clean = batch["text"][at:end].to_pylist() if mask else []
                rows = np.unique(np.searchsorted(offsets, signs(data), "right") - 1).tolist()
                texts = [data[offsets[r]:offsets[r + 1]].tobytes().decode() for r in rows]
                for row, text, tagged in zip(rows, texts, by_tagger(tagger, texts), strict=True):
                    base[row] = own = by_patterns(text)
                    taken = sorted((a, b) for _, a, b in own)
                    starts = np.array([a for a, _ in taken])
                    ends = np.maximum.accumulate([b for _, b in taken]) if taken else starts
                    free = []
                    for k, a, b in sorted(tagged, key=lambda s: s[1]):
                        clear = (i := int(np.searchsorted(starts, b))) == 0 or ends[i - 1] <= a
                        if clear and plausible(k, text[a:b]) and not (free and free[-1][2] > a):
                            free.append((k, a, b))
                    more[row] = sorted(own + free, key=lambda s: (s[1], KINDS.index(s[0])))
                    if mask:
                        clean[row] = masked(text, more[row])
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
                pack = lambda rows: pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in r] for r in rows], kind)
                yield pa.RecordBatch.from_arrays([batch["row"][at:end], pack(base), pack(more), *([pa.array(clean, pa.string())] if mask else [])],
                                                 ["row", "base", "spans", *(["masked"] if mask else [])])

    rows = docs.select((F.col(carry) if isinstance(carry, str) else carry).alias("row"), "text")
    schema = StructType([rows.schema["row"]]).add("base", SPANS).add("spans", SPANS)
    return rows.mapInArrow(run, schema.add("masked", "string") if mask else schema)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
