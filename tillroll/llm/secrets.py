"""Find credentials in texts: known formats by pattern, unknown ones by the entropy of sliding windows."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from string import ascii_letters, digits

import pyarrow as pa
from pyspark.sql import Column

from tillroll.llm.shipping import column_function

#: Kinds of span in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
LEAST_ASSIGNED = 8


@dataclass(frozen=True)
class CharacterClass:
    """Runs of ``characters`` are secret where a window holds at least ``bits`` of entropy a character.

    About 99% of the windows of random strings of the class do. As words reach
    that too, at most ``familiar`` neighbours in the window may be usual in text.
    """

    characters: str
    bits: float
    familiar: int


WINDOW = 16
CLASSES = (
    CharacterClass("0-9a-f", 2.65, 11),
    CharacterClass("0-9A-F", 2.65, 11),
    CharacterClass("0-9a-z", 3.15, 6),
    CharacterClass("A-Z2-7", 3.07, 6),  # base32
    CharacterClass("0-9A-Z", 3.15, 6),
    CharacterClass("A-Za-z0-9+/_-", 3.3, 6),
)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{%d,}" % WINDOW)
#: What stands between separators, or belongs together across them: UUIDs, and secret keys from the manuals of AWS.
PART = re.compile(
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9])|[A-Za-z0-9+/]{30}EXAMPLEKEY(?![A-Za-z0-9])|[A-Za-z0-9]+"
)
#: Parts that are random by design but no secret, or plain words.
ALLOWED = (
    re.compile(r"[^-]+(-[^-]+){4}"),  # UUIDs
    re.compile(r"[A-Za-z][a-z]{3,}"),  # words
    re.compile(r"(?=.{12})[a-z]*([A-Z]+[a-z]{2,})+[A-Z]?"),  # joinedWords
    re.compile(r"(?is).*(example|placeholder|abcdefgh|12345678).*"),
)
#: The letter pairs that make up four fifths of English, French, German and Spanish words and of names in programs.
PAIRS = """
ac ad ai al am an ar as at au be bl ca ce ch ci co ct de di do ea ec ed ee ef ei el em en ep er es et eu ex fi fo
ge ha he hi ho ic ie il im in io is it ke la le lf li ll lo ls ly ma me mi mp na nc nd ne ng ni no ns nt oc od oi
om on op or os ot ou pa pe po pr qu ra re rg ri rn ro rr rs rt sc se sh si ss st ta te th ti to tr ts tu ue ul un
ur ut ux va ve wh
""".split()
FAMILIAR = {
    *(a + b for pair in PAIRS for a in (pair[0], pair[0].upper()) for b in (pair[1], pair[1].upper())),
    *(a + b for a in digits + "+/" for b in digits + "+/"),
    *(pair for a in "_-" for b in ascii_letters + digits + "+/_-" for pair in (a + b, b + a)),
}
#: count x log2(count) for every count in a window.
PARTS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Unions of overlapping spans, in order."""
    unions: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if unions and start < unions[-1][1]:
            unions[-1] = (unions[-1][0], max(end, unions[-1][1]))
        else:
            unions.append((start, end))
    return unions


def random_windows(run: str, bits: float, familiar: int) -> Iterator[int]:
    """Starts of the windows of ``run`` that reach ``bits`` of Shannon entropy with at most ``familiar`` usual neighbours.

    Moving a window by one changes two counts, and the entropy is
    log2(WINDOW) minus the sum of PARTS over WINDOW.
    """
    most = (math.log2(WINDOW) - bits) * WINDOW
    counts = Counter(run[:WINDOW])
    total = sum(PARTS[n] for n in counts.values())
    usual = [0, *accumulate(a + b in FAMILIAR for a, b in pairwise(run))]
    for start in range(len(run) - WINDOW + 1):
        if start:
            old, new = run[start - 1], run[start + WINDOW - 1]
            total += PARTS[counts[old] - 1] - PARTS[counts[old]]
            counts[old] -= 1
            total += PARTS[counts[new] + 1] - PARTS[counts[new]]
            counts[new] += 1
        if total <= most + 1e-9 and usual[start + WINDOW - 1] - usual[start] <= familiar:
            yield start


RUNS = tuple((re.compile("[%s]{%d,}" % (c.characters, WINDOW)), c) for c in CLASSES)


def unknown_stretches(candidate: str) -> Iterator[tuple[int, int]]:
    """What lies between the allowed parts of ``candidate``, without the separators next to them."""
    start = 0
    for part in PART.finditer(candidate):
        if any(a.fullmatch(part.group()) for a in ALLOWED):
            yield start, part.start() - 1
            start = part.end() + 1
    yield start, len(candidate)


def whole(stretch: str, windows: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Unions of windows with the rest of the parts they cut, and with all that is too short for a window of its own."""
    starts = sorted(start for start, _ in windows)
    parts = [p.span() for p in re.finditer("[A-Za-z0-9]+", stretch)]
    spans = [(a, b) for a, b in joined(windows + parts) if bisect_left(starts, a) < bisect_left(starts, b)]
    if spans:
        ends = [0, *(x for span in spans for x in span), len(stretch)]
        spans = joined(spans + [(max(0, a - 1), b + 1) for a, b in zip(ends[::2], ends[1::2]) if 0 < b - a < WINDOW])
    return [(a, min(b, len(stretch))) for a, b in spans]


def random_spans(text: str) -> Iterator[tuple[int, int]]:
    """Spans that are random by their entropy, without allowed parts."""
    for candidate in CANDIDATE.finditer(text):
        for first, last in unknown_stretches(candidate.group()):
            if last - first < WINDOW:
                continue
            stretch, offset = candidate.group()[first:last], candidate.start() + first
            windows = [
                (run.start() + start, run.start() + start + WINDOW)
                for runs, kind in RUNS
                for run in runs.finditer(stretch)
                for start in random_windows(run.group(), kind.bits, kind.familiar)
            ]
            yield from ((offset + a, offset + b) for a, b in whole(stretch, windows))


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of every secret, sorted; offsets in code points."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= LEAST_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = found[:]
    # A known secret stands for a random span of which it leaves less than a window on either side.
    found += [
        (start, 3, end)
        for start, end in random_spans(text)
        if not any(a - start < WINDOW and end - b < WINDOW for a, _, b in known)
    ]
    return sorted(found)


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def secret_spans(text: Column) -> Column:
    """The secrets of a text as an array of (kind, start, end), by start and then kind.

    Offsets count code points and the end is exclusive. Known formats are
    always reported; entropy adds what lies outside them and isn't allowed.
    Null and empty texts have none. Texts of any length are scanned whole.
    """

    @column_function("array<struct<kind:string,start:bigint,end:bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = ([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t.as_py() or "")] for t in texts)
        return pa.array(rows, SPANS)

    return scan(text)
