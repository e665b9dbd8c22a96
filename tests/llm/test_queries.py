"""The corpus jobs over a folder of tables, against plain Python; documents have columns that operators also add."""

import hashlib
import os
import re

import pytest

from tests.llm.rows import ODD_TEXTS, PROSE
from tillroll.llm import queries

TEXTS = [*ODD_TEXTS, f"first line of ten\n{PROSE}\nshort", f"{PROSE}\nFirst line of ten \nshort", "one two three, and four"]
ITEMS = [(1, PROSE), (2, "Two three; four"), (3, None), (4, "two three")]
SPACE = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture()
def folder(spark, tmp_dir):
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, 1.0, "x", [i], "y") for i, t in enumerate(TEXTS)]
    names = "doc_id long, text string, lang string, source string, hits double, kept string, mix array<int>, copy string"
    spark.createDataFrame(rows, names).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    return tmp_dir


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_benchmark_hits(spark, folder):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for row in queries.benchmark_hits(spark, folder).collect():
        own, hit, items = words(TEXTS[row.doc_id]), set(), set()
        for item, text in ITEMS:
            of = words(text)
            width = min(10, len(of))
            windows = {tuple(of[i : i + width]) for i in range(len(of) - width + 1)} if width else set()
            for i in range(len(own) - width + 1) if width else ():
                if tuple(own[i : i + width]) in windows:
                    hit |= set(range(i, i + width))
                    items.add(str(item))
        assert tuple(row) == (row.doc_id, len(own), len(hit), len(items), digest(",".join(sorted(items))), bool(hit))


def test_repeated_lines(spark, folder):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    first = {}
    for i, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    for row in queries.repeated_lines(spark, folder).collect():
        lines = (TEXTS[row.doc_id] or "").split("\n")
        stay = [line for line in lines if len(key(line)) < 10 or first[key(line)] == row.doc_id]
        assert tuple(row) == (row.doc_id, len(lines), len(lines) - len(stay), digest("\n".join(stay)))


def test_source_mix(spark, folder):
    rows = queries.source_mix(spark, folder).collect()
    sizes = [len(SPACE.findall(t or "")) for t in TEXTS]
    of = {}
    for i, n in enumerate(sizes):
        of.setdefault(f"s{i % 3}" if i % 4 else None, []).append(n)
    totals = {s: sum(n) for s, n in of.items()}
    weights = dict(zip(sorted(of, key=lambda s: (s is None, s or "")), [3, 1, 2, 3]))
    targets, left, open_ = {}, 1.5 * sum(sizes), dict(weights)
    while open_:
        level = left / sum(open_.values())
        full = [s for s, w in open_.items() if level * w > 2 * totals[s]]
        for s in full or list(open_):
            targets[s] = 2 * totals[s] if full else level * open_[s]
            left -= targets[s] if full else 0
            del open_[s]
    for row in rows:
        source = f"s{row.doc_id % 3}" if row.doc_id % 4 else None
        assert (row.size, row.source_size) == (sizes[row.doc_id], totals[source])
        assert row.target == pytest.approx(targets[source])
        assert row.taken in {row.size * int(row.target // max(1, row.source_size) + extra) for extra in (0, 1)} and row.taken <= 2 * row.size
