"""Decontamination, SimHash groups, components and line dedup against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS, PROSE, documents
from tillroll.llm import decontamination, line_dedup, simhash
from tillroll.llm.components import connected_components

ITEMS = [(1, PROSE), (1, PROSE), (2, "Three short words"), (3, None), (None, PROSE), (4, "never seen")]


def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def test_benchmark_hits(spark):
    part = " ".join(PROSE.split()[3:14])
    texts = [*ODD_TEXTS, f"Before: {part.upper()}! after", " ".join(PROSE.split()[:9]), "x three-short WORDS y three short words"]
    rows = decontamination.find_benchmark(documents(spark, texts), benchmark(spark)).orderBy("doc_id").collect()
    hits = [(r.hits.ranges, r.hits["items"]) for r in rows]
    whole = ([[0, 21]], ["1"])
    assert hits[4:7] == [whole] * 3
    assert hits[-3:] == [([[1, 12]], ["1"]), ([], []), ([[1, 4], [5, 8]], ["2"])]
    assert all(h == ([], []) for h in hits[:4] + hits[7:10])


def test_benchmark_rows_without_id_are_found(spark):
    nameless = spark.createDataFrame([(None, PROSE), (2, "three short words")], "item_id long, text string")
    docs = documents(spark, [f"{PROSE} three short words", PROSE, "clean"])
    rows = decontamination.find_benchmark(docs, nameless).orderBy("doc_id").collect()
    assert [(r.hits.ranges, r.hits["items"]) for r in rows] == [([[0, 24]], ["2"]), ([[0, 21]], []), ([], [])]
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, nameless).collect()] == [2]


def test_benchmark_blocks_give_the_same_hits(spark, monkeypatch):
    docs = documents(spark, [PROSE + " three short words", "clean"])
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1)
    row = decontamination.find_benchmark(docs, benchmark(spark)).filter("doc_id = 0").first()
    assert (row.hits.ranges, row.hits["items"], row.hits.n_words) == ([[0, 24]], ["1", "2"], 24)


def test_passages_are_cut_or_documents_dropped(spark):
    docs = documents(spark, [f"Keep é. {PROSE}, and this.", "clean", None])
    cut = decontamination.cut_passages(docs, benchmark(spark)).orderBy("doc_id").collect()
    assert [r.text for r in cut] == ["Keep é. , and this.", "clean", None]
    assert cut[0].kept == "x"
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark(spark)).orderBy("doc_id").collect()] == [1, 2]


def groups(links, vertices):
    root = {v: v for v in vertices}
    for _ in vertices:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_match_brute_force(spark):
    rng = random.Random(3)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(i, i + 1) for i in range(100, 140)] + [(200, i) for i in range(201, 240)]
    found = {r.vertex: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups(links, {v for link in links for v in link})
    assert found == {v: r for v, r in want.items() if v != r}


def test_near_links_find_every_pair(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 40, np.uint64)
    near = [c ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, k, False))) for c in centres for k in (1, 2, 3, 3, 4, 5)]
    prints = np.unique(np.concatenate([centres, near, [0]]).astype(np.uint64))
    rows = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long").repartition(3)
    for distance in (0, 1, 3):
        close = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None]) <= distance)
        want = groups(close.tolist(), range(len(prints)))
        at = {int(p): i for i, p in enumerate(prints.view(np.int64))}
        found = groups([(at[r.a], at[r.b]) for r in simhash.near_links(rows, distance).collect()], range(len(prints)))
        assert found == want


def test_thresholds_keep_the_pigeonhole_sum():
    n, together = 10**10, np.full((64, 64), 0.25) * 10**10 + np.eye(64) * 0.25 * 10**10
    for distance in (1, 3, 5):
        plan = simhash.plan_partitions(n, together, distance)
        assert sum(t for _, t in plan) == distance - len(plan) + 1
        assert sorted(bit for bits, _ in plan for bit in bits) == list(range(64))


def test_near_duplicates_of_odd_texts(spark):
    docs = documents(spark, ODD_TEXTS)
    rows = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert [rows[i] for i in (0, 1, 2, 8)] == [(0, 0)] * 4
    assert [rows[i][1] for i in (4, 5, 6)] == [4, 4, 4]
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == {0, 3, 4, 7, 9}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


LINES = ["Shared line of text", "shared LINE of text  ", "own line number one", "short", "\tshared line of text\r", "éééééééééé"]


def kept_lines(texts):
    """Texts by id after dropping, by the rule itself."""
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))
    first = {}
    for i in sorted(texts):
        for line in (texts[i] or "").split("\n"):
            first.setdefault(key(line), i)
    stays = lambda i, line: len(key(line)) < 10 or first[key(line)] == i
    return {i: "\n".join(line for line in (t or "").split("\n") if stays(i, line)) for i, t in texts.items()}


def test_line_index_is_reversible(spark):
    rng = random.Random(1)
    texts = ["\n".join(rng.choices(LINES, k=4)) for _ in range(12)] + [None, "", LINES[0]]
    docs = documents(spark, texts)
    index = line_dedup.LineIndex()
    result = lambda df: {r.doc_id: r.kept_.text or "" for r in index.drop_lines(df).collect()}
    index.insert(docs.filter("doc_id % 2 = 1"))
    index.insert(docs.filter("doc_id % 2 = 0"))
    assert result(docs) == kept_lines(dict(enumerate(texts)))
    index.delete(docs.filter("doc_id < 5"))
    assert result(docs.filter("doc_id >= 5")) == kept_lines({i: t for i, t in enumerate(texts) if i >= 5})


@pytest.mark.parametrize("lines_per_shard", [500_000, 100, 7])
def test_any_number_of_shards_sorts_out_lines(spark, monkeypatch, lines_per_shard):
    monkeypatch.setattr(line_dedup, "LINES_PER_SHARD", lines_per_shard)
    texts = [f"Shared line of text\nown line number {i}\nline of pair {i // 2}" for i in range(300)]
    docs = documents(spark, texts)
    index = line_dedup.LineIndex()
    index.insert(docs.filter("doc_id < 100"))
    index.insert(docs.filter("doc_id >= 100"))
    assert index.shards >= 151 // lines_per_shard + 1
    references = index.references.select("document", "line")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for partitions in ("1", "200", before):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found = line_dedup.likely_shared(references, index.filters, index.shards)
        assert 600 <= found.distinct().count() == found.count() < 620
    assert {r.doc_id: r.kept_.text for r in index.drop_lines(docs).collect()} == kept_lines(dict(enumerate(texts)))


def test_cuckoo_filter_never_misses():
    hashes = np.random.default_rng(2).integers(0, 2**64, 20_000, np.uint64)
    held, others = hashes[:10_000], hashes[10_000:]
    cuckoo = line_dedup.CuckooFilter(len(held))
    cuckoo.insert(held)
    assert cuckoo.contains(held).all() and cuckoo.contains(others).mean() < 0.01
    cuckoo.delete(held[::2])
    assert cuckoo.contains(held[1::2]).all() and cuckoo.contains(held[::2]).mean() < 0.01
