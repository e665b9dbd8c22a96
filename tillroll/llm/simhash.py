"""Near-duplicate documents by SimHash fingerprints within a Hamming distance.

Comparing all fingerprints is out of the question, so candidates come from the
general pigeonhole principle. The 64 bits are cut into m partitions, each with
a threshold of its own, and the thresholds sum to distance - m + 1. Two
fingerprints within the distance then differ by no more than the threshold in
at least one partition. Partitions hold correlated bits, and thresholds are
chosen for the lowest estimated cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.shipping import column_function, map_batches
from tillroll.llm.texts import as_bytes, free_name, stored

BITS = 64
SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
#: Cost of comparing two fingerprints of a bucket, where sending a row to its bucket costs 1.
COMPARISON_COST = 0.005
#: Shingles hashed at a time, to bound memory on very long texts.
PIECE = 50_000


def simhash(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """Bits that are set in over half of the hashes of a text's shingles; 0 if it has no words.

    Shingles are ``width`` consecutive words, A-Z lower-cased and joined by
    spaces, repeats included. A text of fewer words is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    total, count = np.zeros(BITS, np.int64), max(1, len(words) - width + 1)
    for start in range(0, count, PIECE):
        piece = words[start : start + PIECE + width - 1]
        shingles = map(b" ".join, zip(*(piece[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > count, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text as a long; null texts count as empty."""

    @column_function("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py() or b"", width) for t in texts], np.uint64).view(np.int64))

    return hashed(as_bytes(text))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for every two bits how many have both set; each task sends 64 x 64 sums."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, together = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            n, together = n + len(bits), together + bits.T @ bits
        sums = np.append(together.ravel(), n).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(sums)], ["at", "sum"])

    rows = map_batches(prints, count, "at int, sum bigint").groupBy("at").agg(F.sum("sum")).collect()
    sums = np.zeros(BITS * BITS + 1)
    for at, value in rows:
        sums[at] = value
    return int(sums[-1]), sums[:-1].reshape(BITS, BITS)


def correlated_groups(n: int, together: np.ndarray, m: int) -> list[list[int]]:
    """The bits in m groups of nearly equal size, each grown by the bit that correlates most with it."""
    rate = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.outer(rate * (1 - rate), rate * (1 - rate)))
    correlation = np.abs(together / max(n, 1) - np.outer(rate, rate)) / np.maximum(spread, 1e-12)
    free, groups = list(range(BITS)), []
    for size in (len(part) for part in np.array_split(range(BITS), m)):
        group = [free.pop(0)]
        while len(group) < size:
            best = max(free, key=lambda bit: correlation[bit, group].sum())
            free.remove(best)
            group.append(best)
        groups.append(sorted(group))
    return groups


def partition_costs(n: int, rates: np.ndarray, most: int) -> list[float]:
    """Estimated cost of a partition for thresholds -1 (not searched) to ``most``.

    A fingerprint goes to one bucket for each way to clear up to a threshold
    of its set bits. Pairs that meet there differ in at most twice as many
    bits, which is as likely as that many of the bits disagree.
    """
    differ = np.array([1.0])
    for rate in rates:
        unlike = 2 * rate * (1 - rate)
        differ = np.append(differ * (1 - unlike), 0) + np.append(0, differ * unlike)
    set_bits = round(rates.sum())
    rows = [n * sum(comb(set_bits, k) for k in range(t + 1)) for t in range(most + 1)]
    pairs = [n * n / 2 * differ[: 2 * t + 1].sum() for t in range(most + 1)]
    return [0.0] + [r + COMPARISON_COST * p for r, p in zip(rows, pairs)]


def allocate_thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """The cheapest thresholds, one per partition, that sum to ``total``, by dynamic programming over partitions."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for each in costs:
        following: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for threshold, more in enumerate(each, start=-1):
                option = (cost + more, [*chosen, threshold])
                following[spent + threshold] = min(following.get(spent + threshold, option), option)
        best = following
    return best[total]


def plan_partitions(n: int, together: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits with thresholds that find all pairs within ``distance`` at the lowest estimated cost."""
    plans = []
    for m in range(1, distance + 3):
        groups = correlated_groups(n, together, m)
        rates = np.diag(together) / max(n, 1)
        costs = [partition_costs(n, rates[group], distance) for group in groups]
        cost, thresholds = allocate_thresholds(costs, distance - m + 1)
        plans.append((cost, list(zip(groups, thresholds))))
    return min(plans, key=lambda plan: plan[0])[1]


def bucket_keys(values: np.ndarray, bits: list[int], threshold: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and their fingerprints: the partition's bits with every choice of up to ``threshold`` set ones cleared.

    Fingerprints that differ in d <= threshold of these bits meet where each
    has cleared the bits that the other lacks.
    """
    mask = np.uint64(sum(1 << bit for bit in bits))
    for cleared in range(threshold + 1):
        for choice in combinations(bits, cleared):
            chosen = np.uint64(sum(1 << bit for bit in choice))
            own = values[values & chosen == chosen]
            yield own & mask & ~chosen, own


def spanning_links(values: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect what is connected by steps of up to ``distance`` bits, as a forest.

    Each fingerprint is compared once with those not reached yet, so a dense
    group costs little more than its size and never yields all its pairs.
    """
    rest, reached = values[1:], [values[0]]
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
            continue
        at = reached.pop()
        near = np.bitwise_count(rest ^ at) <= distance
        if near.any():
            found, rest = rest[near], rest[~near]
            reached.extend(found)
            yield at, found


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all those within ``distance`` bits."""
    plan = [(bits, t) for bits, t in plan_partitions(*bit_statistics(prints), distance) if t >= 0]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for bits, threshold in plan:
                for keys, own in bucket_keys(values, bits, threshold):
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(own.view(np.int64))], ["key", "print"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), np.int64)  # the last bucket may go on in the next batch

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.diff(rows[0], prepend=rows[0][:1] - 1))
            ends = np.append(starts[1:], rows.shape[1])
            ones, others = [], []
            for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                for one, found in spanning_links(np.unique(rows[1, start:end].view(np.uint64)), distance):
                    ones.append(np.full(len(found), one))
                    others.append(found)
            columns = [np.concatenate(x or [np.empty(0, np.uint64)]).view(np.int64) for x in (ones, others)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b"])

        for batch in batches:
            held = np.hstack([held, [c.to_numpy(zero_copy_only=False) for c in batch.columns]])
            last = np.searchsorted(held[0], held[0, -1]) if held.shape[1] else 0
            if last:
                yield linked(held[:, :last])
                held = held[:, last:]
        if held.shape[1]:
            yield linked(held)

    dealt = map_batches(prints, deal, "key bigint, print bigint")
    return map_batches(dealt.repartition("key").sortWithinPartitions("key"), verify, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, distance: int = MOST_BITS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; component_id is the smallest key reachable over links. Documents of
    equal fingerprint are one vertex, so copies cost nothing further. Null and
    empty texts have fingerprint 0 and are linked like others. A document
    without key takes part; a component of only such has a null id. Other
    columns of ``docs`` are not read.
    """
    prints = stored(docs.select(docs[key].alias("key"), fingerprint(docs[text], width).alias("print")), "fingerprints")
    firsts = stored(prints.groupBy("print").agg(F.min("key").alias("first")), "fingerprint-groups")
    roots = connected_components(near_links(firsts.select("print"), distance))
    rooted = firsts.join(roots, firsts["print"] == roots["vertex"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"), F.col("root").isNotNull().alias("linked")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    components = stored(rooted.join(smallest, "root").select("print", "component_id"), "near-duplicates")
    return prints.join(components, "print").select(
        F.col("key").alias(key), F.col("print").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest key; those without key stay too."""
    found = near_duplicates(docs, key=key, **options)
    name = free_name(docs, "repeated")
    repeated = stored(found.filter(found[key] > found["component_id"]).select(found[key].alias(name)), "repeated-documents")
    return docs.join(repeated, docs[key] == repeated[name], "left_anti")
