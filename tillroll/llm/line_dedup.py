"""Remove lines that an earlier document holds, with an index that documents can join and leave.

The index keeps exact tables: a log of references (which document holds which
line) and the reference counts of shared lines. Cuckoo filters, one per shard
of lines, hold the shared lines in about three bytes each. They spare the many
lines that are not shared the join with the exact tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shipping import column_function, map_batches
from tillroll.llm.texts import as_bytes, free_name, stored

LEAST_CHARACTERS = 10
#: Shared lines a filter is made for; their number gives the number of shards.
LINES_PER_SHARD = 500_000


def line_key(line: bytes) -> bytes | None:
    """128-bit hash of a line without white space at its ends, A-Z lower-cased; None if it is too short to count."""
    line = line.strip().lower()
    if len(line) < 4 * LEAST_CHARACTERS and len(line.decode("utf-8", "replace")) < LEAST_CHARACTERS:
        return None
    return xxhash.xxh3_128_digest(line)


class CuckooFilter:
    """A set of hashes that may err by finding what it lacks, never by missing what it holds.

    Every hash has a 16-bit mark and two buckets of four slots; either bucket
    follows from the other and the mark, so a mark can move, or be deleted,
    without its hash. All methods work on arrays of distinct hashes.
    """

    WAYS = 4
    ROUNDS = 500

    def __init__(self, capacity: int = 0, slots: bytes | None = None):
        if slots is None:
            buckets = 1 << max(4, int(np.ceil(np.log2(max(1, capacity) / (0.8 * self.WAYS)))))
            self.slots = np.zeros((buckets, self.WAYS), np.uint16)
        else:
            self.slots = np.frombuffer(slots, np.uint16).reshape(-1, self.WAYS).copy()

    def _marks(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = np.maximum(hashes >> np.uint64(48), 1).astype(np.uint16)
        return marks, (hashes & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _other(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (marks.astype(np.int64) * 0x5BD1E995 & len(self.slots) - 1)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        marks, buckets = self._marks(hashes)
        here = (self.slots[buckets] == marks[:, None]).any(axis=1)
        return here | (self.slots[self._other(marks, buckets)] == marks[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        marks, buckets = self._marks(hashes)
        turn = np.random.default_rng(0)
        for attempt in range(self.ROUNDS):
            # One mark per bucket and round; the others of that bucket wait.
            _, first = np.unique(buckets, return_index=True)
            waiting = np.ones(len(buckets), bool)
            waiting[first] = False
            mark, bucket = marks[first], buckets[first]
            free = self.slots[bucket] == 0
            way = np.where(free.any(axis=1), free.argmax(axis=1), turn.integers(self.WAYS, size=len(first)))
            moved = self.slots[bucket, way]
            self.slots[bucket, way] = mark
            out = moved != 0
            marks = np.concatenate([marks[waiting], moved[out]])
            buckets = np.concatenate([buckets[waiting], self._other(moved[out], bucket[out])])
            if not len(marks):
                return
        raise OverflowError("the filter is too full")

    def delete(self, hashes: np.ndarray) -> None:
        """Take out hashes that were inserted before."""
        for mark, bucket in zip(*self._marks(hashes)):
            at = bucket if (self.slots[bucket] == mark).any() else self._other(mark[None], bucket[None])[0]
            self.slots[at, (self.slots[at] == mark).argmax()] = 0


def shard_of(line: Column, shards: int) -> Column:
    """A line's shard, from the last four bytes of its hash."""
    return F.conv(F.hex(F.substring(line, 13, 4)), 16, 10).cast("bigint") % shards


def line_references(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(document, line) once for each document and line that counts. Documents without key hold no lines."""

    @column_function("array<binary>")
    def keys(texts: pa.Array) -> pa.Array:
        held = [list({line_key(line) for line in (t.as_py() or b"").split(b"\n")} - {None}) for t in texts]
        return pa.array(held, pa.list_(pa.binary()))

    known = docs.filter(docs[key].isNotNull())
    return known.select(known[key].alias("document"), F.explode(keys(as_bytes(known[text]))).alias("line"))


def update_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filters after their changes. Rows come by shard: first the old filter, then lines to delete, then to insert."""
    shard, held = None, None
    written = lambda: pa.RecordBatch.from_pydict({"shard": [shard], "slots": [held.slots.tobytes()]})
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for start, end in zip(cuts := np.flatnonzero(np.diff(shards, prepend=-1)), [*cuts[1:], len(shards)]) if len(shards) else ():
            rows = batch.slice(start, end - start)
            if shards[start] != shard:
                if held:
                    yield written()
                shard = int(shards[start])
                held = CuckooFilter(2 * rows["size"][0].as_py(), rows["slots"][0].as_py())
            for change, method in ((-1, held.delete), (1, held.insert)):
                lines = rows.filter(pc.equal(rows["change"], change))["line"].to_pylist()
                if lines:
                    method(np.frombuffer(b"".join(lines), np.uint64)[::2])
    if held:
        yield written()


def found_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """References whose lines the filter of their shard finds. Rows come by shard, the filter first."""
    shard, held = None, None
    for batch in batches:
        shards = batch["shard"].to_numpy()
        cuts = np.flatnonzero(np.diff(shards, prepend=-1))
        for start, end in zip(cuts, [*cuts[1:], len(shards)]):
            rows = batch.slice(start, end - start)
            if shards[start] != shard:
                shard, held = shards[start], CuckooFilter(slots=rows["slots"][0].as_py())
            rows = rows.filter(pc.is_valid(rows["line"])).select(["document", "line"])
            if rows.num_rows:
                hashes = np.frombuffer(b"".join(rows["line"].to_pylist()), np.uint64)[::2]
                yield rows.filter(pa.array(held.contains(hashes)))


def likely_shared(references: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """The stored ``references`` whose lines ``filters`` find: all shared ones and a few others.

    Each is tested where the filter of its shard is. A shard with many
    references is dealt by document to as many tasks as its share of all
    references asks for, each with a copy of the filter; so a line that most
    documents hold is spread as well.
    """
    tasks = int(references.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = references.select(shard_of(references["line"], shards).alias("shard"), "document", "line")
    parts = F.ceil(F.count("*") * tasks / F.lit(max(1, references.count())))
    parts = stored(lines.groupBy("shard").agg(parts.alias("parts")), "shard-parts")
    part = F.pmod(F.xxhash64("document"), "parts").alias("part")
    held = filters.join(parts, "shard").select("shard", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "slots")
    lines = lines.join(parts, "shard").select("shard", part, "document", "line")
    rows = held.unionByName(lines, allowMissingColumns=True).repartition("shard", "part")
    ordered = rows.sortWithinPartitions("shard", "part", F.col("line").isNotNull())
    kind = references.schema["document"].dataType.simpleString()
    return map_batches(ordered, found_lines, f"document {kind}, line binary")


class LineIndex:
    """Which documents hold which lines.

    ``references`` logs line, document and change (1 or -1). ``shared`` has
    the lines of two or more documents: line, holders (how many) and first
    (the smallest document). ``filters`` has a cuckoo filter of the shared
    lines per shard; when they outgrow their ``shards``, all are filled anew.
    All three are written to shared storage on every change. Rows of equal key
    count as one document.
    """

    def __init__(self, key: str = "doc_id", text: str = "text"):
        self.key, self.text = key, text
        self.references: DataFrame | None = None
        self.shared: DataFrame | None = None
        self.filters: DataFrame | None = None
        self.shards = 0

    def insert(self, docs: DataFrame) -> None:
        """Add documents that the index doesn't hold yet."""
        self._change(docs, 1)

    def delete(self, docs: DataFrame) -> None:
        """Take documents out again, as if they had never been inserted; ``docs`` has them with their texts."""
        self._change(docs, -1)

    def _change(self, docs: DataFrame, change: int) -> None:
        references = line_references(docs, self.key, self.text)
        changes = stored(references.select("line", "document", F.lit(change).alias("change")), "line-references")
        changed = changes.select("line").distinct()
        if self.references is None:
            self.references = touched = changes
        else:
            self.references = self.references.union(changes)
            touched = self.references.join(changed, "line", "left_semi")
        held = touched.groupBy("line", "document").agg(F.sum("change").alias("held")).filter("held > 0")
        counts = held.groupBy("line").agg(F.count("*").alias("holders"), F.min("document").alias("first"))
        now = counts.filter("holders > 1")
        if self.shared is None:
            self.shared = stored(now, "shared-lines")
            came = went = self.shared.filter("false")
        else:
            before = self.shared
            self.shared = stored(before.join(changed, "line", "left_anti").union(now), "shared-lines")
            came = self.shared.join(before, "line", "left_anti")
            went = before.join(self.shared, "line", "left_anti")
        self._update_filters(came, went)

    def _update_filters(self, came: DataFrame, went: DataFrame) -> None:
        """Insert and delete lines; a filter that is new or would get too full is filled from the exact table."""
        lines = lambda df, change: df.select(shard_of(df["line"], shards).alias("shard"), "line", F.lit(change).alias("change"))
        filters, needed = self.filters, self.shared.count() // LINES_PER_SHARD + 1
        if needed > self.shards:
            self.shards = needed if filters is None else 2 * needed
            numbers = self.shared.sparkSession.range(self.shards)
            filters = numbers.select(F.col("id").alias("shard"), F.lit(None).cast("binary").alias("slots"))
        shards = self.shards
        sizes = lines(self.shared, 1).groupBy("shard").agg(F.count("*").alias("size"))
        fits = F.octet_length("slots") / 2 * 0.9 >= F.coalesce("size", F.lit(0))
        old = filters.join(sizes, "shard", "left").select(
            "shard", F.coalesce("size", F.lit(0)).alias("size"), F.when(fits, F.col("slots")).alias("slots")
        )
        refilled = old.filter("slots IS NULL").select("shard")
        changes = lines(came, 1).union(lines(went, -1)).join(refilled, "shard", "left_anti")
        changes = changes.union(lines(self.shared, 1).join(refilled, "shard", "left_semi"))
        rows = old.withColumn("change", F.lit(-2)).unionByName(changes, allowMissingColumns=True)
        by_shard = rows.select("shard", "size", "slots", "line", "change").repartition("shard")
        ordered = by_shard.sortWithinPartitions("shard", "change")
        self.filters = stored(map_batches(ordered, update_filters, "shard bigint, slots binary"), "line-filters")

    def drop_lines(self, docs: DataFrame, references: DataFrame | None = None) -> DataFrame:
        """``docs`` with a struct column ``kept``: text, n_lines and n_dropped.

        ``docs`` are documents of the index. A line that several of them hold
        stays only in the document of smallest key, there as often as it
        occurs. Lines of under LEAST_CHARACTERS characters stay everywhere.
        Null texts stay null and have one line; documents without key stay
        whole. If ``docs`` has a column ``kept``, the struct gets underscores.
        ``references`` are the stored (document, line) rows of ``docs``, where
        the caller has them; otherwise the texts are read for them.
        """
        name, document = free_name(docs, "kept"), free_name(docs, "document")
        if references is None:
            references = stored(line_references(docs, self.key, self.text), "line-references")
        repeated = (
            likely_shared(references, self.filters, self.shards)
            .join(self.shared, "line")
            .filter("document > first")
            .groupBy("document")
            .agg(F.collect_set("line").alias("lines"))
        )
        repeated = stored(repeated, "repeated-lines")
        repeated = repeated.select(F.col("document").alias(document), F.col("lines").alias(name))

        @column_function("struct<text:string,n_dropped:bigint>")
        def without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
            kept = []
            for text, lines in zip(texts, dropped):
                if not lines.is_valid:
                    kept.append(None)
                    continue
                out, all_lines = set(lines.as_py()), text.as_py().split(b"\n")
                stay = [line for line in all_lines if line_key(line) not in out]
                kept.append({"text": b"\n".join(stay).decode("utf-8", "replace"), "n_dropped": len(all_lines) - len(stay)})
            return pa.array(kept, pa.struct([("text", pa.string()), ("n_dropped", pa.int64())]))

        joined = docs.join(repeated, docs[self.key] == repeated[document], "left").drop(document)
        text = joined[self.text]
        shortened = without(F.when(joined[name].isNotNull(), as_bytes(text)), joined[name])
        n_lines = F.coalesce(F.length(text) - F.length(F.translate(text, "\n", "")), F.lit(0)) + 1
        cut = joined.withColumn(name, shortened)
        return cut.withColumn(
            name,
            F.struct(
                F.coalesce(cut[name]["text"], text).alias("text"),
                n_lines.cast("long").alias("n_lines"),
                F.coalesce(cut[name]["n_dropped"], F.lit(0)).cast("long").alias("n_dropped"),
            ),
        )


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the struct column ``kept`` of LineIndex.drop_lines, over an index of just these documents."""
    index = LineIndex(key, text)
    index.insert(docs)
    return index.drop_lines(docs, index.references)
