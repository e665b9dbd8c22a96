"""Find and remove passages of benchmark items in documents."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.shipping import column_function
from tillroll.llm.texts import as_bytes, free_name, stored

WINDOW = 10
#: Benchmark text is sent to the tasks in blocks of about this many bytes, one block at a time.
BLOCK_BYTES = 16_000_000

#: Lower-cases A-Z and makes a space of every ASCII character that is no letter or digit.
NORMAL = bytes(
    c if c >= 128 or chr(c).isalnum() and not chr(c).isupper() else c + 32 if chr(c).isupper() else 32 for c in range(256)
)
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Documents are scanned in pieces of so many words, to bound a task's memory.
PIECE = 200_000


def normal_words(text: bytes) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(NORMAL).split()


def window_hashes(numbers: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every window of ``width`` word numbers."""
    hashes = np.zeros(len(numbers) - width + 1, np.uint64)
    for i in range(width):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + numbers[i : i + len(hashes)]
        hashes ^= hashes >> np.uint64(29)
    return hashes


class Windows:
    """The windows of one width, sorted by hash, each with its place in the items' words and the items that hold it.

    ``numbers`` are the word numbers of all items in a row, ``starts`` the
    places where windows start and ``owners`` the items these belong to.
    """

    def __init__(self, numbers: np.ndarray, width: int, starts: np.ndarray, owners: np.ndarray):
        hashes = window_hashes(numbers, width)[starts]
        order = np.argsort(hashes, kind="stable")
        hashes, starts = hashes[order], starts[order]
        new = np.ones(len(order), bool)
        for i in range(0, len(order) - 1, PIECE):
            here, there = starts[i : i + PIECE + 1][:-1], starts[i + 1 : i + PIECE + 1]
            new[i + 1 : i + 1 + len(there)] = self._differ(numbers, width, here[: len(there)], numbers, there)
        self.width, self.numbers = width, numbers
        self.hashes, self.places, self.owners = hashes[new], starts[new].astype(np.uint32), owners[order].astype(np.uint32)
        self.bounds = np.append(np.flatnonzero(new), len(order)).astype(np.uint32)
        _, equal = np.unique(self.hashes, return_counts=True)
        self.most_equal = int(equal.max(initial=0))

    @staticmethod
    def _differ(some: np.ndarray, width: int, at: np.ndarray, others: np.ndarray, there: np.ndarray) -> np.ndarray:
        differ = np.zeros(len(at), bool)
        for i in range(width):
            differ |= some[at + i] != others[there + i]
        return differ

    def find(self, numbers: np.ndarray, starts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of a document's windows are here, and the entries they equal word for word."""
        first = np.searchsorted(self.hashes, hashes)
        found, entries = [], []
        for step in range(self.most_equal):  # different windows of equal hash lie side by side
            entry = np.minimum(first + step, len(self.hashes) - 1)
            likely = np.flatnonzero(self.hashes[entry] == hashes)
            places = self.places[entry[likely]].astype(np.int64)
            same = likely[~self._differ(numbers, self.width, starts[likely], self.numbers, places)]
            found.append(starts[same])
            entries.append(entry[same])
        return np.concatenate(found), np.unique(np.concatenate(entries))

    def items_of(self, entries: np.ndarray) -> set[int]:
        return {int(owner) for e in entries for owner in np.unique(self.owners[self.bounds[e] : self.bounds[e + 1]])}


class WindowIndex:
    """Hash set of the word windows of some benchmark items, in sorted arrays.

    Words are numbered; a word that no item has gets 0, which no window
    holds. An item shorter than a window is one window of its own length.
    Items without a name are found like others, but not listed.
    """

    def __init__(self, items: Iterable[tuple[str | None, bytes]]):
        self.words: dict[bytes, int] = {}
        self.names: list[str | None] = []
        texts = [np.zeros(0, np.uint32)]
        for name, text in items:
            self.names.append(name)
            texts.append(np.array([self.words.setdefault(w, len(self.words) + 1) for w in normal_words(text)], np.uint32))
        numbers, sizes = np.concatenate(texts), np.array([len(t) for t in texts[1:]], np.int64)
        widths, begins = np.minimum(sizes, WINDOW), np.cumsum(sizes) - sizes
        self.windows = []
        for width in np.unique(widths[widths > 0]).tolist():
            items_here = np.flatnonzero(widths == width)
            counts = sizes[items_here] - width + 1
            owners = np.repeat(items_here, counts)
            within = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
            self.windows.append(Windows(numbers, width, begins[owners] + within, owners))

    def hits(self, text: bytes) -> tuple[int, list[list[int]], set[str]]:
        """Number of words, ranges of words that windows cover (end exclusive, merged), and the items they are of."""
        words = normal_words(text)
        numbers = np.fromiter(map(self.words.get, words, repeat(0)), np.uint32, len(words))
        unknown = np.concatenate([[0], np.cumsum(numbers == 0)])
        starts_ends, items = [], set()
        for windows in self.windows:
            width = windows.width
            possible = np.flatnonzero(unknown[width:] == unknown[:-width]) if len(words) >= width else []
            for piece in range(0, len(possible), PIECE):
                starts = possible[piece : piece + PIECE]
                hashes = window_hashes(numbers[starts[0] : starts[-1] + width], width)[starts - starts[0]]
                found, entries = windows.find(numbers, starts, hashes)
                starts_ends += [[start, start + width] for start in found.tolist()]
                items |= windows.items_of(entries)
        return len(words), merged(starts_ends), {self.names[i] for i in items} - {None}


def merged(ranges: Iterable[list[int]]) -> list[list[int]]:
    """Overlapping and adjacent ranges joined, in order."""
    joined: list[list[int]] = []
    for start, end in sorted(map(list, ranges)):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    return joined


HITS = "struct<n_words:bigint,ranges:array<array<bigint>>,items:array<string>>"
HITS_ARROW = pa.struct(
    [("n_words", pa.int64()), ("ranges", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.string()))]
)


def blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str | None, bytes]]]:
    """The benchmark's items in lists of about BLOCK_BYTES; at least one list."""
    rows = benchmark.filter(benchmark[text].isNotNull())
    block, size = [], 0
    for name, content in rows.select(rows[item].cast("string"), as_bytes(rows[text])).toLocalIterator():
        if block and size + len(content) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((name, bytes(content)))
        size += len(content)
    yield block


def _scan(text: Column, earlier: Column, block: list[tuple[str | None, bytes]]) -> Column:
    # A broadcast variable is loaded once per Python worker, a function's own data for every task.
    index = SparkSession.active().sparkContext.broadcast(WindowIndex(block))

    @column_function(HITS)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        found = []
        for text, before in zip(texts, earlier.to_pylist()):
            n_words, ranges, items = index.value.hits(text.as_py() or b"")
            if before:
                ranges, items = merged(ranges + before["ranges"]), items.union(before["items"])
            found.append({"n_words": n_words, "ranges": ranges, "items": sorted(items)})
        return pa.array(found, HITS_ARROW)

    return scan(as_bytes(text), earlier)


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``docs`` with a struct column ``hits``: n_words, ranges of words and the items found there.

    A word is hit if it lies in an occurrence of WINDOW consecutive words of
    an item. Item ids come as sorted strings. The benchmark goes to the tasks
    in blocks of bounded size; most have one, and each further block is one
    more pass over the documents. Null texts have no words. Benchmark rows
    without text are passed over, those without id hit words but are not among
    the items, and rows of equal id are one item. If ``docs`` has a column
    ``hits``, the struct gets underscores.
    """
    name = free_name(docs, "hits")
    found = docs.withColumn(name, F.lit(None).cast(HITS))
    for number, block in enumerate(blocks(benchmark, item, item_text)):
        if number:
            found = stored(found, "benchmark-hits")
        found = found.withColumn(name, _scan(found[text], found[name], block))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **columns) -> DataFrame:
    """The documents that hold no passage of the benchmark."""
    name = free_name(docs, "hits")
    found = find_benchmark(docs, benchmark, **columns)
    return found.filter(F.size(found[name]["ranges"]) == 0).drop(name)


def cut_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", **columns) -> DataFrame:
    """All documents, without the stretches of text from the first to the last word of each hit range."""

    @column_function("string")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        kept = []
        for content, hit in zip(texts, ranges.to_pylist()):
            content = content.as_py()
            if hit:
                words = [m.span() for m in WORD.finditer(content)]
                for first, end in reversed(hit):
                    content = content[: words[first][0]] + content[words[end - 1][1] :]
            kept.append(None if content is None else content.decode("utf-8", "replace"))
        return pa.array(kept, pa.string())

    name = free_name(docs, "hits")
    found = find_benchmark(docs, benchmark, text, **columns)
    return found.withColumn(text, cut(as_bytes(found[text]), found[name]["ranges"])).drop(name)
