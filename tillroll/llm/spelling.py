"""Group spelling variants: rare words that differ from a much more frequent one by a single letter.

Words that can be one edit apart share their first or their second half, so
the vocabulary is dealt to blocks of equal halves. Each block has an index of
bitsets, one per position and letter, with a bit for every word. A search reads
its word letter by letter and keeps two kinds of sets for the whole block at
once: the words that agree so far, and those that agree but for one error.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby
from math import ceil, log, log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shipping import map_batches
from tillroll.llm.texts import stored

LEAST_LENGTH = 6
LEAST_COUNT = 5
#: A word is a variant of one that is at least so many times as frequent.
DOMINANCE = 5
#: Larger blocks are searched in parts of about so many words.
BLOCK_WORDS = 20_000
#: A task sends its word counts on when it holds so many words.
HELD_WORDS = 500_000

#: Latin-1 letters with A-Z lower-cased; every other character becomes a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def latin_words(text: bytes) -> list[bytes]:
    """Longest runs of A-Z, a-z and U+00C0 to U+00FF of a UTF-8 text, in Latin-1, A-Z lower-cased."""
    return text.decode("utf-8", "replace").encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts; shorter words are left out. Null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        sent = lambda: pa.RecordBatch.from_pydict(
            {"word": pa.array([w.decode("latin-1") for w in held], pa.string()), "n": pa.array(held.values(), pa.int64())}
        )
        for batch in batches:
            for content in batch.column(0):
                held.update(w for w in latin_words(content.as_py() or b"") if len(w) >= least_length)
                if len(held) >= HELD_WORDS:
                    yield sent()
                    held.clear()
        yield sent()

    counted = map_batches(docs.select(docs[text].cast("binary")), count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class LetterIndex:
    """Bitsets of the words that have a letter at a position; bit i stands for the i-th word."""

    def __init__(self, words: list[str]):
        self.all = (1 << len(words)) - 1
        self.at: dict[tuple[int, str], int] = defaultdict(int)
        self.length: dict[int, int] = defaultdict(int)
        for i, word in enumerate(words):
            self.length[len(word)] |= 1 << i
            for position, letter in enumerate(word):
                self.at[position, letter] |= 1 << i

    def near(self, word: str, half: int) -> tuple[int, int, int, int]:
        """Words with one letter replaced, one more and one less than ``word``, and those with its first ``half`` letters.

        Words with a letter more are compared one position further on from the
        error, those with a letter less one position before.
        """
        at = self.at.get
        same, replaced, more, less, head = self.all, 0, self.all, 0, self.all
        for i, letter in enumerate(word):
            here = at((i, letter), 0)
            less = less & at((i - 1, letter), 0) | same
            replaced = replaced & here | same & ~here
            same &= here
            more = more & at((i + 1, letter), 0) | same
            if i + 1 == half:
                head = same
        size, length = len(word), self.length.get
        return replaced & length(size, 0), more & length(size + 1, 0), less & length(size - 1, 0), head


def search_block(
    queries: list[tuple[int, str]], held: list[tuple[int, str]], shorter: int, by_end: bool
) -> Iterator[tuple[str, int, int, str]]:
    """(word, near words, count and word of the most frequent one) for the queries with near words among ``held``.

    Both lists have (-count, word) of words with ``shorter`` letters or one
    more. Pairs of the longer words belong to another block, and in blocks of
    equal ends so do pairs of equal beginnings.
    """
    held = sorted(held)
    index = LetterIndex([word for _, word in held])
    for _, word in queries:
        replaced, more, less, head = index.near(word, shorter // 2)
        found = replaced | more if len(word) == shorter else less
        if by_end:
            found &= ~head
        if found:
            count, best = held[(found & -found).bit_length() - 1]
            yield word, found.bit_count(), -count, best


def near_words(words: DataFrame, least_length: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (count, word) for every word of ``words`` (word, n) with near words.

    Near words differ by one inserted, deleted or replaced letter; best is the
    most frequent, the first by code point of several.
    """
    lengths = F.filter(F.array(F.length("word"), F.length("word") - 1), lambda m: m >= least_length)
    half = F.when(F.col("by_end"), F.expr("right(word, shorter div 2)")).otherwise(F.expr("left(word, shorter div 2)"))
    dealt = (
        words.withColumn("shorter", F.explode(lengths))
        .withColumn("by_end", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("half", half)
    )
    block = ["shorter", "by_end", "half"]
    large = dealt.groupBy(*block).agg(F.count("*").alias("size")).filter(F.col("size") > block_words)
    parts = F.coalesce(F.ceil(F.col("size") / block_words), F.lit(1)).cast("int")
    split = (
        dealt.join(large, block, "left")
        .withColumn("part", F.pmod(F.hash("word"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(*block, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "word", "n")
    )
    group = [*block, "low", "high"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = []
        for (shorter, by_end, _, low, high), members in groupby(rows, key=lambda row: row[:5]):
            sides: dict[int, list[tuple[int, str]]] = {low: [], high: []}
            for *_, part, word, n in members:
                sides[part].append((-n, word))
            if sum(map(len, sides.values())) > 1:
                found.extend(search_block(sides[low], sides[high], shorter, by_end))
                if low != high:
                    found.extend(search_block(sides[high], sides[low], shorter, by_end))
            if len(found) > 10_000:
                yield sent(found)
                found = []
        yield sent(found)

    def sent(found: list[tuple[str, int, int, str]]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * 4
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["word", "n_near", "n", "near"])

    by_block = split.repartition(*group).sortWithinPartitions(*group)
    found = map_batches(by_block, search, "word string, n_near bigint, n bigint, near string")
    least = F.min(F.struct((-F.col("n")).alias("n"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), least.alias("best"))


def follow(forms: DataFrame, steps: int) -> DataFrame:
    """``word`` and the ``root`` that its chain of up to ``steps`` forms ends in, for all words with a form.

    Every round doubles how far the roots reach.
    """
    roots = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(1, steps)))):
        roots = stored(roots, "word-roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return roots


def spelling_variants(
    docs: DataFrame,
    text: str = "text",
    least_length: int = LEAST_LENGTH,
    least_count: int = LEAST_COUNT,
    dominance: int = DOMINANCE,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Every word of the texts with its usual spelling: word, form, root, n, n_near and form_n.

    Words have at least ``least_length`` letters (2 or more) and ``least_count``
    occurrences n. A word's form is the most frequent of its n_near near words,
    if it is at least ``dominance`` (2 or more) times as frequent; root is the
    last of the forms of forms, or the word itself. Null and empty texts have
    no words, repeated rows count each time, and an empty table gives no rows.
    Other columns of ``docs`` are not read.
    """
    if dominance < 2 or least_length < 2:
        raise ValueError("dominance and least_length must be at least 2")
    words = stored(word_counts(docs, text, least_length).filter(F.col("n") >= least_count), "words")
    near = near_words(words, least_length, block_words)
    much = -F.col("best.n") >= dominance * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word",
        F.when(much, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(much, -F.col("best.n")).alias("form_n"),
    )
    forms = stored(forms, "word-forms")
    most = forms.agg(F.max("n")).first()[0] or 1
    roots = follow(forms, ceil(log(most, dominance)))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
