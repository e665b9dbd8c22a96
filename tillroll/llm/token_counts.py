"""Count the tokens of texts under a byte-pair vocabulary, without producing them."""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache
from string import ascii_letters

import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillroll.llm.shipping import column_function
from tillroll.llm.texts import as_bytes

#: A task remembers the counts of so many words of up to so many bytes.
REMEMBERED_WORDS = 800_000
REMEMBERED_LENGTH = 40


def merge_table(merges: list[tuple[str, str]]) -> dict[tuple[str, str], tuple[int, str]]:
    """Rank and result of every pair of symbols that can merge."""
    return {pair: (rank, "".join(pair)) for rank, pair in enumerate(merges)}


def count_merges(symbols: list[str], table: dict[tuple[str, str], tuple[int, str]]) -> int:
    """How many merges byte-pair encoding makes on a word.

    The symbols form a linked list. A heap gives the adjacent pair of lowest
    rank, leftmost first; merging it makes new pairs with both neighbours.
    Pairs whose symbols have changed since are skipped.
    """
    heap = [(*found, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (found := table.get(pair))]
    if not heap:
        return 0
    heapq.heapify(heap)
    size, merges, pop, push, get = len(symbols), 0, heapq.heappop, heapq.heappush, table.get
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    while heap:
        _, merged, left, pair = pop(heap)
        right = after[left]
        if right == size or symbols[left] != pair[0] or symbols[right] != pair[1]:
            continue
        merges += 1
        symbols[left], symbols[right] = merged, ""
        after[left] = end = after[right]
        if end < size:
            before[end] = left
            if found := get(new := (merged, symbols[end])):
                push(heap, (*found, left, new))
        if (start := before[left]) >= 0 and (found := get(new := (symbols[start], merged))):
            push(heap, (*found, start, new))
    return merges


class WordCounts(dict):
    """Token counts by word (bytes between ASCII white space), computed when first asked for.

    Serves vocabularies that drop white space, so that a text's count is the
    sum over its words. Normalising and splitting follow the tokenizer file.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        model, added = spec["model"], spec["added_tokens"]
        self.suffix = model["end_of_word_suffix"] or ""
        if model["type"] != "BPE" or any(t["normalized"] or t["single_word"] for t in added):
            raise ValueError("needs a byte-pair vocabulary with plain special tokens")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.table = merge_table([tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]])
        self.piece_counts: dict[str, int] = {}
        if any(s + end not in model["vocab"] for s in ByteLevel.alphabet() for end in ("", self.suffix)):
            raise ValueError("needs a vocabulary that has every byte")
        self.special = re.compile("|".join(re.escape(t["content"]) for t in added) or "(?!)")
        # Most words are ASCII letters, which need no library call if they stay one piece in lower case.
        self.lowers_letters = self.pieces(ascii_letters) == [ascii_letters.lower()]
        if self.pieces("a b") != self.pieces("a") + self.pieces("b"):
            raise ValueError("needs a vocabulary that drops white space")

    def pieces(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def count_piece(self, piece: str) -> int:
        count = self.piece_counts.get(piece)
        if count is None:
            symbols = [*piece[:-1], piece[-1] + self.suffix]
            count = len(symbols) - count_merges(symbols, self.table)
            if len(piece) <= REMEMBERED_LENGTH:
                if len(self.piece_counts) >= REMEMBERED_WORDS:
                    self.piece_counts.clear()
                self.piece_counts[piece] = count
        return count

    def __missing__(self, word: bytes) -> int:
        if self.lowers_letters and word.isalpha():
            count = self.count_piece(word.lower().decode())
        else:
            plain = self.special.split(word.decode("utf-8", "replace"))
            count = len(plain) - 1 + sum(self.count_piece(piece) for part in plain if part for piece in self.pieces(part))
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count


@lru_cache(maxsize=1)
def word_counts(tokenizer_json: str) -> WordCounts:
    """One counter per Python process, kept from task to task."""
    return WordCounts(tokenizer_json)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of a text under the vocabulary file at ``tokenizer_path``.

    The driver reads the file (a few MB) and sends it to the tasks. Special
    tokens' strings inside a text count as one token each; none are added.
    Null and empty texts have none. Texts of any length are counted whole.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    @column_function("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counts = word_counts(tokenizer_json)
        each = (sum(map(counts.__getitem__, (t.as_py() or b"").split())) for t in texts)
        return pa.array(each, pa.int64())

    return count(as_bytes(text))
