import random
from collections import Counter

import pytest

from tillroll.llm.spelling import spelling_variants


def edits(word, letters):
    """All words one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return (
        {a + b[1:] for a, b in cuts if b}
        | {a + c + b[1:] for a, b in cuts if b for c in letters}
        | {a + c + b for a, b in cuts for c in letters}
    ) - {word}


def expected(words, least_length, least_count, dominance, letters):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= least_length and n >= least_count}
    near = {w: edits(w, letters) & counts.keys() for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= dominance * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("block_words", [20_000, 3])
def test_equals_comparing_all_words(spark, block_words):
    rng = random.Random(3)
    base = ["".join(rng.choices("abé", k=rng.randint(3, 8))) for _ in range(60)]
    words = [w for w in base for _ in range(rng.choice([1, 2, 3, 9, 30, 200]))]
    rng.shuffle(words)
    docs = [(i, " ".join(words[i::40])) for i in range(40)]
    found = spelling_variants(
        spark.createDataFrame(docs, "doc_id long, text string"), least_length=3, least_count=2, dominance=3, block_words=block_words
    )
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected(words, 3, 2, 3, "abé")


def test_odd_texts(spark):
    rows = [(None, "Receive receive RECEIVE, receive;receive recieve", "x"), (1, None, "y"), (1, "", None), (2, "receivé " * 2 + "字receive", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    found = {r["word"]: r.asDict() for r in spelling_variants(docs, least_count=1).collect()}
    assert {w: r["n"] for w, r in found.items()} == {"receive": 6, "recieve": 1, "receivé": 2}
    assert found["receivé"]["n_near"] == 1 and found["receivé"]["form"] is None  # 6 is not 5 times 2
    assert found["recieve"]["n_near"] == 0  # two letters are replaced
    assert spelling_variants(docs.limit(0)).count() == 0


def test_very_long_word_and_chain(spark):
    long = "x" * 30_000
    text = " ".join([long] * 6 + ["abcdefg"] * 125 + ["abcdef"] * 25 + ["abcdf"] + ["bcdef"] * 5)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = {r["word"]: (r["form"], r["root"]) for r in spelling_variants(docs, least_length=5).collect()}
    assert found == {long: (None, long), "abcdefg": (None, "abcdefg"), "abcdef": ("abcdefg", "abcdefg"), "bcdef": ("abcdef", "abcdefg")}
