"""Small made-up document tables."""

from __future__ import annotations

PROSE = "the river runs past the old mill and over the weir to the sea where boats wait for the morning tide"


def documents(spark, texts, **extra):
    """Documents numbered from 0, with columns whose names clash with those that operators add."""
    rows = [(i, text, "en", f"s{i % 2}", None if text is None else len(text), 7.0, "x") for i, text in enumerate(texts)]
    names = "doc_id long, text string, lang string, source string, n_chars long, score double, kept string"
    return spark.createDataFrame(rows, names)


ODD_TEXTS = [None, "", " \t\n\r ", "word", PROSE, PROSE, PROSE.upper(), "é" * 30, "\n\n", "long " * 60_000]
