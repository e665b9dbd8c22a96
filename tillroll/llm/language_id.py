"""Language identification by error-correcting output codes over character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.shipping import column_function
from tillroll.llm.texts import as_bytes, uniform_hash

#: N-grams of 1 to so many bytes are hashed into so many features.
LONGEST = 4
FEATURES = 1 << 12
#: Bytes of a text counted at a time, to bound memory on very long texts.
PIECE = 1 << 18
#: The fewest bits of a codeword; more languages get longer ones.
LEAST_BITS = 15
#: Training reads at most so many documents a language, and so many in all.
DOCUMENTS_PER_LANGUAGE = 300
DOCUMENTS = 6000
#: A result is ambiguous if the second codeword is less than this much further away than the nearest.
AMBIGUOUS = 0.1
UNDETERMINED = "und"

#: Bytes of lower-cased text: ASCII letters and non-ASCII bytes as they are, the rest as a space.
LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def ngram_features(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed n-grams in a lower-cased text, as a unit vector; zeros without letters."""
    words = b" ".join([b"", *text.translate(LETTERS).split(), b""])
    counts = np.zeros(FEATURES)
    for start in range(0, len(words), PIECE):
        letters = np.frombuffer(words[start : start + PIECE + LONGEST - 1], np.uint8).astype(np.uint32)
        hashes = np.zeros(len(letters), np.uint32)
        for n in range(min(LONGEST, len(letters))):
            hashes = (hashes[: len(letters) - n] * np.uint32(31) + letters[n:] + np.uint32(n)) * np.uint32(2654435761)
            counts += np.bincount((hashes[:PIECE] >> np.uint32(20)), minlength=FEATURES)
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32) if words.strip() else counts.astype(np.float32)


def codewords(n_languages: int, rng: np.random.Generator) -> np.ndarray:
    """A row of -1 and 1 per language; of many random draws, the one whose nearest rows are furthest apart."""
    bits = max(LEAST_BITS, 4 * int(np.ceil(np.log2(max(2, n_languages)))))
    best, apart = None, -1
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], (n_languages, bits))
        useful = bool((np.abs(code.sum(axis=0)) < n_languages).all()) or n_languages == 1
        distance = (bits - code @ code.T) / 2 + bits * np.eye(n_languages)
        if (score := distance.min() + useful) > apart:
            best, apart = code, score
    return best


@dataclass
class LanguageModel:
    """Languages, their codewords, and a linear classifier for each bit of them."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """Logistic loss of every codeword, averaged over its bits, for each row of features.

        A bit whose classifier is unsure costs every language alike, so sure
        bits outweigh it and correct its errors.
        """
        margins = features @ self.weights + self.bias
        return np.logaddexp(0, -margins[:, None, :] * self.code[None]).mean(axis=2)


def fit_bits(features: np.ndarray, targets: np.ndarray, steps: int = 300, penalty: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regressions for all columns of ``targets`` (-1 or 1) at once, by Adam on the whole sample."""
    weights, bias = np.zeros((features.shape[1], targets.shape[1]), np.float32), np.zeros(targets.shape[1], np.float32)
    first, second = [np.zeros_like(weights), np.zeros_like(bias)], [np.zeros_like(weights), np.zeros_like(bias)]
    for step in range(1, steps + 1):
        pull = -targets / (1 + np.exp(np.clip(targets * (features @ weights + bias), -30, 30))) / len(features)
        for i, (part, slope) in enumerate(((weights, features.T @ pull + penalty * weights), (bias, pull.sum(axis=0)))):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope**2
            part -= 0.3 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    return weights, bias


def train_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", seed: int = 0) -> LanguageModel:
    """Learn the languages of ``docs`` from a sample of bounded size.

    Each language gives its DOCUMENTS_PER_LANGUAGE documents of lowest key
    hash; beyond DOCUMENTS in all, the most frequent languages and the lowest
    hashes stay. Rows without language or text teach nothing. Besides whole
    texts, the classifiers learn from their first and last words, as short
    texts look.
    """
    named = docs.filter(docs[lang].isNotNull())
    ids = named.select(named[key].alias("key"), named[lang].alias("lang"), uniform_hash(F.lit(seed), named[key]).alias("draw"))
    sizes = ids.groupBy("lang").agg(F.count("*").alias("size")).orderBy(F.desc("size"), "lang").limit(DOCUMENTS)
    # Twice as many as needed pass on average, so no task ranks a whole language.
    few = ids.join(F.broadcast(sizes), "lang").filter(F.col("draw") * F.col("size") < 2 * DOCUMENTS_PER_LANGUAGE)
    ranked = few.drop("size").withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "key")))
    chosen = ranked.filter(F.col("place") <= DOCUMENTS_PER_LANGUAGE).orderBy("place", "draw").limit(DOCUMENTS)

    @column_function("array<binary>")
    def examples(texts: pa.Array) -> pa.Array:
        rows = []
        for content in texts:
            words = content.as_py().split()
            parts = [words, words[:4], words[-1:], words[len(words) // 2 :][:12]]
            rows.append([ngram_features(b" ".join(part)).astype(np.float16).tobytes() for part in parts])
        return pa.array(rows, pa.list_(pa.binary()))

    known = named.filter(named[text].isNotNull())
    sample = known.select(known[key].alias("key"), F.lower(known[text]).alias("text")).join(F.broadcast(chosen), "key")
    rows = sample.select("key", "lang", F.explode(examples(as_bytes(sample["text"]))).alias("features")).collect()
    rows.sort(key=lambda row: (str(row["key"]), row["lang"], bytes(row["features"])))  # sums depend on order
    languages = sorted({row["lang"] for row in rows})
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((FEATURES, 1)), np.zeros(1))
    features = np.frombuffer(b"".join(row["features"] for row in rows), np.float16).reshape(len(rows), -1).astype(np.float32)
    code = codewords(len(languages), np.random.default_rng(seed))
    labels = np.searchsorted(languages, [row["lang"] for row in rows])
    return LanguageModel(languages, code, *fit_bits(features, code[labels].astype(np.float32)))


def identify_language(text: Column, model: LanguageModel) -> Column:
    """A struct: lang, score (0 to 1, how much likelier the nearest codeword is than the others) and ambiguous.

    Texts that are null or have no letter are "und" with score 0, and so are
    all texts if the model has no languages. Whole texts are read.
    """

    @column_function("struct<lang:string,score:double,ambiguous:boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        found = []
        for content in texts:
            if not content.is_valid or not model.languages:
                found.append({"lang": UNDETERMINED, "score": 0.0, "ambiguous": True})
                continue
            loss = model.decode(ngram_features(content.as_py())[None])[0]
            order = np.argsort(loss, kind="stable")
            likelihood = np.exp(-len(model.code[0]) * (loss - loss.min()))
            close = len(order) > 1 and loss[order[1]] - loss[order[0]] < AMBIGUOUS
            found.append(
                {"lang": model.languages[order[0]], "score": float(1 / likelihood.sum()), "ambiguous": bool(close)}
            )
        return pa.array(found, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())]))

    lettered = F.when(text.rlike(r"\p{L}"), F.lower(text))
    return identify(as_bytes(lettered))
