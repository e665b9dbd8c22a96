"""Whiten embeddings: centre them and scale their main directions to unit variance.

The covariance matrix is never formed, since squaring would cost half of the
digits. Blocks of centred rows are reduced to one triangle by QR, the triangle
to two diagonals by Householder reflections, and their singular values and
vectors follow from quotient-difference transforms (dqds and twisted
factorisations). Only triangles, of a size set by the dimensions, leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shipping import column_function, map_batches
from tillroll.llm.texts import stored

MOST_COMPONENTS = 32
#: So many triangles are combined by one task.
FAN_IN = 16
EPS = float(np.finfo(float).eps)


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    bad = lambda x: x.isNull() | x.cast("double").isin(float("nan"), float("inf"), float("-inf"))
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & ~F.exists(vector, bad)


@dataclass
class Whitening:
    """``count`` fitted vectors with their ``sums`` per dimension; directions (as columns) and their variances."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows minus the mean; whole numbers are subtracted before they are rounded."""
        return centre(rows, self.count, self.sums)


def centre(rows: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    return (rows * count - sums) / count if rows.dtype.kind == "i" else rows - sums / count


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(-1, width).astype(np.int64 if values.dtype.kind == "i" else np.float64)


def dimension_sums(vectors: DataFrame, vector: str) -> tuple[int, np.ndarray]:
    """Number of vectors of the most frequent length (the longest of several), and their sums per dimension."""
    entries = vectors.select(F.size(vector).alias("width"), F.posexplode(vector).alias("at", "entry"))
    rows = entries.groupBy("width", "at").agg(F.count("*").alias("n"), F.sum("entry").alias("sum"))
    best = rows.agg(F.max(F.struct("n", "width"))["width"]).scalar()
    found = sorted(rows.filter(F.col("width") == best).select("at", "n", "sum").collect())
    return (found[0][1], np.array([total for _, _, total in found])) if found else (0, np.zeros(0))


def triangle(vectors: DataFrame, vector: str, count: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred vectors, combined in rounds of FAN_IN."""
    width = len(sums)

    def reduced(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for block in blocks:
            r = np.linalg.qr(np.vstack([r, block]), mode="r")
        if len(r):
            full = np.vstack([r, np.zeros((width - len(r), width))])
            yield pa.RecordBatch.from_pydict({"r": [full.tobytes()]})

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(centre(as_matrix(b.column(0), width), count, sums) for b in batches if b.num_rows)

    def of_triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(np.frombuffer(r.as_py()).reshape(-1, width) for b in batches for r in b.column(0))

    found = stored(map_batches(vectors.filter(F.size(vector) == width).select(vector), of_rows, "r binary"), "triangles")
    while (left := found.count()) > FAN_IN:
        found = stored(map_batches(found.repartition(-(-left // FAN_IN)), of_triangles, "r binary"), "triangles")
    blocks = [np.frombuffer(bytes(row[0])).reshape(-1, width) for row in found.collect()]
    return np.linalg.qr(np.vstack([np.zeros((width, width)), *blocks]), mode="r")


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of B, and V, where r = U B V' with orthogonal U and V."""

    def reflector(x: np.ndarray) -> np.ndarray:
        """The unit vector u for which x - 2 u (u'x) has one entry."""
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(u)
        return u / length if length else u

    a, v = r.copy(), np.eye(len(r))
    for k in range(len(a)):
        u = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k + 2 < len(a):
            w = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ w, w)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds transform: the same eigenvalues less ``shift``; None if the shift exceeds the smallest."""
    d, new_q, new_e = q[0] - shift, [], []
    for q_next, e_here in zip(q[1:], e):
        if d < 0:
            return None
        here = d + e_here
        ratio = q_next / here
        new_q.append(here)
        new_e.append(e_here * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, falling, by dqds with shifts from the last two rows."""
    values, blocks = [], [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        while len(q) > 1:
            cut = next((i for i in reversed(range(len(e))) if e[i] <= EPS**2 * (shifted + min(q[i], q[i + 1]))), None)
            if cut is not None:
                blocks.append((q[: cut + 1], e[:cut], shifted))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            first, last = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1]
            product = first * last - q[-2] * e[-1]
            least = 2 * product / (first + last + sqrt((first - last) ** 2 + 4 * q[-2] * e[-1]))
            for part in (1 - 1e-8, 0.9, 0.5, 0.1, 0.0):
                shift = max(0.0, part * least)
                if step := qd_step(q, e, shift):
                    break
            (q, e), shifted = step, shifted + shift
        values.append(shifted + q[0])
    return np.sort(values)[::-1]


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, value: float) -> Iterator[np.ndarray]:
    """Unit vectors close to the eigenvectors of B'B for ``value``, the best twist first.

    With B'B = LDL', the factorisations of LDL' - value from the top and from
    the bottom are joined where the remainder is smallest. The other twists
    give further mixtures of vectors whose values all but coincide.
    """
    n, d, low = len(diagonal), diagonal**2, above / diagonal[:-1]
    tiny = EPS**2 * (d.max() + 1e-300)
    down, up, s, p = np.zeros(n - 1), np.zeros(n - 1), np.zeros(n), np.zeros(n)
    s[0] = -value
    for i in range(n - 1):
        down[i] = d[i] * low[i] / ((s[i] + d[i]) or tiny)
        s[i + 1] = down[i] * low[i] * s[i] - value
    p[-1] = d[-1] - value
    for i in reversed(range(n - 1)):
        ratio = d[i] / ((d[i] * low[i] ** 2 + p[i + 1]) or tiny)
        up[i] = low[i] * ratio
        p[i] = p[i + 1] * ratio - value
    for twist in np.argsort(np.abs(s + p + value), kind="stable"):
        z = np.ones(n)
        z[:twist] = np.cumprod(-down[:twist][::-1])[::-1]
        z[twist + 1 :] = np.cumprod(-up[twist:])
        if np.isfinite(length := np.linalg.norm(z)):
            yield z / length


def right_vectors(diagonal: np.ndarray, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a bidiagonal matrix, falling, with its right singular vectors as columns."""
    size = np.abs(np.append(diagonal, above)).max(initial=0.0)
    diagonal = np.where(np.abs(diagonal) > 1e-20 * size, diagonal, 1e-20 * size or 1.0)
    cuts = np.flatnonzero(np.abs(above) <= EPS * size) + 1
    values, vectors = [], []
    for start, end in zip([0, *cuts], [*cuts, len(diagonal)]):
        a, b, own = diagonal[start:end], above[start : end - 1], []
        for value in squared_singular_values(a, b) if size else np.zeros(end - start):
            close = np.array([z for other, z in own if other - value <= 1e-3 * other]).reshape(-1, end - start)
            best = None
            for z in twisted_vectors(a, b, value) if end - start > 1 else [np.ones(1)]:
                for _ in range(2):
                    z = z - close.T @ (close @ z)
                if best is None or np.linalg.norm(z) > np.linalg.norm(best):
                    best = z
                if np.linalg.norm(best) > 0.1:
                    break
            best = best / np.linalg.norm(best)
            best = best - close.T @ (close @ best)
            own.append((value, best / np.linalg.norm(best)))
        for value, z in own:
            values.append(value)
            vectors.append(np.concatenate([np.zeros(start), z, np.zeros(len(diagonal) - end)]))
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], np.array(vectors)[order].T


def fit_whitening(vectors: DataFrame, vector: str = "embedding", most: int = MOST_COMPONENTS) -> Whitening:
    """The ``most`` directions of largest variance of all usable vectors, with their variances.

    Null and empty vectors, those with a null or non-finite entry and those of
    another length than most vectors are passed over. Directions without
    variance are left out, so repeated rows alone, one row or an empty table
    give none.
    """
    vectors = vectors.filter(usable(vectors[vector]))
    count, sums = dimension_sums(vectors, vector)
    if not count:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    r = triangle(vectors, vector, count, sums)
    diagonal, above, v = bidiagonal(r)
    values, z = right_vectors(diagonal, above)
    real = values[:most] > (10 * len(sums) * EPS) ** 2 * values[0]
    return Whitening(count, sums, (v @ z)[:, :most][:, real], values[:most][real] / count, float((r**2).sum()) / count)


def whiten(vector: Column, fitted: Whitening) -> Column:
    """A vector's coordinates along the fitted directions, each of unit variance; null if it can't be used."""
    width, scaled = len(fitted.sums), fitted.directions / np.sqrt(fitted.variances)
    count, sums = fitted.count, fitted.sums

    @column_function("array<double>")
    def whitened(vectors: pa.Array) -> pa.Array:
        given = np.flatnonzero(vectors.is_valid().to_numpy(zero_copy_only=False))
        out = np.full(len(vectors), None)
        if len(given):
            out[given] = list(centre(as_matrix(vectors.drop_null(), width), count, sums) @ scaled)
        return pa.array(out, pa.list_(pa.float64()))

    return whitened(F.when(usable(vector) & (F.size(vector) == width), vector)) if width else F.lit(None).cast("array<double>")


def identity_error(whitened: DataFrame, vector: str) -> float:
    """Largest absolute entry of the covariance of whitened vectors minus the identity, measured on all of them."""
    count, sums = dimension_sums(whitened, vector)
    if not count:
        return 0.0
    r = triangle(whitened, vector, count, sums)
    return float(np.abs(r.T @ r / count - np.eye(len(sums))).max())
