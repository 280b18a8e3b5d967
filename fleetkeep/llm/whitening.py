"""Whitening of embeddings: unit variance along every principal component.

Entries are scaled to whole numbers, so the covariance is exact.  A task packs the bits
of each dimension across thousands of rows into 64-bit words: one row of words per
dimension and bit.  The bits that two such rows share, counted and weighted by their
places, add up to the cross-products of whole numbers.  They are centred as whole
numbers too, and become fractions only for the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkeep.sources.tables import read_table

SCALE = 64
OFFSET = 1_000_000
MAX_COMPONENTS = 32
#: Rows whose bits are packed together.
PACK_ROWS = 8192
#: Scaled entries must stay below this to be whole numbers in double precision.
LARGEST = float(1 << 52)


@dataclass(frozen=True)
class Whitening:
    """Exact moments of a table of vectors and the projections that whiten it.

    ``sums`` are per dimension; ``centre`` is each mean rounded down and ``rest`` the
    remaining fraction.  Row ``k`` of ``axes`` is component ``k + 1`` divided by the root
    of its variance, and ``explained`` is its share of the total variance.
    """

    n: int
    sums: tuple[int, ...]
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    explained: np.ndarray


def scaled(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The usable vectors of an Arrow array by length: their places and whole-number entries.

    A vector is usable if it has entries, none of them null, non-finite or too large.
    """
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]).tolist():
        at = np.flatnonzero(lengths == length)
        entries = pc.list_flatten(vectors.take(pa.array(at))).cast(pa.float64()).to_numpy(zero_copy_only=False)
        x = np.floor(entries.reshape(-1, length) * SCALE)
        good = (np.abs(x) < LARGEST).all(axis=1)  # false for NaN, which null entries become
        yield at[good], x[good].astype(np.int64) + OFFSET


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of ``x`` of the products of every two columns, as Python integers."""
    n, width = x.shape
    low = x.min(axis=0)
    shifted = (x - low).astype(np.uint64)
    depth = max(int(shifted.max()).bit_length(), 1)
    # One row of bits for each dimension and place, filled up to whole 64-bit words.
    bits = np.zeros((width, depth, -(-n // 64) * 64), bool)
    for place in range(depth):
        bits[:, place, :n] = (shifted.T >> np.uint64(place)) & np.uint64(1)
    planes = np.packbits(bits.reshape(width * depth, -1), axis=1).view(np.uint64)
    shared = np.zeros((width * depth, width * depth), np.int64)
    for i, plane in enumerate(planes):
        shared[i, i:] = np.bitwise_count(planes[i:] & plane).sum(axis=1, dtype=np.int64)
    shared = np.maximum(shared, shared.T).reshape(width, depth, width, depth)
    # Weights of up to 2**places do not fit 64 bits when entries spread widely.
    kind = np.int64 if 2 * depth + n.bit_length() < 62 else object
    weights = np.array([1 << place for place in range(depth)], kind)
    inner = (shared.astype(kind) * weights).sum(axis=3)
    products = (inner * weights[:, None]).sum(axis=1).astype(object)
    # (y + low_i)(z + low_j) = y z + low_i z + low_j y + low_i low_j
    low, sums = low.astype(object), shifted.astype(object).sum(axis=0) if depth > 40 else shifted.sum(axis=0).astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)


MOMENTS = "width int, i int, j int, total decimal(38,0)"


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cross-products for each vector length seen by a task, with a last entry of 1 added to every vector."""
    waiting: dict[int, list[np.ndarray]] = {}
    totals: dict[int, np.ndarray] = {}

    def add(width: int) -> None:
        x = np.concatenate(waiting.pop(width))
        total = totals.setdefault(width, np.zeros((width + 1, width + 1), object))
        total += cross_products(np.hstack([x, np.ones((len(x), 1), np.int64)]))

    for batch in batches:
        for _, x in scaled(batch.column(0)):
            if not len(x):
                continue
            width = x.shape[1]
            waiting.setdefault(width, []).append(x)
            if sum(map(len, waiting[width])) >= PACK_ROWS:
                add(width)
    for width in list(waiting):
        add(width)
    for width, total in totals.items():
        i, j = np.triu_indices(width + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(i), width), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()),
             pa.array(total[i, j].tolist(), pa.decimal128(38, 0))], ["width", "i", "j", "total"])


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = MAX_COMPONENTS) -> Whitening | None:
    """Learn the whitening of all usable vectors of a column.

    Vectors of the most frequent length count (the greater one of a tie); others, and
    those with null, non-finite or too large entries, are left out.  Directions without
    any variance have no component.  Returns None if there is no usable vector.
    """
    moments = vectors.select(column).mapInArrow(_moments, MOMENTS).groupBy("width", "i", "j").agg(F.sum("total").alias("total"))
    # The entry of 1 makes the last cross-products the sums and the row count.
    counts = moments.where("i = width AND j = width").orderBy(F.desc("total"), F.desc("width")).select("width", "total")
    # What reaches the driver is as long as the square of a vector's length, whatever the number of rows.
    rows = moments.join(counts.limit(1).select("width"), "width").collect()
    if not rows:
        return None
    width = rows[0].width
    total = np.zeros((width + 1, width + 1), object)
    for row in rows:
        total[row.i, row.j] = total[row.j, row.i] = int(row.total)
    n, sums = total[-1, -1], total[-1, :-1]
    centred = n * total[:-1, :-1] - np.outer(sums, sums)
    covariance = np.array([[entry / (n * n) for entry in row] for row in centred])
    values, axes = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-values)[:components] if values[k] > max(values[-1], 0) * width * np.finfo(float).eps]
    values, axes = values[order], axes.T[order]
    # Eigenvectors may point either way; the largest entry of each is made positive, so reruns agree.
    flip = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)]) if len(axes) else np.ones(0)
    centre = np.array([s // n for s in sums], np.int64)
    rest = np.array([(s % n) / n for s in sums])
    trace = sum(centred[k, k] for k in range(width)) / (n * n)
    return Whitening(int(n), tuple(map(int, sums)), centre, rest, axes * (flip / np.sqrt(values))[:, None], values / trace if trace else values)


def whiten(vector: Column, model: Whitening) -> Column:
    """A vector's squared distance from the mean times n squared, exact, and its whitened components.

    Null for a vector that is not usable or has another length than those fitted on.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("struct<deviation: decimal(38,0), whitened: array<double>>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        size = len(model.axes)
        for batch in batches:
            found, deviations, whitened = np.zeros(len(batch), bool), [None] * len(batch), np.zeros((len(batch), size))
            for at, x in scaled(batch):
                if x.shape[1] == len(model.sums) and len(x):
                    found[at], whitened[at] = True, ((x - model.centre) - model.rest) @ model.axes.T
                    for row, deviation in zip(at.tolist(), _deviations(x, model)):
                        deviations[row] = deviation
            ends = pa.array(np.arange(len(batch) + 1) * size, pa.int32())
            yield pa.StructArray.from_arrays(
                [pa.array(deviations, pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, pa.array(whitened.ravel()))],
                ["deviation", "whitened"], mask=pa.array(~found))

    return project(vector)


def _deviations(x: np.ndarray, model: Whitening) -> list[int]:
    """Sum over dimensions of (n x - S) squared, for every row.

    With d = x - centre and r = S - n centre it is n^2 sum(d^2) - 2 n sum(d r) + sum(r^2).
    """
    d = x - model.centre
    r = [s - model.n * c for s, c in zip(model.sums, model.centre.tolist())]
    if int(np.abs(d).max()).bit_length() + max(model.n.bit_length(), int(np.abs(d).max()).bit_length()) + len(r).bit_length() > 62:
        d = d.astype(object)
    squares, mixed = (d * d).sum(axis=1).tolist(), (d * np.array(r, d.dtype)).sum(axis=1).tolist()
    n, fixed = model.n, sum(v * v for v in r)
    return [n * n * s - 2 * n * m + fixed for s, m in zip(squares, mixed)]


def _second_moments(size: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = batch.column(0).drop_null()
            if len(rows):
                values = pc.list_flatten(rows).to_numpy(zero_copy_only=False).reshape(-1, size)
                values = np.hstack([values, np.ones((len(values), 1))])
                total += values.T @ values
        i, j = np.triu_indices(size + 1)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "total"])

    return add


def identity_error(whitened: DataFrame, column: str, size: int) -> float:
    """How far the covariance of whitened vectors is from the identity, by its worst entry."""
    sums = (whitened.select(column).mapInArrow(_second_moments(size), "i int, j int, total double")
            .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())
    total = np.zeros((size + 1, size + 1))
    for row in sums:
        total[row.i, row.j] = total[row.j, row.i] = row.total
    mean = total[-1, :-1] / total[-1, -1]
    return float(np.abs(total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean) - np.eye(size)).max())


RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding of a folder of tables along its first components, one row each.

    ``deviation`` is null where it exceeds a long.  Rows of a repeated ``vec_id`` are all
    returned.  Tables without a usable vector or without any variance give no rows.
    """
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors)
    if model is None or not len(model.axes):
        return spark.createDataFrame([], RESULT)
    found = vectors.select("vec_id", whiten(F.col("embedding"), model).alias("found")).where("found IS NOT NULL").select("vec_id", "found.*")
    error = identity_error(found, "whitened", len(model.axes))
    shares = F.array(*(F.lit(float(share)) for share in model.explained))
    return (found.select("vec_id", F.expr("try_cast(deviation AS long)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
