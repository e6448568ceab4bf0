"""Whitening of embeddings: uncorrelated components of unit variance, from exact integer statistics.

Entries become fixed-point numbers.  Each task shifts a batch of them to start at zero and
packs every bit of every dimension across rows into 64-bit words.  The number of rows in
which two bits are both set is a popcount of the words' AND, and these counts, weighted by
the bits' values, add up to the exact cross-products of all dimensions.  Spark sums them, so
the driver sees one number per pair of dimensions, centres them as integers and finds the
components.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.session import work_root

#: Fixed-point steps in a unit.
STEPS = 256
#: Fixed-point numbers end here: the sum of squares of larger ones would leave Spark's decimals.
LARGEST = 1 << 40
#: Rows whose bits are packed together.
BATCH_ROWS = 1 << 15


class Components(NamedTuple):
    """Components of the vectors of one length, by falling variance."""

    n: int
    sums: list[int]
    axes: np.ndarray  # (dimensions, components), unit columns
    variances: np.ndarray
    explained: np.ndarray


def fixed_point(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(dimensions, rows, fixed-point matrix) for each length among the usable vectors of an Arrow list array."""
    entries = pc.cast(vectors.flatten(), pa.float64()).to_numpy(zero_copy_only=False)  # null entries are NaN
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(entries))])
    usable = (sizes > 0) & (bad[starts + sizes] == bad[starts])
    for dims in np.unique(sizes[usable]).tolist():
        rows = np.flatnonzero(usable & (sizes == dims))
        values = np.floor(entries[starts[rows][:, None] + np.arange(dims)] * STEPS)
        yield dims, rows, np.clip(values, -LARGEST, LARGEST).astype(np.int64)


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact products of all pairs of columns, summed over the rows, as Python integers."""
    low = x.min(axis=0)
    shifted = (x - low).astype(np.uint64)
    bits = [int(m).bit_length() for m in shifted.max(axis=0)]
    column = np.repeat(np.arange(len(bits)), bits)
    bit = np.concatenate([np.arange(b) for b in bits] + [[]]).astype(np.uint64)
    flags = np.zeros((len(bit), -(-len(x) // 64) * 64), bool)
    for p, (c, b) in enumerate(zip(column, bit)):
        flags[p, :len(x)] = shifted[:, c] >> b & np.uint64(1)
    planes = np.packbits(flags, axis=1).view(np.uint64)
    both = np.zeros((len(bit), len(bit)), np.int64)
    for p in range(len(bit)):
        both[p, p:] = both[p:, p] = np.bitwise_count(planes[p:] & planes[p]).sum(axis=1, dtype=np.int64)
    exact = np.int64 if 2 * max(bits) + len(x).bit_length() < 62 else object  # Python's own integers for wide columns
    weights = np.zeros((len(bits), len(bit)), exact)
    weights[column, np.arange(len(bit))] = [1 << int(b) for b in bit]
    products = (weights @ both.astype(exact) @ weights.T).astype(object)
    sums = (weights @ both.diagonal().astype(exact)).astype(object)
    low = low.astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)


def pair_sums(vectors: DataFrame) -> DataFrame:
    """(dims, i, j, total): cross-products over all rows of the fixed-point vectors in the binary column ``x``.

    A last column of ones joins each vector, so its products are the sums, and the number of rows.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = pc.binary_length(batch.column(0)).to_numpy() // 8
            for size in np.unique(sizes).tolist():
                rows = batch.column(0).filter(pa.array(sizes == size))
                x = np.frombuffer(b"".join(rows.to_pylist()), "<i8").reshape(-1, size)
                for a in range(0, len(x), BATCH_ROWS):
                    part = x[a:a + BATCH_ROWS]
                    products = cross_products(np.concatenate([part, np.ones((len(part), 1), np.int64)], axis=1))
                    totals[size] = totals.get(size, 0) + products
        for size, products in totals.items():
            i, j = np.triu_indices(size + 1)
            yield pa.RecordBatch.from_pydict({
                "dims": pa.array(np.full(len(i), size, np.int32)), "i": pa.array(i.astype(np.int32)), "j": pa.array(j.astype(np.int32)),
                "total": pa.array([Decimal(int(v)) for v in products[i, j]], pa.decimal128(38, 0))})

    return (vectors.select("x").mapInArrow(task, "dims int, i int, j int, total decimal(38,0)")
            .groupBy("dims", "i", "j").agg(F.sum("total").alias("total")))


def find_components(totals: pa.Table, count: int) -> dict[int, Components]:
    """The first ``count`` components for each vector length in the result of ``pair_sums``."""
    out = {}
    for dims in pc.unique(totals["dims"]).to_pylist():
        part = totals.filter(pc.equal(totals["dims"], dims))
        i, j = part["i"].to_numpy(), part["j"].to_numpy()
        products = np.zeros((dims + 1, dims + 1), object)
        products[i, j] = products[j, i] = [int(v) for v in part["total"].to_pylist()]
        n, sums = products[-1, -1], products[-1, :-1]
        centred = n * products[:-1, :-1] - np.outer(sums, sums)
        covariance = np.array([[v / (n * n) for v in row] for row in centred], float)
        variances, axes = np.linalg.eigh(covariance)
        variances, axes = variances[::-1][:count], axes[:, ::-1][:, :count]
        trace = sum(centred.diagonal()) / (n * n)
        variances = np.where(variances > trace * dims * 1e-15, variances, 0.0)
        out[dims] = Components(n, sums.tolist(), axes, variances, variances / trace if trace else variances)
    return out


def project(x: np.ndarray, found: Components) -> np.ndarray:
    """Whitened components of fixed-point vectors; NaN for a component without variance."""
    n, sums = found.n, np.array(found.sums, object)
    whole = np.array([s // n for s in sums], np.int64)  # the mean in two parts keeps all digits of large entries
    rest = np.array([s % n / n for s in sums], float)
    with np.errstate(divide="ignore", invalid="ignore"):
        scale = np.where(found.variances > 0, 1 / np.sqrt(found.variances), np.nan)
    return ((x - whole) - rest) @ found.axes * scale


def deviations(x: np.ndarray, found: Components) -> list[int | None]:
    """The sum of (n * x - sum) ** 2 over the dimensions of each row, exactly; None where it passes a long."""
    most = found.n * int(np.abs(x).max(initial=0)) + max(map(abs, found.sums))
    exact = np.int64 if x.shape[1] * most * most < 1 << 63 else object
    gaps = found.n * x.astype(exact) - np.array(found.sums, exact)
    return [int(v) if v < 1 << 63 else None for v in (gaps * gaps).sum(axis=1)]


def identity_errors(fit: DataFrame, models: dict[int, Components]) -> dict[int, float]:
    """For each vector length, how far the whitened rows' covariance is from the identity, measured over ``fit``."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column(0)).to_numpy() // 8
            for size in np.unique(sizes).tolist():
                rows = batch.column(0).filter(pa.array(sizes == size))
                y = project(np.frombuffer(b"".join(rows.to_pylist()), "<i8").reshape(-1, size), models[size])
                y = np.concatenate([y, np.ones((len(y), 1))], axis=1)
                i, j = np.indices((y.shape[1],) * 2).reshape(2, -1)
                yield pa.RecordBatch.from_pydict({
                    "dims": pa.array(np.full(len(i), size, np.int32)), "i": pa.array(i.astype(np.int32)),
                    "j": pa.array(j.astype(np.int32)), "total": (y.T @ y).ravel()})

    sums: dict[int, np.ndarray] = {}
    for row in fit.mapInArrow(task, "dims int, i int, j int, total double").groupBy("dims", "i", "j").agg(F.sum("total")).collect():
        size = len(models[row[0]].variances) + 1
        sums.setdefault(row[0], np.zeros((size, size)))[row[1], row[2]] = row[3]
    out = {}
    for dims, total in sums.items():
        mean = total[:-1, -1] / total[-1, -1]
        error = np.abs(total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean) - np.eye(len(mean)))
        out[dims] = float(np.nanmax(error, initial=0.0))
    return out


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component: id, component, n, deviation, whitened, explained, identity_error.

    Entries count as ``floor(256 * entry)``, at most 2 ** 40 either way.  Null vectors and those
    with null or non-finite entries take no part.  The statistics count each different vector
    once (``n`` of them), while every usable row is returned, repeated ones and those without an
    id included.  Vectors of different length have components of their own, an empty vector has
    none.  ``whitened`` is null for a component without variance, ``deviation`` (the squared
    distance from the mean, times n * n) where it passes a long.
    """
    work_root(vectors.sparkSession)  # names the checkpoint folder
    chosen = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, x in fixed_point(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x.astype("<i8")], pa.binary())], ["x"])

    fit = chosen.select("vector").mapInArrow(pack, "x binary").distinct().checkpoint()
    models = find_components(pair_sums(fit).toArrow(), components)
    errors = identity_errors(fit, models)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, rows, x in fixed_point(batch.column(1)):
                found = models[dims]
                k = len(found.variances)
                y = project(x, found).ravel()
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.repeat(rows, k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(y), found.n)), pa.array(deviations(x, found), pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), k))),
                    pa.array(y, mask=np.isnan(y)), pa.array(np.tile(found.explained, len(x))), pa.array(np.full(len(y), errors[dims]))],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(apply, f"id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, "
                             "identity_error double").withColumnRenamed("id", id_col)
