"""Whitening of embeddings: their main directions, scaled to unit variance.

Every partition follows its own vectors with a ``spectrum`` (each vector changes the eigenvalues and
eigenvectors a little), and the partitions' spectra are merged sixteen at a time. The directions found are
then refined in one more pass over all vectors: their exact covariance in these directions is
summed up, and its own eigenvectors correct them to double precision.

Vectors are first put on a grid of whole numbers, so their count, sums and squared distances from the mean
are exact for any number of rows. What is sent to the workers or comes back has the size of one covariance matrix.

Defined results: vectors that are null or hold null or non-finite entries are left out, and so are those whose
length isn't the most frequent one (of equally frequent ones, the greatest). Directions in which the vectors don't
differ have no unit variance and are left out; a single vector, or only equal ones, have none at all.
Repeated rows count each time. A squared distance beyond a 64-bit number fails the job.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlake.llm.spectrum import Spectrum
from freshlake.session import stored

#: Grid steps for a difference of 1, and the whole number that stands for 0.
GRID, ZERO = 1024, 100_000

COMPONENTS = 8

#: Spectra that one task merges.
_MERGED = 16

#: Share of the whole variance below which a direction counts as having none.
_LEAST_SHARE = 1e-12

_SPECTRUM = "part long, n long, mean array<double>, eigenvalues array<double>, vectors array<double>"


def on_grid(vector: Column) -> Column:
    """A vector of finite numbers as whole numbers."""
    return F.transform(vector, lambda c: F.floor(GRID * c.cast("double")) + ZERO)


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """``rows`` whose ``vector`` is whole, finite and of the most frequent length."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    whole = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite))
    lengths = whole.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(vector) == (lengths[0] if lengths else 0))


@dataclass
class Whitening:
    """``components`` has one unit vector a column, by falling variance; ``sums`` and ``n`` give the exact mean."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    whole_variance: float

    def centred(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors (one a row) less the mean, and their exact squared distances from it times n squared."""
        away = self.n * x - self.sums
        real = away.astype(float)
        if len(real) and max(np.abs(self.n * x.astype(float)).max(), (real * real).sum(axis=1).max()) > 9.2e18:
            raise OverflowError("the squared distances of these vectors from their mean exceed 64 bits")
        return real / self.n, (away * away).sum(axis=1)

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened values of vectors, one a row."""
        return self.centred(x)[0] @ self.components / np.sqrt(self.variances)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The vectors of each batch, one a row, from the column ``x``."""
    for batch in batches:
        if len(batch):
            yield batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _row(part: int, s: Spectrum) -> pa.RecordBatch:
    arrays = [pa.array([list(a)]) for a in (s.mean, s.values, s.vectors.ravel())]
    return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([s.n]), *arrays], ["part", "n", "mean", "eigenvalues", "vectors"])


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spectrum of a partition."""
    spectrum = None
    for rows in _vectors(batches):
        spectrum = spectrum or Spectrum.empty(rows.shape[1])
        for x in rows.astype(float):
            spectrum.add(x)
    if spectrum:
        yield _row(0, spectrum)


def _merge(rows: pa.Table) -> pa.Table:
    parts = rows.sort_by("part").to_pylist()
    found = [Spectrum(r["n"], np.array(r["mean"]), np.array(r["eigenvalues"]), np.array(r["vectors"]).reshape(len(r["mean"]), -1)) for r in parts]
    for other in found[1:]:
        found[0].merge(other)
    return pa.Table.from_batches([_row(parts[0]["part"] // _MERGED, found[0])])


def _directions(points: DataFrame) -> np.ndarray:
    """Eigenvectors of all points' covariance, from the spectra of their partitions."""
    spectra = points.select("x").mapInArrow(_follow, _SPECTRUM).withColumn("part", F.monotonically_increasing_id())
    # Partition numbers are the upper bits of these ids.
    spectra = stored(spectra.withColumn("part", F.shiftright("part", 33)), "spectra")
    while spectra.count() > 1:
        spectra = stored(spectra.groupBy(F.expr(f"part div {_MERGED}").alias("group")).applyInArrow(_merge, _SPECTRUM), "spectra")
    last = spectra.first()
    return np.array(last.vectors).reshape(len(last.mean), -1)


def _products(points: DataFrame, turned, size: int) -> np.ndarray:
    """Sum over all points of y y^T, where ``turned`` gives the ``size`` values y of each point."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for x in _vectors(batches):
            y = turned(x)
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])

    cells = points.select("x").mapInArrow(summed, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros(size * size)
    for cell, value in cells.collect():  # as many as a covariance matrix has
        out[cell] = value
    return out.reshape(size, size)


def fit_whitening(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The main directions of ``points`` (stored, with the whole-number vectors ``x`` of one length); None if
    there are no points."""
    first = points.select(F.size("x")).first()
    if first is None:
        return None
    size = first[0]
    n, *sums = points.agg(F.count("*"), *[F.sum(F.get("x", F.lit(i))) for i in range(size)]).first()
    found = _directions(points)
    mean = Whitening(n, np.array(sums, np.int64), np.eye(size), np.ones(size), 0.0)
    inner = _products(points, lambda x: mean.centred(x)[0] @ found, size) / n
    variances, turn = np.linalg.eigh(inner)
    whole = float(np.trace(inner))
    best = [i for i in np.argsort(-variances)[:components] if variances[i] > _LEAST_SHARE * whole]
    vectors = found @ turn[:, best]
    vectors /= np.linalg.norm(vectors, axis=0)
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(best))])  # the greatest entry is positive
    return Whitening(n, mean.sums, vectors, variances[best], whole)


def whiten(rows: DataFrame, key: str, vector: str, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: the ``key``; ``component`` from 1 by falling variance; ``n``,
    the number of vectors; ``deviation``, the squared distance from the mean on the grid times n squared; the
    ``whitened`` value; ``explained``, the component's share of the whole variance; and ``identity_error``, how far
    the covariance of all whitened values is from the identity."""
    points = stored(usable_vectors(rows.select(key, vector), vector).select(F.col(key).alias("key"), on_grid(F.col(vector)).alias("x")), "vectors-on-grid")
    model = fit_whitening(points, components)
    kind = rows.schema[key].dataType.simpleString()
    schema = f"key {kind}, deviation long, whitened array<double>"
    size = 0 if model is None else len(model.variances)
    error = 0.0
    if size:
        error = float(np.abs(_products(points, model.apply, size) / model.n - np.eye(size)).max())

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in _vectors([batch]) if size else ():
                values = pa.FixedSizeListArray.from_arrays(pa.array(model.apply(x).ravel()), size).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(model.centred(x)[1]), values], ["key", "deviation", "whitened"])

    shares = F.array(*[F.lit(float(v / model.whole_variance)) for v in model.variances]) if size else F.array().cast("array<double>")
    out = points.mapInArrow(applied, schema).select("key", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return out.select(F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation",
                      "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened values of all vectors of the ``embeddings`` table."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id", "embedding")
