"""Whitening of embeddings: uncorrelated components of unit variance, largest first.

Vectors are taken in steps of 1/64, so that sums are whole numbers and do not depend on the
order in which Spark adds them.  One pass sums each dimension and a second one multiplies
the centred vectors; the driver receives one number per pair of dimensions.  The leading
eigenvectors of that covariance come from spectrum slicing (``spectrum.py``).  A third pass
measures how far the covariance of the whitened vectors is from the identity.

Defined results: vectors that are null, or hold a null or non-finite entry, give no rows, and
neither do vectors whose length is not the commonest one (the greater length if several are).
Repeated vectors count each time.  There are fewer components where the vectors span fewer
directions, and none for an empty table or where all vectors are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .spectrum import leading_eigenpairs

COMPONENTS = 32
STEPS = 64
OFFSET = 1_000_000
_X = "_x"


@dataclass
class Whitening:
    """What the fit list says: its size, sums per dimension and leading eigenpairs."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n times the distance of each entry from its mean, as whole numbers."""
        return x * self.n - self.sums

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x) / self.n @ (self.vectors.T / np.sqrt(self.eigenvalues))


def whole_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is complete, with its entries as whole numbers in ``_x``."""
    entries = F.col(column).cast("array<double>")
    finite = F.forall(entries, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) != float("inf")))
    rows = rows.where(entries.isNotNull() & finite)
    commonest = rows.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return (rows.where(F.size(column) == (commonest["size"] if commonest else 0))
            .withColumn(_X, F.transform(entries, lambda e: F.floor(e * STEPS) + OFFSET)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of what ``measure`` gives for a block of them, entry by entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_matrix(batch.column(0))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    parts = rows.select(_X).mapInArrow(run, f"place long, value {kind}")
    found = parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toPandas()
    return found["value"].to_numpy()


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on all rows of ``whole_vectors``."""
    sums = _summed(rows, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if len(sums) < 2:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    n, sums = int(sums[-1]), sums[:-1]
    near_mean = np.rint(sums / n).astype(np.int64)
    rest = (sums - n * near_mean) / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - near_mean).astype(float)
        return centred.T @ centred

    covariance = _summed(rows, products, "double").reshape(len(sums), -1) / n - np.outer(rest, rest)
    values, vectors = leading_eigenpairs(covariance, components)
    model = Whitening(n, sums, values, vectors, values / max(np.trace(covariance), np.finfo(float).tiny))
    if len(values):
        spread = _summed(rows, lambda x: model.project(x).T @ model.project(x), "double").reshape(len(values), -1) / n
        model.identity_error = float(np.abs(spread - np.eye(len(values))).max())
    return model


def with_components(rows: DataFrame, model: Whitening, keep: list[str]) -> DataFrame:
    """A row per vector and component: the columns ``keep``, then the results.

    ``deviation`` is null where it does not fit a long.  A kept column with the name of a
    result is replaced by it.
    """
    results = "component integer, n long, deviation long, whitened double, explained double, identity_error double"
    keep = [c for c in keep if c not in [r.split()[0] for r in results.split(", ")]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.eigenvalues)
        for batch in batches:
            if not k or not batch.num_rows:
                continue
            x = _matrix(batch.column(0))
            apart = model.deviations(x)
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
            deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
            rows = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays(
                [*(c.take(rows) for c in batch.columns[1:]), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(rows), model.n)), deviation.take(rows), pa.array(model.project(x).ravel()),
                 pa.array(np.tile(model.explained, len(x))), pa.array(np.full(len(rows), model.identity_error))],
                names=[*batch.schema.names[1:], *(r.split()[0] for r in results.split(", "))])

    schema = rows.select(*keep).schema
    for result in results.split(", "):
        schema = schema.add(*result.split())
    return rows.select(_X, *keep).mapInArrow(run, schema)


def embedding_whitening_job(spark, data_dir):
    """The first 32 whitened components of every complete embedding."""
    rows = whole_vectors(read_table(spark, data_dir, "embeddings"))
    return with_components(rows, fit_whitening(rows), ["vec_id"])
