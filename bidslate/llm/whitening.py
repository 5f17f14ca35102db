"""PCA whitening: project embeddings onto their principal components and scale each component to unit variance.

Spark sums the vectors and then their centred outer products, so the driver only collects one value per pair of
dimensions. `spectral` eigendecomposes that covariance, and the projection matrix is broadcast to transform the rows.
"""

from __future__ import annotations

import io
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidslate.llm.batches import Batches, map_batches, ship_package, slice_batches
from bidslate.llm.spectral import eigenpairs
from bidslate.llm.tables import temporary_tables
from bidslate.operators.relational import aggregate
from bidslate.sources.files import Files

MAX_DIMENSIONS = 4096

# Treat entries of this magnitude or more as infinite, since sums of their squares could overflow.
_IS_FINITE = "coalesce(forall(vector, entry -> abs(double(entry)) < 1e60), FALSE)"


@dataclass(frozen=True)
class WhiteningModel:
    """The leading principal components of `count` distinct vectors, whose element-wise totals are `sums`.

    Attributes:
        components: Unit eigenvectors of the covariance matrix as columns, in descending eigenvalue order.
        variances: Their eigenvalues. `total_variance` is the sum of all eigenvalues, including discarded ones.
        identity_error: The maximum absolute difference between the covariance of the whitened vectors and the identity
            matrix, measured on all training vectors.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @classmethod
    def fit(cls, df: DataFrame, component_count: int) -> WhiteningModel:
        """Fit up to `component_count` components to the `vector` column, using the population covariance.

        Vectors are deduplicated so that repeats do not bias the components. A vector is excluded if it is null or
        empty, contains a null or non-finite entry, or does not have the most common length (ties go to the longer).
        Zero-variance directions cannot be scaled, so there may be fewer components, and none for fewer than two
        distinct vectors. Components with equal eigenvalues form an arbitrary orthonormal basis of their eigenspace.
        Other columns are ignored, and integer sums are exact as long as they fit in 64 bits.
        """
        if component_count < 1:
            raise ValueError("at least one component is needed")
        with temporary_tables(df.sparkSession) as materialize:
            distinct_df = materialize(
                df.select("vector")
                .filter(f"size(vector) > 0 AND {_IS_FINITE}")
                .distinct()
            )
            width_counts_df = aggregate(
                distinct_df, ["size(vector) AS width"], "count(*) AS vectors"
            )
            count, width = width_counts_df.selectExpr(
                "max(struct(vectors, width))"
            ).first()[0] or (0, 0)
            if width > MAX_DIMENSIONS:
                raise ValueError(
                    f"the covariance is held in memory, so vectors have at most {MAX_DIMENSIONS} entries"
                )
            training_df = distinct_df.filter(f"size(vector) = {width}")
            sums = _sum_by_position(training_df)
            mean = sums / max(count, 1)
            covariance = _compute_covariance(training_df, mean, count)
            pairs = list(islice(eigenpairs(covariance), component_count))
            variances = np.array([variance for variance, _ in pairs])
            components = (
                np.array([vector for _, vector in pairs]).reshape(len(pairs), width).T
            )
            whitened_df = _project_vectors(
                training_df, mean, components / np.sqrt(variances), "vector"
            )
            errors = np.abs(
                _compute_covariance(whitened_df, np.zeros(len(pairs)), count)
                - np.eye(len(pairs))
            )
        return cls(
            count,
            sums,
            components,
            variances,
            float(np.trace(covariance)),
            float(errors.max(initial=0)),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a NumPy archive for reuse on new vectors. Raises `FileExistsError` if `path` exists."""
        files, buffer = Files(spark, path), io.BytesIO()
        if files.exists(path):
            raise FileExistsError(path)
        np.savez(buffer, **vars(self))
        files.write_bytes(path, buffer.getvalue())

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> WhiteningModel:
        """Load a saved model, which is bit-for-bit identical to the fitted one."""
        with np.load(io.BytesIO(Files(spark, path).read_bytes(path))) as fields:
            return cls(
                **{
                    name: value if value.ndim else value.item()
                    for name, value in fields.items()
                }
            )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    @property
    def applies(self) -> str:
        """A SQL predicate that is true if a row's `vector` can be whitened."""
        return f"(size(vector) = {len(self.sums)} AND {_IS_FINITE})"

    def transform(self, df: DataFrame, into: str = "whitened") -> DataFrame:
        """Add the whitened `vector` as the array column `into`, which is null if the vector cannot be whitened.

        An existing column named `into` is replaced, and other columns are unchanged. Empty input returns no rows.
        """
        valid_vector_expr = f"IF({self.applies}, vector, NULL)"
        return _project_vectors(
            df,
            self.sums / max(self.count, 1),
            self.components / np.sqrt(self.variances),
            into,
            valid_vector_expr,
        )


def _sum_by_position(df: DataFrame) -> np.ndarray:
    entries_df = df.selectExpr("posexplode(vector) AS (place, entry)")
    sums = aggregate(
        entries_df,
        ["place"],
        "try_sum(entry) AS exact",
        "sum(double(entry)) AS rounded",
    ).toArrow()
    return sums.sort_by("place")[
        "rounded" if sums["exact"].null_count else "exact"
    ].to_numpy()


def _compute_covariance(df: DataFrame, mean: np.ndarray, count: int) -> np.ndarray:
    """Compute the covariance matrix. Each task sums its centred outer products and emits the upper triangle once."""
    width = len(mean)

    def accumulate_scatter(batches: Batches) -> Batches:
        scatter = np.zeros((width, width))
        for batch in slice_batches(batches, "vector"):
            centred = _as_matrix(batch["vector"], width) - mean
            scatter += centred.T @ centred
        upper_triangle = scatter[np.triu_indices(width)]
        yield pa.record_batch(
            {
                "vector": pa.ListArray.from_arrays(
                    [0, len(upper_triangle)], upper_triangle
                )
            }
        )

    covariance = np.zeros((width, width))
    if width:
        covariance[np.triu_indices(width)] = (
            _sum_by_position(
                map_batches(df, accumulate_scatter, "vector array<double>")
            )
            / count
        )
    return covariance + np.triu(covariance, 1).T


def _project_vectors(
    df: DataFrame,
    mean: np.ndarray,
    matrix: np.ndarray,
    into: str,
    vector_expr: str = "vector",
) -> DataFrame:
    ship_package(df.sparkSession)
    broadcast_matrix = df.sparkSession.sparkContext.broadcast(matrix)

    def project(vectors: pa.Array) -> pa.Array:
        projected = (
            _as_matrix(vectors.drop_null(), len(mean)) - mean
        ) @ broadcast_matrix.value
        sizes = vectors.is_valid().to_numpy(zero_copy_only=False) * projected.shape[1]
        offsets = np.cumulative_sum(sizes, include_initial=True).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, projected.ravel(), mask=vectors.is_null()
        )

    return df.withColumn(
        into, F.arrow_udf(project, "array<double>")(F.expr(vector_expr))
    )


def _as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), width)
