"""Feature binning: one byte per numeric feature and one bin index per categorical column.

Uses MLlib's sampling and threshold selection, so the candidate splits match MLlib's.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, unwrap_udt, xxhash64

from panelcast.models.layout import FeatureLayout

MIN_SAMPLE_ROWS = 10_000
DENSE_VECTOR_TYPE = 1


@dataclass(frozen=True)
class Bins:
    """Encodes feature vectors as columns of bin indices and stores the candidate splits.

    A histogram concatenates the bins of all columns. Bin 0 of a categorical column holds the rows
    with none of its one-hot indicators set.

    Attributes:
        edges: Bin thresholds for each numeric feature.
        starts: Histogram offset of each column's first bin, followed by the total bin count.
        splits: One record per candidate split, with its ``feature``, its ``threshold``, and the
            bins ``low`` to ``high`` of its ``column`` that lie above the threshold.
    """

    edges: list[np.ndarray]
    starts: np.ndarray
    splits: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        num_rows: int,
        layout: FeatureLayout,
        max_bins: int,
        seed: int,
        order: DataFrame | None = None,
    ) -> Bins:
        """Compute bin thresholds from a sample of about ``max_bins ** 2`` of the ``num_rows`` rows.

        If ``order`` supplies the ordered row keys, ``df`` may have any partitioning and does not
        need a feature vector column.
        """
        max_bins, num_numeric = min(max_bins, num_rows), len(layout.plain)
        fraction = min(max(max_bins * max_bins, MIN_SAMPLE_ROWS) / num_rows, 1.0)
        if order is None:
            sample = _sample_like_mllib(df.select("features"), fraction, seed)
        else:
            sample = layout.add_vector(_sample_in_key_order(df, order, fraction, seed))
        vectors = (
            sample.select(unwrap_udt("features")).toArrow().column(0).combine_chunks()
        )
        _, features, values = _entries(vectors)
        edges = [
            _compute_bin_thresholds(
                values[features == i], fraction * num_rows, max_bins
            )
            for i in range(num_numeric)
        ]
        sizes = [len(thresholds) + 1 for thresholds in edges]
        splits = [
            (i, threshold, i, low, len(thresholds))
            for i, thresholds in enumerate(edges)
            for low, threshold in enumerate(thresholds, start=1)
        ]
        sampled = set(features.tolist())
        offset = num_numeric
        for size in (
            len(levels) for levels in layout.vocabulary.values() if len(levels) > 1
        ):
            one_hot = enumerate(range(offset, offset + size - 1), start=1)
            splits += [
                (i, 0.5, len(sizes), bin_idx, bin_idx)
                for bin_idx, i in one_hot
                if i in sampled
            ]
            sizes.append(size)
            offset += size - 1
        fields = {
            "feature": int,
            "threshold": float,
            "column": int,
            "low": int,
            "high": int,
        }
        return cls(
            edges, np.cumsum([0, *sizes]), np.array(splits, list(fields.items()))
        )

    def encode(self, vectors: pa.StructArray) -> list[np.ndarray]:
        """Encode unwrapped ML vectors as per-column bin indices in the smallest dtype that fits."""
        rows, features, values = _entries(vectors)
        num_numeric = len(self.edges)
        sizes = np.diff(self.starts)
        one_hot_sizes = sizes[num_numeric:] - 1
        column_idx = np.repeat(
            np.arange(len(sizes)), [*[1] * num_numeric, *one_hot_sizes]
        )
        bin_idx = np.concatenate(
            [np.ones(num_numeric), *(np.arange(n) + 1 for n in one_hot_sizes)]
        )
        table = np.zeros((len(sizes), len(vectors)))
        table[column_idx[features], rows] = values * bin_idx[features]
        return self._binned(table[:num_numeric], table[num_numeric:])

    def encode_entries(
        self, entries: Sequence[pa.Array], vocabulary: Sequence[pa.Array]
    ) -> list[np.ndarray]:
        """Return the same bins as ``encode`` from a layout's ``entries`` and ``vocabulary``."""
        numeric = entries[: len(self.edges)]
        categorical = entries[len(self.edges) :]
        category_bins = [
            pc.index_in(values, levels).fill_null(0).to_numpy()
            for values, levels in zip(categorical, vocabulary, strict=True)
            if len(levels) > 1
        ]
        return self._binned([values.to_numpy() for values in numeric], category_bins)

    def _binned(
        self, numeric: Sequence[np.ndarray], category_bins: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        columns = [*map(np.searchsorted, self.edges, numeric), *category_bins]
        dtypes = map(np.min_scalar_type, np.diff(self.starts) - 1)
        return [bins.astype(dtype) for bins, dtype in zip(columns, dtypes, strict=True)]


def _sample_like_mllib(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib. ``DataFrame.sample`` picks other rows for the same seed."""
    if fraction == 1:
        return df
    spark = df.sparkSession
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _sample_in_key_order(
    df: DataFrame, order: DataFrame, fraction: float, seed: int
) -> DataFrame:
    """Return the rows MLlib would sample if ``df`` were partitioned and sorted like ``order``."""
    if fraction == 1:
        return df
    key = xxhash64(*order.columns).alias("_key")
    sampled_keys = _sample_like_mllib(order.select(key), fraction, seed)
    return (
        df.select("*", key)
        .join(broadcast(sampled_keys), "_key", "left_semi")
        .drop("_key")
    )


def _entries(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nonzero entries of sparse or dense vectors as (row, feature, value) arrays."""
    lengths = vectors.field("values").value_lengths().to_numpy()
    values = vectors.field("values").flatten().to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    features = np.arange(len(values)) - np.repeat(lengths.cumsum() - lengths, lengths)
    is_sparse = np.repeat(
        vectors.field("type").to_numpy() != DENSE_VECTOR_TYPE, lengths
    )
    features[is_sparse] = vectors.field("indices").flatten().to_numpy()
    is_nonzero = values != 0
    return rows[is_nonzero], features[is_nonzero], values[is_nonzero]


def _compute_bin_thresholds(
    nonzero: np.ndarray, expected_rows: float, max_bins: int
) -> np.ndarray:
    """Return equal-frequency midpoint thresholds, zero-padding the sample to ``expected_rows``."""
    values, counts = np.unique(nonzero, return_counts=True)
    num_zeros = expected_rows - len(nonzero)
    if num_zeros > 100 * np.finfo(float).eps * len(nonzero):
        idx = np.searchsorted(values, 0.0)
        values = np.insert(values, idx, 0.0)
        counts = np.insert(counts.astype(float), idx, num_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    split_idx = []
    cumulative_counts = counts.cumsum().tolist()
    target = stride = expected_rows / max_bins
    for i in range(len(midpoints)):
        if abs(cumulative_counts[i] - target) < abs(cumulative_counts[i + 1] - target):
            split_idx.append(i)
            target += stride
    return midpoints[split_idx]
