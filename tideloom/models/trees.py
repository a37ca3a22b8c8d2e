"""Stochastic gradient boosting with squared loss (Friedman 2002), vectorized across many small models.

A single series is too short to use NumPy efficiently, so models are trained in batches. Residuals are quantized
to integers, with each row's count encoded in the fractional part. A single histogram then sums both exactly,
so results are reproducible across machines and independent of batch composition.

``BoostedTrees.java`` fits the same trees much faster in Spark; ``pack_settings`` and ``unpack_models`` handle its I/O.
"""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Row limit across all models in a batch; above this, the working arrays no longer fit in the CPU cache.
_ROWS_PER_BATCH = 56_000
_MODELS_PER_BATCH = 32
_CANDIDATES_PER_CHUNK = 24_000

_TREE_ARRAYS = {
    "feature": "bigint",
    "threshold": "double",
    "moves_if_above": "boolean",
    "leaves": "double",
}
ENSEMBLE_SCHEMA = ", ".join(
    [*(f"{name} array<{dtype}>" for name, dtype in _TREE_ARRAYS.items()), "base double"]
)


@dataclass(frozen=True)
class TreeSettings:
    trees: int
    depth: int
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = 42
    max_bins: int = 256

    def __post_init__(self) -> None:
        if not (self.trees >= 1 and 1 <= self.depth <= 8 and 2 <= self.max_bins <= 256):
            raise ValueError(
                "boosting needs at least one tree, a depth of 1 to 8 and 2 to 256 bins"
            )


@dataclass(frozen=True)
class BinnedFeatures:
    """Upper bin edges and per-row bin indices, both with features on the first axis."""

    edges: np.ndarray
    bins: np.ndarray


# (features, labels). Labels align with the leading rows, so models with different row counts can share features.
TrainingSet = tuple[BinnedFeatures, np.ndarray]


@dataclass(frozen=True)
class Ensemble:
    """Node-indexed trees. Level ``d`` starts at node ``2^d - 1``; its splits add ``2^d`` to a moved row's position."""

    feature: np.ndarray
    threshold: np.ndarray
    moves_if_above: np.ndarray
    leaves: np.ndarray
    base: float

    def to_row(self) -> dict:
        """Serialize the trees to flat arrays matching ``ENSEMBLE_SCHEMA``."""
        return {name: getattr(self, name).ravel() for name in _TREE_ARRAYS} | {
            "base": self.base
        }

    @staticmethod
    def from_row(row: dict) -> "Ensemble":
        n_trees = len(row["leaves"]) - len(row["feature"])
        return Ensemble(
            *(np.reshape(row[name], (-1, n_trees)) for name in _TREE_ARRAYS),
            row["base"],
        )

    def predict(self, features: np.ndarray) -> float:
        decisions = (
            features.astype(np.float32).take(self.feature) > self.threshold
        ) == self.moves_if_above
        flat_idx = np.arange(self.leaves.shape[1])
        for level in range(len(self.feature).bit_length()):
            level_decisions = decisions[2**level - 1 : 2 ** (level + 1) - 1]
            flat_idx += level_decisions.size * level_decisions.take(flat_idx)
        return self.base + self.leaves.take(flat_idx).sum()


@dataclass(frozen=True)
class BoostedModel(Ensemble):
    """An ensemble with fit diagnostics. ``is_mean_only`` flags a fallback to the mean when the trees do no better."""

    n_fit: int
    label_std: float
    fit_rmse: float
    is_mean_only: bool
    importance: np.ndarray


def bin_edges(values: np.ndarray, counts: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute the upper edges of approximate quantile bins from a column's sorted distinct values and counts."""
    cut_indices = np.arange(len(values) - 1)
    edges = np.full(max_bins, np.inf)
    if len(values) > max_bins:
        # Cap the counts so a dominant value, such as 0 in sparse demand, uses one bin instead of most of them.
        cum_counts = np.minimum(counts, counts.sum() / max_bins).cumsum()
        cut_indices = np.intersect1d(
            cut_indices,
            cum_counts.searchsorted(cum_counts[-1] * np.arange(1, max_bins) / max_bins),
        )
    edges[: len(cut_indices)] = (
        values[cut_indices].astype(float) + values[cut_indices + 1]
    ) / 2
    return edges


def bin_features(features: np.ndarray, max_bins: int) -> BinnedFeatures:
    """Bin each feature column, casting to float32 to suppress floating-point noise."""
    columns = features.T.astype(np.float32)
    edges = np.array(
        [
            bin_edges(*np.unique(column, return_counts=True), max_bins)
            for column in columns
        ]
    )
    return BinnedFeatures(
        edges, np.array(list(map(np.searchsorted, edges, columns)), dtype=np.uint8)
    )


def fit(
    training_sets: Sequence[TrainingSet], settings: TreeSettings
) -> Iterator[BoostedModel]:
    """Fit one model per training set, preserving input order."""
    max_rows = max((len(labels) for _, labels in training_sets), default=1)
    batch_size = np.clip(_ROWS_PER_BATCH // max_rows, 1, _MODELS_PER_BATCH)
    for start in range(0, len(training_sets), batch_size):
        yield from _fit_batch(training_sets[start : start + batch_size], settings)


class _Splits(NamedTuple):
    """Splits for a set of tree nodes. A node without a useful split has gain 0 and moves no rows."""

    feature: np.ndarray
    cut: np.ndarray
    moves_if_above: np.ndarray
    gain: np.ndarray


class _TreeGrower:
    """Grows one tree for each model in a batch.

    ``bins`` is indexed by (feature, model, row). Cumulative sums are indexed by (node, model, candidate split) and
    cover the rows at or below the candidate's cut, so the last candidate holds the node total. The smaller child
    of a split gets a new node and histogram; the larger is derived from the parent by histogram subtraction.
    """

    def __init__(self, bins: np.ndarray, count_unit: np.ndarray, depth: int):
        self.bins = bins
        self.one_row = count_unit.astype(np.float32)[:, None]
        self.models = np.arange(bins.shape[1])
        self.n_bins = bins.max(axis=(1, 2)).astype(int) + 1
        # Interleave models by row to avoid data dependencies between consecutive additions to the same bin.
        interleaved = bins.swapaxes(1, 2) + np.outer(self.n_bins, self.models)[:, None]
        self.root_cells = interleaved.reshape(len(bins), -1)
        # Reuse one buffer for every tree's sums; reallocating it would cost more than filling it.
        self.room = np.empty(2 ** (depth - 1) * len(self.models) * self.n_bins.sum())

    def grow(
        self,
        weights: np.ndarray,
        sample_mask: np.ndarray,
        feature_subset: np.ndarray,
        depth: int,
    ) -> tuple[_Splits, np.ndarray, np.ndarray]:
        """Grow trees on ``feature_subset`` and return the node splits, leaf sums and each row's leaf index."""
        n_bins = self.n_bins[feature_subset]
        offsets = n_bins.cumsum() - n_bins
        feature = feature_subset.repeat(n_bins)
        cut = (np.arange(n_bins.sum()) - offsets.repeat(n_bins)).astype(np.uint8)
        bin_ids = (
            self.bins[feature_subset].reshape(len(feature_subset), -1)
            + offsets.astype(np.uint16)[:, None]
        )

        node_sums = self.room[: 2 ** (depth - 1) * len(weights) * len(cut)].reshape(
            -1, len(weights), len(cut)
        )
        _accumulate_histograms(
            self._root_histograms(weights, feature_subset),
            offsets,
            weights.sum(axis=1)[None],
            node_sums[:1],
        )
        node_masks = np.ones((1, *sample_mask.shape), bool)
        node_ids = np.zeros(sample_mask.shape, np.uint8)
        level_splits = []
        for level in range(depth):
            sums = node_sums[: 2**level]
            moved_sums = node_sums[2**level : 2 ** (level + 1)]
            splits, moved_total = self._best_splits(sums, feature, cut)
            level_splits.append(splits)
            is_above = self.bins[splits.feature, self.models] > splits.cut[..., None]
            moved_masks = node_masks & (
                is_above.view(np.uint8)
                == splits.moves_if_above.view(np.uint8)[..., None]
            )
            has_moved = moved_masks.any(axis=0)
            if level < depth - 1:
                row_ids = np.flatnonzero(has_moved & sample_mask)
                _accumulate_histograms(
                    _build_histograms(bin_ids, weights, node_ids, row_ids, sums.shape),
                    offsets,
                    moved_total,
                    moved_sums,
                )
                sums -= moved_sums
                node_masks = np.concatenate([node_masks ^ moved_masks, moved_masks])
            node_ids += has_moved.view(np.uint8) * np.uint8(2**level)
        leaf_sums = np.concatenate([sums[..., -1] - moved_total, moved_total])
        return _Splits(*map(np.concatenate, zip(*level_splits))), leaf_sums, node_ids

    def _root_histograms(
        self, weights: np.ndarray, feature_subset: np.ndarray
    ) -> np.ndarray:
        n_models = len(weights)
        interleaved = weights.T.ravel()
        histograms = [
            np.bincount(self.root_cells[i], interleaved, n_models * self.n_bins[i])
            for i in feature_subset
        ]
        return np.concatenate(
            [histogram.reshape(1, n_models, -1) for histogram in histograms], axis=2
        )

    def _best_splits(
        self, sums: np.ndarray, feature: np.ndarray, cut: np.ndarray
    ) -> tuple[_Splits, np.ndarray]:
        """Return each node's best split (Chen and Guestrin 2016, L2 penalty of 1) and its smaller child's sum."""
        node_sums = sums.reshape(-1, len(cut))
        count_unit = np.tile(self.one_row, (len(sums), 1))
        chunk_size = max(1, _CANDIDATES_PER_CHUNK // len(cut))
        results = [
            _find_best_splits(
                node_sums[i : i + chunk_size], count_unit[i : i + chunk_size]
            )
            for i in range(0, len(node_sums), chunk_size)
        ]
        best_idx, gain = (
            np.concatenate(chunks).reshape(sums.shape[:2]) for chunks in zip(*results)
        )
        best_idx[gain <= 0] = len(cut) - 1
        sum_below = node_sums[np.arange(len(node_sums)), best_idx.ravel()].reshape(
            best_idx.shape
        )
        sum_above = sums[..., -1] - sum_below
        moves_if_above = sum_above % 1 <= sum_below % 1
        return _Splits(
            feature[best_idx], cut[best_idx], moves_if_above, gain
        ), np.where(moves_if_above, sum_above, sum_below)


def _find_best_splits(
    sums: np.ndarray, count_unit: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split index and gain. This is the hot path, so it works in place on small chunks."""
    buffer = np.floor(sums)
    total = buffer.astype(np.float32)
    count = np.subtract(sums, buffer, out=buffer).astype(np.float32)
    total_above = total[:, -1:] - total
    count_above = (count[:, -1:] + count_unit) - count
    count += count_unit
    score = np.divide(np.square(total, out=total), count, out=total)
    score += np.divide(
        np.square(total_above, out=total_above), count_above, out=total_above
    )
    best_idx = score.argmax(axis=1)
    return best_idx, score[np.arange(len(best_idx)), best_idx] - score[:, -1]


def _build_histograms(
    bin_ids: np.ndarray,
    weights: np.ndarray,
    node_ids: np.ndarray,
    row_ids: np.ndarray,
    shape: tuple[int, ...],
) -> np.ndarray:
    """Build weighted per-node histograms for ``row_ids``, which are flat indices across all models."""
    (n_nodes, n_models, n_candidates), n_rows = shape, node_ids.shape[1]
    offsets = (
        node_ids.take(row_ids).astype(int) * n_models + row_ids // n_rows
    ) * n_candidates
    flat_idx = bin_ids.take(row_ids, axis=1) + offsets
    sums = np.bincount(
        flat_idx.ravel(),
        np.tile(weights.take(row_ids), len(bin_ids)),
        n_nodes * n_models * n_candidates,
    )
    return sums.astype(float, copy=False).reshape(shape)


def _accumulate_histograms(
    histograms: np.ndarray, offsets: np.ndarray, totals: np.ndarray, out: np.ndarray
) -> None:
    """Write per-feature cumulative sums to ``out``. Each feature's bins must sum to the node total."""
    histograms[..., offsets[1:]] -= totals[..., None]
    histograms.cumsum(axis=2, out=out)


def _mean_and_std(labels: np.ndarray) -> tuple[float, float]:
    """Return the mean and standard deviation, exactly (value, 0) for constant labels."""
    mean = np.clip(labels.mean(), labels.min(), labels.max())
    return mean, np.sqrt(np.square(labels - mean).mean())


def _sample_features(
    settings: TreeSettings, n_features: int
) -> tuple[np.ndarray, np.random.Generator]:
    """Return a random feature subset for each tree and the RNG for row sampling."""
    feature_rng, row_rng = np.random.Generator(np.random.PCG64(settings.seed)).spawn(2)
    n_sampled = max(1, round(settings.feature_share * n_features))
    feature_subsets = [
        np.flatnonzero(feature_rng.permutation(n_features) < n_sampled)
        for _ in range(settings.trees)
    ]
    return np.array(feature_subsets), row_rng


def _fit_batch(
    training_sets: Sequence[TrainingSet], settings: TreeSettings
) -> Iterator[BoostedModel]:
    row_counts = np.array([len(labels) for _, labels in training_sets])
    means, stds = np.transpose([_mean_and_std(labels) for _, labels in training_sets])
    n_features = len(training_sets[0][0].bins)

    # Scale so that each model's counts sum to less than 1 and its residual sums stay exact in float64.
    count_unit = 0.5 ** np.frexp(row_counts)[1]
    scales = np.where(stds > 0, stds, 1.0) / (2.0**49 * count_unit**2)
    bins = np.zeros((n_features, len(training_sets), row_counts.max()), dtype=np.uint8)
    residuals = np.zeros(bins.shape[1:])
    for i, (features, labels) in enumerate(training_sets):
        bins[:, i, : len(labels)] = features.bins[:, : len(labels)]
        residuals[i, : len(labels)] = (
            np.rint((labels - means[i]) / scales[i]) + count_unit[i]
        )

    feature_subsets, row_rng = _sample_features(settings, n_features)
    row_masks = (
        row_rng.random((row_counts.max(), settings.trees), np.float32)
        < settings.row_share
    ).T.copy()
    valid_mask = np.arange(row_counts.max()) < row_counts[:, None]
    leaf_offsets = 2**settings.depth * np.arange(len(training_sets))[:, None]
    grower = _TreeGrower(bins, count_unit, settings.depth)
    trees = []
    for row_mask, feature_subset in zip(row_masks, feature_subsets):
        sample_mask = valid_mask & row_mask
        splits, leaf_sums, leaf_ids = grower.grow(
            residuals * sample_mask, sample_mask, feature_subset, settings.depth
        )
        residual_sums, scaled_counts = np.divmod(leaf_sums, 1.0)
        leaves = np.rint(
            settings.learning_rate * residual_sums / (scaled_counts / count_unit + 1)
        )
        residuals -= leaves.T.take(leaf_offsets + leaf_ids)
        trees.append((*splits, leaves * scales))

    model_arrays = [np.ascontiguousarray(np.transpose(field)) for field in zip(*trees)]
    errors = np.floor(residuals) * scales[:, None]
    for (features, labels), mean, std, error, *splits, leaves in zip(
        training_sets, means, stds, errors, *model_arrays
    ):
        fit_rmse = np.sqrt(np.square(error[: len(labels)]).mean())
        yield _build_model(
            features.edges, _Splits(*splits), leaves, len(labels), mean, std, fit_rmse
        )


def pack_settings(settings: TreeSettings, n_features: int) -> bytes:
    """Serialize the settings, row RNG state and feature subsets for ``BoostedTrees.java``."""
    feature_subsets, row_rng = _sample_features(settings, n_features)
    sizes = (
        settings.trees,
        settings.depth,
        settings.max_bins,
        n_features,
        feature_subsets.shape[1],
    )
    header = struct.pack("<5i2d", *sizes, settings.learning_rate, settings.row_share)
    rng_state = (
        row_rng.bit_generator.state["state"][name].to_bytes(16, "little")
        for name in ("state", "inc")
    )
    return b"".join([header, *rng_state, feature_subsets.astype("<i4").tobytes()])


def unpack_models(
    packed: bytes, settings: TreeSettings, n_features: int
) -> Iterator[BoostedModel]:
    """Deserialize the models that ``BoostedTrees.java`` fitted to one series, in order."""
    edges = np.frombuffer(packed, "<f8", n_features * settings.max_bins).reshape(
        n_features, -1
    )
    leaf_shape = (2**settings.depth, settings.trees)
    node_shape = (2**settings.depth - 1, settings.trees)
    dtype = f"<i8, <f8, <f8, <f8, {leaf_shape}<f8, {node_shape}<i4, {node_shape}u1, {node_shape}?, {node_shape}<f4"
    for *fit_stats, leaves, feature, cut, moves_if_above, gain in np.frombuffer(
        packed, dtype, offset=edges.nbytes
    ):
        yield _build_model(
            edges,
            _Splits(feature.astype(int), cut, moves_if_above, gain),
            leaves,
            *fit_stats,
        )


def _build_model(
    edges: np.ndarray,
    splits: _Splits,
    leaves: np.ndarray,
    n_fit: int,
    mean: float,
    label_std: float,
    fit_rmse: float,
) -> BoostedModel:
    # Fall back to the mean if the trees do no better, which sampling noise can cause on very small training sets.
    beats_mean = fit_rmse < label_std
    is_used = (splits.gain > 0) & beats_mean
    n_splits = np.bincount(splits.feature[is_used], minlength=len(edges))
    mean_gain = np.bincount(
        splits.feature[is_used], splits.gain[is_used], len(edges)
    ) / n_splits.clip(min=1)
    return BoostedModel(
        feature=splits.feature,
        threshold=np.where(splits.gain > 0, edges[splits.feature, splits.cut], np.inf),
        moves_if_above=splits.moves_if_above,
        leaves=leaves * beats_mean,
        base=mean,
        n_fit=n_fit,
        label_std=label_std,
        fit_rmse=min(fit_rmse, label_std),
        is_mean_only=bool(label_std > 0 and not beats_mean),
        importance=mean_gain / (mean_gain.sum() or 1.0),
    )
