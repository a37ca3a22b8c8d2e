"""Tests for forecasting with persisted models."""

import tracemalloc

import pyarrow as pa

from tests.test_trees import fit, make_noisy_dataset
from tideloom.jobs import stored_models
from tideloom.models.trees import TreeSettings


def test_stored_trees_predict_without_copying_nodes():
    x, y = make_noisy_dataset(0, 100)
    (model,) = fit([(x, y)], TreeSettings(trees=200, depth=3))
    origins = pa.table({"origin": [0, 1], "vector": x[:2].tolist()})
    models = pa.table({"h": range(1, 15), "model": [model.to_row()] * 14})
    tracemalloc.start()
    try:
        forecasts = stored_models._predict_series(origins, models)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert forecasts["yhat"].to_pylist() == [
        model.predict(row) for row in x[:2] for _ in range(14)
    ]
    assert peak_bytes < models.nbytes / 2
