"""Tests for converting a forecast task's fit results into output rows."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa

from tideloom.operators import fitting


def test_output_columns_are_built_once_regardless_of_fit_status():
    values = {
        "a": [1.0, 2, 3, 4],
        "short": [1.0, 2],
        None: [5.0, 6, None],
        "holed": [None, 1.0, 2],
    }
    series = [
        {
            "name": name,
            "n_train": n,
            "y": y,
            "features": [[0.0]] * len(y),
            "steps": [1, 2][: len(y) - n],
            "fitted": b"",
        }
        for (name, y), n in zip(values.items(), (2, 1, 2, 2))
    ]
    naive_spec = fitting.FitSpec(
        lambda holdouts: [{"yhat": holdout.train[-1]} for holdout in holdouts],
        min_train=2,
    )
    output_schema = pa.schema(
        {
            "h": pa.int32(),
            "y": pa.float64(),
            "status": pa.string(),
            "yhat": pa.float64(),
        }
    )
    with patch.object(
        np.ma, "masked_invalid", wraps=np.ma.masked_invalid
    ) as masked_invalid_spy:
        (batch,) = fitting._ForecastTask([naive_spec], ["name"], output_schema).run(
            [pa.RecordBatch.from_pylist(series)]
        )
    assert [tuple(row.values()) for row in batch.to_pylist()] == [
        ("a", 1, 3, "ok", 2),
        ("a", 2, 4, "ok", 2),
        (None, 1, None, "ok", 6),
        ("holed", 1, 2, "non_finite", None),
    ]
    assert masked_invalid_spy.call_count == 2
