import re
from datetime import datetime
from pathlib import Path

import pytest

from tests.awkward_tables import DAY
from tests.series_builders import collect_column, table


def test_readme_example_runs(spark):
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    rows = [
        ("north", datetime(2024, 1, 1, 9) + day * DAY, 1 + day % 7) for day in range(70)
    ]
    namespace = {
        "orders": table(
            spark, "store string, ordered_at timestamp_ntz, units int", rows
        )
    }
    exec(example, namespace)
    assert collect_column(namespace["scores"], "model", ("model",)) == [
        "boosted",
        "last_week",
        "sarima",
    ]
    assert collect_column(namespace["next_fortnight"], "yhat", ("h",)) == pytest.approx(
        [*range(1, 8)] * 2
    )
