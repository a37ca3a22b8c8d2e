"""Tests for fit partitioning. Tasks are long and equally sized, so their count determines idle cores in the last wave."""

from tests.series_builders import hourly_spec, split
from tideloom.operators.statistical import forecast_statistical


def test_fit_partition_count_rounds_up_to_multiple_of_cores(spark, configure, capsys):
    spec = hourly_spec()
    num_cores = spark.sparkContext.defaultParallelism
    configure("spark.sql.shuffle.partitions", num_cores + 1)
    forecast_statistical(split(spark, spec, {"a": range(30)}), spec).explain()
    assert f"ASC NULLS FIRST, {2 * num_cores})" in capsys.readouterr().out
