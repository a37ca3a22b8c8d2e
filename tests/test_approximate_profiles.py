import pytest

from tideloom.plans import meters, requests


def assert_profile_matches(profile, prefix, values, rank_error):
    exact_stats = [
        profile.n,
        *(profile[f"{prefix}_{name}"] for name in ("mean", "min", "max")),
    ]
    assert exact_stats == pytest.approx(
        [len(values), values.mean(), values.min(), values.max()]
    )
    for quantile in (0.25, 0.5, 0.75):
        estimate = profile[f"{prefix}_p{quantile * 100:.0f}"]
        assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
        assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_meter_quartile_rank_error_is_within_half_percent(spark, data_dir):
    readings = (
        meters.clean_meter_readings(spark, data_dir).toPandas().groupby("meter_id").kw
    )
    profiles = meters.meter_power_profile_approx(spark, data_dir).collect()
    assert len(profiles) == len(readings)
    for profile in profiles:
        assert_profile_matches(
            profile, "kw", readings.get_group(profile.meter_id), 0.005
        )


def test_request_quartile_rank_error_is_within_one_percent(spark, data_dir):
    grid = requests.request_grid(spark, data_dir).toPandas().dropna(subset="y")
    values_by_period = {"all": grid.y} | dict(
        list(grid.y.groupby(grid.ts.dt.strftime("%Y-%m-%d")))
    )
    profiles = requests.request_daily_profile_approx(spark, data_dir).collect()
    assert sorted(profile.period for profile in profiles) == sorted(values_by_period)
    for profile in profiles:
        assert_profile_matches(profile, "y", values_by_period[profile.period], 0.01)
