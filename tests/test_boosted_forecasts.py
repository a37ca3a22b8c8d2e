import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.series_builders import collect_column, hourly_spec, split, table
from tests.test_trees import fit
from tideloom.models.trees import TreeSettings
from tideloom.operators import boosted
from tideloom.operators.features import FeatureSet, add_features
from tideloom.operators.fitting import HoldoutSeries
from tideloom.operators.statistical import forecast_holt_winters, forecast_sarima
from tideloom.plans import meters, requests, retail

SPEC = hourly_spec(season=6, horizon=20)
FEATURES = FeatureSet(lags=(1, 6), widths=(3,), calendar=("hour",))
SETTINGS = TreeSettings(trees=30, depth=3)

FORECASTERS = {
    "holt_winters": lambda series: forecast_holt_winters(series, SPEC),
    "sarima": lambda series: forecast_sarima(series, SPEC),
    "recursive": lambda series: boosted.forecast_recursive(
        series, SPEC, FEATURES, SETTINGS
    ),
    "stale": lambda series: boosted.forecast_recursive(
        series, SPEC, FEATURES, SETTINGS, stale_origin=True
    ),
    "direct": lambda series: boosted.forecast_direct(series, SPEC, FEATURES, SETTINGS),
}


def make_seasonal_values(seed, length=100):
    return (
        10 + np.arange(length) % 6 * 2 + np.random.default_rng(seed).normal(size=length)
    )


def absolute_error(pdf, forecast_col="yhat"):
    return (pdf.y - pdf[forecast_col]).abs()


@pytest.mark.parametrize("name", FORECASTERS)
def test_forecast_depends_only_on_own_training_data(spark, configure, name):
    expected = (
        FORECASTERS[name](split(spark, SPEC, {"a": make_seasonal_values(0)}))
        .select("h", "ts", "yhat")
        .toArrow()
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    all_series = {
        "a": [*make_seasonal_values(0)[:80], *[999] * 20],
        **{
            f"other{seed}": make_seasonal_values(seed, 30 + 9 * seed)
            for seed in range(1, 20)
        },
    }
    actual = FORECASTERS[name](split(spark, SPEC, all_series).repartition(3)).where(
        "name = 'a'"
    )
    assert len(expected) == 20
    assert_same_rows(actual.select("h", "ts", "yhat"), expected, tolerance=0)


@pytest.mark.parametrize(
    ("strategy", "expected"),
    [(boosted.recursively, [7, 8, 9, 10]), (boosted.recursively_stale, [6, 7, 7, 8])],
)
def test_predictions_are_fed_back_as_lag_features(strategy, expected):
    holdout = HoldoutSeries(
        np.arange(1.0, 7), np.full(4, np.nan), np.full((10, 1), np.nan), np.arange(1, 5)
    )
    assert (
        strategy(lambda row: row[0] + 1, holdout, FeatureSet((1,), (), ())).tolist()
        == expected
    )


def test_features_recomputed_in_task_match_spark_features(spark):
    y, model_inputs = make_seasonal_values(1), []
    features_df = add_features(split(spark, SPEC, {"a": y}), SPEC, FEATURES)
    feature_matrix = features_df.orderBy("ts").toPandas()[FEATURES.names].to_numpy()

    def predict_ground_truth(row):
        model_inputs.append(row)
        return y[79 + len(model_inputs)]

    boosted.recursively(
        predict_ground_truth,
        HoldoutSeries(y[:80], y[80:], feature_matrix, np.arange(1, 21)),
        FEATURES,
    )
    np.testing.assert_allclose(model_inputs, feature_matrix[80:])


def test_leaky_model_uses_test_values_only_up_to_its_horizon(spark):
    perturbed = make_seasonal_values(0)
    perturbed[84] += 50
    series = split(spark, SPEC, {"a": make_seasonal_values(0), "b": perturbed})
    leaky_yhat = collect_column(
        boosted.forecast_direct(series, SPEC, FEATURES, SETTINGS, holdout_targets=True),
        "yhat",
    )
    assert leaky_yhat[:4] == leaky_yhat[20:24]
    assert leaky_yhat[24] > leaky_yhat[4] + 5


def test_only_direct_forecast_is_clipped_at_zero(spark):
    series = split(spark, SPEC, {"a": [-3] * 60})
    assert set(collect_column(FORECASTERS["direct"](series), "yhat")) == {0}
    assert set(collect_column(FORECASTERS["recursive"](series), "yhat")) == {-3}


def test_request_queries_share_model_that_beats_naive_baseline(spark, sample_dir):
    def run_query(query):
        return (
            query(spark, sample_dir)
            .toPandas()
            .set_index(["balancer_id", "ts"])
            .sort_index()
        )

    one_step = run_query(requests.request_boosted_one_step)
    recursive = run_query(requests.request_recursive_forecast)
    audit = run_query(requests.recursive_staleness_audit)
    labels = run_query(requests.request_training_rows).label
    fit_stats = one_step.groupby("balancer_id").first()
    assert fit_stats.n_fit.equals(labels.groupby("balancer_id").size()[fit_stats.index])
    np.testing.assert_allclose(
        fit_stats.label_std, labels.groupby("balancer_id").std(ddof=0)[fit_stats.index]
    )
    assert (fit_stats.fit_rmse <= fit_stats.label_std).all()
    assert one_step.yhat[recursive.h == 1].equals(recursive.yhat[recursive.h == 1])
    assert audit.fresh_yhat.equals(recursive.yhat)
    np.testing.assert_allclose(
        audit.stale_mae,
        absolute_error(audit, "stale_yhat").groupby("balancer_id").transform("mean"),
    )
    naive = run_query(requests.request_naive_forecast).loc[recursive.index]
    assert (
        absolute_error(recursive).sum()
        < absolute_error(audit, "stale_yhat").sum()
        < absolute_error(naive).sum()
    )


@pytest.mark.parametrize(
    ("forecast", "training_set", "key"),
    [
        (
            retail.product_direct_forecast,
            retail.product_direct_training_set,
            "stock_code",
        ),
        (meters.meter_direct_forecast, meters.meter_direct_training_set, "meter_id"),
    ],
    ids=["products", "meters"],
)
def test_direct_models_fit_training_sets_and_beat_mean_baseline(
    spark, sample_dir, forecast, training_set, key
):
    train_df = training_set(spark, sample_dir)
    train_df = (
        train_df.where("NOT target_in_test")
        if "target_in_test" in train_df.columns
        else train_df
    )
    targets = train_df.select(key, "h", "target").toPandas().groupby([key, "h"]).target
    forecasts = (
        forecast(spark, sample_dir)
        .toPandas()
        .set_index([key, "h"])
        .assign(mean_target=targets.mean())
    )
    assert forecasts.n_fit.equals(targets.size()[forecasts.index])
    np.testing.assert_allclose(
        forecasts.target_std, targets.std(ddof=0)[forecasts.index], atol=1e-9
    )
    assert (forecasts.yhat >= 0).all() and (
        forecasts.fit_rmse <= forecasts.target_std
    ).all()
    assert (forecasts.fit_rmse < 0.95 * forecasts.target_std).mean() > 0.9
    assert (
        absolute_error(forecasts).sum() < absolute_error(forecasts, "mean_target").sum()
    )


@pytest.mark.parametrize(
    ("query", "keys", "count"),
    [
        (requests.request_top_features, ["balancer_id"], 8),
        (meters.meter_top_features, ["meter_id"], 8),
        (retail.total_top_features, [], 8),
        (retail.product_feature_importance, ["stock_code"], 15),
    ],
    ids=["requests", "meters", "total", "products"],
)
def test_feature_importances_are_ranked_and_normalised(
    spark, awkward_dir, query, keys, count
):
    ranked = (
        query(spark, awkward_dir).toPandas().assign(everything=0).sort_values("place")
    )
    assert ranked.importance.max() > 0
    for _, group in ranked.groupby(["everything", *keys]):
        assert group.place.tolist() == list(range(1, count + 1))
        assert group.equals(
            group.sort_values(["importance", "feature"], ascending=[False, True])
        )
        assert (
            group.importance.sum() == 0
            or count / 15 - 1e-9 <= group.importance.sum() <= 1 + 1e-9
        )


def test_compares_recursive_and_direct_forecasts_per_horizon(spark, awkward_dir):
    comparison_df = retail.recursive_versus_direct(spark, awkward_dir)
    direct_df = retail.product_direct_forecast(spark, awkward_dir).withColumnRenamed(
        "yhat", "direct_yhat"
    )
    assert_same_rows(
        comparison_df.select(comparison_df.columns[:5]),
        direct_df.select(comparison_df.columns[:5]),
        tolerance=0,
    )
    pdf = comparison_df.toPandas()
    assert (
        pdf[pdf.stock_code == "steady"][["direct_yhat", "recursive_yhat"]] == 4
    ).all(axis=None)
    for name in ("direct", "recursive"):
        total_abs_error = (
            absolute_error(pdf, f"{name}_yhat").groupby(pdf.h).transform("sum")
        )
        np.testing.assert_allclose(
            pdf[f"{name}_wape"],
            100 * total_abs_error / pdf.groupby("h").y.transform("sum"),
        )


def test_target_leakage_understates_wape(spark, sample_dir):
    audit = retail.direct_leakage_audit(spark, sample_dir).toPandas().sort_values("h")
    assert audit.n_clean.tolist() == [685 - 28 - h for h in range(1, 15)] and set(
        audit.n_leaky
    ) == {685 - 28}
    np.testing.assert_allclose(
        audit.clean_wape,
        100 * absolute_error(audit, "clean_yhat").sum() / audit.y.sum(),
    )
    assert (audit.leaky_wape < audit.clean_wape).all()


def test_pooled_model_beats_mean_baseline_when_recent_demand_is_predictive(
    spark, sample_dir
):
    features = retail.product_features(spark, sample_dir).dropna().toPandas()
    labels = features.y[~features.is_test]
    forecasts = retail.pooled_product_forecast(spark, sample_dir).toPandas()
    assert labels.corr(features.roll_mean_14) > 0.5
    assert len(forecasts) == features.is_test.sum() and set(forecasts.n_fit) == {
        len(labels)
    }
    np.testing.assert_allclose(forecasts.label_std, labels.std(ddof=0))
    assert (forecasts.fit_rmse < forecasts.label_std).all() and (
        forecasts.yhat >= 0
    ).all()
    assert absolute_error(forecasts).mean() < (forecasts.y - labels.mean()).abs().mean()


def test_status_is_mean_only_when_trees_do_not_beat_mean_baseline(spark):
    rng = np.random.default_rng(3)
    spec = hourly_spec(horizon=1)
    series = split(
        spark,
        spec,
        {str(n): [1, 1, 1, rng.normal(), 0] for n in range(8)}
        | {"long": make_seasonal_values(0)},
    )
    forecasts = boosted.forecast_recursive(
        series, spec, FeatureSet((1,), (), ()), SETTINGS
    )
    assert collect_column(forecasts, "status") == ["mean_only"] * 8 + ["ok"]
