"""Tests for the random sampling and stored outputs of the encoding, sampling, balancing and cleaning jobs."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from gristwork.plans.inputs import load_accident_train_test
from gristwork.plans.preparation.scaling import flight_scaling, flight_scaling_boxplots
from tests.comparing import assert_same_rows
from tests.jobs import parametrize_job_runs


def positive_class_quota(class_sizes, sample_size):
    exact_quotas = {
        label: Fraction(sample_size * int(size), int(class_sizes.sum()))
        for label, size in class_sizes.items()
    }
    return int(exact_quotas[True]) + (exact_quotas[True] % 1 > exact_quotas[False] % 1)


@parametrize_job_runs("sample_exact", cramped=True)
def test_exact_sample_has_expected_size_and_is_uniform(run):
    flights = run.input("flights")
    sample = run.frame.sort_values("sample_no")
    assert list(sample.sample_no) == list(range(round(len(flights) / 8)))
    assert sample.flight_id.is_unique and set(sample.n_source) == {len(flights)}
    assert abs(np.corrcoef(sample.sample_no, sample.flight_id)[0, 1]) < 0.3
    for decile in np.array_split(np.sort(flights.flight_id), 10):
        assert (
            abs(sample.flight_id.isin(decile).mean() - 0.1)
            < 5 * (0.09 / len(sample)) ** 0.5
        )


@parametrize_job_runs("sample_stratified")
def test_stratified_sample_fills_each_quota(run):
    labels = run.input("flights").set_index("flight_id").cancelled.dropna()
    assert len(run.rows) == len(labels) // 100
    assert run.frame.cancelled.sum() == positive_class_quota(
        labels.value_counts(), len(run.rows)
    )
    for cancelled, stratum in run.frame.groupby("cancelled"):
        assert sorted(stratum.draw_no) == list(range(len(stratum))) and set(
            stratum.quota
        ) == {len(stratum)}
        assert set(labels[stratum.flight_id]) == {cancelled} and set(
            stratum.class_size
        ) == {(labels == cancelled).sum()}


@parametrize_job_runs("flight_downsample_split", cramped=True)
def test_downsampled_split_preserves_class_proportions(run):
    assignments = run.frame
    class_sizes = run.input("flights").cancelled.value_counts()
    sampled = assignments[assignments.split_name != "unused"]
    train = assignments[assignments.split_name == "train"]
    assert len(
        assignments
    ) == class_sizes.sum() and assignments.row_position.count() == len(sampled)
    assert sampled.cancelled.value_counts().to_dict() == {
        True: class_sizes[True],
        False: round(0.4 * class_sizes[False]),
    }
    assert sorted(sampled.row_position) == list(range(len(sampled)))
    assert len(train) == 7 * len(sampled) // 10
    assert train.cancelled.sum() == positive_class_quota(
        sampled.cancelled.value_counts(), len(train)
    )
    assert (
        assignments.class_kept
        == assignments.cancelled.map(sampled.cancelled.value_counts())
    ).all()
    assert (
        assignments.class_train
        == assignments.cancelled.map(train.cancelled.value_counts())
    ).all()


@parametrize_job_runs("flight_downsample_split", "accident_split_encode")
def test_splits_are_stored_separately_with_target_column_last(run):
    key_col = run.table.column_names[0]
    for split in ("train", "test"):
        stored = run.output(split)
        assert sorted(stored[key_col]) == sorted(
            run.frame[run.frame.split_name == split][key_col]
        )
        assert (
            stored.columns[-1] in ("cancelled", "crash_type")
            and "injuries_total" not in stored
        )


def reference_knn_impute(df):
    """Impute each missing value with the mean of its five nearest donors; distances exclude the first feature."""
    records = df.set_index("record_id").sort_index().iloc[:, 1:-1]
    values = records.to_numpy()
    for row, column in zip(*np.nonzero(np.isnan(values))):
        squared_diffs = (values - values[row])[:, 1:] ** 2
        shared_feature_counts = (~np.isnan(squared_diffs)).sum(axis=1)
        donors = np.flatnonzero(
            (shared_feature_counts > 0) & ~np.isnan(values[:, column])
        )
        distances = np.sqrt(
            19
            / shared_feature_counts[donors]
            * np.nansum(squared_diffs[donors], axis=1)
        ).round(9)
        donors = donors[np.argsort(distances, kind="stable")[:5]]
        imputed_value = (
            values[donors, column].mean()
            if len(donors)
            else np.nanmean(values[:, column])
        )
        yield {
            "record_id": records.index[row],
            "feature": records.columns[column],
            "filled": imputed_value,
            "n_donors": len(donors),
        }


@parametrize_job_runs("impute_knn", cramped=True)
def test_knn_imputation_matches_brute_force(run):
    imputations = reference_knn_impute(run.input("crash_features"))
    assert_same_rows(
        run.rows, [cell for cell in imputations if cell["feature"] != "crash_date"]
    )


@parametrize_job_runs("impute_knn_table", cramped=True)
def test_knn_imputation_fills_missing_values_in_table(run):
    records = run.input("crash_features").set_index("record_id").sort_index()
    assert records.crash_date.isna().any()
    expected = records.assign(n_missing=records.isna().sum(axis=1))
    for cell in reference_knn_impute(run.input("crash_features")):
        expected.loc[cell["record_id"], cell["feature"]] = cell["filled"]
    assert_same_rows(run.rows, expected.reset_index().to_dict("records"))


@parametrize_job_runs("impute_knn_table")
def test_downstream_job_can_load_imputed_train_test_split(run, spark):
    stored = load_accident_train_test(spark, str(run.out_dir)).stacked().toArrow()
    assert_same_rows(
        stored.to_pylist(), run.table.drop_columns("n_missing").to_pylist()
    )
    assert not run.frame.isna().any(axis=None)


@parametrize_job_runs("flight_scaling_boxplots", cramped=True)
def test_scaled_boxplots_preserve_original_outliers(run, spark):
    flights = run.input("flights").set_index("flight_id").sort_index()
    scaled = (
        flight_scaling(spark, run.data_dir)
        .toPandas()
        .set_index("flight_id")
        .sort_index()
    )
    expected = []
    for method, df in [("original", flights), *scaled.groupby("method")]:
        for name in scaled.columns.drop(["method", "cancelled"]):
            original = flights[name].dropna()
            values = df[name].dropna()
            original_q1, original_q3 = original.quantile([0.25, 0.75])
            inliers = values[
                original.between(
                    original_q1 - 1.5 * (original_q3 - original_q1),
                    original_q3 + 1.5 * (original_q3 - original_q1),
                )
            ]
            minimum, q1, median, q3, maximum = values.quantile([0, 0.25, 0.5, 0.75, 1])
            expected.append(
                {
                    "method": method,
                    "column_name": name,
                    "n": len(values),
                    "minimum": minimum,
                    "whisker_low": inliers.min(),
                }
                | {
                    "q1": q1,
                    "median": median,
                    "q3": q3,
                    "whisker_high": inliers.max(),
                    "maximum": maximum,
                }
                | {"n_outliers": len(values) - len(inliers)}
            )
    assert_same_rows(run.rows, expected)


def test_boxplots_handle_constant_and_all_null_columns(spark, tmp_path):
    pd.DataFrame({"flat": [4.0, 4.0], "blank": np.nan}).to_parquet(
        tmp_path / "flights.parquet"
    )
    boxplots = {
        row[:2]: row[2:]
        for row in flight_scaling_boxplots(spark, str(tmp_path)).collect()
    }
    for method, expected_value in {
        "original": 4.0,
        "minmax": 0.0,
        "maxabs": 1.0,
    }.items():
        assert boxplots[method, "flat"] == (2, *[expected_value] * 7, 0)
        assert boxplots[method, "blank"] == (0, *[None] * 7, 0)


@parametrize_job_runs("scaling_box_plots")
def test_boxplot_statistics_match_scaled_flights(run, spark):
    scaled = pd.concat(
        [
            flight_scaling(spark, run.data_dir).toPandas(),
            run.input("flights").assign(method="none"),
        ]
    )
    assert len(run.rows) == 3 * 18
    for row in run.frame.itertuples():
        values = scaled[scaled.method == row.method][row.column_name].dropna()
        minimum, q1, median, q3, maximum = values.quantile([0, 0.25, 0.5, 0.75, 1])
        inliers = values[
            values.between(q1 - 1.5 * (q3 - q1) - 1e-12, q3 + 1.5 * (q3 - q1) + 1e-12)
        ]
        assert row[3:] == pytest.approx(
            (minimum, inliers.min(), q1, median, q3, inliers.max(), maximum)
        )


@parametrize_job_runs("flight_missing_drop")
def test_stored_csv_preserves_whitespace_and_quotes(run):
    stored = run.output("flights")
    assert {" unknown\t", 'a,"b"'} <= set(stored.tail_number)
    assert len(stored.columns) == 53 - len(run.rows[0]["dropped_variables"])


@parametrize_job_runs("flight_scaling")
def test_output_is_stored_for_each_scaling_method(run):
    for method in ("minmax", "maxabs"):
        stored = run.output(method)
        assert (
            stored.columns[-1] == "cancelled"
            and (stored.iloc[:, 1:-1].max() == 1).all()
        )


@parametrize_job_runs("accident_rate_encode")
def test_weather_flags_are_stored_as_columns(run):
    stored = run.output("encoded").set_index("crash_id").loc[run.frame.crash_id]
    assert np.array_equal(
        stored.filter(like="weather_condition_"), np.stack(run.frame.weather_flags)
    )
    assert stored.columns[-1] == "crash_type"
    assert "crash_type" not in set(run.output("fallback_codes").dictionary_name)
