"""Registry of jobs, keyed by name."""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from gristwork.plans.classification.cross_validation import (
    accident_cross_validated_leaderboard,
)
from gristwork.plans.classification.deployment import (
    flight_saved_winners,
    flight_train_deploy,
    score_table,
)
from gristwork.plans.classification.explanations import (
    logistic_coefficients,
    tree_feature_importances,
    tree_node_report,
)
from gristwork.plans.classification.families import (
    accident_model_comparison,
    model_comparison,
)
from gristwork.plans.classification.from_exports import accident_csv_to_model
from gristwork.plans.classification.leaderboard import (
    accident_baseline_leaderboard,
    baseline_leaderboard,
    flight_baseline_leaderboard,
)
from gristwork.plans.classification.neighbours import (
    approx_nearest_neighbours,
    knn_predict,
)
from gristwork.plans.classification.one_hot import (
    flight_one_hot_bayes_study,
    flight_one_hot_classifier,
)
from gristwork.plans.classification.studies import (
    accident_mlp_study,
    accident_naive_bayes_study,
    cross_validated_search,
    cross_validated_tree_search,
    decision_tree_study,
    gradient_boosting_study,
    knn_study,
    logistic_regression_study,
    mlp_study,
    naive_bayes_study,
    random_forest_study,
)
from gristwork.plans.comparison.chains import (
    accident_staged_preparation,
    accident_staged_preparation_f1,
    flight_prepare_evaluate,
    flight_staged_preparation,
)
from gristwork.plans.comparison.choices import (
    choose_balancing,
    choose_feature_filter,
    choose_feature_ranking,
    choose_missing_treatment,
    choose_outlier_treatment,
    choose_scaling,
)
from gristwork.plans.comparison.thresholds import (
    redundancy_threshold_study,
    variance_threshold_study,
)
from gristwork.plans.encoding.accidents import (
    accident_rate_encode,
    accident_split_encode,
    one_hot_with_missing,
)
from gristwork.plans.encoding.flights import (
    flight_drop_encode,
    flight_encoder_fit,
    flight_one_hot_encode,
)
from gristwork.plans.evaluation.predictions import (
    binary_metrics,
    class_report,
    confusion_matrix,
    roc_curve,
)
from gristwork.plans.forecasting.comparison import traffic_forecast_comparison
from gristwork.plans.forecasting.neural import (
    lstm_forecast_study,
    lstm_multivariate_forecast,
    mlp_forecast_study,
)
from gristwork.plans.forecasting.statistical import (
    arima_forecast,
    arima_study,
    baseline_forecasts,
    exp_smoothing_forecast,
    exp_smoothing_study,
    residual_diagnostics,
    var_forecast,
    var_lag_study,
)
from gristwork.plans.ingest.accidents import accident_csv_ingest
from gristwork.plans.ingest.files import csv_file_export, csv_file_ingest
from gristwork.plans.preparation.balancing import (
    balance_oversample,
    balance_smote,
    balance_undersample,
)
from gristwork.plans.preparation.features import (
    anova_top_features,
    recursive_feature_elimination,
    redundancy_filter,
    variance_filter,
)
from gristwork.plans.preparation.missing import (
    flight_missing_drop,
    impute_and_standardize,
    impute_knn,
    impute_knn_table,
    impute_markers,
    impute_mean_mode,
)
from gristwork.plans.preparation.outliers import (
    flight_outliers_drop,
    flight_outliers_truncate,
    outliers_isolation_forest,
    outliers_to_median,
    outliers_zscore,
)
from gristwork.plans.preparation.sampling import (
    flight_downsample_split,
    sample_exact,
    sample_stratified,
)
from gristwork.plans.preparation.scaling import (
    flight_scaling,
    flight_scaling_boxplots,
    scaling_box_plots,
)
from gristwork.plans.profiling.distributions import (
    distribution_fits,
    flight_distribution_report,
    lognormal_density,
    lognormal_fit,
    numeric_histograms,
)
from gristwork.plans.profiling.granularity import (
    accident_granularity_report,
    accident_level_labels,
    date_granularity_counts,
    flight_calendar_labels,
    flight_granularity_report,
)
from gristwork.plans.profiling.relations import (
    accident_sparsity_report,
    crash_correlation_report,
    flight_correlation_report,
    flight_sparsity_report,
)
from gristwork.plans.profiling.variables import (
    approx_column_profile,
    class_balance,
    dimensionality_report,
    injury_rate_by_category,
    symbolic_value_counts,
)
from gristwork.plans.traffic.profiles import (
    series_autocorrelation,
    series_decompose,
    series_segment_means,
    traffic_dimensionality_report,
    traffic_distribution_report,
    traffic_stationarity_report,
)
from gristwork.plans.traffic.transforms import (
    series_calendar_resample,
    series_lag_smooth_difference,
    series_training_windows,
    traffic_gap_fill,
    traffic_series_prepare,
    traffic_transformation_study,
)
from gristwork.streaming.requests import stream_request_encode, stream_request_scoring
from gristwork.streaming.traffic import stream_traffic_forecast, stream_traffic_hourly

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        accident_csv_ingest,
        csv_file_export,
        csv_file_ingest,
        flight_distribution_report,
        numeric_histograms,
        distribution_fits,
        lognormal_fit,
        lognormal_density,
        flight_granularity_report,
        accident_granularity_report,
        date_granularity_counts,
        accident_level_labels,
        flight_calendar_labels,
        flight_sparsity_report,
        accident_sparsity_report,
        crash_correlation_report,
        flight_correlation_report,
        dimensionality_report,
        injury_rate_by_category,
        symbolic_value_counts,
        class_balance,
        approx_column_profile,
        accident_rate_encode,
        accident_split_encode,
        one_hot_with_missing,
        flight_one_hot_encode,
        flight_encoder_fit,
        flight_drop_encode,
        balance_oversample,
        balance_smote,
        balance_undersample,
        variance_filter,
        redundancy_filter,
        anova_top_features,
        recursive_feature_elimination,
        flight_missing_drop,
        impute_mean_mode,
        impute_and_standardize,
        impute_knn,
        impute_knn_table,
        impute_markers,
        flight_outliers_drop,
        flight_outliers_truncate,
        outliers_to_median,
        outliers_zscore,
        outliers_isolation_forest,
        flight_downsample_split,
        sample_exact,
        sample_stratified,
        flight_scaling,
        flight_scaling_boxplots,
        scaling_box_plots,
        flight_prepare_evaluate,
        flight_staged_preparation,
        accident_staged_preparation,
        accident_staged_preparation_f1,
        choose_missing_treatment,
        choose_outlier_treatment,
        choose_scaling,
        choose_balancing,
        choose_feature_filter,
        choose_feature_ranking,
        variance_threshold_study,
        redundancy_threshold_study,
        logistic_coefficients,
        tree_feature_importances,
        tree_node_report,
        baseline_leaderboard,
        accident_baseline_leaderboard,
        flight_baseline_leaderboard,
        knn_predict,
        approx_nearest_neighbours,
        naive_bayes_study,
        accident_naive_bayes_study,
        knn_study,
        logistic_regression_study,
        mlp_study,
        accident_mlp_study,
        decision_tree_study,
        random_forest_study,
        gradient_boosting_study,
        cross_validated_search,
        cross_validated_tree_search,
        accident_csv_to_model,
        accident_model_comparison,
        accident_cross_validated_leaderboard,
        flight_train_deploy,
        flight_saved_winners,
        score_table,
        flight_one_hot_classifier,
        flight_one_hot_bayes_study,
        model_comparison,
        binary_metrics,
        class_report,
        confusion_matrix,
        roc_curve,
        traffic_dimensionality_report,
        traffic_distribution_report,
        traffic_stationarity_report,
        series_autocorrelation,
        series_decompose,
        series_segment_means,
        traffic_transformation_study,
        traffic_series_prepare,
        series_calendar_resample,
        traffic_gap_fill,
        series_lag_smooth_difference,
        series_training_windows,
        mlp_forecast_study,
        lstm_forecast_study,
        lstm_multivariate_forecast,
        exp_smoothing_study,
        arima_study,
        baseline_forecasts,
        exp_smoothing_forecast,
        arima_forecast,
        var_forecast,
        residual_diagnostics,
        var_lag_study,
        traffic_forecast_comparison,
        stream_request_encode,
        stream_request_scoring,
        stream_traffic_hourly,
        stream_traffic_forecast,
    )
}


def load_equivalent_sql(job: Job) -> str | None:
    """Load the equivalent DuckDB query from the job's package, or return None if there is none.

    Each ``-- include path`` line is replaced with the CTEs in that file, resolved relative to the package root.
    """
    if not (package := job.__module__.rpartition(".")[0]):
        return None
    sql_file = files(package) / f"{job.__name__}.sql"
    return _expand_includes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def _expand_includes(sql: str) -> str:
    def read_include(match: re.Match) -> str:
        return _expand_includes((files("gristwork") / match[1]).read_text("utf-8"))

    return re.sub(r"^-- include (\S+)$", read_include, sql, flags=re.MULTILINE)
