"""Each history job equals its DuckDB statement on the shared tables and on the odd copy."""

import pytest

from bandwise.plans import history_jobs as hj

from .compare import assert_frames_match, duck, spark_frame

CASES = [
    ("ingest_history", hj.ingest_history, hj.INGEST_HISTORY_SQL),
    ("history_quality_report", hj.history_quality_report, hj.HISTORY_QUALITY_REPORT_SQL),
    ("history_as_of", hj.history_as_of, hj.HISTORY_AS_OF_SQL),
    ("table_shape", hj.table_shape, hj.TABLE_SHAPE_SQL),
    ("time_split", hj.time_split, hj.TIME_SPLIT_SQL),
    ("split_summary", hj.split_summary, hj.SPLIT_SUMMARY_SQL),
    ("filter_positive_price", hj.filter_positive_price, hj.FILTER_POSITIVE_PRICE_SQL),
    ("filter_valid_interval", hj.filter_valid_interval, hj.FILTER_VALID_INTERVAL_SQL),
    ("drop_incomplete", hj.drop_incomplete, hj.DROP_INCOMPLETE_SQL),
    ("fill_constant", hj.fill_constant, hj.FILL_CONSTANT_SQL),
    ("impute_median", hj.impute_median, hj.IMPUTE_MEDIAN_SQL),
    ("segment_rows", hj.segment_rows, hj.SEGMENT_ROWS_SQL),
    ("calendar_parts", hj.calendar_parts, hj.CALENDAR_PARTS_SQL),
    ("interval_geometry", hj.interval_geometry, hj.INTERVAL_GEOMETRY_SQL),
    ("cyclic_encode", hj.cyclic_encode, hj.CYCLIC_ENCODE_SQL),
    ("power_features", hj.power_features, hj.POWER_FEATURES_SQL),
    ("log_features", hj.log_features, hj.LOG_FEATURES_SQL),
    ("ratio_features", hj.ratio_features, hj.RATIO_FEATURES_SQL),
    ("threshold_flags", hj.threshold_flags, hj.THRESHOLD_FLAGS_SQL),
    ("named_interactions", hj.named_interactions, hj.NAMED_INTERACTIONS_SQL),
    ("pairwise_interactions", hj.pairwise_interactions, hj.PAIRWISE_INTERACTIONS_SQL),
    ("polynomial_features", hj.polynomial_features, hj.POLYNOMIAL_FEATURES_SQL),
    ("repair_interval", hj.repair_interval, hj.REPAIR_INTERVAL_SQL),
    ("apply_calibration", hj.apply_calibration, hj.APPLY_CALIBRATION_SQL),
    ("price_quality_counts", hj.price_quality_counts, hj.PRICE_QUALITY_COUNTS_SQL),
    ("product_stats", hj.product_stats, hj.PRODUCT_STATS_SQL),
    ("attach_product_stats", hj.attach_product_stats, hj.ATTACH_PRODUCT_STATS_SQL),
    ("category_width_table", hj.category_width_table, hj.CATEGORY_WIDTH_TABLE_SQL),
    ("global_medians", hj.global_medians, hj.GLOBAL_MEDIANS_SQL),
    ("category_drift", hj.category_drift, hj.CATEGORY_DRIFT_SQL),
    ("mean_by_flag", hj.mean_by_flag, hj.MEAN_BY_FLAG_SQL),
    ("daily_means", hj.daily_means, hj.DAILY_MEANS_SQL),
    ("seasonal_profile", hj.seasonal_profile, hj.SEASONAL_PROFILE_SQL),
    ("price_histogram", hj.price_histogram, hj.PRICE_HISTOGRAM_SQL),
    ("scatter_density", hj.scatter_density, hj.SCATTER_DENSITY_SQL),
    ("hierarchy_stats", hj.hierarchy_stats, hj.HIERARCHY_STATS_SQL),
    ("describe_cohorts", hj.describe_cohorts, hj.DESCRIBE_COHORTS_SQL),
    ("last_observation", hj.last_observation, hj.LAST_OBSERVATION_SQL),
    ("product_trace", hj.product_trace, hj.PRODUCT_TRACE_SQL),
    ("sort_panel", hj.sort_panel, hj.SORT_PANEL_SQL),
    ("assign_row_ids", hj.assign_row_ids, hj.ASSIGN_ROW_IDS_SQL),
    ("distinct_keys", hj.distinct_keys, hj.DISTINCT_KEYS_SQL),
    ("common_products", hj.common_products, hj.COMMON_PRODUCTS_SQL),
    ("exclusive_products", hj.exclusive_products, hj.EXCLUSIVE_PRODUCTS_SQL),
    ("product_overlap_report", hj.product_overlap_report, hj.PRODUCT_OVERLAP_REPORT_SQL),
    ("flag_new_products", hj.flag_new_products, hj.FLAG_NEW_PRODUCTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, scale, name, job, sql):
    from .conftest import data_dir

    base = data_dir(scale)
    got = spark_frame(job(spark, base))
    want = duck(sql, base)
    assert_frames_match(got, want)
