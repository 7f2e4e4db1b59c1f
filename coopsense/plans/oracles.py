"""Reference SQL per job name, for the jobs whose result is fully determined by the tables.

Jobs with random draws (forest fitting), approximate answers, or a processing
time in their output have no entry.
"""

from coopsense.plans import ingest_sql, live_sql, readings_sql, reporting_sql, training_sql

ORACLE_SQL = {
    "distinct_readings": readings_sql.DISTINCT_READINGS,
    "valid_readings": readings_sql.VALID_READINGS,
    "cleaning_funnel": readings_sql.CLEANING_FUNNEL,
    "null_profile": readings_sql.NULL_PROFILE,
    "feature_null_profile": readings_sql.FEATURE_NULL_PROFILE,
    "range_violation_counts": readings_sql.RANGE_VIOLATION_COUNTS,
    "conflicting_reading_ids": readings_sql.CONFLICTING_READING_IDS,
    "resent_readings": readings_sql.RESENT_READINGS,
    "late_arrivals": readings_sql.LATE_ARRIVALS,
    "training_features": readings_sql.TRAINING_FEATURES,
    "module_partitioned_features": readings_sql.MODULE_PARTITIONED_FEATURES,
    "invalid_share_by_module": readings_sql.INVALID_SHARE_BY_MODULE,
    "hourly_sensor_profile": readings_sql.HOURLY_SENSOR_PROFILE,
    "module_outages": readings_sql.MODULE_OUTAGES,
    "explain_flagged_readings": reporting_sql.EXPLAIN_FLAGGED_READINGS,
    "missed_alerts": live_sql.MISSED_ALERTS,
    "alert_precision_by_module": live_sql.ALERT_PRECISION_BY_MODULE,
    "alert_incidents": live_sql.ALERT_INCIDENTS,
    "load_scored_results": reporting_sql.LOAD_SCORED_RESULTS,
    "anomaly_summary": reporting_sql.ANOMALY_SUMMARY,
    "label_counts": reporting_sql.LABEL_COUNTS,
    "sensor_stats_by_label": reporting_sql.SENSOR_STATS_BY_LABEL,
    "score_stats_by_label": reporting_sql.SCORE_STATS_BY_LABEL,
    "anomalies_by_module": reporting_sql.ANOMALIES_BY_MODULE,
    "anomalies_by_hour": reporting_sql.ANOMALIES_BY_HOUR,
    "anomalies_by_day": reporting_sql.ANOMALIES_BY_DAY,
    "anomaly_rate_by_module": reporting_sql.ANOMALY_RATE_BY_MODULE,
    "feature_deviation": reporting_sql.FEATURE_DEVIATION,
    "score_histogram": reporting_sql.SCORE_HISTOGRAM,
    "box_stats": reporting_sql.BOX_STATS,
    "box_outliers": reporting_sql.BOX_OUTLIERS,
    "top_anomalies": reporting_sql.TOP_ANOMALIES,
    "top_modules": reporting_sql.TOP_MODULES,
    "first_anomalies": reporting_sql.FIRST_ANOMALIES,
    "top_anomalies_per_module": reporting_sql.TOP_ANOMALIES_PER_MODULE,
    "downsample_series": reporting_sql.DOWNSAMPLE_SERIES,
    "append_flagged_anomalies": reporting_sql.APPEND_FLAGGED_ANOMALIES,
    "read_readings_csv": ingest_sql.READ_READINGS_CSV,
    "ingest_readings_csv": ingest_sql.INGEST_READINGS_CSV,
    "merge_new_readings": ingest_sql.MERGE_NEW_READINGS,
    "rejected_csv_rows": ingest_sql.REJECTED_CSV_ROWS,
    "restart_cursor": live_sql.RESTART_CURSOR,
    "pending_readings": live_sql.PENDING_READINGS,
    "next_page_after_cursor": live_sql.NEXT_PAGE_AFTER_CURSOR,
    "context_before_cursor": live_sql.CONTEXT_BEFORE_CURSOR,
    "dedupe_alerts": live_sql.DEDUPE_ALERTS,
    "alert_summary_by_module": live_sql.ALERT_SUMMARY_BY_MODULE,
    "alert_detection_delay": live_sql.ALERT_DETECTION_DELAY,
    "stream_live_features": live_sql.STREAM_LIVE_FEATURES,
    "stream_live_scores": live_sql.STREAM_LIVE_SCORES,
    "stream_batch_counts": live_sql.STREAM_BATCH_COUNTS,
}
