"""Every query whose result can be stated exactly, compared with its SQL in DuckDB."""

import pytest

from rowsmith.plans import (
    access, files, functions, purchases, scores, sites, skew, topics, visitors, warehouse,
)
from tests.oracle import assert_same_rows

CASES = [
    (access.parse_access_log, access.PARSE_ACCESS_LOG_SQL),
    (access.client_traffic_job, access.CLIENT_TRAFFIC_SQL),
    (access.salted_client_traffic, access.SALTED_CLIENT_TRAFFIC_SQL),
    (access.top_clients_by_traffic, access.TOP_CLIENTS_BY_TRAFFIC_SQL),
    (access.hourly_client_traffic, access.HOURLY_CLIENT_TRAFFIC_SQL),
    (access.status_size_by_client, access.STATUS_SIZE_BY_CLIENT_SQL),
    (access.access_duplicate_lines, access.ACCESS_DUPLICATE_LINES_SQL),
    (access.daily_client_traffic, access.DAILY_CLIENT_TRAFFIC_SQL),
    (scores.class_subject_mean_scores, scores.CLASS_SUBJECT_MEAN_SCORES_SQL),
    (scores.subject_score_bands, scores.SUBJECT_SCORE_BANDS_SQL),
    (topics.topic_offset_ranges, topics.TOPIC_OFFSET_RANGES_SQL),
    (topics.topic_late_messages, topics.TOPIC_LATE_MESSAGES_SQL),
    (topics.topic_publish_job, topics.TOPIC_PUBLISH_SQL),
    (topics.topic_ingest_stream, topics.TOPIC_INGEST_SQL),
    (topics.topic_dedup_stream, topics.TOPIC_DEDUP_SQL),
    (topics.topic_word_count_stream, topics.TOPIC_WORD_COUNT_SQL),
    (topics.topic_client_traffic_stream, topics.TOPIC_CLIENT_TRAFFIC_SQL),
    (topics.topic_minute_counts_stream, topics.TOPIC_MINUTE_COUNTS_SQL),
    (topics.topic_latest_value_upsert, topics.TOPIC_LATEST_VALUE_SQL),
    (sites.clean_route_audit_stream, sites.CLEAN_ROUTE_AUDIT_SQL),
    (files.distinct_lines, files.DISTINCT_LINES_SQL),
    (files.duplicate_lines_across_files, files.DUPLICATE_LINES_ACROSS_FILES_SQL),
    (files.suffix_file_counts, files.SUFFIX_FILE_COUNTS_SQL),
    (files.block_fill_report, files.BLOCK_FILL_REPORT_SQL),
    (files.compaction_candidates, files.COMPACTION_CANDIDATES_SQL),
    (functions.remove_random_prefix, functions.REMOVE_RANDOM_PREFIX_SQL),
    (functions.prefix_text, functions.PREFIX_TEXT_SQL),
    (functions.repeated_row_count, functions.REPEATED_ROW_COUNT_SQL),
    (functions.salt_round_trip, functions.SALT_ROUND_TRIP_SQL),
    (warehouse.department_export_job, warehouse.DEPARTMENT_EXPORT_SQL),
    (warehouse.department_load_job, warehouse.DEPARTMENT_LOAD_SQL),
    (warehouse.score_table_declare_job, warehouse.SCORE_TABLE_SQL),
    (purchases.top_n_values, purchases.TOP_N_VALUES_SQL),
    (purchases.top_n_per_bucket, purchases.TOP_N_PER_BUCKET_SQL),
    (purchases.sorted_by_group, purchases.SORTED_BY_GROUP_SQL),
    (purchases.top_prices_per_id, purchases.TOP_PRICES_PER_ID_SQL),
    (purchases.top_rows_per_id, purchases.TOP_ROWS_PER_ID_SQL),
    (purchases.first_field_fanout_job, purchases.FIRST_FIELD_FANOUT_SQL),
    (sites.flag_dirty_records, sites.FLAG_DIRTY_RECORDS_SQL),
    (sites.route_records, sites.ROUTE_RECORDS_SQL),
    (sites.record_quality_counts, sites.RECORD_QUALITY_COUNTS_SQL),
    (sites.route_outcome_counts, sites.ROUTE_OUTCOME_COUNTS_SQL),
    (sites.clean_route_audit_job, sites.CLEAN_ROUTE_AUDIT_SQL),
    (skew.salted_word_count_job, skew.SALTED_WORD_COUNT_SQL),
    (skew.merge_salted_counts_job, skew.MERGE_SALTED_COUNTS_SQL),
    (access.access_log_load_job, access.ACCESS_LOG_LOAD_SQL),
    (access.access_status_share_by_hour, access.ACCESS_STATUS_SHARE_BY_HOUR_SQL),
    (access.client_visits, access.CLIENT_VISITS_SQL),
    (visitors.client_peak_rates, visitors.CLIENT_PEAK_RATES_SQL),
    (visitors.page_transitions, visitors.PAGE_TRANSITIONS_SQL),
    (visitors.client_retention, visitors.CLIENT_RETENTION_SQL),
    (topics.topic_consumer_lag, topics.TOPIC_CONSUMER_LAG_SQL),
    (scores.student_report_cards, scores.STUDENT_REPORT_CARDS_SQL),
    (files.directory_usage, files.DIRECTORY_USAGE_SQL),
    (purchases.shop_revenue_shares, purchases.SHOP_REVENUE_SHARES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, query, sql, sf):
    base = f"{data_root}/{sf}"
    assert_same_rows(query(spark, base), base, sql)
