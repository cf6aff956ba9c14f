"""Each job with a SQL statement of its result, compared with DuckDB over the same tables.

Runs on the 0.01 scale tables and on the small tables with nulls, repeated rows and repeated
keys."""

import pytest

from sluice.plans import cells, csvdrops, events, http, lookup, messages, plays, stations, text
from tests.oracle import assert_same, data_dir, duck

JOBS = [
    (events.events_customer_enrich, events.EVENTS_CUSTOMER_ENRICH_SQL),
    (events.event_overview, events.EVENT_OVERVIEW_SQL),
    (lookup.lookup_daily_merge, lookup.LOOKUP_DAILY_MERGE_SQL),
    (plays.play_active_spans, plays.PLAY_ACTIVE_SPANS_SQL),
    (http.http_latency_by_status, http.HTTP_LATENCY_BY_STATUS_SQL),
    (messages.tumbling_window_counts, messages.TUMBLING_WINDOW_COUNTS_SQL),
    (messages.message_count_per_key, messages.MESSAGE_COUNT_PER_KEY_SQL),
    (messages.message_dedup, messages.MESSAGE_DEDUP_SQL),
    (messages.late_message_quarantine, messages.LATE_MESSAGE_QUARANTINE_SQL),
    (messages.top_payloads_per_day, messages.TOP_PAYLOADS_PER_DAY_SQL),
    (messages.dense_row_ids, messages.DENSE_ROW_IDS_SQL),
    (messages.filter_above_min, messages.FILTER_ABOVE_MIN_SQL),
    (messages.to_cell_mutations, messages.TO_CELL_MUTATIONS_SQL),
    (messages.approx_top_payloads, messages.APPROX_TOP_PAYLOADS_SQL),
    (messages.append_by_window_day, messages.APPEND_BY_WINDOW_DAY_SQL),
    (messages.late_message_share_per_day, messages.LATE_MESSAGE_SHARE_PER_DAY_SQL),
    (messages.redelivery_summary, messages.REDELIVERY_SUMMARY_SQL),
    (lookup.lookup_churn_per_hour, lookup.LOOKUP_CHURN_PER_HOUR_SQL),
    (lookup.lookup_current_state, lookup.LOOKUP_CURRENT_STATE_SQL),
    (lookup.lookup_version_history, lookup.LOOKUP_VERSION_HISTORY_SQL),
    (lookup.lookup_key_value_projection, lookup.LOOKUP_KEY_VALUE_PROJECTION_SQL),
    (lookup.parse_lookup_instants, lookup.PARSE_LOOKUP_INSTANTS_SQL),
    (lookup.lookup_enrich_batch, lookup.LOOKUP_ENRICH_BATCH_SQL),
    (lookup.window_aligned_lookup_batch, lookup.WINDOW_ALIGNED_LOOKUP_BATCH_SQL),
    (lookup.enrichment_miss_summary, lookup.ENRICHMENT_MISS_SUMMARY_SQL),
    (lookup.periodic_lookup_snapshots, lookup.PERIODIC_LOOKUP_SNAPSHOTS_SQL),
    (text.word_count_text, text.WORD_COUNT_TEXT_SQL),
    (text.tokenize_words, text.TOKENIZE_WORDS_SQL),
    (text.blank_line_count, text.BLANK_LINE_COUNT_SQL),
    (text.line_length_stats, text.LINE_LENGTH_STATS_SQL),
    (text.top_words, text.TOP_WORDS_SQL),
    (text.copy_text_lines, text.COPY_TEXT_LINES_SQL),
    (text.text_lines_to_event_table, text.TEXT_LINES_TO_EVENT_TABLE_SQL),
    (plays.play_epoch_conversions, plays.PLAY_EPOCH_CONVERSIONS_SQL),
    (plays.day_partition_ids, plays.DAY_PARTITION_IDS_SQL),
    (plays.play_event_daily_counts, plays.PLAY_EVENT_DAILY_COUNTS_SQL),
    (plays.remap_play_records, plays.REMAP_PLAY_RECORDS_SQL),
    (plays.play_records_quarantine, plays.PLAY_RECORDS_QUARANTINE_SQL),
    (cells.wide_column_upsert, cells.WIDE_COLUMN_UPSERT_SQL),
    (plays.play_quarantine_reload, plays.PLAY_QUARANTINE_RELOAD_SQL),
    (cells.cell_table_compaction, cells.CELL_TABLE_COMPACTION_SQL),
    (cells.cell_rows_pivot, cells.CELL_ROWS_PIVOT_SQL),
    (cells.fan_out_messages, cells.FAN_OUT_MESSAGES_SQL),
    (csvdrops.csv_bad_rows, csvdrops.CSV_BAD_ROWS_SQL),
    (csvdrops.csv_rewritten_files, csvdrops.CSV_REWRITTEN_FILES_SQL),
    (csvdrops.csv_load_with_schema_file, csvdrops.CSV_LOAD_WITH_SCHEMA_FILE_SQL),
    (stations.station_bad_lines, stations.STATION_BAD_LINES_SQL),
    (stations.fetch_time_text, stations.ISO_INSTANT_TEXT_SQL),
    (http.http_enrich_calls, http.HTTP_ENRICH_CALLS_SQL),
    (http.http_status_summary, http.HTTP_STATUS_SUMMARY_SQL),
    (http.hashed_event_ids, http.HASHED_EVENT_IDS_SQL),
    (http.append_ingestion_day, http.APPEND_INGESTION_DAY_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, tables_dir, con, job, sql):
    assert_same(job(spark, tables_dir), con, sql)
