"""Each job with a SQL statement of its result equals DuckDB over the same tables."""

import pytest

from furrow.plans import alignment, archive, backfill, ingest, output, profiles, refresh, windows
from tests.helpers import duck, rows_of, sql_rows

CASES = [
    (alignment.sensor_alignment, alignment.SENSOR_ALIGNMENT_SQL),
    (alignment.planter_alignment, alignment.PLANTER_ALIGNMENT_SQL),
    (alignment.arrival_replay_alignment, alignment.ARRIVAL_REPLAY_ALIGNMENT_SQL),
    (alignment.sensor_alignment_outer, alignment.SENSOR_ALIGNMENT_OUTER_SQL),
    (alignment.aligned_summary, alignment.ALIGNED_SUMMARY_SQL),
    (alignment.window_join, alignment.WINDOW_JOIN_SQL),
    (alignment.alignment_coverage, alignment.ALIGNMENT_COVERAGE_SQL),
    (alignment.partials_alignment, alignment.PARTIALS_ALIGNMENT_SQL),
    (ingest.ingest_feeds, ingest.INGEST_FEEDS_SQL),
    (ingest.assign_event_time, ingest.ASSIGN_EVENT_TIME_SQL),
    (ingest.assign_windows, ingest.ASSIGN_WINDOWS_SQL),
    (ingest.feed_key_mismatch, ingest.FEED_KEY_MISMATCH_SQL),
    (ingest.first_measurement, ingest.FIRST_MEASUREMENT_SQL),
    (output.encode_decode_roundtrip, output.ENCODE_DECODE_ROUNDTRIP_SQL),
    (output.render_lines, output.RENDER_LINES_SQL),
    (output.encode_readings, output.ENCODE_READINGS_SQL),
    (output.export_feeds, output.EXPORT_FEEDS_SQL),
    (output.console_tap, output.CONSOLE_TAP_SQL),
    (output.text_sink, output.TEXT_SINK_SQL),
    (output.bucketed_sink, output.BUCKETED_SINK_SQL),
    (output.replace_output, output.REPLACE_OUTPUT_SQL),
    (alignment.hourly_alignment_rollup, alignment.HOURLY_ALIGNMENT_ROLLUP_SQL),
    (alignment.unit_window_counts, alignment.UNIT_WINDOW_COUNTS_SQL),
    (alignment.unit_feed_dropouts, alignment.UNIT_FEED_DROPOUTS_SQL),
    (alignment.lateness_losses, alignment.LATENESS_LOSSES_SQL),
    (ingest.feed_window_summary, ingest.FEED_WINDOW_SUMMARY_SQL),
    (backfill.unit_summary_backfill, backfill.UNIT_SUMMARY_BACKFILL_SQL),
    (windows.window_average, windows.WINDOW_AVERAGE_SQL),
    (windows.window_average_dedup, windows.WINDOW_AVERAGE_DEDUP_SQL),
    (windows.last_attributes, windows.LAST_ATTRIBUTES_SQL),
    (windows.split_partials, windows.SPLIT_PARTIALS_SQL),
    (windows.merge_partials, windows.MERGE_PARTIALS_SQL),
    (profiles.value_histogram, profiles.VALUE_HISTOGRAM_SQL),
    (profiles.top_units_by_readings, profiles.TOP_UNITS_BY_READINGS_SQL),
    (profiles.out_of_range_readings, profiles.OUT_OF_RANGE_READINGS_SQL),
    (profiles.feed_value_stats, profiles.FEED_VALUE_STATS_SQL),
    (profiles.unit_activity, profiles.UNIT_ACTIVITY_SQL),
    (profiles.minute_rollup, profiles.MINUTE_ROLLUP_SQL),
    (profiles.late_arrival_profile, profiles.LATE_ARRIVAL_PROFILE_SQL),
    (profiles.drop_late, profiles.DROP_LATE_SQL),
    (profiles.late_readings_report, profiles.LATE_READINGS_REPORT_SQL),
    (ingest.decode_readings, ingest.DECODE_READINGS_SQL),
    (ingest.reject_malformed_lenient, ingest.DECODE_READINGS_SQL),
    (ingest.malformed_line_counts, ingest.MALFORMED_LINE_COUNTS_SQL),
    (ingest.repeated_lines, ingest.REPEATED_LINES_SQL),
    (output.joined_console_tap, output.JOINED_CONSOLE_TAP_SQL),
    (ingest.feed_arrival_gaps, ingest.FEED_ARRIVAL_GAPS_SQL),
    (ingest.quarantine_lines, ingest.QUARANTINE_LINES_SQL),
    (ingest.unit_arrival_gaps, ingest.UNIT_ARRIVAL_GAPS_SQL),
    (alignment.unit_run_report, alignment.UNIT_RUN_REPORT_SQL),
    (output.load_summary_lines, output.LOAD_SUMMARY_LINES_SQL),
    (refresh.late_file_refresh, refresh.LATE_FILE_REFRESH_SQL),
    (archive.feed_archive, archive.FEED_ARCHIVE_SQL),
    (profiles.stuck_sensors, profiles.STUCK_SENSORS_SQL),
    (profiles.unit_peer_comparison, profiles.UNIT_PEER_COMPARISON_SQL),
    (ingest.wire_format_profile, ingest.WIRE_FORMAT_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_equals_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    got = rows_of(job(spark, data_dir))
    want = sql_rows(duck(data_dir), sql)
    assert got == want
