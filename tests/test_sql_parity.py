"""Each job with a DuckDB statement of its result returns exactly the statement's rows, on the
odd-rows tables (nulls, repeats, dirty text) and on a small and a medium scale."""

from __future__ import annotations

import os

import pytest

from fieldledger.plans import analyses, devices, fieldlog, loggers, qa, snapshot, windows
from helpers import duckdb_rows, spark_rows

TABLES = ["logger_readings", "logger_files", "field_log", "qa_cells", "usable_windows", "stored_deployments",
          "stored_recordings", "stored_devices", "stored_datasets", "vocabulary", "analyses", "detections"]

CASES = {
    "harmonize_field_log": (fieldlog.harmonize_field_log, fieldlog.HARMONIZED_FIELD_LOG_SQL),
    "organization_from_code": (fieldlog.organization_codes, fieldlog.FIELD_LOG_ORGANIZATIONS_SQL),
    "project_site_from_code": (fieldlog.project_site_codes, fieldlog.PROJECT_SITE_CODES_SQL),
    "exportable_deployments": (fieldlog.exportable_deployments, fieldlog.EXPORTABLE_DEPLOYMENTS_SQL),
    "repeated_deployment_rows": (fieldlog.repeated_deployment_rows, fieldlog.REPEATED_DEPLOYMENT_ROWS_SQL),
    "most_complete_field_log_row": (fieldlog.most_complete_field_log_row, fieldlog.MOST_COMPLETE_FIELD_LOG_ROW_SQL),
    "usable_windows_parsed": (windows.usable_windows_parsed, windows.USABLE_WINDOWS_PARSED_SQL),
    "companion_fpod_recordings": (windows.companion_fpod_recordings, windows.COMPANION_FPOD_RECORDINGS_SQL),
    "logger_file_catalogue": (loggers.logger_file_catalogue, loggers.LOGGER_FILE_CATALOGUE_SQL),
    "untrimmed_file_groups": (loggers.untrimmed_file_groups, loggers.UNTRIMMED_FILE_GROUPS_SQL),
    "distinct_readings": (loggers.distinct_readings, loggers.DISTINCT_READINGS_SQL),
    "parent_deployment_codes": (snapshot.parent_deployment_codes, snapshot.PARENT_DEPLOYMENT_CODES_SQL),
    "snapshot_device_codes": (snapshot.snapshot_device_codes, snapshot.SNAPSHOT_DEVICE_CODES_SQL),
    "merged_device_codes": (snapshot.merged_device_codes, snapshot.MERGED_DEVICE_CODES_SQL),
    "denormalized_snapshot": (snapshot.denormalized_snapshot, snapshot.DENORMALIZED_SNAPSHOT_SQL),
    "split_vocabularies": (snapshot.split_vocabularies, snapshot.SPLIT_VOCABULARIES_SQL),
    "analysis_source_items": (analyses.analysis_source_items, analyses.ANALYSIS_SOURCE_ITEMS_SQL),
    "repeated_analysis_keys": (analyses.repeated_analysis_keys, analyses.REPEATED_ANALYSIS_KEYS_SQL),
    "split_qualified_codes": (analyses.split_qualified_codes, analyses.SPLIT_QUALIFIED_CODES_SQL),
    "invalid_detection_vocabulary": (analyses.invalid_detection_vocabulary, analyses.INVALID_DETECTION_VOCABULARY_SQL),
    "orphan_detections": (analyses.orphan_detections, analyses.ORPHAN_DETECTIONS_SQL),
    "example_offenders": (analyses.example_offenders, analyses.EXAMPLE_OFFENDERS_SQL),
    "invalid_analysis_sources": (analyses.invalid_analysis_sources, analyses.INVALID_ANALYSIS_SOURCES_SQL),
    "undeclared_detection_sources": (analyses.undeclared_detection_sources, analyses.UNDECLARED_DETECTION_SOURCES_SQL),
    "start_after_end": (analyses.start_after_end, analyses.START_AFTER_END_SQL),
    "coordinates_out_of_bounds": (fieldlog.coordinates_out_of_bounds, fieldlog.COORDINATES_OUT_OF_BOUNDS_SQL),
    "future_start_times": (fieldlog.future_start_times, fieldlog.FUTURE_START_TIMES_SQL),
    "device_type_of_code": (devices.device_type_of_code, devices.DEVICE_TYPE_OF_CODE_SQL),
    "mark_new_deployments": (snapshot.mark_new_deployments, snapshot.MARK_NEW_DEPLOYMENTS_SQL),
    "drop_already_stored": (snapshot.drop_already_stored, snapshot.DROP_ALREADY_STORED_SQL),
    "backfill_candidates": (snapshot.backfill_candidates, snapshot.BACKFILL_CANDIDATES_SQL),
    "fill_from_snapshot": (snapshot.fill_from_snapshot, snapshot.FILL_FROM_SNAPSHOT_SQL),
    "new_organizations": (snapshot.new_organizations, snapshot.NEW_ORGANIZATIONS_SQL),
    "first_qa_row_per_deployment": (qa.first_qa_row_per_deployment, qa.FIRST_QA_ROW_PER_DEPLOYMENT_SQL),
    "recording_codes_numbered": (qa.recording_codes_numbered, qa.RECORDING_CODES_NUMBERED_SQL),
    "qa_embedded_serials": (qa.qa_embedded_serials, qa.QA_EMBEDDED_SERIALS_SQL),
    "invalid_timezones": (qa.invalid_timezones, qa.INVALID_TIMEZONES_SQL),
    "device_roster": (devices.device_roster, devices.DEVICE_ROSTER_SQL),
    "match_logger_files": (devices.match_logger_files, devices.MATCH_LOGGER_FILES_SQL),
    "combined_field_comments": (fieldlog.combined_field_comments, fieldlog.COMBINED_FIELD_COMMENTS_SQL),
    "deployment_device_codes": (fieldlog.deployment_device_codes, fieldlog.DEPLOYMENT_DEVICE_CODES_SQL),
    "fill_status_within_deployment": (fieldlog.fill_status_within_deployment,
                                      fieldlog.FILL_STATUS_WITHIN_DEPLOYMENT_SQL),
    "compromised_intervals": (qa.compromised_intervals, qa.COMPROMISED_INTERVALS_SQL),
    "resolve_device_codes": (devices.resolve_device_codes, devices.RESOLVE_DEVICE_CODES_SQL),
    "known_device_keys": (devices.known_device_keys, devices.KNOWN_DEVICE_KEYS_SQL),
    "stored_plus_pending_devices": (devices.stored_plus_pending_devices, devices.STORED_PLUS_PENDING_DEVICES_SQL),
    "dataset_coverage_report": (devices.dataset_coverage_report, devices.DATASET_COVERAGE_REPORT_SQL),
    "dataset_completeness_counts": (devices.dataset_completeness_counts, devices.DATASET_COMPLETENESS_COUNTS_SQL),
    "missing_mandatory_recording_values": (qa.missing_mandatory_recording_values,
                                           qa.MISSING_MANDATORY_RECORDING_VALUES_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, name, scale):
    job, sql = CASES[name]
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    df = job(spark, folder)
    cols, expected = duckdb_rows(sql, folder, TABLES)
    assert df.columns == cols
    got = spark_rows(df)
    assert got == expected
