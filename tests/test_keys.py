"""Every job's output is unique on its key, over tables with NULLs, copies and repeated keys."""

from __future__ import annotations

import os

import pytest

from trademill.plans import jobs

KEYS = {
    "clean_text": ["run_id"],
    "clean_dates": ["navigation_id", "attempt", "position"],
    "extract_dates": ["navigation_id", "attempt", "position"],
    "format_dates": ["seq"],
    "time_ids": ["id"],
    "enrich_domains_job": ["url"],
    "split_timestamps": ["seq"],
    "crawl_health": ["day"],
    "search_completeness": ["run_id", "filter_key", "filter_strategy", "filter_value"],
    "retry_backlog": ["run_id", "request_id"],
    "missing_days": ["run_id", "filter_key", "start_date"],
    "navigation_roots": ["id"],
    "build_navigations": ["id", "attempt"],
    "import_navigations": ["path"],
    "import_coverages": ["path"],
    "build_coverages": ["office_code", "source"],
    "export_navigations_json": ["id", "attempt"],
    "plan_run_requests": ["run_id", "ordinal"],
    "next_work_list": ["run_id", "unique_key", "case_number"],
    "reachable_requests": ["run_id", "unique_key"],
    "build_marks": ["id"],
    "import_marks": ["path"],
    "export_marks_json": ["id"],
    "archive_artifacts": ["navigation_id", "kind"],
    "export_failures": ["request_id", "kind"],
    "scan_artifacts": ["path"],
    "merge_register": ["office_code", "application_number", "id"],
    "filings_by_feature_country": ["feature", "country"],
    "mark_dates": ["navigation_id", "attempt", "position"],
    "mark_applicants": ["navigation_id", "attempt", "position"],
    "mark_provenance": ["navigation_id", "attempt", "position"],
    "to_wire": ["id"],
    "apply_defaults": ["id"],
    "coverage_records": ["run_id", "filter_key", "filter_value"],
    "navigation_starts": ["id", "attempt"],
    "navigation_landings": ["id", "attempt"],
    "navigation_endings": ["id", "attempt"],
    "navigation_exceptions": ["id", "attempt"],
    "response_errors": ["seq"],
    "collect_urls": ["id", "attempt"],
    "label_attempts": ["run_id", "request_id", "number"],
    "mark_lineage": ["mark_id"],
    "extract_pages": ["navigation_id", "attempt", "position"],
    "classify_pages": ["navigation_id", "attempt", "position"],
    "result_totals": ["run_id", "filter_key", "filter_strategy", "filter_value"],
    "select_image": ["navigation_id", "attempt", "position"],
    "resolve_image_fetches": ["navigation_id", "attempt", "position", "url"],
    "attach_images": ["navigation_id", "attempt", "position"],
    "attach_artifacts": ["navigation_id", "attempt", "position"],
    "mark_identity": ["navigation_id", "attempt", "position"],
    "current_register": ["id"],
    "search_range": ["id"],
    "paginate": ["id"],
    "compute_coverage": ["office_code"],
    "status_changes": ["to_id"],
    "applicant_portfolios": ["name", "country"],
    "class_counts": ["nice_class"],
    "range_requests": ["run_id", "ordinal"],
    "day_requests": ["run_id"],
    "case_requests": ["run_id"],
    "key_requests": ["seq"],
    "pager_links": ["navigation_id", "attempt", "linked_page"],
    "child_requests": ["parent_id", "attempt", "page_number"],
    "result_positions": ["navigation_id", "attempt", "position"],
    "validate_requests": ["seq"],
    "dedupe_requests": ["run_id", "unique_key", "case_number"],
    "unseen_requests": ["run_id", "unique_key", "case_number"],
    "agent_workload": ["name", "identifier"],
    "duplicate_listings": ["navigation_id", "attempt", "page_number", "case_text"],
    "attempt_latency": ["day", "outcome"],
    "image_coverage": ["office_code", "filed_month"],
    "stale_register": ["office_code", "application_number"],
    "sweep_progress": ["run_id"],
    "class_trends": ["nice_class", "filed_month"],
    "agent_changes": ["to_id"],
    "compact_register": ["office_code", "application_number", "id"],
    "register_history": ["office_code", "application_number", "valid_from"],
    "refresh_reports": ["report", "item"],
    "reconcile_archive": ["location"],
    "reparse_archive": ["path"],
    "similar_marks": ["id"],
    "goods_search": ["id", "rank"],
    "party_clusters": ["name", "country"],
    "distinct_applicants": ["nice_class", "period"],
    "peak_concurrency": ["run_id", "day"],
    "error_templates": ["error_type", "template"],
    "parser_drift": ["day", "field"],
    "recrawl_plan": ["office_code", "application_number"],
    "uncaptured_marks": ["office_code", "case_number"],
    "stalled_attempts": ["id", "attempt"],
}


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize("name", sorted(KEYS))
def test_key_is_unique(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    key = KEYS[name]
    total = df.count()
    assert df.select(*key).distinct().count() == total
