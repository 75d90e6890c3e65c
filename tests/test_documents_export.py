"""Weekly documents, relational export and the archive."""

import pytest

from sigframe import defaults
from sigframe.operators import documents, export
from sigframe.operators import documents_sql as DS
from sigframe.operators import export_sql as ES
from sigframe.sqlref import render
from tests.helpers import assert_same_rows, duck, sf_dir

EXPORT = dict(label=defaults.EXPORT_LABEL)
ARCHIVE = dict(label=defaults.ARCHIVE_LABEL)
LOG = dict(label=defaults.WEEK_LABEL)

CASES = [
    (documents.run_dedupe_weekly_docs, DS.DEDUPE_WEEKLY_DOCS, {}),
    (documents.run_validate_weekly_docs, DS.VALIDATE_WEEKLY_DOCS, {}),
    (documents.run_normalize_weekly_doc_order, DS.NORMALIZE_WEEKLY_DOC_ORDER, {}),
    (documents.run_weekday_profile_from_docs, DS.WEEKDAY_PROFILE_FROM_DOCS, {}),
    (export.run_week_info_export, ES.WEEK_INFO_EXPORT, EXPORT),
    (export.run_week_time_detail_export, ES.WEEK_TIME_DETAIL_EXPORT, EXPORT),
    (export.run_week_day_detail_export, ES.WEEK_DAY_DETAIL_EXPORT, EXPORT),
    (export.run_week_signal_time_from_log, ES.WEEK_SIGNAL_TIME_FROM_LOG, LOG),
    (export.run_week_signal_day_from_log, ES.WEEK_SIGNAL_DAY_FROM_LOG, LOG),
    (export.run_week_signal_time_mart, ES.WEEK_SIGNAL_TIME_MART, ARCHIVE),
    (export.run_week_signal_day_mart, ES.WEEK_SIGNAL_DAY_MART, ARCHIVE),
    (export.run_ordered_week_signal_time, ES.ORDERED_WEEK_SIGNAL_TIME, ARCHIVE),
    (export.run_archive_integrity_report, ES.ARCHIVE_INTEGRITY_REPORT, {}),
    (export.run_orphan_detail_rows, ES.ORPHAN_DETAIL_ROWS, {}),
    (export.run_rebuild_weekly_lists_from_archive, ES.REBUILD_WEEKLY_LISTS_FROM_ARCHIVE, {}),
    (export.run_merge_week_headers, ES.MERGE_WEEK_HEADERS, {}),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql,params", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, run, sql, params):
    d = sf_dir(folder)
    assert_same_rows(run(spark, d), duck(d), render(sql, **params))
