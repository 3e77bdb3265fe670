"""Jobs agree with the DuckDB statements kept beside them."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from patchwork.plans import customers, logs, metrics, reports

CASES = {
    "customer_by_name": (customers.customer_by_name, customers.CUSTOMER_BY_NAME_SQL),
    "customer_by_id": (customers.customer_by_id, customers.CUSTOMER_BY_ID_SQL),
    "customer_list_view": (customers.customer_list_view, customers.CUSTOMER_LIST_VIEW_SQL),
    "customer_name_collisions": (customers.customer_name_collisions, customers.CUSTOMER_NAME_COLLISIONS_SQL),
    "api_request_volume": (customers.api_request_volume, customers.API_REQUEST_VOLUME_SQL),
    "customer_save_requests": (customers.customer_save_requests, customers.CUSTOMER_SAVE_REQUESTS_SQL),
    "customer_save_audit": (customers.customer_save_audit, customers.CUSTOMER_SAVE_AUDIT_SQL),
    "log_dedup": (logs.log_dedup, logs.LOG_DEDUP_SQL),
    "log_select": (logs.log_select, logs.LOG_SELECT_SQL),
    "latency_by_source": (metrics.latency_by_source, metrics.LATENCY_BY_SOURCE_SQL),
    "latency_metrics_job": (metrics.latency_metrics_job, metrics.LATENCY_METRICS_JOB_SQL),
    "offset_gaps": (reports.offset_gaps, reports.OFFSET_GAPS_SQL),
    "duplicate_message_report": (reports.duplicate_message_report, reports.DUPLICATE_MESSAGE_REPORT_SQL),
    "late_message_report": (reports.late_message_report, reports.LATE_MESSAGE_REPORT_SQL),
}

TABLES = ("car_events", "cdc_messages", "car_profiles", "customer_table", "api_requests", "container_logs", "stage_timings")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 4)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, data_root, table_set, name):
    folder = os.path.join(data_root, table_set)
    job, sql = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = _rows(con.execute(sql).fetchall())
    got = _rows(job(spark, folder).collect())
    assert got == expected
