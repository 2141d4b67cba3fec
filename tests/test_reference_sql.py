"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from conftest import data_dir
from emberlake.operators import log_reports as R
from emberlake.operators import metrics as M
from emberlake.operators import relational as RL
from emberlake.plans import log_jobs, source_jobs

TABLES = ["log_records", "shop_orders", "crm_customers", "metric_points", "alert_log"]


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir(folder)}/{t}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def as_set(cols, rows):
    return sorted((tuple(norm(r[c] if not isinstance(r, tuple) else r[i]) for i, c in enumerate(cols)) for r in rows), key=repr)


CASES = [
    ("order_status_totals", source_jobs.order_status_totals, RL.ORDER_STATUS_TOTALS_SQL),
    ("order_daily_revenue", source_jobs.order_daily_revenue, RL.ORDER_DAILY_REVENUE_SQL),
    ("jdbc_order_increment", source_jobs.jdbc_order_increment, RL.ORDER_INCREMENT_SQL),
    ("jdbc_order_lookback_increment", source_jobs.jdbc_order_lookback_increment, RL.ORDER_LOOKBACK_INCREMENT_SQL),
    ("jdbc_customer_increment", source_jobs.jdbc_customer_increment, RL.CUSTOMER_INCREMENT_SQL),
    ("latest_metric_points", source_jobs.latest_metric_points, M.LATEST_METRIC_POINTS_SQL),
    ("metric_point_normalize", source_jobs.metric_point_normalize, M.METRIC_POINT_NORMALIZE_SQL),
    ("metrics_feed", source_jobs.metrics_feed, M.METRICS_FEED_SQL),
    ("alerts_feed", source_jobs.alerts_feed, M.ALERTS_FEED_SQL),
    ("hourly_topic_volume", log_jobs.hourly_topic_volume, R.HOURLY_TOPIC_VOLUME_SQL),
    ("bronze_retention_tiers", log_jobs.bronze_retention_tiers, R.BRONZE_RETENTION_TIERS_SQL),
    ("key_skew_report", log_jobs.key_skew_report, R.KEY_SKEW_REPORT_SQL),
    ("approx_heavy_keys", log_jobs.approx_heavy_keys, R.APPROX_HEAVY_KEYS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, job, sql, folder):
    cols, want = duck(folder, sql)
    df = job(spark, data_dir(folder))
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert as_set(cols, got) == as_set(cols, want)
