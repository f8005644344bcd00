"""Jobs against the SQL statements of their results (DuckDB), at sf0.01."""

import os

import duckdb
import pytest
from support import data_root

from tidewater.plans import logs, topics

JOBS = {
    "partition_offset_report": (topics.partition_offset_report_job, topics.PARTITION_OFFSET_REPORT_SQL),
    "out_of_order_report": (topics.out_of_order_report_job, topics.OUT_OF_ORDER_REPORT_SQL),
    "commit_rewinds": (topics.commit_rewinds_job, topics.COMMIT_REWINDS_SQL),
    "consumer_lag": (topics.consumer_lag_job, topics.CONSUMER_LAG_SQL),
    "resume_from_commits": (topics.resume_from_commits_job, topics.RESUME_FATAL_WINDOW_APP_SQL),
    "dedup_replays": (logs.dedup_replays_job, logs.DEDUP_REPLAYS_SQL),
    "merge_topics": (logs.merge_topics_job, logs.MERGE_TOPICS_SQL),
    "dedup_producer_retries": (logs.dedup_producer_retries_job, logs.DEDUP_PRODUCER_RETRIES_SQL),
    "replay_from_time": (logs.replay_from_time_job, logs.REPLAY_FROM_2026_02_05_SQL),
}
TABLES = ("log_records", "mirror_records", "text_lines", "consumer_offsets")


def norm(v):
    if hasattr(v, "timestamp"):
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name):
    tables = os.path.join(data_root(), "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    job, sql = JOBS[name]
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    want = sorted(repr(tuple(norm(v) for v in r)) for r in cur.fetchall())
    df = job(spark, tables)
    assert df.columns == cols
    import datetime as dt
    got = []
    for r in df.collect():
        vals = []
        for v in r:
            if isinstance(v, dt.datetime):
                v = v.replace(tzinfo=dt.timezone.utc) if v.tzinfo is None else v
            vals.append(norm(v))
        got.append(repr(tuple(vals)))
    assert sorted(got) == want
