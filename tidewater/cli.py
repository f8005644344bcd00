"""Run a job over a folder of topic tables from the command line.

    python -m tidewater list
    python -m tidewater run fatal_window_counts --tables /data/topics --out /data/out/fatal
    python -m tidewater run word_count --tables /data/topics --show 20
    python -m tidewater stream --topic /data/svc.logs --partitions 64 --out /data/fatal --checkpoint /state/fatal

``stream`` sends each closed FATAL window of a growing topic folder to the output
folder, as a key and value record, until it is stopped; it goes on from its
checkpoint.  With ``--once`` it stops after what is there, and with ``--ended``
it also closes the windows that wait for more.

Under spark-submit the session comes from the cluster; locally ``--master``
picks one (default ``local[*]``).
"""

from __future__ import annotations

import argparse
import sys

from tidewater.plans import concat, fatal, incidents, logs, services, topics, words

JOBS = {
    "fatal_window_counts": fatal.fatal_window_counts_job,
    "fatal_window_output_records": fatal.fatal_window_output_records_job,
    "fatal_window_updates": fatal.fatal_window_updates_job,
    "grace_window_counts": fatal.grace_window_counts_job,
    "fatal_alert_windows": fatal.fatal_alert_windows_job,
    "late_record_windows": fatal.late_record_windows_job,
    "fatal_total": fatal.fatal_total_job,
    "fatal_records": fatal.fatal_records_job,
    "fatal_counts_by_key_window": fatal.fatal_counts_by_key_window_job,
    "merged_fatal_window_counts": fatal.merged_fatal_window_counts_job,
    "level_counts": logs.level_counts_job,
    "count_by_key": logs.count_by_key_job,
    "hot_keys": logs.hot_keys_job,
    "level_window_counts": logs.level_window_counts_job,
    "fatal_ratio_minute": logs.fatal_ratio_minute_job,
    "service_level_daily": logs.service_level_daily_job,
    "payload_rejects": logs.payload_rejects_job,
    "filter_metrics": logs.filter_metrics_job,
    "log_ingest": logs.log_ingest_job,
    "decode_records": logs.decode_records_job,
    "rekey_by_service": logs.rekey_by_service_job,
    "payload_field_profile": logs.payload_field_profile_job,
    "quarantine_rate_hourly": logs.quarantine_rate_hourly_job,
    "dedup_replays": logs.dedup_replays_job,
    "dedup_producer_retries": logs.dedup_producer_retries_job,
    "merge_topics": logs.merge_topics_job,
    "replay_from_time": logs.replay_from_time_job,
    "latest_value_per_key": logs.latest_value_per_key_job,
    "bytes_sum_window": logs.bytes_sum_window_job,
    "max_latency_by_key_window": logs.max_latency_by_key_window_job,
    "approx_distinct_keys_hourly": logs.approx_distinct_keys_hourly_job,
    "approx_latency_quantiles": logs.approx_latency_quantiles_job,
    "top_fatal_messages": logs.top_fatal_messages_job,
    "fatal_bursts": logs.fatal_bursts_job,
    "fatal_count_anomalies": logs.fatal_count_anomalies_job,
    "log_patterns": incidents.log_patterns_job,
    "fatal_outages": incidents.fatal_outages_job,
    "fatal_incidents": incidents.fatal_incidents_job,
    "failure_precursors": incidents.failure_precursors_job,
    "instance_availability": services.instance_availability_job,
    "stack_trace_hotspots": services.stack_trace_hotspots_job,
    "service_daily_rollup": services.service_daily_rollup_job,
    "value_concat": concat.value_concat_job,
    "concat_by_key": concat.concat_by_key_job,
    "concat_pieces": concat.concat_pieces_job,
    "concat_by_key_window": concat.concat_by_key_window_job,
    "tokenize": words.tokenize_job,
    "word_count": words.word_count_job,
    "word_count_by_key": words.word_count_by_key_job,
    "word_count_updates": words.word_count_updates_job,
    "word_count_tumbling": words.word_count_tumbling_job,
    "word_count_tumbling_updates": words.word_count_tumbling_updates_job,
    "top_words": words.top_words_job,
    "top_words_per_window": words.top_words_per_window_job,
    "encode_word_counts": words.encode_word_counts_job,
    "approx_distinct_words": words.approx_distinct_words_job,
    "approx_heavy_words": words.approx_heavy_words_job,
    "partition_offset_report": topics.partition_offset_report_job,
    "out_of_order_report": topics.out_of_order_report_job,
    "key_partition_spread": topics.key_partition_spread_job,
    "consumer_lag": topics.consumer_lag_job,
    "consumer_time_lag": topics.consumer_time_lag_job,
    "delivery_audit": topics.delivery_audit_job,
    "commit_rewinds": topics.commit_rewinds_job,
    "resume_from_commits": topics.resume_from_commits_job,
}


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="tidewater", description=__doc__.splitlines()[0])
    sub = ap.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result here as Parquet (overwrite)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    stream = sub.add_parser("stream", help="send closed FATAL windows continuously")
    for name, text in (("--topic", "folder of the topic's Parquet files"), ("--out", "folder for output records"),
                       ("--checkpoint", "folder for progress and state")):
        stream.add_argument(name, required=True, help=text)
    stream.add_argument("--partitions", type=int, required=True, help="number of partitions of the topic")
    stream.add_argument("--rejects", help="folder for unusable payloads and the reason")
    stream.add_argument("--updates", action="store_true", help="send growing counts of open windows too")
    stream.add_argument("--every", default="10 seconds", help="time between batches")
    stream.add_argument("--once", action="store_true", help="stop after what is there now")
    stream.add_argument("--ended", action="store_true", help="no more records will come; implies --once")
    stream.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    a = ap.parse_args(argv)
    if a.cmd == "list":
        for name in sorted(JOBS):
            print(name)
        return 0
    from tidewater.session import build_session
    spark = build_session(a.master or "local[*]") if a.master or not _under_submit() \
        else build_session(None)
    if a.cmd == "stream":
        from tidewater.streaming.window_service import start_fatal_output
        queries = start_fatal_output(spark, a.topic, a.out, a.checkpoint, a.partitions, a.rejects, a.ended, a.updates,
                                     None if a.once or a.ended else a.every)
        for query in queries:
            query.awaitTermination()
        return 0
    df = JOBS[a.job](spark, a.tables)
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    if a.show or not a.out:
        df.show(a.show or 20, truncate=False)
    return 0


def _under_submit() -> bool:
    import os
    return "SPARK_SUBMIT_OPTS" in os.environ or "PYSPARK_GATEWAY_PORT" in os.environ


if __name__ == "__main__":
    sys.exit(main())
