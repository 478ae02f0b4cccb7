"""Run a job from the command line: read a folder of topic tables, write the result.

    python -m busline.cli <job> <input folder> <output folder> [--format parquet|json]

Running streams have a command of their own: `python -m busline.streaming.cli`.
"""

from __future__ import annotations

import argparse

from busline.plans import batches, corrections, deliveries, messages, producers, publishing, topics
from busline.plans.outputs import write_results
from busline.session import build_session

JOBS = {
    "mark_processed": messages.mark_processed_job,
    "message_counts_10s": messages.message_counts_10s,
    "log_batches_10s": messages.log_batches_10s,
    "concat_final_1m_grace_1s": messages.concat_final_1m_grace_1s,
    "concat_final_5m": messages.concat_final_5m,
    "concat_final_1m": messages.concat_final_1m,
    "string_batches_1m": messages.string_batches_1m,
    "log_sessions_15s": messages.log_sessions_15s,
    "short_sessions_3s": messages.short_sessions_3s,
    "window_alerts_10m": messages.window_alerts_10m,
    "window_print_lines": messages.window_print_lines_1m,
    "running_count": messages.running_count_10s,
    "running_concat": messages.running_concat_1m,
    "late_records": messages.late_records_1m,
    "decode_log_entries": messages.decode_log_entries_job,
    "rejected_log_lines": messages.rejected_log_lines_job,
    "top_messages_daily": messages.top_messages_daily,
    "heavy_messages": messages.approx_heavy_messages,
    "distinct_messages_hourly": messages.approx_distinct_messages_hourly,
    "producer_window_stats": messages.producer_window_stats,
    "window_alert_messages": messages.window_alert_messages_10m,
    "decode_delivery_requests": deliveries.decode_delivery_requests,
    "rejected_delivery_requests": deliveries.rejected_delivery_requests,
    "request_reject_rates_hourly": deliveries.request_reject_rates_hourly,
    "canonical_delivery_json": deliveries.canonical_delivery_json,
    "delivery_batches_by_queue": deliveries.delivery_batches_by_queue,
    "queue_window_counts": deliveries.queue_window_counts_2m,
    "delivery_batch_items": deliveries.delivery_batch_items,
    "delayed_delivery": deliveries.delayed_delivery,
    "delivery_outcomes": deliveries.delivery_outcomes_job,
    "pending_backlog": deliveries.pending_backlog,
    "backlog_by_queue": deliveries.backlog_by_queue_job,
    "due_schedule_hourly": deliveries.due_schedule_hourly_job,
    "release_delay_by_queue": deliveries.release_delay_by_queue,
    "backlog_hourly": deliveries.backlog_hourly_job,
    "rescheduled_deliveries": deliveries.rescheduled_deliveries,
    "delivery_history": deliveries.delivery_history,
    "overdue_on_arrival": deliveries.overdue_on_arrival_job,
    "distinct_uuids_daily": deliveries.approx_distinct_uuids_daily,
    "decode_delivery_batches": batches.decode_delivery_batches,
    "flatten_batches": batches.flatten_batches,
    "due_deliveries_from_batches": batches.due_deliveries_from_batches,
    "rejected_delivery_batches": batches.rejected_delivery_batches,
    "batches_with_due_items": batches.batches_with_due_items,
    "duplicate_due_copies": batches.duplicate_due_copies,
    "due_deliveries_once": batches.due_deliveries_once,
    "compact_latest_batches": batches.compact_latest_batches,
    "batch_size_profile": batches.batch_size_profile_job,
    "batch_size_quantiles": batches.approx_batch_size_quantiles,
    "decode_windowed_keys": batches.decode_windowed_keys,
    "dedupe_topic_records": topics.dedupe_topic_records,
    "consumer_lag": topics.consumer_lag_job,
    "resume_from_committed": topics.resume_from_committed,
    "offset_resets": topics.offset_resets_job,
    "offset_gaps": topics.offset_gaps_job,
    "seek_by_time": topics.seek_by_time,
    "partition_profile": topics.partition_profile_job,
    "lateness_quantiles": topics.approx_lateness_quantiles,
    "outgoing_records": publishing.outgoing_records,
    "silent_producers": producers.silent_producers,
    "collapse_repeated_messages": producers.collapse_repeated_messages,
    "message_templates_daily": producers.message_templates_daily,
    "restate_final_windows": corrections.restate_final_windows,
    "resubmit_misdated_deliveries": corrections.resubmit_misdated_deliveries,
    "lost_batch_deliveries": corrections.lost_batch_deliveries,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    args = parser.parse_args(argv)
    spark = build_session()
    write_results(JOBS[args.job](spark, args.input), args.output, args.format)


if __name__ == "__main__":
    main()
