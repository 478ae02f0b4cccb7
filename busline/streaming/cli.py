"""Start running jobs from the command line: they publish a record (key, JSON value) per result.

    python -m busline.streaming.cli <job> <input> <output> <checkpoint folder> [--brokers host:port] [--once]
    python -m busline.streaming.cli all <landing folder> <output> <checkpoint folder> [--once]

Input and output are folders, or topics if `--brokers` is given. A job runs until it is stopped, or with
`--once` until it has read all that is there; started again, it goes on where it left off. `all` starts
every job on its topic of the landing folder, and with `--once` reports what each has read and published.
`held` shows what a delayed delivery still holds, from its checkpoint folder:

    python -m busline.streaming.cli held <checkpoint folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from busline.session import build_session
from busline.sources.broker import broker_records, publish_stream
from busline.sources.topics import kafka_topic, stream_topic
from busline.streaming import jobs
from busline.streaming.catalog import JOBS, report, start_all, start_job
from busline.streaming.delay import pending_requests


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=[*sorted(JOBS), "all", "held"])
    parser.add_argument("input")
    parser.add_argument("output", nargs="?")
    parser.add_argument("checkpoint", nargs="?")
    parser.add_argument("--brokers")
    parser.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)
    if args.job != "held" and not args.checkpoint:
        parser.error("name an output and a checkpoint folder")
    if args.brokers and (args.once or args.job in ("all", "held")):
        parser.error("--once, all and held read folders only")
    spark = build_session()
    if args.job == "held":
        pending_requests(spark, args.input).show(1000, truncate=False)
    elif args.job == "all":
        for query in start_all(spark, args.input, args.output, args.checkpoint, args.once).values():
            query.awaitTermination()
        report(spark, args.input, args.output).orderBy("job").show(len(JOBS), truncate=False)
    elif args.brokers:
        job = JOBS[args.job]
        if job.rocksdb:
            jobs.use_rocksdb(spark)
        records = job.results(kafka_topic(spark, args.brokers, args.input))
        sent = broker_records(records, args.output, F.col("key"), F.col("value"))
        publish_stream(sent, args.brokers, args.checkpoint, job.mode).awaitTermination()
    else:
        start_job(args.job, stream_topic(spark, args.input), args.output, args.checkpoint, args.once).awaitTermination()


if __name__ == "__main__":
    main()
