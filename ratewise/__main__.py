"""Command-line entry of the crawl, archive and training services."""

from __future__ import annotations

import argparse
import time

from pyspark.sql import SparkSession

from ratewise.plans.common import job_session
from ratewise.plans.crawl import harvested_messages
from ratewise.schemas import REVIEW_TOPIC
from ratewise.sources import exports, topics
from ratewise.streaming import rescue, retrain, review_stream


def arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratewise", description=__doc__)
    services = parser.add_subparsers(dest="service", required=True)
    crawl = services.add_parser("crawl", help="stored fetches to review messages")
    crawl.add_argument("--tables", required=True, help="folder of the stored tables")
    crawl.add_argument("--topic", required=True, help="folder of the review topic")
    archive = services.add_parser("archive", help="review topic to dated archive files and file events")
    archive.add_argument("--topic", required=True, help="folder of the review topic")
    archive.add_argument("--root", required=True, help="folder of the archive")
    quarantine = services.add_parser("rescue", help="quarantined messages with a separator in their body to archive files")
    quarantine.add_argument("--root", required=True, help="folder of the archive")
    train = services.add_parser("train", help="one model per announced archive file")
    train.add_argument("--events", required=True, help="folder of the file-event topic")
    train.add_argument("--start-version", type=int, help="version that the first new model follows")
    train.add_argument("--connector", help="Spark connector of a search service that also gets the documents")
    train.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="option of that connector")
    for service in (archive, quarantine, train):
        service.add_argument("--work", required=True, help="shared folder for outputs and the checkpoint")
    return parser


def main(argv: list[str] | None = None) -> None:
    """Handle what the topic holds since the last run, then stop."""
    args = arguments().parse_args(argv)
    spark = job_session(SparkSession.builder.appName(f"ratewise-{args.service}").getOrCreate())
    if args.service == "crawl":
        topics.append_messages(spark, harvested_messages(spark, args.tables, int(time.time())), args.topic, REVIEW_TOPIC)
    elif args.service == "archive":
        review_stream.archive_stream(spark, args.topic, args.work, f"{args.work}/checkpoint", None, args.root)
    elif args.service == "rescue":
        rescue.rescue_quarantine(spark, args.work, args.root, int(time.time()))
    else:
        now = int(time.time())
        options = dict(option.split("=", 1) for option in args.option)
        index = exports.SearchIndex(args.connector, options) if args.connector else None
        retrain.retrain_stream(
            spark, args.events, None, args.work, f"{args.work}/checkpoint", now, args.start_version, search_index=index
        )


if __name__ == "__main__":
    main()
