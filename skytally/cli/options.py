"""CLI option definitions, and factories for the zones, stores and topics they configure."""

import argparse
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from skytally.catalog import get_named_queries
from skytally.plans.runs import Delivery
from skytally.reports.curated import DEFAULT_REPORT, REPORTS
from skytally.sinks.database import Database
from skytally.sinks.folder import FolderStore
from skytally.sinks.renaming import RenamingStore
from skytally.sinks.store import Store
from skytally.sources.files import stream_offer_files
from skytally.sources.topic import FolderTopic, KafkaTopic, Topic
from skytally.streaming.jobs import TOPIC_JOBS
from skytally.streaming.runner import StreamRunner
from skytally.zones.deliveries import GrowingZone
from skytally.zones.formats import FORMATS, CleanZone, RawZone


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_duration(text: str) -> timedelta:
    amount, unit = text.split()
    return timedelta(**{unit.removesuffix("s") + "s": float(amount)})


OPTIONS = {
    "--source": dict(required=True, help="folder of delivered CSV offer files"),
    "--by-header": dict(
        action="store_true",
        help="find the columns by the files' header instead of by position",
    ),
    "--raw": dict(required=True, help="folder of the raw zone"),
    "--clean": dict(required=True, help="folder of the cleaned zone"),
    "--monthly": dict(
        required=True, help="folder of the cleaned zone that is stored by flight month"
    ),
    "--deliveries": dict(
        required=True, help="folder of the deliveries that the cleaned zone has gained"
    ),
    "--delivery": dict(
        required=True,
        metavar="NAME",
        help="what the delivery in the raw zone is known by",
    ),
    "--version": dict(
        required=True,
        type=int,
        help="the version of the zone that this delivery makes, from 2 on",
    ),
    "--zone-format": dict(choices=FORMATS, default="parquet"),
    "--zone-by-header": dict(
        action="store_true", help="find the columns of a cleaned CSV zone by its header"
    ),
    "--strict-durations": dict(
        action="store_true", help="drop offers whose duration lacks hours or minutes"
    ),
    "--reports": dict(
        nargs="+",
        choices=REPORTS,
        default=[DEFAULT_REPORT],
        metavar="REPORT",
        help="%(choices)s",
    ),
    "--results": dict(required=True, help="folder, or JDBC URL, of the result tables"),
    "--jdbc-properties": dict(
        help="file of key=value lines for the database, such as user and password"
    ),
    "--stored-names": dict(
        help="file of name=stored_name lines for result tables and columns"
    ),
    "--topic": dict(
        required=True, help="folder of the topic, or with --kafka its name"
    ),
    "--files-per-batch": dict(
        type=int, metavar="N", help="take a topic's or a source's files N at a time"
    ),
    "--kafka": dict(metavar="SERVERS", help="Kafka bootstrap servers"),
    "--kafka-properties": dict(help="file of key=value lines for the Kafka connector"),
    "--progress": dict(
        required=True, help="folder in which streams save their progress"
    ),
    "--every": dict(
        metavar="INTERVAL",
        help="keep running, with a batch every '30 seconds'; else stop when done",
    ),
    "--grace-days": dict(
        type=int, default=1, help="how long after its end a day closes"
    ),
    "--disorder": dict(
        type=_parse_duration,
        default="0 seconds",
        help="how far out of sending order messages may come",
    ),
    "--suspect-percent": dict(
        type=float, default=20, help="hold a month with more missing or drifted offers"
    ),
    "--since": dict(
        required=True,
        type=_parse_timestamp,
        metavar="TIME",
        help="ISO time, in UTC unless it has an offset",
    ),
    "--segments": dict(required=True, help="the segment file or folder"),
    "--segment-format": dict(choices=FORMATS, default="parquet"),
    "--jobs": dict(
        required=True, nargs="+", choices=TOPIC_JOBS, metavar="JOB", help="%(choices)s"
    ),
    "--name": dict(
        required=True,
        choices=get_named_queries(),
        metavar="NAME",
        help="see the command 'list'",
    ),
    "--data": dict(required=True, help="folder of the Parquet tables"),
}

RAW_OPTIONS = ("--raw", "--zone-format")
CLEAN_OPTIONS = ("--clean", "--zone-format", "--zone-by-header")
DELIVERY_OPTIONS = (
    "--source",
    "--by-header",
    *RAW_OPTIONS,
    "--clean",
    "--strict-durations",
)
RESULT_OPTIONS = ("--results", "--jdbc-properties", "--stored-names")
TOPIC_OPTIONS = ("--topic", "--files-per-batch", "--kafka", "--kafka-properties")
RUNNER_OPTIONS = (*RESULT_OPTIONS, "--progress", "--every")


@dataclass(frozen=True)
class Settings:
    """The SparkSession and parsed arguments for a command."""

    spark: SparkSession
    args: argparse.Namespace

    def raw_zone(self) -> RawZone:
        return RawZone(self.spark, self.args.raw, self.args.zone_format)

    def clean_zone(self) -> CleanZone:
        by_header = getattr(self.args, "zone_by_header", False)
        return CleanZone(self.spark, self.args.clean, self.args.zone_format, by_header)

    def growing_zone(self) -> GrowingZone:
        return GrowingZone(self.clean_zone(), self.args.deliveries)

    def delivery(self) -> Delivery:
        args = self.args
        return Delivery(
            args.source,
            self.raw_zone(),
            self.clean_zone(),
            args.by_header,
            args.strict_durations,
        )

    def store(self) -> Store:
        if self.args.results.startswith("jdbc:"):
            store = Database(
                self.spark,
                self.args.results,
                _read_properties(self.args.jdbc_properties),
            )
        else:
            store = FolderStore(self.spark, self.args.results)
        return (
            RenamingStore(store, _read_properties(self.args.stored_names))
            if self.args.stored_names
            else store
        )

    def topic(self) -> Topic:
        if self.args.kafka:
            return KafkaTopic(
                self.spark,
                self.args.kafka,
                self.args.topic,
                _read_properties(self.args.kafka_properties),
            )
        return FolderTopic(self.spark, self.args.topic, self.args.files_per_batch)

    def arriving_offers(self) -> DataFrame:
        return stream_offer_files(
            self.spark, self.args.source, self.args.files_per_batch
        )

    def runner(self) -> StreamRunner:
        return StreamRunner(self.store(), self.args.progress, self.args.every)


def _read_properties(path: str | None) -> dict[str, str]:
    """Parse a ``key=value`` properties file. Using a file keeps credentials out of the process list."""
    lines = Path(path).read_text(encoding="utf-8").splitlines() if path else []
    entries = [
        line.partition("=")
        for line in lines
        if line.strip() and not line.lstrip().startswith("#")
    ]
    return {key.strip(): value.strip() for key, _, value in entries}
