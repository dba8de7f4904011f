"""CLI commands for streaming jobs."""

from functools import partial

from skytally.cli.options import (
    CLEAN_OPTIONS,
    DELIVERY_OPTIONS,
    RUNNER_OPTIONS,
    TOPIC_OPTIONS,
    Settings,
)
from skytally.messages.audit import offsets_at
from skytally.messages.publishing import stream_segment_files
from skytally.plans.control_totals import compute_control_totals
from skytally.plans.runs import run_everything
from skytally.streaming.closed_days import start_closed_days
from skytally.streaming.departures import start_daily_flights_from
from skytally.streaming.intake import start_publishing
from skytally.streaming.jobs import TOPIC_JOBS
from skytally.streaming.layovers import start_layovers, start_refreshed_layovers
from skytally.streaming.recent_quotes import start_recent_quotes
from skytally.streaming.runner import run_concurrently
from skytally.streaming.totals import start_route_fare_stats


def _replay(settings: Settings) -> None:
    """Publish segment files as they arrive, or replay archived files at a fixed rate."""
    args = settings.args
    segments_df = stream_segment_files(
        settings.spark, args.segments, args.segment_format, args.files_per_batch
    )
    start_publishing(
        segments_df, settings.topic(), f"{args.progress}/replay", args.every
    ).awaitTermination()


def _run_streams(settings: Settings) -> None:
    """Run the selected streaming jobs concurrently on the topic."""
    topic = settings.topic()
    runner = settings.runner()
    args = settings.args
    jobs = TOPIC_JOBS | {
        "closed_days": partial(
            start_closed_days, grace_days=args.grace_days, disorder=args.disorder
        )
    }
    run_concurrently(
        {name: partial(jobs[name], topic.stream(), runner) for name in args.jobs}
    )


def _finalize_daily_counts(settings: Settings) -> None:
    """Emit each day's final flight counts once, and record late-arriving messages separately."""
    args = settings.args
    start_closed_days(
        settings.topic().stream(), settings.runner(), args.grace_days, args.disorder
    ).finish()


def _stream_flights_since(settings: Settings) -> None:
    """Count daily flights, consuming the topic from the offsets at a given timestamp."""
    topic = settings.topic()
    start_daily_flights_from(
        topic, offsets_at(topic.read(), settings.args.since), settings.runner()
    ).finish()


def _stream_layovers(settings: Settings) -> None:
    """Join the topic with the clean zone and report each layover."""
    start_layovers(
        settings.topic().stream(), settings.clean_zone().read(), settings.runner()
    ).finish()


def _stream_route_layovers(settings: Settings) -> None:
    """Report each layover once per route, picking up new deliveries as they are appended to the zone."""
    start_refreshed_layovers(
        settings.topic().stream(), settings.growing_zone(), settings.runner()
    ).finish()


def _stream_route_stats(settings: Settings) -> None:
    """Update fare and duration statistics per route as offer files arrive."""
    start_route_fare_stats(settings.arriving_offers(), settings.runner()).finish()


def _stream_recent_quotes(settings: Settings) -> None:
    """Join each message with the past week's quotes for its leg as offer files arrive."""
    start_recent_quotes(
        settings.topic().stream(), settings.arriving_offers(), settings.runner()
    ).finish()


def _run_all(settings: Settings) -> None:
    """Run the batch pipeline, then the totals, layover and daily-flights streams."""
    compute_control_totals(
        run_everything(settings.delivery(), settings.topic(), settings.runner())
    ).show(truncate=False)


COMMANDS = {
    "replay": (
        _replay,
        ("--segments", "--segment-format", *TOPIC_OPTIONS, "--progress", "--every"),
    ),
    "stream": (
        _run_streams,
        ("--jobs", "--grace-days", "--disorder", *TOPIC_OPTIONS, *RUNNER_OPTIONS),
    ),
    "close-days": (
        _finalize_daily_counts,
        ("--grace-days", "--disorder", *TOPIC_OPTIONS, *RUNNER_OPTIONS),
    ),
    "flights-since": (
        _stream_flights_since,
        ("--since", *TOPIC_OPTIONS, *RUNNER_OPTIONS),
    ),
    "layovers": (_stream_layovers, (*CLEAN_OPTIONS, *TOPIC_OPTIONS, *RUNNER_OPTIONS)),
    "route-layovers": (
        _stream_route_layovers,
        (*CLEAN_OPTIONS, "--deliveries", *TOPIC_OPTIONS, *RUNNER_OPTIONS),
    ),
    "route-stats": (
        _stream_route_stats,
        ("--source", "--files-per-batch", *RUNNER_OPTIONS),
    ),
    "recent-quotes": (
        _stream_recent_quotes,
        ("--source", *TOPIC_OPTIONS, *RUNNER_OPTIONS),
    ),
    "all": (_run_all, (*DELIVERY_OPTIONS, *TOPIC_OPTIONS, *RUNNER_OPTIONS)),
}
