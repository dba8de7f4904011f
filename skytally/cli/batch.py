"""CLI commands for batch jobs."""

from skytally.catalog import get_named_queries
from skytally.cli.options import (
    CLEAN_OPTIONS,
    DELIVERY_OPTIONS,
    RAW_OPTIONS,
    RESULT_OPTIONS,
    TOPIC_OPTIONS,
    Settings,
)
from skytally.messages.publishing import publish, read_segment_file
from skytally.plans.control_totals import compute_control_totals
from skytally.plans.intake import IngestionThresholds, ingest_delivery
from skytally.plans.runs import run_batch, run_reports
from skytally.reports.income import MonthlyIncomeReport
from skytally.zones.cleansing import cleanse, cleanse_zone
from skytally.zones.deliveries import MonthlyZone
from skytally.zones.landing import land
from skytally.zones.latest_offers import LatestOffers
from skytally.zones.quality import cleanse_with_quarantine
from skytally.zones.star_schema import OfferStarSchema


def _land(settings: Settings) -> None:
    """Overwrite the raw zone with the delivered files."""
    land(settings.args.source, settings.raw_zone(), settings.args.by_header)


def _cleanse(settings: Settings) -> None:
    """Overwrite the clean zone with the valid offers from the raw zone."""
    cleanse_zone(
        settings.raw_zone(), settings.clean_zone(), settings.args.strict_durations
    )


def _quarantine(settings: Settings) -> None:
    """Cleanse the raw zone and quarantine invalid offers in rejected_offers with their rejection reasons."""
    cleanse_with_quarantine(
        settings.raw_zone(),
        settings.clean_zone(),
        settings.store().table("rejected_offers"),
    )


def _report(settings: Settings) -> None:
    """Run the selected reports and overwrite their result tables."""
    compute_control_totals(
        run_reports(settings.clean_zone(), settings.store(), settings.args.reports)
    ).show(truncate=False)


def _run_batch(settings: Settings) -> None:
    """Run the landing, cleansing and reporting steps in order."""
    compute_control_totals(
        run_batch(settings.delivery(), settings.store(), settings.args.reports)
    ).show(truncate=False)


def _init_tables(settings: Settings) -> None:
    """Initialize the latest_offers and monthly_income tables from the clean zone."""
    offers_df = settings.clean_zone().read()
    store = settings.store()
    LatestOffers(store).start_from(offers_df)
    MonthlyIncomeReport(store).start_from(offers_df)


def _update_tables(settings: Settings) -> None:
    """Idempotently merge the raw zone's delivery into latest_offers and monthly_income."""
    raw_df = settings.raw_zone().read()
    store = settings.store()
    LatestOffers(store).merge(raw_df)
    if not MonthlyIncomeReport(store).add(cleanse(raw_df), settings.args.delivery):
        print(f"monthly_income already includes {settings.args.delivery}.")


def _reload_months(settings: Settings) -> None:
    """Overwrite the flight-month partitions covered by the raw zone's delivery."""
    zone = MonthlyZone(settings.spark, settings.args.monthly)
    zone.reload(cleanse(settings.raw_zone().read()), settings.args.delivery)


def _ingest_delivery(settings: Settings) -> None:
    """Land and cleanse a delivery, then reload only the months that pass validation against the stored offers."""
    args = settings.args
    zone = MonthlyZone(settings.spark, args.monthly)
    thresholds = IngestionThresholds(args.suspect_percent)
    report_df = ingest_delivery(
        settings.delivery(), args.delivery, zone, settings.store(), thresholds
    )
    report_df.select("month", "decision").distinct().orderBy("month").show(
        truncate=False
    )


def _load_star_schema(settings: Settings) -> None:
    """Idempotently load the clean zone's offers into the fact and dimension tables."""
    if not OfferStarSchema(settings.store()).load(
        settings.clean_zone().read(), settings.args.delivery
    ):
        print(f"The star schema already includes {settings.args.delivery}.")


def _append_to_zone(settings: Settings) -> None:
    """Cleanse the raw zone's delivery and append it to the zone that route-layovers joins against."""
    settings.growing_zone().add(
        cleanse(settings.raw_zone().read()), settings.args.version
    )


def _publish(settings: Settings) -> None:
    """Publish each row of a segment file to the topic."""
    publish(
        read_segment_file(
            settings.spark, settings.args.segments, settings.args.segment_format
        ),
        settings.topic(),
    )


def _run_query(settings: Settings) -> None:
    """Run a named query on a data directory and overwrite the result table of the same name."""
    name = settings.args.name
    settings.store().table(name).replace(
        get_named_queries()[name](settings.spark, settings.args.data)
    )


def _show_query(settings: Settings) -> None:
    """Run a named query on a data directory and print its schema and first rows."""
    result_df = get_named_queries()[settings.args.name](
        settings.spark, settings.args.data
    )
    result_df.printSchema()
    result_df.show()


COMMANDS = {
    "land": (_land, ("--source", "--by-header", *RAW_OPTIONS)),
    "cleanse": (_cleanse, (*RAW_OPTIONS, "--clean", "--strict-durations")),
    "quarantine": (_quarantine, (*RAW_OPTIONS, "--clean", *RESULT_OPTIONS)),
    "report": (_report, (*CLEAN_OPTIONS, "--reports", *RESULT_OPTIONS)),
    "batch": (_run_batch, (*DELIVERY_OPTIONS, "--reports", *RESULT_OPTIONS)),
    "start-tables": (_init_tables, (*CLEAN_OPTIONS, *RESULT_OPTIONS)),
    "update-tables": (_update_tables, (*RAW_OPTIONS, "--delivery", *RESULT_OPTIONS)),
    "reload-months": (_reload_months, (*RAW_OPTIONS, "--delivery", "--monthly")),
    "intake": (
        _ingest_delivery,
        (
            *DELIVERY_OPTIONS,
            "--delivery",
            "--monthly",
            "--suspect-percent",
            *RESULT_OPTIONS,
        ),
    ),
    "load-star": (_load_star_schema, (*CLEAN_OPTIONS, "--delivery", *RESULT_OPTIONS)),
    "grow-zone": (
        _append_to_zone,
        (*RAW_OPTIONS, "--clean", "--deliveries", "--version"),
    ),
    "publish": (_publish, ("--segments", "--segment-format", *TOPIC_OPTIONS)),
    "query": (_run_query, ("--name", "--data", *RESULT_OPTIONS)),
    "show": (_show_query, ("--name", "--data")),
}
