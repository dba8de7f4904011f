"""Ingest a delivery into the monthly zone, quarantining months that look truncated or mispriced."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from skytally.functions.times import month_label
from skytally.plans.runs import Delivery, land_and_cleanse
from skytally.reports.curated import with_cumulative_income
from skytally.sinks.store import Store, replace_and_read
from skytally.zones.deliveries import MonthlyZone
from skytally.zones.plausibility import DriftThresholds, drift


@dataclass(frozen=True)
class IngestionThresholds:
    """Quarantine a month if over ``suspect_percent`` of its stored offers start at missing or drifted airports."""

    suspect_percent: float = 20
    drift: DriftThresholds = DriftThresholds()


def ingest_delivery(
    delivery: Delivery,
    delivery_name: str,
    zone: MonthlyZone,
    store: Store,
    thresholds: IngestionThresholds = IngestionThresholds(),
) -> DataFrame:
    """Land, cleanse, validate and load a delivery, and return the ``zone_income`` table for the updated zone.

    Before the zone is modified, the drift report is written to ``delivery_drift``, the load decisions to
    ``intake_decisions`` and the quarantined offers to ``held_offers``. A failed load leaves the zone unchanged, and
    rerunning a load does not change any offers.
    """
    land_and_cleanse(delivery)
    offers = delivery.clean_zone.read()
    month = month_label("flight_date")
    drift_report = drift(zone.read().select(*offers.columns), offers, thresholds.drift)
    load_plan = _decide_monthly_loads(
        replace_and_read(drift_report, store.table("delivery_drift")),
        thresholds.suspect_percent,
    )
    decisions = replace_and_read(load_plan, store.table("intake_decisions"))

    decision_by_month = dict(decisions.collect())
    is_quarantined = month.isin(
        [label for label, decision in decision_by_month.items() if decision == "held"]
    )
    store.table("held_offers").replace(
        offers.filter(is_quarantined).withColumn("delivery", lit(delivery_name))
    )
    zone.reload(offers.filter(~is_quarantined), delivery_name)

    grouped = zone.read().groupBy("starting_airport", "month")
    income = with_cumulative_income(
        grouped.agg(
            count("*").alias("offers"), F.sum("total_fare").alias("total_income")
        )
    )
    income_cols = [
        col(column).cast("double") for column in ("total_income", "cumulative_income")
    ]
    report = income.join(decisions, "month").select(
        "starting_airport", "month", "decision", "offers", *income_cols
    )
    return replace_and_read(report, store.table("zone_income"))


def _decide_monthly_loads(drift_report: DataFrame, suspect_percent: float) -> DataFrame:
    stored_count = F.sum("stored_offers")
    suspect_count = F.sum(
        when(col("status").isin("missing", "drifted"), col("stored_offers"))
    )
    decision = (
        when(F.sum("delivered_offers") == 0, "kept")
        .when(stored_count == 0, "added")
        .when(100 * suspect_count > suspect_percent * stored_count, "held")
        .otherwise("replaced")
    )
    return drift_report.groupBy("month").agg(decision.alias("decision"))
