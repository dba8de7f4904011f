"""Totals per airline and airplane type, counting each leg once using its latest valid message.

A streaming aggregation can't retract the contribution of a superseded message. Instead, each leg's current message is
stored in a table, and each batch updates the totals by the delta between its messages and those they supersede.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from skytally.messages.repair import repair_fields
from skytally.messages.screening import ERROR_COLUMNS, validate_fields
from skytally.schemas import MESSAGE_KEY, MESSAGES_SCHEMA, NULL_MARKER, SEGMENTS_SCHEMA
from skytally.sinks.store import PartitionLayout, create_empty_df
from skytally.storage import checkpoint_df
from skytally.streaming.runner import StreamJob, StreamRunner, reusing_batch
from skytally.streaming.state import BatchStateStore
from skytally.streaming.totals import AIRPLANE_TYPE

_SECONDS = "first_segment_duration_in_seconds"
_MILES = "first_segment_distance"
_REPORT_COLUMNS = ["sent_at", *MESSAGE_KEY, *AIRPLANE_TYPE, _SECONDS, _MILES]


def start_corrected_totals(
    messages: DataFrame, runner: StreamRunner, names: DataFrame | None = None
) -> StreamJob:
    """Maintain ``corrected_totals`` and ``current_legs``, and append invalid messages to ``rejected_messages``.

    Messages with shifted fields are first repaired using the known ``names`` (see ``repair.extract_known_names``).
    This lookup is static, so results don't depend on arrival order or batch boundaries. A message is rejected if it is
    still malformed or has no leg ID. The latest message is chosen by ``sent_at``, then partition, then offset.
    """
    spark, store = messages.sparkSession, runner.store
    names = checkpoint_df(
        spark.createDataFrame([], "name string") if names is None else names
    )
    totals_table = store.table("corrected_totals")
    rejected_log = store.log("rejected_messages")
    legs_table = store.keyed("current_legs", ["leg_id"], PartitionLayout(is_large=True))
    revisions_state, sums_state = (
        BatchStateStore(spark, runner.progress_of(name))
        for name in ("leg_revisions", "leg_sums")
    )

    @reusing_batch
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reason = coalesce(
            "reason",
            when(coalesce("leg_id", lit(NULL_MARKER)) == NULL_MARKER, "no_leg"),
        )
        validated_df = validate_fields(
            repair_fields(batch_df, names, MESSAGES_SCHEMA.names)
        ).withColumn("reason", reason)
        rejected_payload = when(col("reason").isNotNull(), col("payload")).alias(
            "payload"
        )
        validated_df = checkpoint_df(
            validated_df.select(
                "leg_id", *_REPORT_COLUMNS, rejected_payload, *ERROR_COLUMNS
            )
        )
        rejected_log.append(
            validated_df.dropna(subset="reason").select(
                *MESSAGE_KEY, "sent_at", "payload", *ERROR_COLUMNS
            ),
            batch_id,
        )

        reports_df = validated_df.filter(col("reason").isNull()).select(
            "leg_id", *_REPORT_COLUMNS
        )
        revisions_df = revisions_state.decided(
            _find_revisions(reports_df, legs_table.read(reports_df.schema)), batch_id
        )
        legs_table.upsert(revisions_df.select("leg_id", "new.*"))

        deltas_df = _compute_contributions(revisions_df.select("new.*"), 1).union(
            _compute_contributions(revisions_df.select("old.*"), -1)
        )
        sums_df = _sum_contributions(
            deltas_df.union(sums_state.left_by(batch_id - 1, deltas_df.schema))
        )
        totals_table.replace(_format_totals(sums_state.leave(sums_df, batch_id)))

    empty_df = create_empty_df(spark, SEGMENTS_SCHEMA)
    query = runner.start("corrected_totals", messages, "append", process_batch)
    return StreamJob(
        query, totals_table, _format_totals(_compute_contributions(empty_df, 1)).schema
    )


def _find_revisions(reports_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return new and updated legs, with the latest report as ``new`` and the stored one, if any, as ``old``."""
    latest_df = reports_df.groupBy("leg_id").agg(
        F.max(struct(*_REPORT_COLUMNS)).alias("new")
    )
    joined_df = latest_df.join(
        current_df.select("leg_id", struct(*_REPORT_COLUMNS).alias("old")),
        "leg_id",
        "left",
    )
    return joined_df.filter(col("old").isNull() | (col("new") > col("old")))


def _compute_contributions(reports_df: DataFrame, sign: int) -> DataFrame:
    """Compute each report's signed contribution to its group, using integers so that retractions are exact."""

    def apply_sign(amount: Column, name: str) -> Column:
        return (coalesce(amount.cast("long"), lit(0)) * sign).alias(name)

    return reports_df.filter(
        col("first_segment_equipment_description") != NULL_MARKER
    ).select(
        *AIRPLANE_TYPE,
        apply_sign(lit(1), "flights"),
        apply_sign(col(_SECONDS), "seconds"),
        apply_sign(col(_SECONDS).isNotNull(), "timed"),
        apply_sign(col(_MILES), "miles"),
        apply_sign(col(_MILES).isNotNull(), "measured"),
    )


def _sum_contributions(contributions_df: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name)
        for name in contributions_df.drop(*AIRPLANE_TYPE).columns
    ]
    return (
        contributions_df.groupBy(*AIRPLANE_TYPE)
        .agg(*sum_exprs)
        .filter(col("flights") > 0)
    )


def _format_totals(sums_df: DataFrame) -> DataFrame:
    return sums_df.select(
        *AIRPLANE_TYPE,
        col("flights").alias("num_of_flights"),
        when(col("timed") > 0, col("seconds") / 60).alias("total_time_flying"),
        when(col("measured") > 0, col("miles")).alias("total_distance"),
    )
