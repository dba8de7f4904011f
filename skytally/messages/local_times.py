"""Derive airport UTC offsets from raw message timestamps, since decoding discards the offset."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    inline,
    last,
    lit,
    pmod,
    regexp_substr,
    struct,
    substring,
    timestamp_seconds,
    unix_seconds,
    weekday,
    when,
)

from skytally.functions.times import SECONDS_PER_DAY, utc_date
from skytally.messages.codec import field_text, split_payload
from skytally.messages.screening import validate_fields
from skytally.network.timetable import unpivot_segments
from skytally.operators.as_of import join_as_of
from skytally.operators.lookup import join_lookup
from skytally.schemas import MESSAGES_SCHEMA
from skytally.storage import checkpoint_df


def observed_utc_offsets(messages: DataFrame) -> DataFrame:
    """Return the minimum UTC ``offset`` in seconds found in valid messages, per ``airport`` and ``instant``."""
    observations = [
        _offset_observation(segment, endpoint)
        for segment in ("first", "second")
        for endpoint in ("departure", "arrival")
    ]
    valid_messages = validate_fields(
        split_payload(messages, MESSAGES_SCHEMA.names)
    ).filter(col("reason").isNull())
    offsets = valid_messages.select(inline(array(*observations))).dropna()
    return offsets.groupBy("airport", "instant").agg(F.min("offset").alias("offset"))


def local_departure_hours(messages: DataFrame, segments: DataFrame) -> DataFrame:
    """Count departures per airport by local weekday (1 is Monday) and hour; both are null if no offset is known.

    Each departure uses its airport's latest offset observed at or before it, falling back to the earliest. The
    window is partitioned by airport and day for parallelism; an as-of join on daily offsets fills across days.
    """
    observation = struct("instant", "offset")
    offsets = checkpoint_df(
        observed_utc_offsets(messages).withColumn("day", utc_date("instant"))
    )
    departures = (
        unpivot_segments(segments)
        .select("from_airport", "departure_time")
        .toDF("airport", "instant")
        .dropna()
    )
    departure_counts = (
        departures.groupBy("airport", "instant")
        .count()
        .withColumn("day", utc_date("instant"))
    )

    day_window = Window.partitionBy("airport", "day").orderBy(
        "instant", col("count").asc_nulls_first()
    )
    events = offsets.unionByName(departure_counts, allowMissingColumns=True)
    forward_filled = events.withColumn(
        "offset", last("offset", ignorenulls=True).over(day_window)
    ).dropna(subset="count")
    daily_offsets = offsets.groupBy("airport", col("day").alias("seen")).agg(
        F.max(observation)["offset"].alias("last")
    )
    earliest_offsets = offsets.groupBy("airport").agg(
        F.min(observation)["offset"].alias("earliest")
    )
    with_offsets = join_lookup(
        join_as_of(
            checkpoint_df(forward_filled), daily_offsets, "airport", "day", "seen"
        ),
        earliest_offsets,
        ["airport"],
        "left",
    )

    local_seconds = unix_seconds("instant") + coalesce("offset", "last", "earliest")
    return with_offsets.groupBy(
        "airport",
        (weekday(utc_date(timestamp_seconds(local_seconds))) + 1).alias(
            "local_weekday"
        ),
        floor(pmod(local_seconds, lit(SECONDS_PER_DAY)) / 3600)
        .cast("int")
        .alias("local_hour"),
    ).agg(F.sum("count").alias("departures"))


def _offset_observation(segment: str, endpoint: str) -> Column:
    time_column = f"{segment}_segment_{endpoint}_time_raw"
    offset_text = regexp_substr(
        field_text(time_column), lit(r"[+-][0-9]{2}:[0-9]{2}\z")
    )
    seconds = (
        substring(offset_text, 2, 2).cast("int") * 3600
        + substring(offset_text, 5, 2).cast("int") * 60
    )
    return struct(
        col(f"{segment}_segment_{endpoint}_airport_code").alias("airport"),
        col(time_column).alias("instant"),
        when(offset_text.startswith("-"), -seconds).otherwise(seconds).alias("offset"),
    )
