"""Registry of streaming jobs whose only required input is the message stream, keyed by result table name."""

from skytally.streaming import (
    closed_days,
    corrections,
    departures,
    intake,
    schedules,
    totals,
    waves,
)

TOPIC_JOBS = {
    "decoded_messages": intake.start_decoding,
    "quarantined_messages": intake.start_quarantine,
    "distinct_messages": intake.start_deduplication,
    "airplane_type_totals": totals.start_airplane_type_totals,
    "airplane_type_history": totals.start_totals_history,
    "daily_airline_flights": departures.start_daily_airline_flights,
    "corrected_totals": corrections.start_corrected_totals,
    "closed_days": closed_days.start_closed_days,
    "daily_legs": departures.start_daily_legs,
    "airport_load": departures.start_airport_load,
    "departure_waves": waves.start_departure_waves,
    "schedule_changes": schedules.start_schedule_changes,
}
