"""Ingest source CSV files into the raw zone."""

from skytally.schemas import CLEAN_OFFERS_SCHEMA, RAW_OFFERS_SCHEMA
from skytally.sources.files import read_by_header, read_offer_files
from skytally.storage import check_no_overlap
from skytally.zones.formats import RawZone


def land(source: str, raw_zone: RawZone, by_header: bool = False) -> None:
    """Overwrite the raw zone with the offers in the CSV files under ``source``.

    No validation or casting is applied, so cleansing can be rerun with different rules. Fields are mapped by
    position to ``RAW_OFFERS_SCHEMA``, or by header name if ``by_header`` is set.
    """
    check_no_overlap(raw_zone.spark, source, raw_zone.path)
    if by_header:
        optional_columns = [
            name
            for name in RAW_OFFERS_SCHEMA.names
            if name not in CLEAN_OFFERS_SCHEMA.names
        ]
        raw_zone.replace(
            read_by_header(
                raw_zone.spark,
                source,
                RAW_OFFERS_SCHEMA.names,
                optional=optional_columns,
            )
        )
    else:
        raw_zone.replace(read_offer_files(raw_zone.spark, source))
