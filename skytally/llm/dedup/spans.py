"""Utilities for merging byte spans and removing them from text."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from skytally.llm.arrays import is_run_start
from skytally.llm.tasks import to_byte_strings, make_text_udf

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(
    keys: Sequence[np.ndarray], starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per key. Return each merged span's first input index and end offset."""
    order = np.lexsort([starts, *keys])
    group_offsets = np.cumsum(is_run_start(*[key[order] for key in keys])) << 32
    running_max_end = np.maximum.accumulate(group_offsets + ends[order])
    is_span_start = group_offsets + starts[order] > np.append(0, running_max_end)[:-1]
    return (
        order[is_span_start],
        (running_max_end - group_offsets)[np.roll(is_span_start, -1)],
    )


def remove_spans_as_bytes(text: Column, spans: Column) -> Column:
    """Concatenate the UTF-8 bytes outside the spans. The result may be invalid UTF-8. Null text is treated as empty."""
    return make_text_udf(
        lambda *columns: [b"".join(parts) for parts in _slices_outside_spans(*columns)],
        "binary",
    )(text, spans)


def remove_spans_as_text(text: Column, spans: Column) -> Column:
    """Remove the spans from the text, dropping any character split by a span boundary. Nulls are preserved."""

    def remove_spans(texts: pa.Array, spans: pa.Array) -> list[str | None]:
        cleaned_texts = (
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in _slices_outside_spans(texts, spans)
        )
        return [
            cleaned if is_valid else None
            for cleaned, is_valid in zip(cleaned_texts, texts.is_valid().to_pylist())
        ]

    return make_text_udf(remove_spans, "string")(text, spans)


def _slices_outside_spans(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, text_spans in zip(to_byte_strings(texts), spans.to_pylist()):
        bounds = [
            0,
            *(offset for span in text_spans for offset in (span["start"], span["end"])),
            len(text),
        ]
        yield [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
