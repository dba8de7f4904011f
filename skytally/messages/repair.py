"""Repair messages in which an unquoted comma has shifted the subsequent fields.

Only two pairs of name fields can contain commas: the airlines and the airplane types. Each candidate parse is
validated against the fixed formats of the surrounding fields. An embedded comma is usually followed by a space,
which resolves the ambiguity. Otherwise, known names from the rest of the topic identify each pair's delimiter.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bool_and,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    length,
    lit,
    max_by,
    nullif,
    regexp_count,
    regexp_extract,
    sequence,
    split,
    struct,
    substr,
    when,
)

from skytally.functions.parsing import matches
from skytally.messages.codec import parse_fields, split_payload
from skytally.operators.lookup import Lookup, join_lookup
from skytally.operators.projection import select_once
from skytally.schemas import MESSAGE_KEY, SEGMENTS_SCHEMA
from skytally.storage import checkpoint_df

_AIRLINES_INDEX = SEGMENTS_SCHEMA.names.index("first_segment_airline_name")
_AIRPLANES_INDEX = SEGMENTS_SCHEMA.names.index("first_segment_equipment_description")

# Regex patterns for the fields surrounding the names.
_NON_NULL_CODE = r"(?: *[A-Za-z0-9]{2} *|[A-Z]{3})"
_CODE = rf"(?:{_NON_NULL_CODE}|NULL|null|)"
_NUMBER = r"(?: *[+-]?[0-9][^,]*+|NULL|null|NaN|None|n/a|N/A|)"
_SPACED_NAMES = r"(?:[^,]*+(?:, [^,]*+)*+,){2}"

# The message tail starts at the airline names: two names, two codes, two airplane types, four numbers, the cabin.
_SPACED_TAIL = rf"(?s){_SPACED_NAMES}(?:{_CODE},){{2}}{_SPACED_NAMES}(?:{_NUMBER},){{4}}(?!{_NUMBER},).*"
_TAIL_PATTERN = rf"(?s)\A(?>([^,]*,.*?),({_NON_NULL_CODE},{_CODE}),)([^,]*,.*?),((?:{_NUMBER},){{4}}[^,]*)\z"
_TAIL_GROUPS = ("airlines", "codes", "airplanes", "rest")

# A bare number, or a missing value next to a comma, is a separate field rather than part of a name.
_EMBEDDED_FIELD = r"(?:\A|,)(?:NULL|[0-9]*),|,(?:NULL|[0-9]*)\z|\A[0-9]+\z"


def repair_shifted(messages: DataFrame) -> DataFrame:
    """Repair and decode every message, adding a ``repair_status`` column.

    The status is ``unchanged`` if no fields were shifted, ``repaired`` if they were realigned, and ``unrepairable``
    if there are too many fields and no unambiguous parse. Unrepairable messages are decoded as is.
    """
    return parse_fields(
        repair_fields(messages, extract_known_names(messages), MESSAGE_KEY),
        [*MESSAGE_KEY, "repair_status"],
    )


def extract_known_names(messages: DataFrame) -> DataFrame:
    """Return each distinct airline or airplane type ``name`` from messages with the expected field count."""
    well_formed = split_payload(messages, []).filter(
        array_size("fields") == len(SEGMENTS_SCHEMA)
    )
    names = concat(
        F.slice("fields", _AIRLINES_INDEX + 1, 2),
        F.slice("fields", _AIRPLANES_INDEX + 1, 2),
    )
    return well_formed.select(explode(names).alias("name")).distinct()


def repair_fields(
    messages: DataFrame, known_names: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns, repaired ``fields`` and ``repair_status``. ``known_names`` must be distinct."""
    candidates = _with_candidate_parses(messages, keep)
    split_points = Lookup(_find_split_points(candidates, known_names), ["pair"])
    for pair_column in ("airlines", "airplanes"):
        joined = split_points.join(
            candidates.withColumn("pair", col(pair_column)), "left"
        )
        candidates = joined.withColumn(
            pair_column, _split_name_pair(col("pair"), col("comma_no"))
        ).drop("pair", "comma_no")

    fields = col("fields")
    tail_by_known_names = concat(
        "airlines", split("codes", ","), "airplanes", split("rest", ",")
    )
    repaired_fields = concat(
        F.slice(fields, 1, _AIRLINES_INDEX), coalesce("by_spaces", tail_by_known_names)
    )
    status = (
        when(array_size("mended") < array_size(fields), "repaired")
        .when(
            col("mended").isNull() & (array_size(fields) > len(SEGMENTS_SCHEMA)),
            "unrepairable",
        )
        .otherwise("unchanged")
    )
    repaired_df = select_once(
        candidates, [*keep, "fields"], {"mended": repaired_fields}
    ).withColumns({"repair_status": status, "fields": coalesce("mended", fields)})
    return repaired_df.drop("mended")


def _with_candidate_parses(
    messages: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Split payloads into ``fields``. If there are too many, parse the tail ``by_spaces`` or else into regex groups."""
    keep = [*passthrough_columns, "fields"]
    field_count = array_size("fields")
    tail = col("tail")
    shifted_tail = when(
        field_count > len(SEGMENTS_SCHEMA),
        array_join(F.slice("fields", _AIRLINES_INDEX + 1, field_count), ","),
    )
    tails = select_once(
        split_payload(messages, passthrough_columns), keep, {"tail": shifted_tail}
    )
    with_space_parse = tails.withColumn(
        "by_spaces", when(matches(tail, _SPACED_TAIL), split(tail, ",(?! )"))
    )

    unresolved_tail = when(col("by_spaces").isNull(), tail)
    groups = [
        nullif(regexp_extract(unresolved_tail, _TAIL_PATTERN, 1 + i), lit(""))
        for i in range(len(_TAIL_GROUPS))
    ]
    return select_once(
        with_space_parse, [*keep, "by_spaces"], dict(zip(_TAIL_GROUPS, groups))
    )


def _find_split_points(candidates: DataFrame, known_names: DataFrame) -> DataFrame:
    """Find the 1-based index of the delimiting comma in each distinct name pair, if a single comma scores highest.

    A comma scores for each side that matches a known name from a well-formed message, and for not being followed
    by a space, since a space suggests a comma embedded in a name.
    """
    pair = col("pair")
    pairs = checkpoint_df(
        candidates.select(explode(array("airlines", "airplanes")).alias("pair"))
        .dropna()
        .distinct()
    )
    candidate_splits = pairs.withColumn(
        "comma_no", explode(sequence(lit(1), regexp_count(pair, lit(","))))
    )
    candidate_names = candidate_splits.withColumn(
        "name", explode(_split_name_pair(pair, col("comma_no")))
    )
    no_space_after_comma = ~get(split(pair, ","), "comma_no").startswith(" ")
    is_plausible_split = bool_and(
        col("is_whole").isNotNull() | ~col("name").rlike(_EMBEDDED_FIELD)
    )
    scores = (
        join_lookup(
            candidate_names,
            known_names.withColumn("is_whole", lit(True)),
            ["name"],
            "left",
        )
        .groupBy("pair", "comma_no")
        .agg(
            when(
                is_plausible_split,
                2 * count("is_whole") + 3 * no_space_after_comma.cast("int"),
            ).alias("score")
        )
        .dropna()
    )
    first_best = max_by("comma_no", struct("score", -col("comma_no")))
    last_best = max_by("comma_no", struct("score", "comma_no"))
    return scores.groupBy("pair").agg(
        when(first_best == last_best, first_best).alias("comma_no")
    )


def _split_name_pair(pair: Column, comma_no: Column) -> Column:
    left_name = call_function("substring_index", pair, lit(","), comma_no)
    return when(
        comma_no.isNotNull(), array(left_name, substr(pair, length(left_name) + 2))
    )
