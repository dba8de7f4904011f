"""Allow or block URLs: by explicit rules, and where none fits by logistic regression on hashed character n-grams.

Parsing, hashing and scoring are built-in expressions. The weights travel as a literal of fixed size, so judging
shuffles nothing and runs no Python on the executors.
"""

import json
import math
import random
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from skytally.llm.columns import with_struct_fields
from skytally.llm.sampling import deterministic_uniform

_NGRAM_SIZES = (3, 4, 5)
_MIN_STEPS = 20_000
_MIN_EPOCHS = 3
_LEARNING_RATE = 2.0
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """Gives its ``verdict`` to the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {self.verdict}.")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    bias: float
    weights: Sequence[float]

    def block_probability(self, host: Column, path: Column) -> Column:
        weights = from_json(lit(json.dumps(list(self.weights))), "array<double>")

        def probability(slots: Column) -> Column:
            total = aggregate(
                slots, lit(0.0), lambda so_far, slot: so_far + weights[slot]
            )
            return 1 / (
                1 + exp(-self.bias - total / sqrt(greatest(F.size(slots), lit(1))))
            )

        return transform(array(_slots(host, path, len(self.weights))), probability)[0]


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, from the first ``://`` up to ``/``, ``?`` or ``#`` with A-Z lower-cased, and the path after it.

    Both are empty for null and for text without ``://``. Ports and user names stay part of the host.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fit_url_model(
    labelled: DataFrame, max_examples_per_label: int = 2_000, slots: int = 2**14
) -> UrlModel:
    """Fit the regression by stochastic gradient descent on rows with a ``url`` and the boolean ``blocked``.

    At most ``max_examples_per_label`` distinct URLs of each label are used, and rows with a null are ignored.
    Without examples, the model allows everything.
    """
    usable = labelled.select(
        "url", col("blocked").cast("boolean").alias("blocked")
    ).dropna()
    allowed, blocked = (
        usable.filter(col("blocked") == label)
        .distinct()
        .orderBy(deterministic_uniform("url"), "url")
        .limit(max_examples_per_label)
        for label in (False, True)
    )
    examples = sorted(
        allowed.union(blocked)
        .select(_slots(*parse_host_and_path(col("url")), slots), "blocked")
        .collect()
    )

    bias, weights = 0.0, [0.0] * slots
    schedule = examples * max(_MIN_EPOCHS, _MIN_STEPS // max(len(examples), 1))
    random.Random(0).shuffle(schedule)
    for step, (features, is_blocked) in enumerate(schedule):
        rate = _LEARNING_RATE * (1 - step / len(schedule))
        scale = max(len(features), 1) ** -0.5
        logit = bias + scale * sum(weights[slot] for slot in features)
        error = (1 + math.tanh(logit / 2)) / 2 - is_blocked
        bias -= rate * scale * error
        for slot in features:
            weights[slot] -= rate * (scale * error + _WEIGHT_DECAY * weights[slot])
    return UrlModel(bias, [round(weight, 4) for weight in weights])


def with_url_verdicts(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` (allow or block) of each row's ``url``.

    ``rule`` is the longest rule that fits, and decides; between equally long ones, blocking wins. Where it is null,
    a ``block_score`` above the threshold blocks. A null or unreadable URL is judged as an empty host and path.
    """
    parsed_host, parsed_path = parse_host_and_path(col("url"))
    parsed = with_struct_fields(
        pages, struct(parsed_host.alias("host"), parsed_path.alias("path"))
    )
    host, path = col("host"), col("path")
    name = verdict = when(lit(False), lit(None).cast("string"))
    for rule in sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block", str(rule))
    ):
        name = name.when(rule.fits(host, path), str(rule))
        verdict = verdict.when(rule.fits(host, path), rule.verdict)
    scored = parsed.withColumns(
        {"rule": name, "block_score": model.block_probability(host, path)}
    )
    return scored.withColumn(
        "verdict",
        verdict.when(col("block_score") > threshold, "block").otherwise("allow"),
    )


def _slots(host: Column, path: Column, slots: int) -> Column:
    """The distinct weights that the n-grams of the host and of the path are hashed to."""

    def of_part(name: str, part: Column) -> Column:
        marked = concat(lit("^"), lower(part), lit("$"))
        grams = concat(
            *[
                regexp_extract_all(marked, lit(f"(?s)(?=(.{{{size}}}))."))
                for size in _NGRAM_SIZES
            ]
        )
        return transform(grams, lambda gram: pmod(F.hash(lit(name), gram), lit(slots)))

    return array_union(of_part("host", host), of_part("path", path))
