"""Synthetic training examples generated from templates with Spark SQL functions."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Maps each template placeholder to the characters that can replace it.
ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "%": string.ascii_uppercase,
    "^": "0123456789abcdef",
    "?": string.ascii_letters + string.digits,
}


class TemplateFamily(NamedTuple):
    """Templates that share a label. Each example pairs a prefix from `lead_ins` with one of the `values`."""

    label: bool
    values: Sequence[str]
    lead_ins: Sequence[str]


def generate_examples(
    spark: SparkSession, families: Sequence[TemplateFamily], n: int
) -> DataFrame:
    """Generate `n` deterministic rows of `id`, `label`, `before` and `value`, round-robin across families."""
    options = [
        F.struct(
            F.lit(family.label).alias("label"),
            choose_by_hash(family.lead_ins, "before").alias("before"),
            choose_by_hash(family.values, "value").alias("value"),
        )
        for family in families
    ]
    sampled = spark.range(n).select(
        "id",
        F.array(*options)[(F.col("id") % len(families)).cast("int")].alias("drawn"),
    )
    return sampled.select(
        "id",
        "drawn.label",
        *[_filled(f"drawn.{name}").alias(name) for name in ("before", "value")],
    )


def choose_by_hash(options: Sequence[str], salt: str) -> Column:
    """Select an option by a salted hash of `id`. Options must not contain NUL characters."""
    index = F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(options))).cast("int")
    return F.split(F.lit("\0".join(options)), "\0")[index]


def _filled(template: str) -> Column:
    alphabets = F.create_map(
        *[F.lit(part) for entry in ALPHABETS.items() for part in entry]
    )

    def fill_placeholder(char: Column, position: Column) -> Column:
        alphabet = F.coalesce(F.try_element_at(alphabets, char), char)
        return F.substr(
            alphabet,
            F.pmod(F.hash("id", position, F.lit(template)), F.length(alphabet)) + 1,
            F.lit(1),
        )

    return F.array_join(
        F.transform(
            F.regexp_extract_all(template, F.lit("(?s)."), 0), fill_placeholder
        ),
        "",
    )
