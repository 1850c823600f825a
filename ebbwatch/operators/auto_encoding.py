"""Automatic selection of label, one-hot or target encoding for each column."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import indicator, round_two_decimals
from ebbwatch.operators.encoding import UNSEEN, TargetEncoding
from ebbwatch.operators.lookup import Lookup, estimate_table_bytes
from ebbwatch.operators.profiling import text_columns
from ebbwatch.operators.reshaping import stack_columns, fill_missing_keys
from ebbwatch.schema import LABEL
from ebbwatch.sources.scratch import materialize
from ebbwatch.sources.store import ResultStore
from ebbwatch.sources.tables import create_local_table

MAX_LABEL_LEVELS = 2
MAX_ONE_HOT_LEVELS = 10

# Label and one-hot levels are inlined in the query plan, so overrides that exceed this
# cardinality are rejected. `LabelEncoding` has no such limit.
MAX_FORCED_LEVELS = 1000

ENCODINGS = ("label", "one_hot", "target")


def plan_encodings(
    train_df: DataFrame,
    columns: Sequence[str] | None = None,
    overrides: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return the selected encoding and number of output columns for each input column.

    `columns` defaults to the string columns. `overrides` maps an encoding name to the columns that
    must use it regardless of their cardinality.
    """
    columns, column_overrides = _resolve_columns_and_overrides(
        train_df, columns, overrides
    )
    levels_df = stack_columns(
        train_df, columns, value="level", as_type="string"
    ).distinct()
    cardinality_df = levels_df.groupBy("column_name").agg(
        F.count("*").alias("n_levels")
    )
    n_indicators = F.when(F.col("encoding") == "one_hot", F.col("n_levels").cast("int"))
    return (
        fill_missing_keys(cardinality_df, "column_name", columns, zeros=["n_levels"])
        .withColumn("encoding", _choose_encoding(column_overrides))
        .withColumn("n_outputs", n_indicators.otherwise(1))
        .withColumn(
            "n_outputs_reduced", F.col("n_outputs") - indicator(n_indicators > 0)
        )
    )


@dataclass(frozen=True)
class AutoEncoder:
    """A fitted encoder holding each column's encoding and the row and churn counts per level."""

    encodings: dict[str, str]
    counts: DataFrame
    listed_levels: dict[str, list[str]]
    targets: dict[str, TargetEncoding]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str] | None = None,
        overrides: Mapping[str, Sequence[str]] | None = None,
    ) -> "AutoEncoder":
        """Fit all columns in one scan. See `plan_encodings` for the arguments."""
        columns, column_overrides = _resolve_columns_and_overrides(
            train_df, columns, overrides
        )
        string_columns = [F.col(column).cast("string") for column in columns]
        counts_df = (
            train_df.select(LABEL, *string_columns)
            .unpivot(LABEL, None, "column_name", "level")
            .groupBy("column_name", "level")
            .agg(F.count("*").alias("level_rows"), F.sum(LABEL).alias("level_leavers"))
        )
        return cls._from_counts(materialize(counts_df), column_overrides)

    @classmethod
    def load(cls, store: ResultStore) -> "AutoEncoder":
        """Load a saved encoder; the training data is not needed."""
        return cls._from_counts(
            store.read("levels"), dict(store.read("encodings").collect())
        )

    def save(self, store: ResultStore) -> None:
        """Save the level counts and selected encodings."""
        plan_df = create_local_table(
            store.spark, self.encodings.items(), "column_name string, encoding string"
        )
        store.write_all({"levels": self.counts, "encodings": plan_df})

    def to_columns(
        self, df: DataFrame, trained_on: Column | bool = False, drop_last: bool = False
    ) -> DataFrame:
        """Replace each fitted column with its encoded feature columns (wide format).

        Spark column names are case-insensitive, so when names such as 'geography_France' and
        'geography_france' collide, the later one gets a numeric suffix. Non-alphanumeric characters
        are replaced with '_'.
        """
        encoded_df, features = self._features(df, trained_on, drop_last)
        passthrough_columns = [
            column for column in df.columns if column not in self.encodings
        ]
        names = _make_names_unique(
            [name for name, _ in features], taken=passthrough_columns
        )
        feature_columns = [
            value.alias(name) for name, (_, value) in zip(names, features)
        ]
        return encoded_df.select(*passthrough_columns, *feature_columns)

    def to_rows(
        self,
        df: DataFrame,
        id_columns: Sequence[str],
        trained_on: Column | bool = False,
    ) -> DataFrame:
        """Encode to long format, with one `value` per input row and `feature`. Names are not sanitised."""
        encoded_df, features = self._features(df, trained_on, drop_last=False)
        feature_structs = [
            F.struct(F.lit(name).alias("feature"), value.cast("double").alias("value"))
            for name, value in features
        ]
        return encoded_df.select(*id_columns, F.inline(F.array(*feature_structs)))

    @classmethod
    def _from_counts(
        cls, counts_df: DataFrame, column_overrides: Mapping[str, str]
    ) -> "AutoEncoder":
        column_stats = (
            counts_df.groupBy("column_name")
            .agg(
                F.count("level").alias("n_levels"),
                F.sum("level_rows").alias("n_rows"),
                F.sum("level_leavers").alias("n_leavers"),
                estimate_table_bytes("level", 2).alias("size"),
            )
            .withColumn("encoding", _choose_encoding(column_overrides))
            .collect()
        )
        target_encodings, inline_levels = {}, {}
        for stats in column_stats:
            name = stats.column_name
            if stats.encoding == "target":
                column_counts_df = counts_df.filter(F.col("column_name") == name).drop(
                    "column_name"
                )
                lookup = Lookup(
                    column_counts_df.withColumnRenamed("level", name), name, stats.size
                )
                target_encodings[name] = TargetEncoding(
                    lookup, stats.n_rows, stats.n_leavers
                )
            elif stats.n_levels <= MAX_FORCED_LEVELS:
                inline_levels[name] = []
            else:
                raise ValueError(
                    f"{name} has too many levels for {stats.encoding} encoding"
                )
        levels_df = counts_df.filter(
            F.col("column_name").isin(list(inline_levels)) & F.col("level").isNotNull()
        )
        for name, level in sorted(levels_df.select("column_name", "level").collect()):
            inline_levels[name].append(level)
        encodings = {
            stats.column_name: stats.encoding for stats in sorted(column_stats)
        }
        return cls(encodings, counts_df, inline_levels, target_encodings)

    def _features(
        self, df: DataFrame, trained_on: Column | bool, drop_last: bool
    ) -> tuple[DataFrame, list[tuple[str, Column]]]:
        features = []
        for column, encoding in self.encodings.items():
            df = df.withColumn(column, F.col(column).cast("string"))
            value = F.col(column)
            if encoding == "target":
                # Null is not a level, so leave-one-out does not apply to it.
                leave_one_out = (
                    trained_on is not False and F.lit(trained_on) & value.isNotNull()
                )
                encoder = self.targets[column]
                df = encoder.encode(
                    df,
                    **{
                        f"_rate_{column}": round_two_decimals(
                            encoder.rate(leave_one_out)
                        )
                    },
                )
                features.append((column, F.col(f"_rate_{column}")))
            elif encoding == "label":
                levels = F.lit(self.listed_levels[column]).cast("array<string>")
                code = F.coalesce(F.array_position(levels, value) - 1, F.lit(UNSEEN))
                features.append((column, code.cast("int")))
            else:
                levels = self.listed_levels[column][: -1 if drop_last else None]
                features += [
                    (f"{column}_{level}", indicator(value == level)) for level in levels
                ]
        return df, features


def _resolve_columns_and_overrides(
    train_df: DataFrame,
    columns: Sequence[str] | None,
    overrides: Mapping[str, Sequence[str]] | None,
) -> tuple[list[str], dict[str, str]]:
    column_overrides = {}
    for encoding, names in (overrides or {}).items():
        if encoding not in ENCODINGS:
            raise ValueError(f"unknown encoding {encoding!r}; choose from {ENCODINGS}")
        if conflicts := column_overrides.keys() & set(names):
            raise ValueError(
                f"more than one encoding requested for {sorted(conflicts)}"
            )
        column_overrides |= dict.fromkeys(names, encoding)
    selected = list(
        dict.fromkeys(
            [
                *(text_columns(train_df) if columns is None else columns),
                *column_overrides,
            ]
        )
    )
    if missing := [column for column in selected if column not in train_df.columns]:
        raise ValueError(f"the table has no column {missing}")
    if not selected:
        raise ValueError("there is no column to encode")
    return selected, column_overrides


def _choose_encoding(column_overrides: Mapping[str, str]) -> Column:
    n_levels = F.col("n_levels")
    return F.coalesce(
        *[
            F.when(F.col("column_name") == column, encoding)
            for column, encoding in column_overrides.items()
        ],
        F.when(n_levels <= MAX_LABEL_LEVELS, "label"),
        F.when(n_levels <= MAX_ONE_HOT_LEVELS, "one_hot"),
        F.lit("target"),
    )


def _make_names_unique(names: Sequence[str], taken: Sequence[str]) -> list[str]:
    used_names = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        candidate = base_name = re.sub(r"\W", "_", name)
        suffix = 1
        while candidate.lower() in used_names:
            suffix += 1
            candidate = f"{base_name}_{suffix}"
        used_names.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names
