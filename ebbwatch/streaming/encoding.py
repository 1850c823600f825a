"""Incremental target encoding of surnames over all labelled customers streamed so far."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.operators.encoding import TargetEncoding, count_outcomes_by_level
from ebbwatch.sources.scratch import materialize
from ebbwatch.sources.store import ResultStore
from ebbwatch.streaming.running import start
from ebbwatch.streaming.tables import StreamedTable


def surname_counts(store: ResultStore) -> StreamedTable:
    """Return the table of customer and churner counts per surname, including the null surname."""
    schema = "surname string, level_rows bigint, level_leavers bigint"
    return StreamedTable(store.section("surname_counts"), schema, ["surname"])


def count_surnames(
    customers: DataFrame, store: ResultStore, every: str | None = None
) -> list[StreamingQuery]:
    """Start a query that aggregates labelled customers into `surname_counts` for target encoding."""
    counts = count_outcomes_by_level(customers, "surname")
    return [start(counts, surname_counts(store).write, store, "surname_counts", every)]


def current_encoding(store: ResultStore) -> TargetEncoding:
    """Return the current target encoding, equivalent to a batch fit on all streamed customers."""
    return TargetEncoding.from_counts(
        materialize(surname_counts(store).read()), "surname"
    )


def surname_rates(store: ResultStore) -> DataFrame:
    """Return counts and churn rate per surname, with the `default_mean` used for unseen surnames."""
    encoding = current_encoding(store)
    return encoding.table.filter(F.col("surname").isNotNull()).select(
        "surname",
        F.col("level_rows").alias("n_customers"),
        F.col("level_leavers").alias("n_leavers"),
        (F.col("level_leavers") / F.col("level_rows")).alias("surname_mean"),
        F.try_divide(F.lit(encoding.n_leavers), F.lit(encoding.n_rows)).alias(
            "default_mean"
        ),
    )
