"""Streaming churn scoring for the customer feed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ebbwatch.models.scorer import ChurnScorer
from ebbwatch.operators.updates import (
    get_latest_updates,
    get_invalid_updates,
    deduplicate_updates,
)
from ebbwatch.schema import KEY, REPORT_THRESHOLD, TABLE_TYPES, to_ddl
from ebbwatch.sources.scratch import materialize
from ebbwatch.sources.store import ResultStore
from ebbwatch.streaming.running import start
from ebbwatch.streaming.tables import StreamedTable


def feed_scores(store: ResultStore) -> StreamedTable:
    """Return the append-only table with one score per update."""
    schema = f"update_id bigint, {KEY} bigint, probability double, prediction int"
    return StreamedTable(store.section("scores"), schema)


def likely_churners(store: ResultStore) -> StreamedTable:
    """Return the table of customers whose latest update scores above `REPORT_THRESHOLD`."""
    schema = f"{KEY} bigint, update_id bigint, probability double"
    return StreamedTable(
        store.section("likely_leavers"),
        schema,
        [KEY],
        f"probability > {REPORT_THRESHOLD}D",
    )


def quarantine(store: ResultStore) -> StreamedTable:
    """Return the table of updates quarantined for a missing customer ID or timestamp."""
    return StreamedTable(
        store.section("quarantine"),
        f"{to_ddl(TABLE_TYPES['customer_feed'])}, reason string",
    )


def score_feed(
    feed: DataFrame, scorer: ChurnScorer, store: ResultStore, every: str | None = None
) -> list[StreamingQuery]:
    """Append each update's score to `feed_scores` exactly once, even if the update is redelivered."""
    write_batch = partial(_write_scores, scorer, feed_scores(store))
    return [start(deduplicate_updates(feed), write_batch, store, "scores", every)]


def keep_list_current(
    feed: DataFrame, scorer: ChurnScorer, store: ResultStore, every: str | None = None
) -> list[StreamingQuery]:
    """Apply upserts and deletes to `likely_churners`, and route invalid updates to `quarantine`.

    The state store holds each customer's latest update, so an older update arriving late has no effect.
    """
    write_batch = partial(_write_scores, scorer, likely_churners(store))
    return [
        start(get_latest_updates(feed), write_batch, store, "likely_leavers", every),
        start(
            get_invalid_updates(feed),
            quarantine(store).write,
            store,
            "quarantine",
            every,
        ),
    ]


def _write_scores(
    scorer: ChurnScorer, table: StreamedTable, records: DataFrame, batch_id: int
) -> None:
    if not scorer.builder.is_broadcast:
        # A non-broadcast lookup reads the micro-batch twice, but streaming state must be updated only once.
        records = materialize(records)
    table.write(scorer.score(records), batch_id)
