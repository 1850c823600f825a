"""The churn report: a ranked list of the customers most likely to churn."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.models.scorer import ChurnScorer
from ebbwatch.operators.ordering import sorted_with_rank
from ebbwatch.schema import ATTRIBUTES, KEY, REPORT_THRESHOLD
from ebbwatch.sources.scratch import materialize
from ebbwatch.sources.store import ResultStore

REPORT_TABLE = "likely_leavers"


def rank_likely_churners(
    scored_df: DataFrame, threshold: float = REPORT_THRESHOLD
) -> DataFrame:
    """Return customers above the threshold by descending churn probability, with a 1-based `list_rank`."""
    # The sort samples its input before shuffling, so materialize it to avoid scoring twice.
    at_risk_df = materialize(
        scored_df.filter(F.col("probability") > threshold).select(
            KEY, *ATTRIBUTES, "probability"
        )
    )
    ranked_df = sorted_with_rank(at_risk_df, "list_rank", [F.desc("probability"), KEY])
    return ranked_df.select(KEY, "list_rank", *ATTRIBUTES, "probability")


def write_churn_report(ranked_df: DataFrame, store: ResultStore) -> str:
    """Overwrite the CSV report with the output of `rank_likely_churners` and return its directory."""
    return store.write_csv(REPORT_TABLE, ranked_df)


def report_likely_churners(
    scorer: ChurnScorer,
    customers_df: DataFrame,
    store: ResultStore,
    threshold: float = REPORT_THRESHOLD,
) -> DataFrame:
    """Score every customer with a saved model, then write and return the ranked list."""
    ranked_df = rank_likely_churners(scorer.score(customers_df), threshold)
    write_churn_report(ranked_df, store)
    return ranked_df
