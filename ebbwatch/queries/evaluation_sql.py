"""DuckDB SQL equivalents of the evaluation queries. Assumes at least one scored customer."""

from ebbwatch.queries.inputs_sql import (
    ATTRIBUTE_LIST,
    CONFUSION,
    F1,
    PRECISION,
    RECALL,
    SCORED,
    cells,
    correlation,
    safe_divide,
)
from ebbwatch.queries.profiling_sql import box_plots, exact_densities
from ebbwatch.schema import LABEL, NUMERIC_ATTRIBUTES

_HARD_AUC = "(tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 hard_auc"

_BY_MODEL = """(
    select exited, unnest(['unweighted', 'balanced', 'partial']) model,
        unnest([p_unweighted, p_balanced, p_partial]) as value
    from past_scores join bank_customers using (customer_id))"""

_SEGMENTS = f"""(
    select *, 'all' segment from {SCORED}
    union all select *, 'false_negative' from {SCORED} where exited = 1 and p_partial <= 0.5
    union all select *, 'false_positive' from {SCORED} where exited = 0 and p_partial > 0.5)"""

# ROC AUC from the positive-class rank sum (Mann-Whitney U), using the mean rank for tied scores.
_RANK_SUM_AUC = """
    (sum(exited * mean_rank) - sum(exited) * (sum(exited) + 1) / 2)
    / nullif(sum(exited) * sum(1 - exited), 0) roc_auc"""


def _mean_rank(score_column: str, partition_by: str) -> str:
    min_rank = f"rank() over (partition by {partition_by} order by {score_column})"
    return f"{min_rank} + (count(*) over (partition by {partition_by}, {score_column}) - 1) / 2 mean_rank"


CONFUSION_METRICS = f"""
select model, {CONFUSION}, {RECALL}, {F1}, {_HARD_AUC}
from (select *, value > 0.45 flagged from {_BY_MODEL}) group by 1
"""

CLASSIFICATION_REPORT = f"""
with judged as (select exited, (p_partial > 0.45)::int prediction, unnest([0, 1]) class from {SCORED}),
    classes as (
        select class, count(*) filter (exited = class) support,
            count(*) filter (exited = class and prediction = class) hits,
            {safe_divide("hits", "count(*) filter (prediction = class)")} p, {safe_divide("hits", "support")} r,
            {safe_divide("2 * p * r", "p + r")} f
        from judged group by 1),
    entries as (
        select class::text entry, p precision_score, r recall, f f1, support from classes
        union all select 'macro', avg(p), avg(r), avg(f), sum(support)::bigint from classes
        union all
        select 'weighted', sum(p * support) / sum(support), sum(r * support) / sum(support),
            sum(f * support) / sum(support), sum(support)::bigint
        from classes)
select *, (select sum(hits) / sum(support) from classes) accuracy from entries
"""

ROC_AREA = f"""
select model, count(*) filter (exited = 1) n_leavers, count(*) filter (exited = 0) n_stayers, {_RANK_SUM_AUC}
from (select model, if(value is null, null, exited) exited, {_mean_rank("value", "model")} from {_BY_MODEL})
group by 1
"""

THRESHOLD_SWEEP = f"""
with repeated as (select *, unnest([40, 45, 50, 55, 60]) threshold_pct from {SCORED})
select threshold_pct, {CONFUSION}, {safe_divide("tp + tn", "count(*)")} accuracy, {PRECISION}, {RECALL}, {F1}
from (select *, p_partial > threshold_pct / 100 flagged from repeated) group by 1
"""

PRECISION_RECALL_CURVE = f"""
with counts as (
    select distinct p_partial threshold,
        (sum(exited) over () - sum(exited) over (order by p_partial))::bigint tp,
        (sum(1 - exited) over () - sum(1 - exited) over (order by p_partial))::bigint fp,
        (sum(exited) over (order by p_partial))::bigint fn
    from {SCORED})
select *, precision_score > 0.7 and recall > 0.7 and f1 > 0.7 meets_goal,
    row_number() over (order by f1 desc, threshold) = 1 is_best
from (select *, {PRECISION}, {RECALL}, {F1} from counts)
"""

SCORE_SPREAD_BY_CLASS = box_plots(_BY_MODEL, "model, exited", slack=1e-9)

SCORE_VIOLINS_BY_CLASS = f"""
select * exclude (bandwidth) from {exact_densities(_BY_MODEL, "model, exited", 100, 2)}
"""

SCORE_CALIBRATION = f"""
select model, least(floor(value * 10), 9)::int band, count(*) n, avg(value) mean_probability,
    avg(exited) churn_rate
from {_BY_MODEL} where value is not null group by 1, 2
"""

RETENTION_CAMPAIGN_GAINS = f"""
with placed as (
    select exited, p_partial, count(*) over (order by p_partial desc) place, count(*) over () n
    from {SCORED}),
    budgets as (select *, unnest(range(5, 101, 5))::int budget_pct from placed)
select budget_pct, min(p_partial) filter (contacted) lowest_score, count(*) filter (contacted) n_contacted,
    count(*) filter (contacted and exited = 1) n_leavers_reached,
    sum(exited) filter (contacted) / nullif(sum(exited), 0) leaver_share,
    avg(exited) filter (contacted) / nullif(avg(exited), 0) lift
from (select *, 100 * place <= budget_pct * n contacted from budgets) group by 1
"""

_PAIRS = " union all ".join(
    f"""
    select '{a}' model_a, '{b}' model_b, count(p_{a} + p_{b}) n_pairs,
        {correlation(f"p_{a}", f"p_{b}")} correlation
    from past_scores"""
    for a, b in (
        ("unweighted", "balanced"),
        ("unweighted", "partial"),
        ("balanced", "partial"),
    )
)

SCORE_CORRELATION = f"""
select *, coalesce(correlation = min(correlation) over (), false) least_alike from ({_PAIRS})
"""

WEIGHTED_ENSEMBLE = f"""
with judged as (
    select exited, unnest(['single', 'averaged']) model,
        unnest([p_partial, 0.1::double * p_unweighted + 0.9::double * p_balanced]) >= 0.5 flagged
    from {SCORED} where p_unweighted is not null and p_balanced is not null)
select model, {CONFUSION}, {PRECISION}, {RECALL}, {F1}, {_HARD_AUC} from judged group by 1
"""

SEGMENT_METRICS = f"""
with named as (
    select coalesce(geography, 'UNK') geography, coalesce(gender, 'UNK') gender, exited, p_partial,
        (p_partial > 0.45)::int prediction
    from {SCORED})
select geography, gender, count(*) n, avg(exited) churn_rate, avg(prediction) predicted_rate,
    {safe_divide("sum(exited * prediction)", "sum(prediction)")} precision_score,
    {safe_divide("sum(exited * prediction)", "sum(exited)")} recall, {_RANK_SUM_AUC}
from (select *, {_mean_rank("p_partial", "geography, gender")} from named) group by 1, 2
"""

MISCLASSIFIED_CUSTOMERS = f"""
select customer_id, segment error_type, p_partial, {ATTRIBUTE_LIST} from {_SEGMENTS} where segment != 'all'
"""

ERROR_SEGMENT_SHARES = f"""
with segments as {_SEGMENTS}
select segment, column_name feature, value as level, count(*) n,
    n / sum(n) over (partition by segment, column_name) as share
from {cells("segments", ["num_of_products", "is_active_member"], "int", "segment,")}
where value is not null group by 1, 2, 3
"""

AGE_POCKET_CHURN = f"""
with cohorts as (
    select *, unnest(['all', 'pocket']) cohort, unnest([true, age between 43 and 52]) belongs from {SCORED})
select cohort, outcome, count(*) filter (belongs and exited = outcome) n_actual,
    count(*) filter (belongs and (p_partial > 0.5)::int = outcome) n_predicted,
    n_actual / nullif(count(*) filter (belongs), 0) actual_share,
    n_predicted / nullif(count(*) filter (belongs), 0) predicted_share
from (select *, unnest([0, 1]) outcome from cohorts) group by 1, 2
"""

_ERROR_VALUES = cells(_SEGMENTS, ["p_partial", "age", "balance"], keep="segment,")

ERROR_DISTRIBUTIONS = f"""
select * exclude (bandwidth) from {exact_densities(_ERROR_VALUES, "segment, column_name", 100, 2)}
"""

FEATURE_PREDICTION_CORRELATION = f"""
with judged as (select *, (p_partial > 0.5)::int prediction from {SCORED})
select column_name feature, count(value) n, {correlation("value", "prediction")} with_prediction,
    {correlation("value", "exited")} with_exited
from {cells("judged", [*NUMERIC_ATTRIBUTES, "prediction", LABEL], keep="prediction, exited,")} group by 1
"""
