"""SQL fragments shared by the DuckDB equivalents of the queries."""

from ebbwatch.schema import ATTRIBUTES, MODEL_FEATURES, NUMERIC_ATTRIBUTES

ATTRIBUTE_LIST = ", ".join(ATTRIBUTES)


def uniform_draw(seed: str | int) -> str:
    """Build SQL that hashes the customer ID and seed to a deterministic uniform value in [0, 1)."""
    return (
        f"(('0x' || substr(md5(customer_id || '|{seed}'), 1, 8))::bigint / 4294967296)"
    )


def round_two_decimals(value: str) -> str:
    """Build SQL that rounds to two decimals in double precision, rounding half to even."""
    return f"(round_even(({value}) * 100, 0) / 100)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Build SQL for a division that returns 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def correlation(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation, returning null where it is undefined."""
    return f"if(isfinite(corr({x}, {y})), corr({x}, {y}), null)"


def cells(
    table: str, columns=NUMERIC_ATTRIBUTES, as_type: str = "double", keep: str = ""
) -> str:
    """Build SQL that unpivots `columns` into (`column_name`, `value`) rows, including nulls."""
    selects = [
        f"select {keep} '{name}' column_name, {name}::{as_type} as value from {table}"
        for name in columns
    ]
    return "(" + " union all ".join(selects) + ")"


def model_features(table: str, own: str = "0", train: str = "bank_customers") -> str:
    """Build SQL that adds the model features to `table`. `own` is 1 for rows using leave-one-out encoding."""
    excluded_label = "0" if own == "0" else f"{own} * t.exited"
    return f"""(
        select t.*,
            if(s.n > {own}, (s.leavers - {excluded_label}) / (s.n - {own}),
               (t.all_leavers - {excluded_label}) / nullif(t.all_rows - {own}, 0)) surname_enc,
            balance / nullif(num_of_products + 1e-6, 0) bal_per_product,
            balance / nullif(estimated_salary + 1e-6, 0) bal_by_est_salary,
            tenure / nullif(age + 1e-6, 0) tenure_age_ratio,
            sqrt(if(age >= 0, age, null)) * surname_enc age_surname_enc,
            case gender when 'Female' then 0 when 'Male' then 1 else -1 end gender_code,
            if(geography = 'France', 1, 0) country_france,
            if(geography = 'Germany', 1, 0) country_germany,
            if(geography = 'Spain', 1, 0) country_spain
        from (
            select *, (select count(*) from {train}) all_rows, (select sum(exited) from {train}) all_leavers
            from {table}) t
        left join (select surname, count(*) n, sum(exited) leavers from {train} group by 1) s
            on s.surname = t.surname)"""


def deployed_scores(table: str, key: str) -> str:
    """Build CTEs ending in `scored`, which adds the deployed model's probability to each row of `table`."""
    feature_cases = " ".join(
        f"when '{feature}' then r.{feature}::double" for feature in MODEL_FEATURES
    )
    return f"""
        featured as materialized {model_features(table)},
        walk as (
            select {key}, unnest((select list(node_id) from saved_trees where node_depth = 0)) node_id
            from featured
            union all
            select {key}, if(coalesce(case feature {feature_cases} end <= threshold, null_left), left_id, right_id)
            from walk join saved_trees using (node_id) join featured r using ({key})
            where not is_leaf),
        scored as (
            select * from featured join (
                select {key}, 1 / (1 + exp(-sum(leaf_value order by tree_id))) probability
                from walk join saved_trees using (node_id) where is_leaf group by 1) using ({key}))"""


SPLIT = f"case when {uniform_draw(42)} < 0.1 then 'test' when {uniform_draw(42)} < 0.208 then 'val' else 'train' end"
SHUFFLE_ORDER = "md5(customer_id || '|42'), customer_id"
FOLD = (
    f"((row_number() over (partition by exited order by {SHUFFLE_ORDER}) - 1) % 5)::int"
)
UPDATES = "(select distinct * from customer_feed)"
LATEST_UPDATES = f"""(
    select * from {UPDATES} where customer_id is not null and as_of is not null
    qualify row_number() over (partition by customer_id order by as_of desc, update_id desc) = 1)"""
SCORED = "(select * from past_scores join bank_customers using (customer_id) where p_partial is not null)"

QUARTILES = "quantile_cont(value, 0.25) q1, quantile_cont(value, 0.5) median, quantile_cont(value, 0.75) q3"
CONFUSION = """
    count(*) filter (flagged and exited = 1) tp, count(*) filter (flagged and exited = 0) fp,
    count(*) filter (not flagged and exited = 1) fn, count(*) filter (not flagged and exited = 0) tn"""
PRECISION = safe_divide("tp", "tp + fp") + " precision_score"
RECALL = safe_divide("tp", "tp + fn") + " recall"
F1 = safe_divide("2 * tp", "2 * tp + fp + fn") + " f1"

# CTEs for the unpivoted training and holdout features, plus per-feature training statistics.
FEATURE_CELLS = f"""
    train_rows as materialized {model_features("bank_customers", own="1")},
    new_rows as materialized {model_features("holdout_customers")},
    train_cells as {cells("train_rows", MODEL_FEATURES, keep="customer_id, exited,")},
    new_cells as {cells("new_rows", MODEL_FEATURES, keep="customer_id, exited,")},
    stats as (select column_name, avg(value) mean, stddev_pop(value) std from train_cells group by 1)"""
