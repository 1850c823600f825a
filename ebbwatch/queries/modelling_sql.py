"""DuckDB SQL equivalents of the closed-form models."""

from ebbwatch.queries.inputs_sql import FEATURE_CELLS

_IMPUTED = f"""{FEATURE_CELLS},
    train as (
        select exited, column_name, coalesce(value, mean, 0) x
        from train_cells join stats using (column_name)),
    scored as (
        select customer_id, column_name, coalesce(value, mean, 0) x
        from new_cells join stats using (column_name))"""

_PRIOR = "(select ln(sum(exited) / sum(1 - exited)) from bank_customers)"

GAUSSIAN_NAIVE_BAYES = f"""
with {_IMPUTED},
    spreads as (select var_pop(x) spread from train group by column_name),
    normals as (
        select exited, column_name, avg(x) mu, var_pop(x) + 1e-9 * (select max(spread) from spreads) v
        from train group by 1, 2),
    odds as (
        select customer_id, {_PRIOR} + sum((1 - 2 * exited) * (ln(v) + pow(x - mu, 2) / v) / 2) log_odds
        from scored join normals using (column_name) group by 1)
select *, (log_odds > 0)::int prediction from odds
"""

COUNT_NAIVE_BAYES = f"""
with {_IMPUTED},
    sums as (select exited, column_name, sum(greatest(x, 0)) total from train group by 1, 2),
    mixes as (select *, (total + 1) / (sum(total) over (partition by exited) + 17) weight from sums),
    odds as (
        select customer_id, sum((2 * exited - 1) * greatest(x, 0) * ln(weight)) evidence
        from scored join mixes using (column_name) group by 1)
select *, (log_odds > 0)::int prediction from (
    select 'complement' model, customer_id, evidence log_odds from odds
    union all select 'multinomial', customer_id, evidence + {_PRIOR} from odds)
"""

BERNOULLI_NAIVE_BAYES = f"""
with {_IMPUTED},
    chances as (
        select exited, column_name, (count(*) filter (x > 0) + 1) / (count(*) + 2) chance
        from train group by 1, 2),
    odds as (
        select customer_id, {_PRIOR} + sum((2 * exited - 1) * ln(if(x > 0, chance, 1 - chance))) log_odds
        from scored join chances using (column_name) group by 1)
select *, (log_odds > 0)::int prediction from odds
"""
