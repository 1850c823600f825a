"""DuckDB SQL equivalents of the sampling, splitting and imputation queries."""

from ebbwatch.queries.inputs_sql import (
    ATTRIBUTE_LIST,
    FOLD,
    SCORED,
    SHUFFLE_ORDER,
    SPLIT,
    uniform_draw,
)

SAMPLE_FRACTION = f"""
select customer_id, {ATTRIBUTE_LIST}, exited from bank_customers where {uniform_draw("sample")} < 0.1
"""

SAMPLE_FIXED_SIZE = f"""
select customer_id, (row_number() over (order by {SHUFFLE_ORDER}))::int draw_no,
    {ATTRIBUTE_LIST}, exited, p_partial
from {SCORED} qualify draw_no <= 10
"""

SPLIT_BALANCE = f"""
select split, count(exited) n_rows, n_rows / nullif(sum(n_rows) over (), 0) row_share,
    count(*) filter (exited = 1) n_leavers, avg(exited) churn_rate
from (select unnest(['train', 'val', 'test']) split)
left join (select exited, {SPLIT} split from bank_customers) using (split)
group by 1
"""

SPLIT_EXACT_SIZES = f"""
with placed as (
    select customer_id, exited, row_number() over (order by {SHUFFLE_ORDER}) place, count(*) over () n,
        (n + 9) // 10 n_test, (12 * (n - n_test) + 99) // 100 n_val
    from bank_customers)
select customer_id,
    case when place <= n_test then 'test' when place <= n_test + n_val then 'val' else 'train' end split,
    exited
from placed
"""

STRATIFIED_FOLDS = f"select customer_id, exited, {FOLD} fold from bank_customers"

INJECT_MISSING_VALUES = f"""
with blanked as (
    select *, if({uniform_draw("age")} < 0.1, null, age) a, if({uniform_draw("geography")} < 0.3, null, geography) g,
        if({uniform_draw("has_cr_card")} < 0.05, null, has_cr_card) c
    from bank_customers)
select customer_id, a age, g geography, c has_cr_card,
    (a is distinct from blanked.age)::int + (g is distinct from blanked.geography)::int
    + (c is distinct from blanked.has_cr_card)::int n_blanked
from blanked
"""

IMPUTE_MEAN_AND_CONSTANTS = """
select customer_id, coalesce(b.age, avg(b.age) over ()) age, coalesce(b.geography, 'UNK') geography,
    coalesce(b.has_cr_card, 0) has_cr_card,
    (b.age is null and count(b.age) over () > 0)::int + (b.geography is null)::int
    + (b.has_cr_card is null)::int n_imputed
from bank_customers b
"""
