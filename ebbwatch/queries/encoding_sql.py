"""DuckDB SQL equivalents of the encoding, feature derivation and scaling queries."""

from ebbwatch.queries.inputs_sql import (
    FEATURE_CELLS,
    FOLD,
    UPDATES,
    cells,
    correlation,
    model_features,
    round_two_decimals,
)
from ebbwatch.schema import (
    CONTINUOUS_FEATURES,
    DERIVED_FEATURES,
    DISTANCE_SCALED_FEATURES,
    MODEL_FEATURES,
    TEXT_ATTRIBUTES,
)

_LEVELS = f"""(
    select column_name, value as level, count(*) n, sum(exited) leavers,
        row_number() over (partition by column_name order by value) - 1 code
    from {cells("bank_customers", TEXT_ATTRIBUTES, "text", "exited,")}
    where value is not null group by 1, 2)"""

_CODES = ", ".join(
    f"coalesce((select code from levels where column_name = '{name}' and level = {name}), -1) {name}_code"
    for name in ("gender", "geography", "surname")
)

LABEL_ENCODE = (
    f"with levels as {_LEVELS} select customer_id, {_CODES} from holdout_customers"
)

ONE_HOT_ENCODE = """
select customer_id,
    [if(name = geography, 1, 0) for name in names] all_levels,
    all_levels[:-2] without_last,
    [if(name = geography, 1, 0) for name in names if name != 'France'] without_france
from (
    select *, (
        select coalesce(list(distinct geography order by geography), [])
        from bank_customers where geography is not null) as names
    from holdout_customers)
"""

_FREQUENCY = (
    "(select count(*) from bank_customers b where b.surname = f.surname) surname_freq"
)

TARGET_AND_FREQUENCY_ENCODE = f"""
select customer_id, {_FREQUENCY}, surname_enc surname_mean, {round_two_decimals("surname_enc")} surname_mean_rounded
from {model_features("holdout_customers")} f
"""

LEAVE_ONE_OUT_ENCODE = f"""
select customer_id, {_FREQUENCY}, surname_enc, {round_two_decimals("surname_enc")} surname_enc_rounded
from {model_features("bank_customers", own="1")} f
"""

TARGET_ENCODING_LEAKAGE = f"""
with series as (
    select p.exited, p.surname_enc plain, l.surname_enc leave_one_out
    from {model_features("bank_customers")} p
    join {model_features("bank_customers", own="1")} l using (customer_id))
select 'plain' series_a, 'exited' series_b, {correlation("plain", "exited")} correlation from series
union all select 'leave_one_out', 'exited', {correlation("leave_one_out", "exited")} from series
union all select 'plain', 'leave_one_out', {correlation("plain", "leave_one_out")} from series
"""

_LEAVE_ONE_OUT_RATE = """coalesce(
    if(surname is null, null, (sum(label) over named - own) / nullif(count(label) over named - used, 0)),
    (sum(label) over everyone - own) / nullif(count(label) over everyone - used, 0))"""

PER_FOLD_TARGET_ENCODE = f"""
with repeated as (select *, unnest(range(5))::int round_no from (select *, {FOLD} fold from bank_customers)),
    marked as (
        select *, fold = round_no held_out, if(held_out, null, exited) as label,
            coalesce(label, 0) own, if(held_out, 0, 1) used
        from repeated)
select customer_id, round_no, held_out, {round_two_decimals(_LEAVE_ONE_OUT_RATE)} surname_enc
from marked window named as (partition by round_no, surname), everyone as (partition by round_no)
"""

ENCODER_PLAN = f"""
select column_name, count(distinct value) n_levels,
    case when n_levels <= 2 then 'label' when n_levels <= 10 then 'one_hot' else 'target' end as encoding,
    if(encoding = 'one_hot', n_levels, 1)::int n_outputs,
    if(encoding = 'one_hot', n_levels - 1, 1)::int n_outputs_reduced
from {cells("bank_customers", TEXT_ATTRIBUTES, "text")} group by 1
"""

_AUTO_ENCODED_RATE = """case
    when n is null then (select avg(exited) from bank_customers)
    when source = 'holdout' then leavers / n
    when n > 1 then (leavers - exited) / (n - 1)
    else ((select sum(exited) from bank_customers) - exited)
        / nullif((select count(*) from bank_customers) - 1, 0) end"""

AUTO_ENCODE = f"""
with levels as {_LEVELS},
    everyone as (
        select 'train' as source, * from bank_customers union all select 'holdout', * from holdout_customers),
    given as (
        select * from {cells("everyone", TEXT_ATTRIBUTES, "text", "source, customer_id, exited,")}
        join ({ENCODER_PLAN}) using (column_name))
select source, customer_id, given.column_name feature,
    if(encoding = 'label', coalesce(code, -1), {round_two_decimals(_AUTO_ENCODED_RATE)}) as value
from given left join levels on levels.column_name = given.column_name and level = given.value
where encoding != 'one_hot'
union all
select source, customer_id, column_name || '_' || level, if(level = value, 1, 0)
from given join levels using (column_name) where encoding = 'one_hot'
"""

RATIO_FEATURES = f"""
select update_id, customer_id, {", ".join(DERIVED_FEATURES)} from {model_features(UPDATES)}
"""

STANDARD_SCALE_VECTORS = f"""
with {FEATURE_CELLS},
    everyone as (select 'train' as source, * from train_cells union all select 'holdout', * from new_cells)
select source, customer_id,
    list(coalesce(if(column_name in {CONTINUOUS_FEATURES}, (value - mean) / nullif(std, 0),
                     coalesce(value, mean)), 0)
         order by list_position({list(MODEL_FEATURES)}, column_name)) features
from everyone join stats using (column_name) group by 1, 2
"""

_SCALED = ", ".join(
    f"""(select ({name} - {round_two_decimals("mean")}) / nullif({round_two_decimals("std")}, 0)
         from stats where column_name = '{name}') {name}"""
    for name in DISTANCE_SCALED_FEATURES
)

SCALE_SELECTED_ROUNDED = f"""
with {FEATURE_CELLS} select customer_id, {_SCALED}, tenure, num_of_products from new_rows
"""
