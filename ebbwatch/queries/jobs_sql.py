"""DuckDB SQL equivalents of the jobs that do not train a model."""

from ebbwatch.queries.inputs_sql import (
    ATTRIBUTE_LIST,
    LATEST_UPDATES,
    SPLIT,
    cells,
    correlation,
    deployed_scores,
    model_features,
)
from ebbwatch.schema import MODEL_FEATURES

_SPLITS = f"""
    splits as materialized (select *, {SPLIT} split from bank_customers),
    train as (select * from splits where split = 'train')"""

CHURN_REPORT = f"""
with recursive {deployed_scores("bank_customers", "customer_id")}
select customer_id, row_number() over (order by probability desc, customer_id) list_rank,
    {ATTRIBUTE_LIST}, probability
from scored where probability > 0.70
"""

EDA_JOB = f"""
with {_SPLITS}
select 'table' section, 'all' subject, unnest(['rows', 'customers']) statistic,
    unnest([count(*), count(distinct customer_id)])::double as value
from bank_customers
union all
select 'numeric', column_name, unnest(['count', 'mean', 'std', 'min', 'median', 'max']),
    unnest([count(value), avg(value), stddev_samp(value), min(value), median(value), max(value)])
from {cells("bank_customers")} group by 2
union all
select 'split', split, unnest(['rows', 'churn_rate']), unnest([count(exited), avg(exited)])
from (select unnest(['train', 'val', 'test']) split) left join splits using (split) group by 2
union all
select 'correlation', column_name, 'exited', {correlation("value", "exited")}
from {cells("train", keep="exited,")} group by 2
union all
select column_name, value, 'churn_rate', avg(exited)
from {cells("train", ["gender", "geography", "is_active_member", "num_of_products"], "text", "exited,")}
where value is not null group by 1, 2
"""

PREPARE_MODEL_TABLES = f"""
with {_SPLITS},
    genders as (
        select gender, (row_number() over (order by gender) - 1)::int code
        from train where gender is not null group by 1)
select customer_id, split, {", ".join(MODEL_FEATURES)}, exited from (
    select * replace (coalesce(code, -1) as gender_code)
    from {model_features("splits", own="(t.split = 'train')::int", train="train")}
    left join genders using (gender))
"""

MERGE_FEED_INTO_CUSTOMERS = f"""
select customer_id, if(exited is null, 'inserted', 'updated') as action, update_id last_update_id,
    {ATTRIBUTE_LIST}, exited
from {LATEST_UPDATES} left join (select customer_id, exited from bank_customers) using (customer_id)
union all
select customer_id, 'kept', null, {ATTRIBUTE_LIST}, exited
from bank_customers anti join {LATEST_UPDATES} using (customer_id)
"""
