"""DuckDB SQL equivalents of the profiling queries."""

from ebbwatch.queries.inputs_sql import (
    QUARTILES,
    UPDATES,
    cells,
    correlation,
    model_features,
    round_two_decimals,
)
from ebbwatch.schema import (
    CUSTOMER_TYPES,
    FLAG_ATTRIBUTES,
    LABEL,
    MODEL_FEATURES,
    NUMERIC_ATTRIBUTES,
    TEXT_ATTRIBUTES,
)
from ebbwatch.sources.extracts import FIELD_TYPES

_CSV_LINE_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(FIELD_TYPES)) + "$"
_TEXT_FIELDS = ", ".join(
    f"""nullif(if(f.{name} like '"%', replace(f.{name}[2:-2], '""', '"'), f.{name}), '') text_{name}"""
    for name in FIELD_TYPES
)
_TYPED_FIELDS = ", ".join(
    f"try_cast(text_{name} as {dtype}) {name}" for name, dtype in FIELD_TYPES.items()
)
_FRACTION_PATTERNS = {"int": "", "bigint": "", "double": "([.][0-9]+)?"}
_IS_PARSEABLE = " and ".join(
    f"(text_{name} is null or regexp_full_match(text_{name}, '-?[0-9]+{_FRACTION_PATTERNS[dtype]}')"
    f" and coalesce(isfinite({name}::double), false))"
    for name, dtype in FIELD_TYPES.items()
    if dtype in _FRACTION_PATTERNS
)

VALIDATED_LINES = f"""
    fields as (select *, regexp_extract(line, '{_CSV_LINE_PATTERN}', {list(FIELD_TYPES)}) f from extract_lines),
    typed as (select *, {_TYPED_FIELDS} from (select *, {_TEXT_FIELDS} from fields)),
    checked as (
        select *, case
            when line_no = 1 then 'header'
            when not regexp_matches(line, '{_CSV_LINE_PATTERN}') then 'bad_shape'
            when not ({_IS_PARSEABLE}) then 'bad_number'
            when customer_id is null then 'no_id'
            when exited in (0, 1) then 'accepted'
            else 'bad_label' end verdict
        from typed)"""

VALIDATE_EXTRACT_FILES = f"""
with {VALIDATED_LINES}
select file_name, count(*) filter (line_no != 1) n_lines,
    count(*) filter (verdict = 'bad_shape') bad_shape, count(*) filter (verdict = 'bad_number') bad_number,
    count(*) filter (verdict = 'no_id') no_id, count(*) filter (verdict = 'bad_label') bad_label,
    count(*) filter (verdict = 'accepted') accepted,
    count(distinct customer_id) filter (verdict = 'accepted') n_customers
from checked group by 1
"""

COLUMN_PROFILE = " union all ".join(f"""
    select '{name}' column_name, '{dtype}' data_type, count(*) n_rows, count({name}) n_filled,
        n_rows - n_filled n_null, n_null / nullif(n_rows, 0) null_share, count(distinct {name}) n_distinct
    from bank_customers""" for name, dtype in CUSTOMER_TYPES.items())

DESCRIBE_NUMERIC = f"""
select column_name, count(value) n, avg(value) mean, stddev_samp(value) std,
    min(value) min_value, {QUARTILES}, max(value) max_value
from {cells("bank_customers", [*NUMERIC_ATTRIBUTES, *FLAG_ATTRIBUTES, LABEL])} group by 1
"""

DESCRIBE_CATEGORICAL = f"""
select column_name, sum(n)::bigint n, count(value) n_distinct,
    first(value order by n desc, value) top_value, nullif(max(n), 0) top_count
from (
    select column_name, value, count(value) n
    from {cells("bank_customers", TEXT_ATTRIBUTES, "text")} group by all)
group by 1
"""

SURNAME_CHURN_STATS = """
select surname, count(*) n_customers, avg(exited) churn_rate,
    row_number() over (order by count(*) desc, surname) size_rank
from bank_customers where surname is not null group by 1
"""

_CATEGORIES = [
    "geography",
    "gender",
    "tenure",
    "num_of_products",
    *FLAG_ATTRIBUTES,
    LABEL,
]

CATEGORY_SHARES = f"""
select column_name, value as level, count(*) n,
    count(*) / sum(count(*)) over (partition by column_name) as share,
    row_number() over (partition by column_name order by count(*) desc, value) level_rank
from {cells("bank_customers", _CATEGORIES, "text")} where value is not null group by 1, 2
"""

_CHURN_CATEGORIES = [
    "gender",
    "is_active_member",
    "num_of_products",
    "country_germany",
    "country_france",
]

CHURN_RATE_BY_CATEGORY = f"""
with featured as {model_features("bank_customers")}
select column_name feature, value as level, count(*) n, sum(exited)::bigint n_leavers, avg(exited) churn_rate
from {cells("featured", _CHURN_CATEGORIES, "text", "exited,")} where value is not null group by 1, 2
"""

CORRELATION_MATRIX = f"""
with featured as materialized {model_features("bank_customers", own="1")},
    cells as {cells("featured", [*MODEL_FEATURES, LABEL], keep="customer_id,")}
select a.column_name feature_a, b.column_name feature_b, count(a.value + b.value) n_pairs,
    {correlation("a.value", "b.value")} correlation
from cells a join cells b using (customer_id) group by 1, 2
"""

_CLASS_IMBALANCE_RATIO = (
    "select sum(1 - exited) / nullif(sum(exited), 0) from bank_customers"
)

CLASS_WEIGHTS = f"""
select exited, count(*) n, n / sum(n) over () as share, max(n) over () / n weight,
    {round_two_decimals(_CLASS_IMBALANCE_RATIO)} imbalance_ratio
from bank_customers group by 1
"""

_DISPLAY_TYPES = {"double": "decimal(38, 2)"}

PREVIEW_TRANSPOSED = " union all ".join(
    f"""
    select '{name}' column_name, {position} column_position,
        list({name}::text::{_DISPLAY_TYPES.get(dtype, "text")}::text order by row_no, customer_id) cells
    from (select * from bank_customers order by row_no, customer_id limit 10)"""
    for position, (name, dtype) in enumerate(CUSTOMER_TYPES.items(), 1)
)


def box_plots(relation: str, group_by: str, slack: float = 0.0) -> str:
    """Build SQL for per-group box plot statistics of the `value` column."""
    return f"""
        with observed as (select * from {relation} where value is not null),
            boxes as (select {group_by}, count(*) n, {QUARTILES} from observed group by all),
            placed as (
                select *, value between q1 - 1.5 * (q3 - q1) - {slack} and q3 + 1.5 * (q3 - q1) + {slack} fits
                from observed join boxes using ({group_by}))
        select {group_by}, n, q1, median, q3, min(value) filter (fits) whisker_low,
            max(value) filter (fits) whisker_high, count(*) filter (not fits) n_outliers
        from placed group by all"""


def exact_densities(relation: str, group_by: str, n_points: int, margin: int) -> str:
    """Build SQL for Gaussian kernel density estimates of the `value` column, using every observation."""
    return f"""(
        with observed as (select * from {relation} where value is not null),
            curves as (
                select {group_by}, count(*) n, {QUARTILES}, stddev_samp(value) * pow(n, -0.2) bandwidth,
                    min(value) - {margin} * bandwidth low, max(value) + {margin} * bandwidth high
                from observed group by {group_by} having min(value) < max(value)),
            points as (
                select *, low + (high - low) * point_no / {n_points - 1} x
                from (select *, unnest(range({n_points}))::int point_no from curves))
        select {group_by}, point_no, x, bandwidth,
            avg(exp(-0.5 * pow((x - value) / bandwidth, 2)) / bandwidth / sqrt(2 * pi())) density,
            n, q1, median, q3
        from points join observed using ({group_by}) group by all)"""


_COHORTS = "(select *, unnest(['all', if(exited = 1, 'left', 'stayed')]) cohort from bank_customers)"

BOXPLOT_STATS = box_plots(cells(_COHORTS, keep="cohort,"), "column_name, cohort")

OUTLIER_VALUES = f"""
with cells as {cells("bank_customers", keep="customer_id,")},
    fences as (
        select column_name, {QUARTILES}, q1 - 1.5 * (q3 - q1) low, q3 + 1.5 * (q3 - q1) high
        from cells group by 1)
select customer_id, column_name, value, if(value < low, 'low', 'high') side, if(value < low, low, high) fence
from cells join fences using (column_name) where value < low or value > high
"""

HISTOGRAMS = f"""
with cells as (select * from {cells("bank_customers")} where value is not null),
    spans as (select column_name, min(value) lo, max(value) hi from cells group by 1),
    counts as (
        select column_name, if(lo = hi, 0, least(49, floor((50 * (value - lo)) / (hi - lo)))) bin, count(*) n
        from cells join spans using (column_name) group by all)
select column_name, bin::int bin, lo + bin * (hi - lo) / 50 bin_start, coalesce(n, 0) n
from (select *, unnest(range(if(lo = hi, 1, 50))) bin from spans) left join counts using (column_name, bin)
"""

_SALARY_CURVES = """(
    select unnest(['raw', 'sqrt', 'log']) curve,
        unnest([s, sqrt(if(s >= 0, s, null)), log10(if(s > -1, 1 + s, null))]) as value
    from (select estimated_salary s from bank_customers))"""

SALARY_DENSITY = f"""
select curve, point_no, x, bandwidth, density from {exact_densities(_SALARY_CURVES, "curve", 200, 3)}
"""

_VIOLIN_VALUES = cells(_COHORTS, ["tenure", "age", "balance"], keep="cohort,")

VIOLIN_STATS = f"""
select * exclude (bandwidth) from {exact_densities(_VIOLIN_VALUES, "column_name, cohort", 100, 2)}
"""


def _train_feed_share_diffs(columns, dtype: str) -> str:
    return f"""(
        select column_name, value, sum(is_train) train, sum(1 - is_train) feed,
            train / nullif(sum(train) over (partition by column_name), 0)
            - feed / nullif(sum(feed) over (partition by column_name), 0) gap
        from ({cells("bank_customers", columns, dtype, "1 is_train,")}
              union all {cells(UPDATES, columns, dtype, "0 is_train,")})
        where value is not null group by 1, 2)"""


FEATURE_DRIFT = f"""
with distances as (
    select column_name, sum(train) n_train, sum(feed) n_feed, max(abs(running)) distance
    from (select *, sum(gap) over (partition by column_name order by value) running
          from {_train_feed_share_diffs(NUMERIC_ATTRIBUTES, "double")})
    group by 1
    union all
    select column_name, sum(train), sum(feed), sum(abs(gap)) / 2
    from {_train_feed_share_diffs([*TEXT_ATTRIBUTES, *FLAG_ATTRIBUTES], "text")} group by 1)
select column_name as attribute, coalesce(n_train, 0)::bigint n_train, coalesce(n_feed, 0)::bigint n_feed,
    distance
from (select unnest({[*NUMERIC_ATTRIBUTES, *TEXT_ATTRIBUTES, *FLAG_ATTRIBUTES]}) column_name)
left join distances using (column_name)
"""
