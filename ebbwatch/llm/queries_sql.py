"""Independent DuckDB statements of what the exact corpus analyses return. Tests compare the two."""

_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXT_SQL = "coalesce(text, '')"
_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_NORMALISED_WORDS_SQL = rf"regexp_extract_all({_LOWER_SQL.format(_TEXT_SQL)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

NEAR_DUPLICATES = f"""
with recursive
words as (select doc_id, {_WORDS_SQL.format(_LOWER_SQL.format(_TEXT_SQL))} as w from documents),
shingles as (
    select distinct doc_id, unnest([array_to_string(w[i:i + 4], ' ') for i in range(1, greatest(len(w) - 3, 2))]) as s
    from words where len(w) > 0
),
sizes as (select doc_id, count(s) as n from documents left join shingles using (doc_id) group by doc_id),
shared as (select a.doc_id as a, b.doc_id as b, count(*) as n from shingles a join shingles b using (s) group by all),
links as (
    select a, b from shared join sizes x on x.doc_id = a join sizes y on y.doc_id = b
    where 100 * shared.n >= 75 * (x.n + y.n - shared.n)
),
reach(doc_id, other) as (
    select doc_id, doc_id from documents union select doc_id, b from reach join links on other = a
)
select doc_id, n as n_shingles, min(other) as component_id, min(other) = doc_id as kept
from reach join sizes using (doc_id) group by doc_id, n
"""

REPEATED_PASSAGES = f"""
with words as (select doc_id, {_WORDS_SQL.format(_TEXT_SQL)} as w from documents),
windows as (
    select doc_id, unnest(range(1, len(w) - 18)) as i,
           unnest([array_to_string(w[j:j + 19], ' ') for j in range(1, len(w) - 18)]) as run
    from words
),
later as (select doc_id, i from windows qualify row_number() over (partition by run order by doc_id, i) > 1),
removed as (select distinct doc_id, unnest(range(i, i + 20)) as i from later),
placed as (select doc_id, unnest(w) as word, unnest(range(1, len(w) + 1)) as i from words),
kept as (
    select doc_id, count(*) as n, string_agg(word, ' ' order by i) as text
    from placed anti join removed using (doc_id, i) group by doc_id
)
select doc_id, len(w) as n_words, len(w) - coalesce(n, 0) as n_removed, sha256({_TEXT_SQL}) as kept_sha256
from words left join kept using (doc_id)
"""

URL_VERDICTS = f"""
with rules(verdict, host, path) as (values
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
located as (
    select page_id, {_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} as host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
)
select page_id, p.host, p.path, r.host || r.path as rule, coalesce(verdict, 'allow') as verdict
from located p left join rules r on ends_with('.' || p.host, '.' || r.host) and starts_with(p.path, r.path)
qualify row_number() over (partition by page_id order by length(r.host || r.path) desc) = 1
"""

BENCHMARK_LEAKS = f"""
with words as (select doc_id, {_NORMALISED_WORDS_SQL} as w from documents),
items as (select item_id::varchar as item, {_NORMALISED_WORDS_SQL} as w from benchmark),
windows as (
    select item, least(len(w), 10) as n,
           unnest([array_to_string(w[i:i + 9], ' ') for i in range(1, greatest(len(w) - 8, 2))]) as run
    from items where len(w) > 0
),
stretches as (
    select doc_id, n, unnest(range(1, len(w) - n + 2)) as i,
           unnest([array_to_string(w[j:j + n - 1], ' ') for j in range(1, len(w) - n + 2)]) as run
    from words, (select distinct n from windows)
),
covered as (select doc_id, item, unnest(range(i, i + n)) as place from stretches join windows using (run, n)),
hits as (select doc_id, count(distinct place) as n_hit, list_sort(list(distinct item)) as ids from covered group by all)
select doc_id, len(w) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(len(ids), 0) as n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) as items_sha256, ids is not null as contaminated
from words left join hits using (doc_id)
"""
