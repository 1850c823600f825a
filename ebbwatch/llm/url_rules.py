"""URL allow and block rules, matched with a sort-merge range join in pure Spark SQL.

Reversing a host's labels gives a key such as `com.example.` that is a prefix of every subdomain's key, so
rule hosts form nested intervals over the sorted keys. One sweep over hosts finds the rule hosts matching
each URL, and a second sweep over their paths finds the matching rules. Neither side has to fit in memory.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.llm.frames import lower_ascii, with_join_hint, text_or_empty
from ebbwatch.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Create a DataFrame from a short list of (verdict, host, path) rules. Read large lists from a table instead."""
    rows = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    return spark.range(1).select(
        F.inline(
            rows.cast("array<struct<verdict: string, host: string, path: string>>")
        )
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the best matching `rule` and the `verdict` per (`page_id`, `url`) row.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path runs
    from there to `?` or `#`. Both are empty if the URL is null or has no `://`. A rule matches its host
    and all subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, with
    ties broken by the longer host, then by `block`. If none matches, `rule` is null and the verdict is `default`.

    Duplicate pages are preserved. A rule with a null path matches every path, and a rule without a host
    or a verdict is ignored.
    """
    url = text_or_empty("url")
    parsed_pages = pages.select(
        "page_id",
        lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    best_matches = _resolve_rules(parsed_pages.select("host", "path").distinct(), rules)
    row_bytes = F.octet_length(F.concat("host", "path", "rule", "verdict"))
    return parsed_pages.join(
        with_join_hint(best_matches, row_bytes), ["host", "path"], "left"
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


def _resolve_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    rules = rules.filter("host != '' and verdict is not null").select(
        "verdict",
        lower_ascii("host").alias("host"),
        text_or_empty("path").alias("path"),
    )
    host_key = F.concat(
        F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit(".")
    )
    rule_hosts = rules.select(host_key.alias("key"), host_key.alias("value")).distinct()
    host_matches = _join_enclosing_intervals(
        urls.withColumn("key", host_key), rule_hosts
    )

    rule_name = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule_name), F.length("host"), "verdict", rule_name.alias("rule")
    )
    rule_paths = rules.groupBy(_path_key(host_key)).agg(
        F.max(precedence).alias("value")
    )
    path_matches = _join_enclosing_intervals(
        host_matches.select("host", "path", _path_key(F.col("value"))), rule_paths
    )
    best_matches = path_matches.groupBy("host", "path").agg(
        F.max("value").alias("winner")
    )
    return best_matches.select("host", "path", "winner.rule", "winner.verdict")


def _path_key(host_key: Column) -> Column:
    """Build a join key from the host key and path, using a delimiter that neither contains."""
    return F.concat(host_key, F.lit("#"), "path").alias("key")


def _join_enclosing_intervals(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each point to the `value` of every interval whose `key` is a prefix of the point's key.

    Both inputs are sorted together. The sweep forward-fills the stack of the most recently opened interval,
    and each point filters out the entries that have since closed. Events are range-partitioned with a salt
    that splits the points of a hot key, and each partition inherits the last stack of the preceding ones.
    """
    events = _with_interval_stacks(intervals).unionByName(
        points, allowMissingColumns=True
    )
    sort_keys = ["key", F.isnull("stack")]
    partitioned = events.repartitionByRange(*sort_keys, F.xxhash64(*points.columns))
    partitioned = materialize(partitioned.withColumn("range", F.spark_partition_id()))

    last_stack = F.max_by("stack", F.when(F.isnotnull("stack"), F.col("key")))
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    inherited_stacks = (
        partitioned.groupBy("range")
        .agg(last_stack.alias("stack"))
        .select(
            "range",
            F.last("stack", ignorenulls=True).over(preceding_window).alias("inherited"),
        )
    )
    sweep_window = (
        Window.partitionBy("range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    open_intervals = F.filter(
        F.coalesce("carried", "inherited"),
        lambda entry: F.startswith("key", entry["key"]),
    )
    return (
        partitioned.withColumn(
            "carried", F.last("stack", ignorenulls=True).over(sweep_window)
        )
        .filter("stack is null")
        .join(F.broadcast(inherited_stacks), "range")
        .select(*points.columns, F.explode(open_intervals["value"]).alias("value"))
    )


def _with_interval_stacks(intervals: DataFrame) -> DataFrame:
    """Return each interval's `key` with a `stack` of that interval and all intervals enclosing it."""
    intervals = materialize(intervals)
    prefixes = F.transform(
        F.sequence(F.lit(1), F.length("key")), lambda length: F.left("key", length)
    )
    enclosing = intervals.select(
        F.col("key").alias("prefix"), F.struct("key", "value").alias("entry")
    )
    return (
        intervals.select("key", F.explode(prefixes).alias("prefix"))
        .join(enclosing, "prefix")
        .groupBy("key")
        .agg(F.collect_list("entry").alias("stack"))
    )
