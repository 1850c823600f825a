"""Detect benchmark contamination with a prefix-filtered set similarity join in pure Spark SQL.

Each benchmark window is a set of shingles with fixed offsets. A document span that matches k of its
m shingles must match at least one of any m - k + 1 of them. Only the rarest shingles of each window
are therefore joined to the corpus, and the resulting candidate spans are verified word by word.
The benchmark is broadcast in blocks based on its estimated size, so documents are never shuffled.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.llm.frames import (
    join_findings,
    lower_ascii,
    row_identity_key,
    with_join_hint,
    text_or_empty,
)
from ebbwatch.sources.scratch import materialize

# Matches runs of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

_CHUNK_WORDS = 256
_ROW_BYTES = 96
_WORD_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class OverlapSettings:
    """Settings for benchmark overlap detection.

    A window is `window_words` consecutive words of an item, or the entire item if it is shorter. It
    matches when at least `min_percent` of its shingles appear at the same offsets: 100 requires an
    exact match, and lower values allow word substitutions. The benchmark is processed in blocks of
    about `block_bytes`.
    """

    window_words: int = 10
    shingle_words: int = 2
    min_percent: int = 100
    block_bytes: int = 64 * 2**20


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Match documents against a benchmark table of `item_id` and `text`, ignoring ASCII case.

    For each input row, returns `doc_id`, `n_words`, `hit_words` (zero-based word positions within any
    match), `item_ids` (sorted strings) and `contaminated`. Each row is evaluated on its own text, even
    if its id is null or duplicated. Items with no words never match, and duplicate items count once.
    Items with a null id contribute to `hit_words` but are omitted from `item_ids`.
    """
    hits = (
        _find_matched_positions(docs, benchmark, settings)
        .groupBy("identity")
        .agg(
            F.sort_array(F.collect_set("position")).alias("hit_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    row_bytes = 4 * F.size("hit_words") + _string_array_bytes("item_ids")
    word_counts = docs.select(
        "doc_id",
        row_identity_key().alias("identity"),
        F.size(_tokenize()).alias("n_words"),
    )
    return word_counts.join(with_join_hint(hits, row_bytes), "identity", "left").select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.coalesce("hit_words", F.array()).alias("hit_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.isnotnull("hit_words").alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Drop rows that match any benchmark window, preserving all columns."""
    contaminated_keys = (
        _find_matched_positions(docs, benchmark, settings).select("identity").distinct()
    )
    keyed_docs = docs.select(
        row_identity_key().alias("identity"), F.struct("*").alias("row")
    )
    return join_findings(
        keyed_docs, contaminated_keys, "identity", "anti", 24, doc_id="identity.id"
    ).select("row.*")


def _find_matched_positions(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Return `identity`, `item_id` and `position` for each word in each window match."""
    windows = materialize(_build_benchmark_windows(benchmark, settings))
    row_bytes = (
        _string_array_bytes("window")
        + F.zeroifnull(F.octet_length("item_id"))
        + _ROW_BYTES
    )
    total_bytes, widths = windows.agg(
        F.zeroifnull(
            F.sum(
                F.col("prefix_size") * row_bytes
                + F.col("n_shingles") * _WORD_OVERHEAD_BYTES
            )
        ),
        F.sort_array(F.collect_set("width")),
    ).first()
    postings = _build_postings(
        docs, widths or [settings.shingle_words], settings.window_words
    )
    n_blocks = max(1, math.ceil(total_bytes / settings.block_bytes))
    block_id = F.pmod(F.xxhash64("item_id", "window"), F.lit(n_blocks))
    block_matches = [
        materialize(_match_windows(postings, windows.filter(block_id == i)))
        for i in range(n_blocks)
    ]
    return reduce(DataFrame.union, block_matches)


def _tokenize() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)


def _string_array_bytes(col_name: str) -> Column:
    return F.octet_length(F.array_join(col_name, "")) + _WORD_OVERHEAD_BYTES * F.size(
        col_name
    )


def _build_benchmark_windows(
    benchmark: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Return each item's distinct windows and the number of shingles required for a match (`needed`)."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _tokenize().alias("words")
    ).filter("size(words) > 0")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - settings.window_words + 1, F.lit(1))
    )
    windows = F.transform(
        starts, lambda start: F.slice("words", start, settings.window_words)
    )
    return (
        items.select("item_id", F.explode(windows).alias("window"))
        .withColumn("window", F.transform("window", lambda word: lower_ascii(word)))
        .distinct()
        .withColumn("width", F.least(F.size("window"), F.lit(settings.shingle_words)))
        .withColumn("n_shingles", F.size("window") - F.col("width") + 1)
        .withColumn("needed", F.ceil(F.col("n_shingles") * settings.min_percent / 100))
        .withColumn("prefix_size", F.col("n_shingles") - F.col("needed") + 1)
    )


def _shingle_key(words_col: str, position_col: str, width: Column) -> Column:
    """Hash a shingle into a join key.

    Lowercasing all characters is cheaper than lowercasing only ASCII, and can only add candidates.
    """
    return F.xxhash64(
        F.lower(F.concat_ws(" ", F.slice(words_col, F.col(position_col) + 1, width)))
    )


def _build_postings(docs: DataFrame, widths: list[int], window_words: int) -> DataFrame:
    """Return one row per document shingle, along with the `words` of its chunk.

    Chunks overlap by `window_words - 1` words and keep rows small regardless of document length.
    """
    chunk_starts = F.sequence(F.lit(0), F.size("words"), F.lit(_CHUNK_WORDS))
    chunks = F.transform(
        chunk_starts,
        lambda start: F.slice("words", start + 1, _CHUNK_WORDS + window_words - 1),
    )
    return (
        docs.select(row_identity_key().alias("identity"), _tokenize().alias("words"))
        .select("identity", F.posexplode(chunks).alias("section", "words"))
        .select("*", F.posexplode_outer("words").alias("position", "word"))
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn("shingle", _shingle_key("words", "position", F.col("width")))
    )


def _match_windows(postings: DataFrame, windows: DataFrame) -> DataFrame:
    """Join on prefix shingles, drop out-of-bounds candidates and verify the rest.

    The shingle offset and window length determine where each candidate span starts and ends.
    Both bounds are checked before any words are compared.
    """
    start = F.col("position") - F.col("offset")
    length = F.size("window")
    in_bounds = (
        (start >= 0) & (start < _CHUNK_WORDS) & (start + length <= F.size("words"))
    )
    span = F.slice("words", start + 1, length)
    word_matches = F.zip_with(
        span, "window", lambda word, expected: lower_ascii(word) == expected
    )
    doc_offset = F.col("section") * _CHUNK_WORDS + start
    matched_positions = F.when(
        _count_aligned_shingles(word_matches) >= F.col("needed"),
        F.sequence(doc_offset, doc_offset + length - 1),
    )
    return (
        postings.join(
            F.broadcast(_select_prefix_shingles(postings, windows)),
            ["shingle", "width"],
        )
        .filter(in_bounds)
        .select("identity", "item_id", F.explode(matched_positions).alias("position"))
    )


def _count_aligned_shingles(word_matches: Column) -> Column:
    """Count the positions where `width` consecutive words match."""

    def update_counts(acc: Column, is_match: Column) -> Column:
        run_length = F.when(is_match, acc["run"] + 1).otherwise(0)
        return F.struct(
            run_length.alias("run"),
            (acc["n"] + (run_length >= F.col("width")).cast("int")).alias("n"),
        )

    return F.aggregate(
        word_matches,
        F.struct(F.lit(0).alias("run"), F.lit(0).alias("n")),
        update_counts,
    )["n"]


def _select_prefix_shingles(postings: DataFrame, windows: DataFrame) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency, then drop any absent from the corpus."""
    shingles = windows.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("n_shingles") - 1))
    )
    shingles = shingles.withColumn(
        "shingle", _shingle_key("window", "offset", F.col("width"))
    )
    benchmark_shingles = F.broadcast(shingles.select("shingle").distinct())
    corpus_shingles = postings.filter(F.col("position") < _CHUNK_WORDS).select(
        "shingle"
    )  # Avoid double-counting chunk overlaps.
    frequencies = (
        corpus_shingles.join(benchmark_shingles, "shingle").groupBy("shingle").count()
    )
    rank_window = Window.partitionBy("item_id", "window").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    return materialize(
        shingles.join(frequencies, "shingle", "left")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter("rank <= prefix_size and count is not null")
        .select("shingle", "width", "offset", "item_id", "window", "needed")
    )
