"""Removing passages that already occurred earlier in the corpus, with suffix automata.

The corpus is its own reference. Streaming every document through every reference shard would be
quadratic, so text is first routed to the one shard that can match it:

1. A window's anchor is its smallest-hashing run of a few words, so equal windows have equal anchors.
   Windows whose anchor occurs once are unique. The others form passages, and all passages with one
   anchor have the same home shard.
2. A crowded anchor would overfill its shard. Of its equal passages only the earliest goes on. Their
   windows are anchored again by their whole hash, and only the earliest document joins the reference.
3. Each shard becomes a suffix automaton. The most wanted ones are broadcast, up to a fixed size; the
   others are built where their passages are sent, in portions of bounded size.
4. Passages stream through their automaton, and the matching statistics give the spans to remove.
"""

import math
import pickle
import re
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.frames import join_findings, with_join_hint, split_words, select_texts
from ebbwatch.llm.slices import map_slices
from ebbwatch.llm.suffix_automaton import SuffixAutomaton
from ebbwatch.llm.words import Words, hash_grams, sliding_argmin
from ebbwatch.operators.reshaping import union_all
from ebbwatch.sources.scratch import materialize
from ebbwatch.sources.tables import arrow_schema

_SPANS_SCHEMA = "doc_id long, start int, end int"
_CLEANED_SCHEMA = "doc_id long, text string, n_words long, n_removed long, spans array<struct<start: int, end: int>>"
_WORD_AND_SPACE = re.compile(rb"\S+\s*")

# A passage is cut after this many windows, and a long document changes its home after this many words.
_PASSAGE_WINDOWS = 256
_ROUTING_BLOCK_WORDS = 2048


@dataclass(frozen=True)
class ShardingSettings:
    """How the work is laid out. None of this changes the result.

    An anchor is `crowded` above that many occurrences. Shards hold about `shard_words` of reference,
    and one task streams about `portion_words` through a shard. Automata of at most `broadcast_words`
    in all, at about 60 bytes a word, are broadcast.
    """

    anchor_words: int = 8
    crowded: int = 16
    shard_words: int = 50_000
    portion_words: int = 200_000
    broadcast_words: int = 500_000


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 20,
    sharding: ShardingSettings = ShardingSettings(),
    keep_spacing: bool = True,
) -> DataFrame:
    """Cut every word inside a run of `window` words that also starts earlier in the input.

    Earlier means in a smaller `doc_id`, or further up the same document. Returns per row `doc_id`,
    the remaining `text`, `n_words` before the cut, `n_removed`, and the maximal removed `spans` in
    words, end exclusive. Kept words keep the white space that followed them or, without
    `keep_spacing`, are joined by single spaces.

    A text shorter than the window loses nothing, and neither does a row without an id. Rows that share
    an id are one document: they are not earlier than each other, and lose the same positions.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    texts = select_texts(docs)
    spans = _find_matching_spans(
        _find_candidate_passages(texts, window, sharding), window, sharding
    )
    by_document = spans.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    marked = join_findings(texts, by_document, "doc_id", "left", 32 * F.size("spans"))
    return map_slices(
        marked, partial(_remove_spans_from_batch, keep_spacing), _CLEANED_SCHEMA
    )


def _find_candidate_passages(
    texts: DataFrame, window: int, sharding: ShardingSettings
) -> DataFrame:
    """All text that may repeat, with its `home` and whether it belongs to the `reference` there."""
    whole = texts.filter("doc_id is not null").withColumn("start", F.lit(0))
    is_rare = F.col("n") <= sharding.crowded
    shared = _extract_shared_passages(
        whole, window, min(sharding.anchor_words, window), is_rare
    )
    crowded = _route_by_text(shared.filter("not reference"))
    copied = crowded.filter("has_copies").drop("has_copies")
    distinct = crowded.filter("reference")
    is_earliest = F.col("doc_id") == F.col("earliest")
    by_window = _extract_shared_passages(
        distinct.select(whole.columns), window, window, is_earliest
    )
    return union_all([shared.filter("reference"), copied, by_window])


def _route_by_text(passages: DataFrame) -> DataFrame:
    """Give equal passages one home, where the earliest is the reference for the others."""
    place = F.struct("doc_id", "start")
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    originals = (
        passages.groupBy(digest)
        .agg(F.min(place).alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return materialize(
        passages.select("*", digest)
        .join(with_join_hint(originals, 56), "digest", "left")
        .withColumns(
            {
                "home": F.hash("digest"),
                "reference": place == F.coalesce("original", place),
            }
        )
        .select(*passages.columns, F.isnotnull("original").alias("has_copies"))
    )


def _extract_shared_passages(
    pieces: DataFrame, window: int, anchor_words: int, is_reference: Column
) -> DataFrame:
    """Cut out of the pieces the windows whose anchor occurs more than once."""
    runs = _find_anchor_runs(pieces, window, anchor_words)
    block = F.floor(F.min(F.col("start") + F.col("first")) / _ROUTING_BLOCK_WORDS)
    anchors = runs.groupBy("anchor").agg(
        F.count("*").alias("n"),
        F.min("doc_id").alias("earliest"),
        F.hash(F.min("doc_id"), block).alias("home"),
    )
    # These grow with the corpus, so they are never broadcast. Checkpointed, their hot keys can be split.
    repeated = materialize(anchors.filter("n > 1")).hint("merge")
    routed = runs.join(repeated, "anchor").withColumn("reference", is_reference)
    marked = join_findings(
        pieces,
        _merge_adjacent_runs(routed),
        ["doc_id", "start"],
        "inner",
        48 * F.size("ranges"),
    )

    def passage(span: Column) -> Column:
        n_words = span["last"] - span["first"] + window
        return F.struct(
            (F.col("start") + span["first"]).alias("start"),
            F.array_join(F.slice("words", span["first"] + 1, n_words), " ").alias(
                "text"
            ),
            n_words.alias("n_words"),
            span["home"].alias("home"),
            span["reference"].alias("reference"),
        )

    split = marked.select(
        "doc_id", "start", "ranges", split_words("text").alias("words")
    )
    return materialize(
        split.select("doc_id", F.inline_outer(F.transform("ranges", passage)))
    )


def _find_anchor_runs(pieces: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """One row for each run of windows, `first` to `last`, that have the same words as their anchor."""
    choices = window - anchor_words + 1

    def anchor(rows: pa.RecordBatch) -> tuple:
        words = Words.of(rows["text"])
        owners = words.rows()
        starts = np.flatnonzero(
            np.arange(len(owners)) + window <= words.bounds[1:][owners]
        )
        if not len(starts):
            return ([],) * 5
        grams = hash_grams(words.hashes(), anchor_words)
        chosen = sliding_argmin(grams >> 32, choices)[starts]
        opening = np.flatnonzero(np.diff(chosen, prepend=-1))
        owner = owners[starts[opening]]
        first = starts[opening] - words.bounds[owner]
        last = first + np.diff(opening, append=len(starts)) - 1
        anchors = grams[chosen[opening]].view(np.int64)
        return (
            anchors,
            rows["doc_id"].take(owner),
            rows["start"].take(owner),
            first,
            last,
        )

    return map_slices(
        pieces, anchor, "anchor long, doc_id long, start int, first int, last int"
    )


def _merge_adjacent_runs(routed: DataFrame) -> DataFrame:
    """Per piece, its `ranges`: neighbouring runs with the same destination joined together.

    A range may also end where a slice of the sorted runs does. Its windows are routed the same.
    """

    def join(runs: pa.RecordBatch) -> tuple:
        *destination, first, last = (
            column.to_numpy(zero_copy_only=False) for column in runs.columns
        )
        keys = np.stack([*destination, first // _PASSAGE_WINDOWS])
        continues = (keys[:, 1:] == keys[:, :-1]).all(axis=0) & (
            first[1:] <= last[:-1] + 1
        )
        opening = np.flatnonzero(np.append(True, ~continues))
        return *runs.drop_columns("last").take(opening).columns, np.maximum.reduceat(
            last, opening
        )

    ordered = (
        routed.select("doc_id", "start", "home", "reference", "first", "last")
        .repartition("doc_id", "start")
        .sortWithinPartitions("doc_id", "start", "first")
    )
    return (
        map_slices(
            ordered,
            join,
            "doc_id long, start int, home int, reference boolean, first int, last int",
        )
        .groupBy("doc_id", "start")
        .agg(
            F.collect_list(F.struct("first", "last", "home", "reference")).alias(
                "ranges"
            )
        )
    )


def _find_matching_spans(
    passages: DataFrame, window: int, sharding: ShardingSettings
) -> DataFrame:
    reference_words = F.zeroifnull(F.sum(F.when(F.col("reference"), F.col("n_words"))))
    n_shards = max(
        1, math.ceil(passages.agg(reference_words).first()[0] / sharding.shard_words)
    )
    passages = passages.withColumn("shard", F.pmod("home", F.lit(n_shards)))
    loads = materialize(
        passages.groupBy("shard").agg(
            reference_words.alias("size"), F.sum("n_words").alias("demand")
        )
    )
    popular = _select_hot_shards(loads, sharding)
    is_popular = F.col("shard").isin(popular)
    spans = _match_with_salting(passages.filter(~is_popular), loads, window, sharding)
    return (
        spans.union(_match_by_broadcast(passages.filter(is_popular), window))
        if popular
        else spans
    )


def _select_hot_shards(loads: DataFrame, sharding: ShardingSettings) -> list[int]:
    """The shards that most text has to pass through, as many as may be broadcast."""
    room = math.ceil(sharding.broadcast_words / sharding.shard_words)
    leading = loads.orderBy(F.desc("demand"), "shard").limit(room).collect()
    totals = accumulate(load["size"] for load in leading)
    return [
        load["shard"]
        for load, total in zip(leading, totals)
        if total <= sharding.broadcast_words
    ]


def _match_by_broadcast(passages: DataFrame, window: int) -> DataFrame:
    """Build the automata in tasks, send them everywhere, and stream the passages where they lie."""

    def build(reference: pa.Table) -> pa.Table:
        arrays = vars(SuffixAutomaton.of(_to_record_batch(reference), window))
        return pa.table(
            {"shard": reference["shard"][:1], "arrays": [pickle.dumps(arrays)]}
        )

    built = (
        passages.filter("reference")
        .groupBy("shard")
        .applyInArrow(build, "shard int, arrays binary")
    )
    context = passages.sparkSession.sparkContext
    automata = context.broadcast(
        {shard: pickle.loads(arrays) for shard, arrays in built.collect()}
    )

    def stream(rows: pa.RecordBatch) -> list[np.ndarray]:
        shards = rows["shard"].to_numpy()
        found = [
            SuffixAutomaton(**automata.value[shard]).repeated_spans(
                rows.filter(shards == shard)
            )
            for shard in np.unique(shards).tolist()
        ]
        return [np.concatenate(column) for column in zip(*found)]

    return map_slices(passages, stream, _SPANS_SCHEMA)


def _match_with_salting(
    passages: DataFrame, loads: DataFrame, window: int, sharding: ShardingSettings
) -> DataFrame:
    """Deal each shard's passages into portions, and give every portion a copy of the reference."""
    columns = arrow_schema(_SPANS_SCHEMA)

    def build_and_stream(portion: pa.Table) -> pa.Table:
        rows = _to_record_batch(portion)
        automaton = SuffixAutomaton.of(rows.filter(rows["reference"]), window)
        return pa.table(
            list(automaton.repeated_spans(rows.filter(rows["streamed"]))),
            schema=columns,
        )

    counts = loads.select(
        "shard", F.ceil(F.col("demand") / sharding.portion_words).alias("n_portions")
    )
    own = F.pmod(F.xxhash64("doc_id", "start"), F.col("n_portions"))
    every = F.sequence(F.lit(0), F.col("n_portions") - 1)
    return (
        passages.join(with_join_hint(counts), "shard")
        .withColumn(
            "portion",
            F.explode(F.when(F.col("reference"), every).otherwise(F.array(own))),
        )
        .withColumn("streamed", F.col("portion") == own)
        .select("shard", "portion", "doc_id", "start", "text", "reference", "streamed")
        .groupBy("shard", "portion")
        .applyInArrow(build_and_stream, _SPANS_SCHEMA)
    )


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return table.combine_chunks().to_batches()[0]


def _remove_spans_from_batch(keep_spacing: bool, rows: pa.RecordBatch) -> tuple:
    texts = rows["text"].cast(pa.binary()).to_pylist()
    return rows["doc_id"], *zip(
        *map(
            partial(_remove_spans_from_text, keep_spacing),
            texts,
            rows["spans"].to_pylist(),
        )
    )


def _remove_spans_from_text(
    keep_spacing: bool, text: bytes, spans: list[dict] | None
) -> tuple[bytes, int, int, list]:
    words = _WORD_AND_SPACE.findall(text) if spans and keep_spacing else text.split()
    if not spans:
        return text if keep_spacing else b" ".join(words), len(words), 0, []
    removed = np.zeros(len(words), bool)
    for span in spans:
        removed[span["start"] : span["end"]] = True
    turns = np.flatnonzero(np.diff(removed, prepend=False, append=False)).tolist()
    kept = (b"" if keep_spacing else b" ").join(compress(words, (~removed).tolist()))
    return kept, len(words), int(removed.sum()), list(zip(turns[0::2], turns[1::2]))
