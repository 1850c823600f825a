from collections import Counter

import pytest
from pyspark.sql import functions as F

from ebbwatch.llm.frames import _build_bitmap_filter, join_findings
from ebbwatch.sources.tables import create_local_table
from tests.llm.corpora import create_documents


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_non_broadcast_join_matches_standard_join_despite_bitmap_collisions(
    spark, no_broadcasts, how
):
    ids = [None, 0, 7, 7, 8, -1, 2**15 - 1, 2**15 + 7, 2**63 - 1, -(2**63)]
    docs = create_documents(spark, [(doc_id, f"text {doc_id}") for doc_id in ids])
    findings = create_local_table(
        spark,
        [(7, "a"), (7, "b"), (-1, "c"), (None, "d"), (99, "e")],
        "doc_id long, note string",
    )
    expected = docs.join(findings, "doc_id", how)
    actual = join_findings(docs, findings, "doc_id", how)
    assert actual.columns == expected.columns
    assert Counter(actual.collect()) == Counter(expected.collect())


def test_bitmap_filter_matches_exactly_the_selected_positions(spark):
    positions = spark.range(100_000)
    is_selected = F.xxhash64("id") % 3 == 0
    bitmaps, is_bit_set = _build_bitmap_filter(
        positions.filter(is_selected), F.col("id")
    )
    assert positions.join(bitmaps, is_bit_set, "semi").filter(~is_selected).isEmpty()
    assert positions.join(bitmaps, is_bit_set, "anti").filter(is_selected).isEmpty()


def test_falls_back_to_sort_merge_join_when_findings_exceed_bitmap_size(
    spark, no_broadcasts, capsys
):
    docs = spark.range(50_000).toDF("doc_id")
    unmatched_docs = join_findings(docs, docs.filter("doc_id >= 3"), "doc_id", "anti")
    assert sorted(row.doc_id for row in unmatched_docs.collect()) == [0, 1, 2]
    unmatched_docs.explain()
    assert "Broadcast" not in capsys.readouterr().out
