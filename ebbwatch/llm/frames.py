"""Column expressions and DataFrame transformations shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.operators.lookup import broadcast_limit
from ebbwatch.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ROW_OVERHEAD_BYTES = 32

# Spark's bitmap functions use a fixed bitmap size.
_BITMAP_BITS = 2**15


def text_or_empty(name: str = "text") -> Column:
    """Cast the named column to string, replacing null with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace, without normalizing them."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with the empty string."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def row_identity_key() -> Column:
    """Build a join key that identifies a document even when `doc_id` is null or not unique."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64(text_or_empty()).alias("content"),
    )


def with_join_hint(df: DataFrame, variable_bytes: Column | int = 0) -> DataFrame:
    """Materialize a DataFrame and hint a broadcast join if it is small, or a sort-merge join otherwise.

    `variable_bytes` is the per-row size of strings and arrays. Adaptive query execution handles
    skewed keys in the sort-merge join.
    """
    df = materialize(df)
    _, size_bytes = _count_rows_and_bytes(df, variable_bytes)
    return (
        F.broadcast(df)
        if size_bytes <= broadcast_limit(df.sparkSession)
        else df.hint("merge")
    )


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    on: str | list[str],
    how: str,
    variable_bytes: Column | int = 0,
    doc_id: str = "doc_id",
) -> DataFrame:
    """Join documents to their findings (inner, left, semi or anti) while minimizing shuffled text.

    A small `findings` table is broadcast. Otherwise its ids are broadcast as a bitmap filter sized to
    the broadcast limit, and only documents that pass the filter are shuffled. The filter is skipped
    when there are more findings than bits, since nearly every document would pass. `doc_id` names
    the id column or nested field within the join key, on both sides.
    """
    findings = materialize(findings)
    limit_bytes = broadcast_limit(docs.sparkSession)
    n_findings, size_bytes = _count_rows_and_bytes(findings, variable_bytes)
    if size_bytes <= limit_bytes:
        return docs.join(F.broadcast(findings), on, how)
    n_bits = max(1, 8 * limit_bytes // _BITMAP_BITS) * _BITMAP_BITS
    if n_findings > n_bits:
        return docs.join(findings.hint("merge"), on, how)

    bitmaps, might_match = _build_bitmap_filter(
        findings, F.pmod(F.zeroifnull(F.col(doc_id).cast("long")), F.lit(n_bits))
    )
    joined = docs.join(bitmaps, might_match, "semi").join(
        findings.hint("merge"), on, how
    )
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(
        docs.join(bitmaps, might_match, "anti"), allowMissingColumns=True
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate on `doc_id` and `text`, shuffling only the rows with a duplicate id."""
    duplicate_ids = (
        docs.groupBy(F.col("doc_id").alias("id"))
        .count()
        .filter("count > 1")
        .select("id")
    )
    duplicate_ids = with_join_hint(duplicate_ids)
    if duplicate_ids.isEmpty():
        return docs
    same_id = docs["doc_id"].eqNullSafe(duplicate_ids["id"])
    deduplicated = docs.join(duplicate_ids, same_id, "semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return docs.join(duplicate_ids, same_id, "anti").union(deduplicated)


def _count_rows_and_bytes(
    df: DataFrame, variable_bytes: Column | int
) -> tuple[int, int]:
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)) + F.zeroifnull(
        F.lit(variable_bytes)
    )
    return tuple(df.agg(F.count("*"), F.zeroifnull(F.sum(row_bytes))).first())


def _build_bitmap_filter(df: DataFrame, position: Column) -> tuple[DataFrame, Column]:
    """Return broadcast bitmaps with each row's `position` set, and a join condition that tests that bit."""
    page = F.floor(position / _BITMAP_BITS)
    bit = position % _BITMAP_BITS
    # Repartition before aggregating; otherwise every task would shuffle a full set of partial bitmaps.
    by_page = (
        df.select(page.alias("page"), bit.alias("bit"))
        .repartition("page")
        .groupBy("page")
    )
    bitmaps = F.broadcast(
        materialize(by_page.agg(F.bitmap_construct_agg("bit").alias("bitmap")))
    )
    byte = F.substring(bitmaps["bitmap"], (bit / 8).cast("int") + 1, F.lit(1))
    is_set = (
        F.bit_get(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
    )
    return bitmaps, (page == bitmaps["page"]) & is_set
