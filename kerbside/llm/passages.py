"""Co-locate duplicate passages from anywhere in the corpus in one task, and remove them.

The minimiser of a window of words is its n-gram with the smallest hash, stored in the `head` column.
It depends only on the window's content, so identical windows share a minimiser. Consecutive windows
with the same minimiser form a piece. An index therefore only needs to co-locate pieces that share a
minimiser, and can skip every piece whose minimiser is unique, which covers most of a corpus.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    pmod,
    rank,
    struct,
    when,
)

from kerbside.llm.common import (
    KEY,
    join_on_document_key,
    document_key,
    get_shuffle_partitions,
    unique_column_name,
    materialise,
    text_bytes,
    make_text_udf,
)
from kerbside.llm.kernels import pieces as kernel
from kerbside.llm.kernels.arrays import rebatch_by_key

HEAD_WORDS = 8
MAX_GROUP_SIZE = 256
BLOCK_PIECES = 8192

_POSITION_SCHEMA = "doc long, variant long, start int"
_PIECE_SCHEMA = f"{_POSITION_SCHEMA}, length int, anchor int, head long"
_PASSAGE_SCHEMA = f"{_POSITION_SCHEMA}, stop int, removed boolean"
_REMOVAL_SCHEMA = "text binary, n_words long, n_repeated long, n_removed long, removed_spans array<struct<start: int, stop: int>>"

BlockSearch = Callable[[pa.RecordBatch, int], Iterator[pa.RecordBatch]]


def find_passages(
    docs: DataFrame, window: int, search: BlockSearch, max_group: int, block_size: int
) -> DataFrame:
    """Run `search` over blocks of about `block_size` pieces, keeping pieces with the same minimiser together.

    Two kinds of skew could overflow a block. Among identical pieces only the first two are searched,
    since the rest are then known duplicates. A minimiser that still has over `max_group` pieces is
    split into individual windows, which are sorted across the cluster. Neither changes the result.
    """
    if window < 1:
        raise ValueError("a passage has at least one word")
    docs = _limit_duplicates(docs.select("doc_id", "text"))
    shared_pieces = _find_shared_pieces(docs, window, max_group)

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, ["head"], block_size):
            yield from search(block, window)

    block_matches = (
        _with_pieces(docs, shared_pieces, kernel.COMPARED)
        .mapInArrow(
            kernel.copy_pieces,
            f"{_POSITION_SCHEMA}, anchor int, head long, text binary",
        )
        .repartition("head")
        .sortWithinPartitions("head")
        .mapInArrow(search_blocks, _PASSAGE_SCHEMA)
    )
    hot_key_windows = _with_pieces(docs, shared_pieces, kernel.CROWDED).mapInArrow(
        partial(kernel.list_windows, window=window),
        f"{_POSITION_SCHEMA}, head long, digest long",
    )
    known_duplicates = shared_pieces.filter(col("role") == kernel.FURTHER_COPY).select(
        *KEY, "start", col("start") + col("length"), lit(True)
    )
    return block_matches.union(_find_repeated_windows(hot_key_windows, window)).union(
        known_duplicates
    )


def remove_passages(
    docs: DataFrame, passages: DataFrame, keep_layout: bool
) -> DataFrame:
    """Remove the passages flagged `removed` from each document, and add word counts and the removed spans.

    With `keep_layout`, whitespace between the remaining words is preserved, and a text with no removals is
    returned unchanged. Otherwise the remaining words are joined by one space, and a null text becomes empty.
    """
    temp_column = unique_column_name(docs, "cut")
    spans_by_doc = passages.groupBy(*KEY).agg(
        collect_list(struct("start", "stop", "removed")).alias(temp_column)
    )
    removal_udf = make_text_udf(
        partial(kernel.cut_passages, keep_layout=keep_layout), _REMOVAL_SCHEMA
    )
    df = join_on_document_key(docs, spans_by_doc).withColumn(
        temp_column, removal_udf(text_bytes(), col(temp_column))
    )
    output_columns = {
        field: col(temp_column)[field]
        for field in df.schema[temp_column].dataType.names
    }
    is_unchanged = lit(keep_layout) & (output_columns["n_removed"] == 0)
    output_columns["text"] = when(is_unchanged, col("text")).otherwise(
        output_columns["text"].cast("string")
    )
    return df.withColumns(output_columns).drop(temp_column)


def _limit_duplicates(docs: DataFrame) -> DataFrame:
    """Keep at most two rows per id and text. Such duplicates share a position, so salting cannot separate them.

    Two copies are enough to detect a repeat. If no id has more than two rows, only the id column is scanned.
    """
    id_counts = docs.groupBy(col("doc_id").alias("shared_id")).count()
    duplicate_ids = materialise(
        id_counts.filter(col("count") > 2).select("shared_id"), "shared-ids"
    )
    if duplicate_ids.isEmpty():
        return docs
    join_condition = col("doc_id").eqNullSafe(col("shared_id"))
    texts = array_repeat("text", least("count", lit(2)).cast("int"))
    duplicate_counts = (
        docs.join(duplicate_ids, join_condition, "semi")
        .groupBy("doc_id", "text")
        .count()
    )
    capped_docs = materialise(
        duplicate_counts.select("doc_id", explode(texts).alias("text")), "repeated-rows"
    )
    return docs.join(duplicate_ids, join_condition, "anti").union(capped_docs)


def _find_shared_pieces(docs: DataFrame, window: int, max_group: int) -> DataFrame:
    """Sort pieces by minimiser and keep those that share one. Range partitioning on the full sort key splits hot keys."""
    sort_keys = ["head", "digest", *KEY, "start"]
    list_pieces = partial(
        kernel.list_pieces, window=window, head_words=min(HEAD_WORDS, (window + 1) // 2)
    )
    shared_pieces = (
        docs.select(*document_key(), text_bytes())
        .mapInArrow(list_pieces, f"{_PIECE_SCHEMA}, digest long")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(kernel.assign_roles, max_group=max_group),
            f"{_PIECE_SCHEMA}, role byte",
        )
    )
    return materialise(shared_pieces, "shared-pieces")


def _with_pieces(docs: DataFrame, shared_pieces: DataFrame, role: int) -> DataFrame:
    """Inner-join documents to their list of pieces with the given `role`. All joins reuse one shuffle of the texts."""
    piece = struct("start", "length", "anchor", "head")
    pieces_by_doc = (
        shared_pieces.filter(col("role") == role)
        .groupBy(*KEY)
        .agg(collect_list(piece).alias("pieces"))
    )
    return join_on_document_key(docs, pieces_by_doc, "inner").select(
        *document_key(), text_bytes(), "pieces"
    )


def _find_repeated_windows(windows: DataFrame, window: int) -> DataFrame:
    """Rank identical windows by position, first within each salt bucket and then across the buckets' first rows."""
    position_columns = [*KEY, "start"]
    window_spec = Window.partitionBy("head", "digest", "part")
    is_first_in_bucket = rank().over(window_spec.orderBy(*position_columns)) == 1
    return (
        windows.withColumn(
            "part",
            pmod(F.hash(*position_columns), lit(get_shuffle_partitions(windows))),
        )
        .withColumns({"leads": is_first_in_bucket, "n": count("*").over(window_spec)})
        .withColumn("part", when(col("leads"), -1).otherwise(col("part")))
        .withColumns(
            {
                "is_first": col("leads") & is_first_in_bucket,
                "total": F.sum("n").over(window_spec),
            }
        )
        .filter(col("total") > 1)
        .select(*position_columns, col("start") + window, ~col("is_first"))
    )
