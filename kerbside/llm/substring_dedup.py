"""Remove all occurrences of repeated passages using one FM-index per shard."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from kerbside.llm.kernels.fm_index import repeats_by_backward_search
from kerbside.llm.passages import (
    BLOCK_PIECES,
    MAX_GROUP_SIZE,
    remove_passages,
    find_passages,
)

WINDOW_WORDS = 35


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    keep_layout: bool = True,
    max_group: int = MAX_GROUP_SIZE,
    shard_pieces: int = BLOCK_PIECES,
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once, within or across documents.

    Text is sharded by content, so each span is searched only in the shard that can contain its
    duplicates. A compressed FM-index is built for each shard of `shard_pieces` pieces. Backward search
    computes matching statistics for the streamed text, and matches of at least `window` words are
    removed. `max_group` and `shard_pieces` limit memory per task and do not affect the result.

    Words are split on ASCII whitespace and compared exactly; windows are evaluated on the original text.
    `text` is replaced by the remaining words, joined by single spaces unless `keep_layout` is set. Adds
    `n_words`, `n_removed` and `removed_spans` (zero-based word ranges, `stop` exclusive).

    No words are removed from null, empty or short texts, and long texts are not truncated. Duplicate
    rows match each other like any two documents. Ids may be null or non-unique.
    """
    passages = find_passages(
        docs, window, repeats_by_backward_search, max_group, shard_pieces
    )
    return remove_passages(
        docs, passages.withColumn("removed", lit(True)), keep_layout
    ).drop("n_repeated")
