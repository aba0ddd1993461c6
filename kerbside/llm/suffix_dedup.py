"""Deduplicate long passages using a sparse suffix array, keeping the first occurrence."""

from pyspark.sql import DataFrame

from kerbside.llm.kernels.suffixes import repeats_by_suffixes
from kerbside.llm.passages import (
    BLOCK_PIECES,
    MAX_GROUP_SIZE,
    remove_passages,
    find_passages,
)

MIN_WORDS = 50


def remove_later_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_group: int = MAX_GROUP_SIZE,
    block_suffixes: int = BLOCK_PIECES,
) -> DataFrame:
    """Remove all but the first occurrence of each repeated passage of at least `min_words` words.

    Only suffixes at minimiser positions are indexed, about one in twenty. They are sorted by prefix
    across the cluster, then by their remaining words in blocks of `block_suffixes`. Adjacent suffixes
    are compared and their matches extended in both directions. No duplicates are missed.
    `max_group` and `block_suffixes` limit memory per task and do not affect the result.

    Occurrences are ordered by `doc_id` (nulls last), then by position. Words are split on ASCII
    whitespace and compared exactly. `text` is replaced by the remaining text, and these columns are added:

    - `n_words`, `n_repeated` (words in any occurrence of a repeat) and `n_removed` (words in later occurrences)
    - `removed_spans`: the removed word ranges, zero-based with `stop` exclusive

    Null, empty and short texts are returned unchanged, and long texts are not truncated. Rows with the
    same `doc_id` and `text` match each other but tie in the ordering, so they get the same result.
    """
    passages = find_passages(
        docs, min_words, repeats_by_suffixes, max_group, block_suffixes
    )
    return remove_passages(docs, passages, keep_layout=True)
