"""Detect benchmark contamination in training documents, using spaced seeds to tolerate word substitutions."""

from collections.abc import Sequence
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    get,
    lit,
    make_valid_utf8,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kerbside.functions.numeric import nested_literal
from kerbside.llm.common import KEY, join_on_document_key, document_key, materialise
from kerbside.llm.kernels.seeds import FILTER_SHIFTS, list_seeds

WINDOW_WORDS = 13
MAX_SUBSTITUTIONS = 2
MIN_WORDS = 8
MAX_FILTER_BITS = 1 << 28
FILTER_BITS_PER_SEED = 64


def build_spaced_masks(window: int, substitutions: int) -> list[str]:
    """Build spaced-seed masks (`.` marks an ignored position) that together detect every allowed match.

    Positions are divided into interleaved classes, and each mask ignores `substitutions` of the classes.
    For any set of that many substituted words, at least one mask ignores all of them.
    """
    n_classes = 2 * substitutions + 1
    return [
        "".join(
            "." if position % n_classes in ignored else "#"
            for position in range(window)
        )
        for ignored in combinations(range(n_classes), substitutions)
    ]


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    substitutions: int = MAX_SUBSTITUTIONS,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Return the document spans that overlap `benchmark` (`item_id`, `text`), with the lowest item id for each.

    An n-gram of `window` words overlaps if it matches an item's n-gram in all but at most `substitutions`
    words. Shorter items must match exactly, and items under `min_words` words are ignored as too short
    to indicate contamination. Matching ignores case and ASCII punctuation.

    Both sides are hashed under the masks and joined on the hash, then each candidate is verified word by
    word. A Bloom filter of at most 32 MB drops hashes absent from the benchmark before the join. It has
    no false negatives, so results are complete for any benchmark size. The number of comparisons per
    document n-gram is bounded, even when many items share a template.
    """
    if not 0 <= 2 * substitutions < window or min_words < 1:
        raise ValueError(
            "most words of a window must match, and an item needs at least one word"
        )
    masks = build_spaced_masks(window, substitutions)
    exact_masks = ["#" * length for length in range(min_words, window)]
    ngram_length = size("words")
    item_seeds = (
        _extract_seeds(
            benchmark.select(col("item_id").cast("long"), "text"),
            masks + exact_masks,
            None,
        )
        .filter((ngram_length == window) | (ngram_length == col("n_words")))
        .groupBy("seed", col("words").alias("item_words"))
        .agg(F.min("item_id").alias("item"))
    )
    item_seeds = materialise(item_seeds, "benchmark-seeds")
    n_seeds, item_ngram_lengths = item_seeds.agg(
        count("*"), collect_set(size("item_words"))
    ).first()
    masks += [mask for mask in exact_masks if len(mask) in item_ngram_lengths]

    doc_seeds = _extract_seeds(
        docs.select(*document_key(), "text"),
        masks,
        _build_bloom_filter(item_seeds, n_seeds),
    )
    candidates = _join_on_seeds(doc_seeds, item_seeds, window, substitutions)
    mismatches = zip_with(
        "words", "item_words", lambda word, item_word: ~word.eqNullSafe(item_word)
    )
    matches = candidates.filter(
        size(array_remove(mismatches, False))
        <= when(ngram_length == window, substitutions).otherwise(0)
    )
    matched_spans = matches.groupBy(*KEY, "start").agg(
        F.max(col("start") + ngram_length).alias("stop"), F.min("item").alias("item")
    )

    window_spec = Window.partitionBy(*KEY).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matched_spans.withColumn(
            "opens", coalesce(col("start") > prev_max_stop, lit(True)).cast("int")
        )
        .withColumn("number", F.sum("opens").over(window_spec))
        .groupBy(*KEY, "number")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.min("item").alias("item"),
        )
        .drop("number")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options: int
) -> DataFrame:
    """Add `contaminated`, `n_overlap_words` and the `overlaps` (`start`, `stop`, `item`) from `find_overlaps`.

    Null, empty and short texts are never flagged, and an empty benchmark flags nothing. Long texts are
    not truncated. Duplicate rows get the same result, and ids may be null on either side.
    """
    grouped_overlaps = find_overlaps(docs, benchmark, **match_options).groupBy(*KEY)
    overlaps_by_doc = grouped_overlaps.agg(
        sort_array(collect_list(struct("start", "stop", "item"))).alias("overlaps")
    )
    spans = coalesce("overlaps", array())
    n_words = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["stop"] - span["start"]
    )
    return join_on_document_key(
        docs, materialise(overlaps_by_doc, "overlaps")
    ).withColumns(
        {"overlaps": spans, "contaminated": size(spans) > 0, "n_overlap_words": n_words}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options: int
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag and return the rest unchanged."""
    return join_on_document_key(
        docs,
        materialise(
            find_overlaps(docs, benchmark, **match_options).select(*KEY).distinct(),
            "overlaps",
        ),
        "anti",
    )


def _extract_seeds(
    df: DataFrame, masks: Sequence[str], bloom: np.ndarray | None
) -> DataFrame:
    schema = f"{df.drop('text').schema.toNullable().toDDL()}, n_words int, start int, seed long, words array<long>"
    df = df.withColumn("text", make_valid_utf8("text"))
    return df.mapInArrow(partial(list_seeds, masks=masks, bloom=bloom), schema)


def _join_on_seeds(
    doc_seeds: DataFrame, item_seeds: DataFrame, window: int, substitutions: int
) -> DataFrame:
    """Join document and benchmark n-grams on seed, limiting the fan-out from templated items.

    A seed is hot if more item n-grams share it than there are combinations of substituted positions.
    Hot seeds are replaced on both sides by one refined seed per combination. N-grams with the same refined
    seed all match one another, so they are deduplicated to one n-gram and the lowest item id.
    """
    seed_counts = item_seeds.groupBy("seed").agg(count("*").alias("crowd"))
    hot_seeds = materialise(
        seed_counts.filter(col("crowd") > comb(window, substitutions)), "crowded-seeds"
    )
    if hot_seeds.isEmpty():
        return doc_seeds.join(item_seeds, "seed")
    position_sets = nested_literal(
        list(combinations(range(window), window - substitutions)), "array<array<int>>"
    )
    is_infrequent = col("crowd").isNull()

    def refine_hot_seeds(df: DataFrame, words_col: str) -> DataFrame:
        refined_seeds = transform(
            position_sets,
            lambda positions: xxhash64(
                positions,
                transform(positions, lambda position: get(words_col, position)),
            ),
        )
        seeds = when(is_infrequent, array("seed")).otherwise(refined_seeds)
        return df.join(hot_seeds, "seed", "left").withColumn("seed", explode(seeds))

    grouped_seeds = refine_hot_seeds(item_seeds, "item_words").groupBy(
        "seed", when(is_infrequent, col("item_words")).alias("apart")
    )
    deduplicated_seeds = grouped_seeds.agg(
        F.min("item_words").alias("item_words"), F.min("item").alias("item")
    ).drop("apart")
    return (
        refine_hot_seeds(doc_seeds, "words")
        .drop("crowd")
        .join(materialise(deduplicated_seeds, "finer-seeds"), "seed")
    )


def _build_bloom_filter(item_seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build the Bloom filter as a byte array. Bits are aggregated in Spark, so at most the filter itself is collected."""
    n_bits = min(
        1 << max(n_seeds * FILTER_BITS_PER_SEED, 64).bit_length(), MAX_FILTER_BITS
    )
    bit_positions = array(
        *(shiftright("seed", shift).bitwiseAND(n_bits - 1) for shift in FILTER_SHIFTS)
    )
    blocks = item_seeds.select(explode(bit_positions).alias("bit")).groupBy(
        shiftright("bit", 6)
    )
    block_idx, block_values = (
        blocks.agg(bit_or(expr("shiftleft(1L, int(bit % 64))"))).toArrow().columns
    )
    bloom = np.zeros(n_bits // 64, "<i8")
    bloom[block_idx.to_numpy()] = block_values.to_numpy()
    return bloom.view(np.uint8)
