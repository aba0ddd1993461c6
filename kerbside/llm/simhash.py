"""Near-duplicate detection using SimHash fingerprints and a grid join on per-segment bit counts.

Each fingerprint is split into 32 two-bit segments and embedded as a point whose coordinates are the
segments' popcounts. Flipping a bit changes one coordinate by one, so the Manhattan distance between
two points is a lower bound on the Hamming distance between their fingerprints.
"""

from functools import partial
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from kerbside.functions.numeric import nested_literal
from kerbside.llm.common import (
    KEY,
    join_on_document_key,
    document_key,
    unique_column_name,
    materialise,
    text_bytes,
    make_text_udf,
)
from kerbside.llm.components import find_connected_components
from kerbside.llm.kernels import fingerprints as kernel

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_ROWS = 512
SEGMENTS = 32

_LOW_BITS = 0x5555555555555555
# Cost model: the probability that two random segments have equal popcounts, and a row's shuffle cost in comparisons.
_EQUAL_COUNT_PROBABILITY = 3 / 8
_COMPARISONS_PER_ROW = 200


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of `text`. A bit is set if it is set in over half the shingles' XXH64 hashes.

    A-Z are lower-cased. A text shorter than `shingle_words` is a single shingle; one with no words hashes to zero.
    """
    return make_text_udf(partial(kernel.simhash, shingle_words=shingle_words), "long")(
        text_bytes()
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return only `doc_id`, `fingerprint` and `component_id` for each input row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id` is
    the minimum `doc_id` in the row's connected component. Null and empty texts have fingerprint zero
    and are matched normally. Long texts are not truncated, and duplicate rows are preserved. Null ids
    sort last, so `component_id` is null only if every id in the group is null.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the minimum `doc_id` in each group from `find_near_duplicate_groups`.

    If several rows in the group share that id, exactly one is kept.
    """
    count_col = unique_column_name(docs, "rows")
    members = _assign_groups(docs, shingle_words, max_distance)
    canonical_keys = (
        members.filter(struct(*KEY) == col("leader"))
        .groupBy(*KEY)
        .agg(count("*").alias(count_col))
    )
    canonical_keys = materialise(canonical_keys, "leaders")
    # Most documents are canonical, so this table grows with the corpus and must not be broadcast.
    deduped = join_on_document_key(docs, canonical_keys.hint("merge"), "inner")
    if not canonical_keys.filter(col(count_col) > 1).isEmpty():
        deduped = deduped.filter(col(count_col) == 1).union(
            deduped.filter(col(count_col) > 1).dropDuplicates(["doc_id", "text"])
        )
    return deduped.drop(count_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (`node`, `other`) that connect all distinct fingerprints within `max_distance` bits.

    Points that share a cell in any grid are candidate pairs. They are filtered by Manhattan distance,
    then verified by Hamming distance. To handle skew without missing pairs, a cell with more than
    `tile_rows` points is split into blocks, and each pair of blocks is a separate unit of work.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"the distance must be from 0 to {SEGMENTS - 1} bits")
    masks = nested_literal(
        build_grid_masks(max_distance, fingerprints.count()), "array<bigint>"
    )
    point = _embed_fingerprint(col("fingerprint"))
    bucketed = fingerprints.select(
        "fingerprint", posexplode(masks).alias("grid", "mask")
    ).select("fingerprint", "grid", point.bitwiseAND(col("mask")).alias("cell"))
    block_counts = bucketed.groupBy("cell", "grid").agg(
        ceil(count("*") / tile_rows).alias("blocks")
    )
    skewed_cells = materialise(block_counts.filter(col("blocks") > 1), "crowded-cells")

    n_blocks = coalesce("blocks", lit(1))
    block_id = pmod(xxhash64("fingerprint"), n_blocks)
    tile_id = least(block_id, "partner") * n_blocks + greatest(block_id, "partner")
    return (
        bucketed.join(skewed_cells, ["cell", "grid"], "left")
        .withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
        .select("cell", "grid", tile_id.alias("tile"), "fingerprint")
        .repartition(*kernel.TILE_KEYS)
        # A total ordering ensures that a retried task emits the same edges.
        .sortWithinPartitions(*kernel.TILE_KEYS, "fingerprint")
        .withColumn("point", point)
        .mapInArrow(
            partial(kernel.link_within_tiles, max_distance=max_distance),
            "node long, other long",
        )
    )


def build_grid_masks(max_distance: int, n_points: int) -> list[int]:
    """Return a signed bitmask per grid that selects its axes from an embedded point.

    Axes are assigned to bands round-robin. Points within `max_distance` differ in at most that many
    bands, so they share a unit cell in the grid that excludes those bands. More bands mean more grids
    with sparser cells. The band count minimises the estimated cost for `n_points` and does not affect recall.
    """

    def estimate_cost(n_bands: int) -> float:
        n_comparisons = (
            n_points
            * _EQUAL_COUNT_PROBABILITY ** (SEGMENTS * (1 - max_distance / n_bands))
            / 2
        )
        return comb(n_bands, max_distance) * (_COMPARISONS_PER_ROW + n_comparisons)

    n_bands = min(range(max_distance + 1, SEGMENTS + 1), key=estimate_cost)
    masks = [
        sum(
            3 << 2 * axis
            for axis in range(SEGMENTS)
            if axis % n_bands not in excluded_bands
        )
        for excluded_bands in combinations(range(n_bands), max_distance)
    ]
    return [mask - (mask >> 63 << 64) for mask in masks]


def _embed_fingerprint(bits: Column) -> Column:
    """Encode each segment's popcount in unary (00, 01, 11), so Manhattan distance is the number of differing bits."""
    low = bits.bitwiseAND(_LOW_BITS)
    high = shiftrightunsigned(bits, 1).bitwiseAND(_LOW_BITS)
    return shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low).bitwiseOR(high)


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's key and fingerprint, with its group's minimum id and minimum key (`leader`).

    Duplicates are combined map-side, so the join and connected components process each fingerprint once.
    """
    hashed = docs.select(
        "doc_id", *document_key(), fingerprint(shingle_words).alias("fingerprint")
    )
    hashed = materialise(hashed, "fingerprints")
    min_aggs = [
        F.min("component_id").alias("component_id"),
        F.min("leader").alias("leader"),
    ]
    singletons = hashed.select(
        "fingerprint", col("doc_id").alias("component_id"), struct(*KEY).alias("leader")
    )
    nodes = materialise(
        singletons.groupBy("fingerprint").agg(*min_aggs), "distinct-fingerprints"
    )

    roots = find_connected_components(
        find_near_duplicate_edges(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    root = coalesce("root", "fingerprint").alias("root")
    groups = materialise(
        nodes.join(roots, "fingerprint", "left").groupBy(root).agg(*min_aggs), "groups"
    )
    return (
        hashed.join(roots, "fingerprint", "left")
        .withColumn("root", root)
        .join(groups, "root")
    )
