"""Token counting with a unigram model, using a trie to reuse computation across common prefixes."""

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from kerbside.llm.common import text_bytes, make_text_udf, expand_struct
from kerbside.llm.kernels import trie

TRIE_BYTES = 8 << 20
# Log-probability penalty for a fallback byte relative to the rarest piece, in nats.
FALLBACK_PENALTY = 10.0


def read_vocabulary(model_path: str) -> dict[bytes, float]:
    """Load the non-special pieces of a SentencePiece model with their natural log probabilities.

    Unigram models store these directly. Merge-based (BPE) models only rank their pieces, so the
    probabilities are derived from the ranks using Zipf's law. Nothing is learned from the corpus.
    """
    model = SentencePieceProcessor(model_file=model_path)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id)
        .replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
        .encode(): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_token_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


def count_tokens(
    docs: DataFrame, vocabulary: Mapping[bytes, float], trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Add `n_words`, plus the `n_tokens` and natural `log_probability` of each text's most likely segmentation.

    A pre-token is a word with one leading space; other whitespace is ignored. Bytes missing from
    `vocabulary` fall back to single-byte tokens. Ties between segmentations are broken in favour of
    fewer tokens.

    The distinct pre-tokens in each batch of `trie_bytes` bytes are inserted into a trie. Forward scores
    are computed once per node, and each word's count is read from its terminal node. No shuffle is
    needed, and the result is independent of partitioning.

    Null and empty texts have no tokens, long texts and words are not truncated, and duplicate rows are
    preserved.
    """
    fallback_score = min(vocabulary.values(), default=0.0) - FALLBACK_PENALTY
    pieces = trie.PieceTable(
        {bytes([byte]): fallback_score for byte in range(256)} | dict(vocabulary)
    )
    result_schema = "n_words long, n_tokens long, log_probability double"
    count_udf = make_text_udf(
        partial(trie.count_tokens, pieces=pieces), result_schema, trie_bytes
    )
    return expand_struct(docs, count_udf(text_bytes()))
