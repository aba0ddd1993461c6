"""Predefined corpus queries. Each takes a Spark session and a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, ...), `labels` (doc_id, quality), `benchmark`
(item_id, text) and `embeddings` (vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad, sha2

from kerbside.llm.decontamination import flag_contaminated
from kerbside.llm.language_model import score_texts
from kerbside.llm.mixing import DomainClassifier, plan_mixture
from kerbside.llm.neighbours import nearest_neighbours
from kerbside.llm.quality import QualityRanker, fit_quality_ranker
from kerbside.llm.sharding import assign_shards, document_size
from kerbside.llm.simhash import find_near_duplicate_groups
from kerbside.llm.substring_dedup import remove_repeated_substrings
from kerbside.llm.suffix_dedup import remove_later_repeats
from kerbside.llm.token_counts import count_tokens, read_vocabulary

# Target share of the mixture's tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
VOCABULARY_FILE = "piece_bpe_32k.model"
QUERY_ID_MODULUS = 20
QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
ARROW_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name`. Text rows are wide, so the Arrow batch size is capped unless the session already sets it."""
    conf_key, default = ARROW_BATCH_BYTES
    spark.conf.set(conf_key, spark.conf.get(conf_key, default))
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_first_fold(n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id`, cast to a string, is divisible by `n_folds`. False for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(False))


def train_quality_ranker(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityRanker:
    """Train a quality ranker for `docs`, holding out one fifth of the labels."""
    return fit_quality_ranker(
        docs,
        read_corpus_table(spark, data_dir, "labels").filter(
            ~in_first_fold(QUALITY_FOLDS)
        ),
    )


def train_language_classifier(docs: DataFrame) -> DomainClassifier:
    """Train a classifier for the languages in `LANGUAGE_WEIGHTS`, using `lang` as the label."""
    return DomainClassifier.fit(docs, "lang", list(LANGUAGE_WEIGHTS))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur earlier in the corpus, and report each document's removed spans."""
    cleaned = remove_later_repeats(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_repeated", "n_removed", "removed_spans", "text"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = train_quality_ranker(spark, docs, data_dir).score(docs)
    return scored.select(
        "doc_id", in_first_fold(QUALITY_FOLDS).alias("held_out"), "score", "predicted"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by bytes, and return each one's shard, slot, size and checksum.

    `grown_shard` is null, because balancing by bytes gives no guarantees when a ninth shard is added.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        document_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's word and token counts. By default the vocabulary is read from `TOKENIZER_DIR`."""
    vocabulary = read_vocabulary(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    return counts.select("doc_id", "n_words", "n_tokens", "log_probability")


def markov_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under hidden Markov and unigram models trained on 90% of the corpus."""
    return score_texts(
        read_corpus_table(spark, data_dir, "documents"),
        in_first_fold(LANGUAGE_MODEL_FOLDS),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows, and return each document's word counts and the SHA-256 of its remaining text."""
    cleaned = remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents"), keep_layout=False
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def soft_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, and the sampling rate and copies needed to match `LANGUAGE_WEIGHTS`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mixture(docs, train_language_classifier(docs), LANGUAGE_WEIGHTS)
    return plan.select("doc_id", "n_tokens", "posteriors", "rate", "copies")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, verbatim or with a few words changed, and report the overlaps."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "n_overlap_words", "overlaps"
    )
