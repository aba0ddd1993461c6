"""Pipeline that turns raw documents into balanced training shards.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the table directory, and processes the full
output of the previous stage. All but the last preserve the input columns, regardless of their names.
Empty input produces empty output, and every stage accepts null ids, null texts and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm.common import materialise
from kerbside.llm.decontamination import drop_contaminated
from kerbside.llm.mixing import resample_corpus
from kerbside.llm.queries import (
    LANGUAGE_WEIGHTS,
    train_language_classifier,
    train_quality_ranker,
    read_corpus_table,
)
from kerbside.llm.sharding import assign_shards, write_shards
from kerbside.llm.simhash import drop_near_duplicates
from kerbside.session import build_session
from kerbside.sources.files import require_new_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Keeps all rows if `labels` lacks positive or negative examples."""
    return train_quality_ranker(spark, docs, sf_dir).accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop SimHash near duplicates, keeping the lowest id in each group. Texts without words form one group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from `benchmark`. Texts without words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the language weights. A null `lang` is predicted from the text."""
    return resample_corpus(docs, train_language_classifier(docs), LANGUAGE_WEIGHTS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to eight shards of nearly equal byte size, adding or overwriting the `shard` and `slot` columns."""
    return assign_shards(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("mixing", mix_languages),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, materialising each result as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into balanced training shards."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the shards")
    options = parser.parse_args()
    spark = build_session()
    output_path = require_new_path(spark, options.output)
    write_shards(run(spark, options.tables), output_path)


if __name__ == "__main__":
    main()
