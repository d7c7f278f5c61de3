"""From raw documents to packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
`sf_dir` is the directory with the `documents` and `labels` tables used to train both classifiers.
Stages pass on only the `documents` columns, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from pushtide.llm import (
    near_duplicates,
    packing,
    quality_classifier,
    suffix_trees,
    toxicity,
)
from pushtide.llm.corpus import (
    DOCUMENTS,
    staging,
    materialize_to_storage,
    get_tokenizer_path,
)
from pushtide.llm.queries import (
    PACKING_TOKENIZER,
    train_quality_model,
    train_toxicity_model,
)
from pushtide.session import build_session

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that the quality classifier accepts. Null text is treated as empty."""
    predictions = quality_classifier.classify(docs, train_quality_model(spark, sf_dir))
    return predictions.filter("predicted = 1").select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows classified as non-toxic, including those with null or empty text."""
    predictions = toxicity.classify(docs, train_toxicity_model(spark, sf_dir))
    return predictions.filter("predicted = 0").select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest ID.

    Documents without words are kept. Rows with a null ID are dropped.
    """
    return near_duplicates.drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated substrings and recompute `n_chars`. Documents that become empty are kept."""
    deduplicated = suffix_trees.remove_repeats(docs.select(*COLUMNS))
    return deduplicated.withColumn("n_chars", length("text").cast("long")).select(
        *COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs, their checksum and its sequence position.

    Null or empty text produces one chunk containing only the end token.
    """
    chunks = packing.tokenize_pieces(docs, get_tokenizer_path(PACKING_TOKENIZER))
    return packing.pack_pieces(chunks.withColumn("ids_crc32", crc32("token_ids")))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeats),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output as Parquet for the next stage to read."""
    docs = DOCUMENTS.load(spark, sf_dir)
    *filter_stages, final_stage = (transform for _, transform in STAGES)
    with staging() as materialize:
        for transform in filter_stages:
            docs = materialize(transform(spark, docs, sf_dir))
        return materialize_to_storage(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    packed = run(build_session("corpus-pipeline"), arguments.data_dir)
    packing.assemble_sequences(packed).write.parquet(arguments.output_dir)
