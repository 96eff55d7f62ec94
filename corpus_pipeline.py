"""Build packed training sequences from raw documents: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage consumes the full output of the previous stage. Its result is written to the shared directory as Parquet
and read back, so losing an executor only requires recomputing the current stage.

Every stage returns an empty table for empty input and processes texts of any length without truncation. All stages
except the last pass extra columns through, regardless of their names or null values.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from kinloom.llm import queries, simhash, stages
from kinloom.llm.staging import stage
from kinloom.session import build_session
from kinloom.sources.tables import load


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy.

    Null and empty texts are dropped as too short. Duplicate rows are either all kept or all dropped.
    """
    return stages.drop_low_quality(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per SimHash near-duplicate cluster (3-word shingles, Hamming distance at most 3).

    The smallest id is kept (nulls last), and duplicate rows collapse to one. Null and empty texts form one cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=3)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and drop documents that have no text left.

    Every occurrence is removed, so duplicate rows of at least that length are all dropped. Null, empty and shorter
    texts are unchanged.
    """
    return stages.remove_repeated_passages(docs, window=35)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share 10 consecutive words, or an entire shorter item, with the benchmark.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return stages.drop_contaminated(docs, load(spark, sf_dir, "benchmark"), window=10)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per chunk.

    A null or empty text yields only the EOS token. Every row is packed, even if its id is null or duplicated.
    """
    return queries.packing_layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
