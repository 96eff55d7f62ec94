"""Corpus jobs that read from input paths and write training data. Output folders must not already exist."""

from pyspark.sql import SparkSession

from kinloom.llm import packing, quality, simhash, stages, token_files, warc
from kinloom.llm.staging import stage
from kinloom.llm.tokens import Encoding
from kinloom.sources.zones import scan_parquet


def run_clean(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    policy: int = quality.STANDARD.version,
) -> None:
    """Filter by quality, remove near duplicates, repeated passages and contaminated documents, and write the result."""
    docs = stage(
        stages.drop_low_quality(
            scan_parquet(spark, documents), quality.POLICIES[policy]
        )
    )
    docs = stage(simhash.drop_near_duplicates(docs))
    stages.drop_contaminated(
        stages.remove_repeated_passages(docs), scan_parquet(spark, benchmark)
    ).write.parquet(output)


def run_pack(
    spark: SparkSession,
    documents: str,
    output: str,
    capacity: int = packing.CAPACITY,
    tokenizer: str | None = None,
    end_id: int = Encoding.end_id,
) -> None:
    """Pack documents into best-fit training sequences and write each with its token ids and piece metadata."""
    pieces = packing.split_into_pieces(
        scan_parquet(spark, documents), capacity, Encoding(tokenizer, end_id)
    )
    packing.assemble_sequences(packing.pack_best_fit(pieces, capacity)).write.parquet(
        output
    )


def run_tokenize(
    spark: SparkSession,
    documents: str,
    output: str,
    tokenizer: str | None = None,
    end_id: int = Encoding.end_id,
) -> None:
    """Write documents as flat binary token files for memory-mapping."""
    token_files.write_token_files(
        scan_parquet(spark, documents), output, Encoding(tokenizer, end_id)
    )


def run_assemble_captures(spark: SparkSession, archives: str, output: str) -> None:
    """Write one nested row, payload included, for each capture in a folder of WARC files."""
    warc.assemble_captures(stage(warc.read_records(spark, archives))).write.parquet(
        output
    )
