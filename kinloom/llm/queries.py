"""Corpus reports over a data directory with the tables ``documents``, ``pages``, ``benchmark`` and ``labels``.

Each query runs one operator on a full table. Large outputs, such as token ids and texts, are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinloom.llm import (
    decontamination,
    language,
    packing,
    quality,
    simhash,
    substrings,
    token_files,
    toxicity,
    warc,
)
from kinloom.llm.staging import stage
from kinloom.llm.url_filter import Rule, classify_urls
from kinloom.sources.tables import load, load_all
from kinloom.sources.workspace import new_folder

URL_RULES = (
    "block net/",
    "allow example.net/en/",
    "block example.com/de/",
    "allow org/fr/",
)


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum of its token ids."""
    pieces = (
        packing.split_into_pieces(docs)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return packing.pack_best_fit(pieces)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position after best-fit packing into 2,048-token sequences."""
    return packing_layout(_load_texts(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed per document as duplicate 35-word passages, with a digest of the remaining text."""
    normalized_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    deduplicated = substrings.remove_repeats(_load_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents to binary token files, then read them back and report each document."""
    folder = folder or new_folder(spark, "tokens")
    token_files.write_token_files(_load_texts(spark, data_dir), folder)
    return (
        token_files.read_token_files(spark, folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, with the matching rule or terms."""
    classified = classify_urls(
        load(spark, data_dir, "pages").select("page_id", "url"),
        map(Rule.parse, URL_RULES),
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_terms",
        "soft_terms",
        "soft_weight",
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Report each document's quality metrics, its failed rules, and whether it passes the standard policy."""
    evaluated = quality.apply_policy(
        quality.write_ledger(
            _load_texts(spark, data_dir), ledger or new_folder(spark, "ledger")
        )
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = (~quality.BASE.keeps()).alias("base_failed")
    return evaluated.select(
        "doc_id",
        *metric_columns,
        base_failed,
        "kept",
        "failure_bits",
        "failed_rules",
        "policy_version"
    )


def quality_ablations(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Count, per policy and quality rule, the documents that fail the rule and those removed by that rule alone."""
    return quality.compute_ablations(
        quality.write_ledger(
            _load_texts(spark, data_dir), ledger or new_folder(spark, "ledger")
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_load_texts(spark, data_dir))
    return groups.withColumn("fingerprint", simhash.to_hex("fingerprint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using profiles trained on three quarters of the corpus."""
    docs = load(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(2, 4).alias("held_out")
    )
    profiles = language.train_language_profiles(docs.filter(~F.col("held_out")))
    return profiles.identify(docs.drop("lang")).drop("text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    contamination = decontamination.find_contamination(
        _load_texts(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    items_digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, items_digest, "contaminated"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages as WARC captures, then reassemble them from the archives and report each page."""
    folder = folder or new_folder(spark, "archives")
    warc.write_archives(load(spark, data_dir, "pages"), folder)
    records = stage(warc.read_records(spark, folder).drop("payload"))
    pages = warc.flatten_captures(warc.assemble_captures(records))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained on the labels of two thirds of the corpus."""
    docs, labels = load_all(spark, data_dir, "documents", "labels")
    held_out = _in_fold(1, 3)
    model = toxicity.train_toxicity_model(docs, labels.filter(~held_out))
    return model.score(docs.select("doc_id", held_out.alias("held_out"), "text")).drop(
        "text"
    )
