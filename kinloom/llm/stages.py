"""Corpus cleaning stages. Each takes documents and returns the retained rows with the same columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinloom.llm import decontamination, quality, substrings


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the input columns in a ``row`` struct so operator outputs cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


def drop_low_quality(
    docs: DataFrame, policy: quality.Policy = quality.STANDARD
) -> DataFrame:
    """Keep the rows that pass every rule of the policy. Null and empty texts are dropped as too short."""
    return (
        quality.evaluate_rules(_wrap_rows(docs)).filter(policy.keeps()).select("row.*")
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = substrings.WINDOW
) -> DataFrame:
    """Remove repeated passages from ``text`` and update ``n_chars``, if present, to match.

    Rows with all words removed are dropped. Rows with no words removed are unchanged, even if the text is null.
    """
    columns = docs.columns
    safe_columns = [
        name if name in ("doc_id", "text", "n_chars") else f"other_{index}"
        for index, name in enumerate(columns)
    ]
    deduplicated = substrings.remove_repeats(docs.toDF(*safe_columns), window)
    is_changed = F.col("n_removed") > 0
    updates = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    updated = deduplicated.withColumns(
        {
            name: F.when(is_changed, value).otherwise(F.col(name))
            for name, value in updates.items()
            if name in columns
        }
    )
    return (
        updated.filter(~is_changed | (F.col("n_removed") < F.col("n_words")))
        .select(*safe_columns)
        .toDF(*columns)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = decontamination.WINDOW_SIZE
) -> DataFrame:
    """Drop the rows that share an n-gram of ``window`` words with the benchmark. Null and empty texts are kept."""
    contamination = decontamination.find_contamination(
        _wrap_rows(docs), benchmark, window
    )
    return contamination.filter(~F.col("contaminated")).select("row.*")
