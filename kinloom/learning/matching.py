"""Supervised match scoring for account pairs, trained on clerical review labels."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinloom.functions.times import utc_midnight
from kinloom.learning.comparison import (
    FIELDS,
    PAIR_COLUMNS,
    Accounts,
    build_accounts_from_crm,
    compare_pairs,
)
from kinloom.learning.logistic import LogisticModel
from kinloom.sources.tables import load_all
from kinloom.sources.workspace import materialize, new_folder
from kinloom.sources.zones import scan_parquet, write_zone


def _features() -> dict[str, Column]:
    """Build similarity and exact-match features per field, centered so that a missing value is neutral."""
    features = {}
    for field in FIELDS:
        features[f"{field}_alike"] = F.coalesce(F.col(field) - 0.5, F.lit(0.0))
        features[f"{field}_equal"] = F.coalesce(
            (F.col(field) == 1).cast("double") - 0.5, F.lit(0.0)
        )
    return features


def train_matcher(verdicts: DataFrame, accounts: Accounts) -> LogisticModel:
    """Train a matching model on the pairs that have a ``same_person`` label."""
    features = _features()
    examples = compare_pairs(
        verdicts.select(*PAIR_COLUMNS, "same_person").dropna(), accounts
    )
    return LogisticModel.fit(
        materialize(examples).withColumns(features), list(features), "same_person"
    )


def score_pairs(
    pairs: DataFrame, accounts: Accounts, model: LogisticModel
) -> DataFrame:
    """Add each pair's match probability. Pairs with an unknown account get the intercept-only score."""
    scored = (
        compare_pairs(pairs, accounts)
        .withColumns(_features())
        .withColumn("match_score", model.probability())
    )
    return scored.select(
        *pairs.columns, "match_score", (F.col("match_score") >= 0.5).alias("is_match")
    )


def run_train_matcher(spark: SparkSession, verdicts: str, crm: str, model: str) -> None:
    """Train a matching model on a table of labeled pairs and save it."""
    train_matcher(
        scan_parquet(spark, verdicts), build_accounts_from_crm(scan_parquet(spark, crm))
    ).save(spark, model)


def run_score_pairs(
    spark: SparkSession, pairs: str, crm: str, model: str, output: str
) -> DataFrame:
    """Score a table of account pairs with a saved model."""
    accounts = build_accounts_from_crm(scan_parquet(spark, crm))
    return write_zone(
        score_pairs(
            scan_parquet(spark, pairs), accounts, LogisticModel.load(spark, model)
        ),
        output,
    )


def learned_profile_matching(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 5, 1),
    model_path: str | None = None,
) -> DataFrame:
    """Train on the pairs reviewed before ``cutoff`` and score those reviewed on or after it."""
    reviews, crm = load_all(spark, data_dir, "match_reviews", "crm_profiles")
    accounts = build_accounts_from_crm(crm)
    is_before_cutoff = F.col("reviewed_at") < utc_midnight(cutoff)
    model = train_matcher(reviews.filter(is_before_cutoff), accounts)
    model.save(spark, model_path or new_folder(spark, "matcher"))
    return score_pairs(
        reviews.filter(~is_before_cutoff).select("review_id", *PAIR_COLUMNS),
        accounts,
        model,
    )
