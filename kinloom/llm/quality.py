"""Heuristic quality rules, with results stored in a ledger of per-document metrics and failure bitmasks.

Each text is read once to compute its metrics, and each rule is evaluated once to set one bit. Policies are versioned
masks over those bits, so applying a new policy or running a rule ablation needs only the stored ledger.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinloom.llm.arrays import (
    to_struct_array,
    coverage_mask,
    dictionary_encode,
    segment_sums,
)
from kinloom.llm.columns import map_text_batches, with_struct_fields
from kinloom.llm.words import WHITESPACE, Words, make_translation_table, split_words

TRANSLATION_TABLE = make_translation_table(WHITESPACE)
SYMBOLS = r"[#*$%&|<>]"
BULLETS = tuple(marker.encode() for marker in ("- ", "* ", "•", "‣", "◦"))
ELLIPSES = tuple(marker.encode() for marker in ("...", "…"))
REPEAT_WINDOW = 3

WORD_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_letter_words",
    "n_upper_words",
    "n_repeat_words",
)
LINE_METRICS = (
    "n_lines",
    "n_dup_lines",
    "line_bytes",
    "dup_line_bytes",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
METRICS = (*WORD_METRICS, *LINE_METRICS)


def _exceeds_percent(percent: int, numerator: str, denominator: str) -> Column:
    return 100 * F.col(numerator) > percent * F.col(denominator)


# Failure condition for each rule. Bits follow this order and stored ledgers depend on it, so add new rules at the end.
RULES: dict[str, Callable[[], Column]] = {
    "too_short": lambda: F.col("n_words") < 50,
    "repeated_phrases": lambda: _exceeds_percent(50, "n_repeat_words", "n_words"),
    "symbol_heavy": lambda: _exceeds_percent(10, "n_symbols", "n_words"),
    "shouting": lambda: _exceeds_percent(50, "n_upper_words", "n_words"),
    "few_letters": lambda: 100 * F.col("n_letter_words") < 70 * F.col("n_words"),
    "odd_word_length": lambda: ~F.col("word_chars").between(
        2 * F.col("n_words"), 15 * F.col("n_words")
    ),
    "repeated_line_text": lambda: _exceeds_percent(30, "dup_line_bytes", "line_bytes"),
    "mostly_bullets": lambda: _exceeds_percent(90, "n_bullet_lines", "n_lines"),
    "trailing_ellipses": lambda: _exceeds_percent(30, "n_ellipsis_lines", "n_lines"),
    "repeated_lines": lambda: _exceeds_percent(30, "n_dup_lines", "n_lines"),
    "too_long": lambda: F.col("n_words") > 100_000,
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum({RULE_BITS[name] for name in self.rules})

    def failures(self) -> Column:
        """Return ``failure_bits`` masked to this policy's rules."""
        return F.col("failure_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.failures() == 0


BASE = Policy(1, ("too_short", "repeated_phrases"))
STANDARD = Policy(
    2,
    (
        *BASE.rules,
        "symbol_heavy",
        "shouting",
        "few_letters",
        "odd_word_length",
        "repeated_line_text",
        "mostly_bullets",
    ),
)
STRICT = Policy(3, (*STANDARD.rules, "trailing_ellipses", "repeated_lines", "too_long"))
POLICIES = {policy.version: policy for policy in (BASE, STANDARD, STRICT)}


def _in_repeated_window(words: Words, codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words in windows that repeat within their text. Unique prefixes are pruned at each step."""
    starts = np.flatnonzero(words.starts_window(REPEAT_WINDOW))
    group_ids = words.owner[starts]
    for offset in range(REPEAT_WINDOW):
        group_ids, _ = dictionary_encode(
            group_ids * len(words) + codes[starts + offset]
        )
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    return coverage_mask(len(words), starts, starts + REPEAT_WINDOW)


def _compute_word_metrics(texts: list[bytes]) -> list[np.ndarray]:
    words = split_words(texts, TRANSLATION_TABLE)
    codes, vocab = dictionary_encode(words.as_array())
    vocab = vocab.view(pa.large_string())
    vocab_metrics = (
        pc.subtract(pc.utf8_length(vocab), 1),
        pc.count_substring_regex(vocab, SYMBOLS),
        pc.match_substring_regex(vocab, r"\pL"),
        pc.utf8_is_upper(vocab),
    )
    word_metrics = [
        values.to_numpy(zero_copy_only=False)[codes] for values in vocab_metrics
    ]
    word_metrics.append(_in_repeated_window(words, codes))
    return [
        np.diff(words.bounds),
        *(segment_sums(values, words.bounds) for values in word_metrics),
    ]


def _compute_line_metrics(text: bytes) -> tuple[int, ...]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    unique_lines = set(lines)
    total_bytes = sum(map(len, lines))
    return (
        len(lines),
        len(lines) - len(unique_lines),
        total_bytes,
        total_bytes - sum(map(len, unique_lines)),
        sum(line.lstrip().startswith(BULLETS) for line in lines),
        sum(line.rstrip().endswith(ELLIPSES) for line in lines),
    )


def _compute_metrics(texts: list[bytes]) -> pa.StructArray:
    texts = [text.decode(errors="replace").encode() for text in texts]
    columns = [
        *_compute_word_metrics(texts),
        *np.array([_compute_line_metrics(text) for text in texts]).T,
    ]
    return to_struct_array(**dict(zip(METRICS, columns)))


def evaluate_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add or replace the ``METRICS`` and ``failure_bits`` columns, computed over each document's full text.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored. A null text is treated as
    empty, so its metrics are all zero and it fails ``too_short``. Rows are evaluated independently, including
    duplicates.
    """
    with_metrics = with_struct_fields(
        docs,
        map_text_batches(
            _compute_metrics, ", ".join(f"{name} bigint" for name in METRICS), text
        ),
    )
    bits = (
        F.when(condition(), RULE_BITS[name]).otherwise(0).cast("long")
        for name, condition in RULES.items()
    )
    return with_metrics.withColumn(
        "failure_bits", reduce(lambda left, right: left.bitwiseOR(right), bits)
    )


def write_ledger(
    docs: DataFrame, path: str, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write each document's id, metrics and failure bits to a new Parquet folder, and return the stored table."""
    ledger = evaluate_rules(docs.select(id_column, text), text).drop(text)
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``kept`` flag, the ``failed_rules`` under this policy, and the ``policy_version`` to each row."""
    failed_rules = (
        F.when(policy.failures().bitwiseAND(RULE_BITS[name]) != 0, name)
        for name in policy.rules
    )
    return ledger.withColumns(
        {
            "kept": policy.keeps(),
            "failed_rules": F.array_compact(F.array(*failed_rules)).cast(
                "array<string>"
            ),
            "policy_version": F.lit(policy.version),
        }
    )


def compute_ablations(
    ledger: DataFrame, policies: Iterable[Policy] = tuple(POLICIES.values())
) -> DataFrame:
    """For each policy and rule, count the failing documents and the documents and words recovered by removing the rule.

    Documents are pre-aggregated by ``failure_bits``. An empty ledger gives zero counts.
    """
    bitmask_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    ablations = (
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(name).alias("rule"),
            sum_if("docs", policy.keeps()).alias("docs_kept"),
            sum_if("docs", policy.failures().bitwiseAND(RULE_BITS[name]) != 0).alias(
                "docs_failing"
            ),
            sum_if("docs", policy.failures() == RULE_BITS[name]).alias("docs_regained"),
            sum_if("words", policy.failures() == RULE_BITS[name]).alias(
                "words_regained"
            ),
        )
        for policy in policies
        for name in policy.rules
    )
    return bitmask_counts.agg(F.array(*ablations).alias("findings")).select(
        F.inline("findings")
    )
