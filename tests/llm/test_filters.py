"""Tests for URL filtering and quality rules. All inline URLs and texts are synthetic."""

import re
from collections import Counter

import pytest

from kinloom.llm import quality, queries
from kinloom.llm.url_filter import Rule, Vocabulary, classify_urls
from tests.llm import brute_force
from tests.llm.support import make_documents_df, random_text, split_words
from tests.support import assert_rows_equal, collect_rows, table

RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def get_url_filter_results(spark, urls, **options):
    pages_df = spark.createDataFrame(
        [(url, "old") for url in urls], "url string, verdict string"
    )
    return {row["url"]: row for row in collect_rows(classify_urls(pages_df, **options))}


def matches_rule(rule, host, path):
    domain, _, prefix = rule.partition("/")
    return f".{host}".endswith(f".{domain}") and path.startswith(f"/{prefix}")


def test_hosts_paths_and_rules_match_brute_force(spark, corpus):
    expected = []
    for page in table(corpus, "pages"):
        host_and_path = re.split("[?#]", (page["url"] or "").partition("://")[2])[0]
        host = brute_force.ascii_lower(host_and_path.split("/")[0])
        path = host_and_path[len(host) :]
        rule = max(
            (rule for rule in RULES if matches_rule(rule, host, path)),
            key=len,
            default=None,
        )
        expected.append(
            {"page_id": page["page_id"], "host": host, "path": path, "rule": rule}
        )
    verdicts_df = queries.url_verdicts(spark, corpus)
    assert_rows_equal(verdicts_df.select("page_id", "host", "path", "rule"), expected)
    assert all(
        row["verdict"] == RULES[row["rule"]]
        for row in collect_rows(verdicts_df)
        if row["rule"]
    )


def test_blocks_urls_with_one_strict_or_multiple_distinct_soft_terms(spark):
    expected = {
        "http://a.example/XXX/1": "block",
        "http://a.example/?q=%70orn": "block",
        "http://cheap-pills.example/": "block",
        "http://casino777.example/win": "block",
        "http://casino.example/casino/casino": "allow",
        "http://a.example/free/cheap": "allow",
        "http://essex.example/alphabet/window/roads": "allow",
        "http://a.example/xxxl-shirts": "allow",
        "http://a.example/" + "bet-" * 100_000: "allow",
        None: "allow",
    }
    assert {
        url: row["verdict"]
        for url, row in get_url_filter_results(spark, expected).items()
    } == expected


def test_rules_override_vocabulary_and_block_takes_precedence_on_ties(spark):
    rules = [
        Rule.parse(line)
        for line in ("allow A.example/", "allow b.example/x", "block b.example/x")
    ]
    vocabulary = Vocabulary(strict=["spam"], soft={"ham": 1.0, "ham-egg": 1.0})
    urls = ["x://a.example/spam", "x://b.example/xy", "x://c/ham-egg"]
    results = get_url_filter_results(spark, urls, rules=rules, vocabulary=vocabulary)
    assert [
        (row["verdict"], row["strict_terms"], row["soft_terms"])
        for _, row in sorted(results.items())
    ] == [
        ("allow", ["spam"], []),
        ("block", [], []),
        ("block", [], ["ham", "ham-egg"]),
    ]
    assert (
        get_url_filter_results(spark, ["x://spam/"], vocabulary=Vocabulary((), {}))[
            "x://spam/"
        ]["verdict"]
        == "allow"
    )
    with pytest.raises(ValueError, match="allow or block"):
        Rule.parse("deny example.net/")


def base_measures(doc):
    text = doc["text"] or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = brute_force.windows(words, 3)
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "doc_id": doc["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": num_repeated_words,
        "base_failed": len(words) < 50 or 2 * num_repeated_words > len(words),
    }


def test_quality_metrics_match_brute_force(spark, corpus):
    verdicts_df = queries.quality_verdicts(spark, corpus)
    assert_rows_equal(
        verdicts_df.select(verdicts_df.columns[:7]),
        list(map(base_measures, table(corpus, "documents"))),
    )
    assert verdicts_df.filter("kept AND base_failed").isEmpty()


def test_standard_policy_agrees_with_quality_labels(spark, sample_dir):
    labels = {
        label["doc_id"]: label["quality"] == 1 for label in table(sample_dir, "labels")
    }
    verdicts = collect_rows(
        queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    )
    matches = [
        row["kept"] == labels[row["doc_id"]]
        for row in verdicts
        if row["doc_id"] in labels
    ]
    assert sum(matches) >= 0.97 * len(matches)


def test_rules_have_distinct_bits_and_ablations_are_computed_from_ledger(
    spark, tmp_path
):
    words = split_words(random_text(0, 100))
    failing_text_by_rule = {
        "too_short": random_text(0, 49),
        "repeated_phrases": f"{random_text(0, 30)} {random_text(0, 30)}",
        "symbol_heavy": "# ".join(words),
        "shouting": " ".join(words).upper(),
        "few_letters": " ".join(f"{word} {index}" for index, word in enumerate(words)),
        "odd_word_length": " ".join(word * 9 for word in words),
        "repeated_line_text": "\n".join([" ".join(words), *["x" * 300] * 3]),
        "mostly_bullets": "\n".join(f"•{word}" for word in words),
        "trailing_ellipses": "...\n".join(words),
        "repeated_lines": f"{random_text(1, 40)}\nok\n{random_text(2, 40)}\nok\nok",
        "too_long": random_text(0, 100_001),
    }
    ledger_df = quality.write_ledger(
        make_documents_df(spark, [*failing_text_by_rule.values(), random_text(0, 50)]),
        str(tmp_path / "ledger"),
    )
    strict_failures = [
        row["failed_rules"]
        for row in collect_rows(
            quality.apply_policy(ledger_df, quality.STRICT).orderBy("doc_id")
        )
    ]
    assert list(failing_text_by_rule) == list(quality.RULES)
    assert [failed_rules[:1] for failed_rules in strict_failures] == [
        *([name] for name in failing_text_by_rule),
        [],
    ]
    for ablation in collect_rows(quality.compute_ablations(ledger_df)):
        policy_failures = [
            set(failed_rules) & set(quality.POLICIES[ablation["policy_version"]].rules)
            for failed_rules in strict_failures
        ]
        assert ablation["docs_kept"] == policy_failures.count(set())
        assert ablation["docs_failing"] == sum(
            ablation["rule"] in failed_rules for failed_rules in policy_failures
        )
        assert ablation["docs_regained"] == policy_failures.count({ablation["rule"]})


def test_ablations_are_zero_for_empty_corpus(spark, empty_corpus):
    assert {
        row["words_regained"]
        for row in collect_rows(queries.quality_ablations(spark, empty_corpus))
    } == {0}


def test_rule_matches_host_with_one_million_labels(spark):
    pages_df = spark.createDataFrame(
        [(f"http://{'a.' * 1_000_000}example.net/en/",)], "url string"
    )
    verdicts_df = classify_urls(pages_df, map(Rule.parse, queries.URL_RULES))
    assert collect_rows(verdicts_df.select("rule", "verdict")) == [
        {"rule": "example.net/en/", "verdict": "allow"}
    ]
