"""URL filtering: explicit host and path rules first, then a weighted vocabulary matched by Aho-Corasick.

The caller supplies the rules and vocabulary, which are sent in a single broadcast. No shuffle is required.
"""

import string
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinloom.llm.columns import map_text_batches, with_struct_fields

# Terms where a single match flags an adult, gambling, drug-spam or piracy site.
STRICT_TERMS = (
    *("porn", "porno", "xxx", "hentai", "camgirl", "camgirls", "sexcam", "sex-cam"),
    *("online-casino", "onlinecasino", "sportsbook", "no-deposit-bonus"),
    *("buy-viagra", "buy-cialis", "no-prescription"),
    *("warez", "keygen"),
)

# Terms that legitimate sites also use, weighted by how strongly they indicate the categories above, scams or trackers.
SOFT_TERMS = {
    **dict.fromkeys(
        (
            "casino",
            "bet",
            "bets",
            "betting",
            "poker",
            "slots",
            "roulette",
            "jackpot",
            "gambling",
        ),
        1.5,
    ),
    **dict.fromkeys(
        (
            "viagra",
            "cialis",
            "pills",
            "steroids",
            "payday",
            "replica",
            "torrent",
            "crack",
        ),
        1.5,
    ),
    **dict.fromkeys(
        ("sex", "nude", "nudes", "erotic", "escort", "escorts", "fetish"), 1.5
    ),
    **dict.fromkeys(
        ("adult", "webcam", "dating", "pharmacy", "loans", "lottery", "spins", "prize"),
        1.0,
    ),
    **dict.fromkeys(
        (
            "ads",
            "adserver",
            "banner",
            "popup",
            "affiliate",
            "click",
            "track",
            "tracker",
        ),
        1.0,
    ),
    **dict.fromkeys(
        ("free", "cheap", "win", "bonus", "cash", "discount", "buy", "hot"), 0.5
    ),
}

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
VERDICT_SCHEMA = "rule string, strict_terms array<string>, soft_terms array<string>, soft_weight double, verdict string"


class Rule(NamedTuple):
    """An allow or block rule for the ``path`` prefix on ``host`` and all of its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @classmethod
    def parse(cls, line: str) -> "Rule":
        """A rule from text like ``allow example.net/en/``."""
        verdict, target = line.split()
        if verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block: {line}")
        host, slash, path = target.partition("/")
        return cls(verdict, host.lower(), slash + path)


@dataclass(frozen=True)
class Vocabulary:
    """Blocklist terms and thresholds.

    A URL is blocked if it has any strict term, or at least ``min_soft_terms`` distinct soft terms with a total
    weight of at least ``min_soft_weight``.
    """

    strict: Iterable[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0

    def automaton(self) -> ahocorasick.Automaton:
        """Build an automaton that stores each term with its weight, or None for strict terms."""
        automaton = ahocorasick.Automaton()
        for term, weight in {**self.soft, **dict.fromkeys(self.strict)}.items():
            automaton.add_word(term.lower(), (term.lower(), weight))
        automaton.make_automaton()
        return automaton


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    host = F.translate(
        F.regexp_extract(url, HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return F.coalesce(host, F.lit(""))


def url_path(url: Column | str) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if absent."""
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def _match_terms(url: str, automaton: ahocorasick.Automaton) -> dict[str, float | None]:
    """Find terms in a URL that have no adjacent letter, avoiding false positives such as "essex" and "alphabet"."""
    text = f" {unquote(url).lower()} "
    return {
        term: weight
        for end_index, (term, weight) in (
            automaton.iter(text) if len(automaton) else ()
        )
        if not text[end_index - len(term)].isalpha()
        and not text[end_index + 1].isalpha()
    }


def _domain_suffixes(host: str, max_labels: int) -> list[str]:
    """Return the host and its parent domains, limited to those with at most ``max_labels`` labels."""
    labels = host.rsplit(".", max_labels)[-max_labels:] if host else []
    return [".".join(labels[start:]) for start in range(len(labels))]


def _match_longest_rule(
    domains: list[str], path: str, by_host: Mapping[str, list[tuple]]
) -> tuple[str | None, str | None]:
    """Return the name and verdict of the longest matching rule. Block rules take precedence on ties."""
    matches = [
        rule
        for domain in domains
        for prefix, *rule in by_host.get(domain, ())
        if path.startswith(prefix)
    ]
    name, verdict = max(
        matches,
        key=lambda rule: (len(rule[0]), rule[1] == "block", rule[0]),
        default=(None, None),
    )
    return name, verdict


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule] = (),
    vocabulary: Vocabulary = Vocabulary(),
    url: str = "url",
) -> DataFrame:
    """Add each row's ``verdict``, allow or block: that of the longest fitting ``rule``, else the vocabulary's.

    Also adds ``host``, ``path``, the sorted ``strict_terms`` and ``soft_terms`` of the whole percent-decoded URL
    and their ``soft_weight``, replacing columns of those names. A null URL, or one without ``://``, has an empty
    host and path, so no rule fits it. Rows are judged one by one, repeated ones alike.
    """
    rules_by_host = defaultdict(list)
    for rule in rules:
        rules_by_host[rule.host].append(
            (rule.path, rule.host + rule.path, rule.verdict)
        )
    matchers_bc = pages.sparkSession.sparkContext.broadcast(
        (dict(rules_by_host), vocabulary.automaton())
    )
    min_terms = vocabulary.min_soft_terms
    min_weight = vocabulary.min_soft_weight
    max_labels = 1 + max((host.count(".") for host in rules_by_host), default=0)

    def classify_row(raw_url: bytes, host: str, path: str) -> dict:
        by_host, automaton = matchers_bc.value
        terms = _match_terms(raw_url.decode(errors="replace"), automaton)
        strict = sorted(term for term, weight in terms.items() if weight is None)
        soft = sorted(terms.keys() - strict)
        weight = float(sum(terms[term] for term in soft))
        rule, verdict = _match_longest_rule(
            _domain_suffixes(host, max_labels), path, by_host
        )
        verdict = verdict or (
            "block"
            if strict or len(soft) >= min_terms and weight >= min_weight
            else "allow"
        )
        return {
            "rule": rule,
            "strict_terms": strict,
            "soft_terms": soft,
            "soft_weight": weight,
            "verdict": verdict,
        }

    def classify_batch(
        raw_urls: list[bytes], hosts: pa.Array, paths: pa.Array
    ) -> pa.StructArray:
        return pa.array(
            map(classify_row, raw_urls, hosts.to_pylist(), paths.to_pylist())
        )

    parsed = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    return with_struct_fields(
        parsed, map_text_batches(classify_batch, VERDICT_SCHEMA, url, "host", "path")
    )
