"""URL filters: host rules first, then a weighted vocabulary of terms.

A rule names a host and the start of a path, such as ``example.net/en/``, and
holds for the host and all its subdomains. The longest rule that fits decides.
Where none fits, an Aho-Corasick automaton looks for terms that stand alone
(no letter or digit beside them) in host and path. One strict term rejects a
URL; soft terms reject it when several different ones occur. Words with a harmless
meaning, such as slots, are strict only as part of a longer term.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that name unwanted sites and hardly anything else.
UNWANTED_WORDS = (
    "bangbros", "blackjack", "brazzers", "camgirl", "camgirls", "camsex", "casino", "cialis", "deepfakes",
    "gangbang", "hentai", "hotwife", "kamagra", "levitra", "milf", "milfs", "onlyfans", "pokies",
    "porn", "porno", "pornhub", "pornstar", "pornstars", "sexcam", "sexcams", "sexshop", "sportsbook",
    "sportsbooks", "swingers", "tramadol", "upskirt", "viagra", "warez", "xhamster", "xnxx", "xvideos", "xxx",
)
#: Harmless words that name unwanted sites when one of the first list stands before one of
#: the second, joined, with a hyphen or with an underscore.
UNWANTED_PAIRS = (
    (("free", "live", "hot", "teen", "amateur"), ("sex", "nudes", "cams", "escorts", "webcams")),
    (("adult", "sex"), ("cams", "chat", "dating", "movies", "shop", "toys", "tube", "videos")),
    (("online", "free", "best", "real-money"), ("slots", "poker", "roulette", "bingo", "betting", "gambling")),
    (("payday", "instant", "no-credit-check"), ("loan", "loans", "cash")),
    (("cheap", "buy", "order"), ("pills", "meds", "followers", "likes", "essays", "backlinks")),
    (("bitcoin", "crypto"), ("doubler", "giveaway")),
    (("replica", "fake"), ("watches", "rolex", "handbags", "passport", "diploma")),
    (("weight-loss", "diet"), ("pills", "miracle")),
    (("keygen", "crack", "serial"), ("download", "full-version")),
)
STRICT_TERMS = (
    *UNWANTED_WORDS,
    *(
        first + between + second
        for firsts, seconds in UNWANTED_PAIRS
        for first in firsts
        for second in seconds
        for between in ("", "-", "_")
    ),
)  # one of them is enough
SOFT_TERMS = (
    "ads", "adserver", "banner", "bet", "bets", "betting", "bonus", "cheap", "clickbait", "crack", "cracked", "escort",
    "escorts", "free", "gambling", "hookup", "hookups", "jackpot", "keygen", "loans", "nude", "nudes", "pills", "poker",
    "popup", "popunder", "promo", "replica", "roulette", "singles", "slots", "spam", "torrent", "torrents", "win", "winner",
)  # terms that are harmless alone
SOFT_LIMIT = 2
VERDICT_TYPE = "struct<host: string, path: string, rule: string, verdict: string>"


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    for end in "?#":
        rest = rest.partition(end)[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path if mark else ""


def automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    terms = ahocorasick.Automaton()
    for term in soft:
        terms.add_word(term, (term, False))
    for term in strict:
        terms.add_word(term, (term, True))
    terms.make_automaton()
    return terms


def is_rejected(address: str, terms: ahocorasick.Automaton, soft_limit: int) -> bool:
    found = set()
    for end, (term, is_strict) in terms.iter(address) if len(terms) else ():
        start = end - len(term)
        alone = not (start >= 0 and address[start].isalnum()) and not address[end + 1 : end + 2].isalnum()
        if alone and is_strict:
            return True
        if alone:
            found.add(term)
    return len(found) >= soft_limit


def fitting_rule(host: str, path: str, rules: dict[str, dict[str, str]]) -> str | None:
    """The longest rule for the host or a parent domain whose path starts the path."""
    best = None
    labels = host.split(".")
    for start in range(len(labels)):
        domain = ".".join(labels[start:])
        for prefix in rules.get(domain, ()):
            if path.startswith(prefix) and len(domain + prefix) > len(best or ""):
                best = domain + prefix
    return best


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str],
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to
    rows with a ``url``.

    ``rules`` maps a rule to its verdict. A url that is null, empty or without
    ``://`` has an empty host and path, fits no rule and is allowed.
    """
    by_host: dict[str, dict[str, str]] = {}
    for rule, verdict in rules.items():
        host, slash, path = rule.partition("/")
        by_host.setdefault(host.lower(), {})[slash + path] = verdict

    def verdict_of(url: str | None, terms: ahocorasick.Automaton) -> tuple[str, str, str | None, str]:
        host, path = split_url(url)
        rule = fitting_rule(host, path, by_host) if host else None
        if rule is not None:
            domain, slash, prefix = rule.partition("/")
            return host, path, rule, by_host[domain][slash + prefix]
        rejected = is_rejected((host + path).lower(), terms, soft_limit)
        return host, path, None, "block" if rejected else "allow"

    added = ["host", "path", "rule", "verdict"]

    @F.pandas_udf(VERDICT_TYPE)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        terms = automaton(strict, soft)
        for urls in batches:
            yield pd.DataFrame([verdict_of(url, terms) for url in urls], columns=added)

    judged = pages.drop(*added).withColumn("_judged", judge.asNondeterministic()("url"))
    return judged.select("*", *(F.col("_judged")[name].alias(name) for name in added)).drop("_judged")
