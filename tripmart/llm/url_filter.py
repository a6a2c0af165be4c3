"""Judging web pages by their address: rules for hosts and paths first, then a weighted vocabulary.

A rule names a host and the start of a path. It fits the host itself and all
its subdomains; of several that fit, the longest one decides. Addresses
without a rule are searched for the terms of the vocabulary with an
Aho-Corasick automaton, which finds all terms in one pass. A term counts only
as a whole word: no letter or digit may touch it. One strict term rejects an
address, and so do several different soft terms.

Defined results: a null address, or one without "://", has an empty host and
path, so no rule fits it; its text is searched like any other, and an address
without terms is allowed. Repeated rows are judged alike, an empty table gives
an empty table, and addresses of any length are searched whole. The added
column replaces an input column of the same name.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words that alone mark an address as unfit for a training corpus: pornography, gambling, pirated software, drugs.
STRICT_TERMS = (
    "porn", "porno", "pornos", "pornography", "xxx", "xnxx", "hentai", "milf", "camgirl", "camgirls", "sexcam", "sexcams",
    "escorts", "blowjob", "gangbang", "casino", "casinos", "kasino", "sportsbook", "pokerstars", "warez", "keygen", "viagra",
    "cialis", "payday-loans",
)
# Words that occur in harmless addresses too, so that only several of them count.
SOFT_TERMS = (
    "adult", "adults", "amateur", "babes", "bet", "bets", "betting", "bonus", "cams", "cheap", "crack", "cracked", "dating",
    "download", "erotic", "erotik", "escort", "free", "girls", "gratis", "gratuit", "hot", "jackpot", "live", "loan", "loans",
    "naked", "nude", "nudes", "pharmacy", "pills", "poker", "sex", "sexe", "sexo", "sexy", "slots", "teen", "teens", "torrent",
    "webcam", "wetten", "win",
)
SOFT_LIMIT = 2

ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
JUDGEMENT = "host string, path string, rule string, terms array<string>, verdict string"


class Rule(NamedTuple):
    """What happens to addresses under a host whose path starts with `path`; verdict is allow or block."""

    verdict: str
    host: str
    path: str = "/"


def split_address(url: str | None) -> tuple[str, str]:
    """Host, with A-Z lower-cased, and path of an address; both empty if it has no "://"."""
    found = ADDRESS.search(url or "")
    return (found[1].translate(LOWER), found[2]) if found else ("", "")


class UrlJudge:
    """Rules by host and the automaton of the vocabulary; both must fit into the memory of each Python worker."""

    def __init__(self, rules: Iterable[Rule], strict: Sequence[str], soft: Sequence[str], soft_limit: int) -> None:
        self.soft_limit = soft_limit
        self.by_host: dict[str, list[Rule]] = {}
        for rule in rules:
            self.by_host.setdefault(rule.host.translate(LOWER), []).append(rule)
        self.words = ahocorasick.Automaton()
        for term, weight in [(t, 1) for t in soft] + [(t, soft_limit) for t in strict]:
            self.words.add_word(term, (term, weight))
        self.words.make_automaton()

    def rule(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits; of two equally long ones, that of the longer host."""
        labels = host.split(".")
        suffixes = (".".join(labels[i:]) for i in range(len(labels)))
        fitting = (r for s in suffixes for r in self.by_host.get(s, ()) if path.startswith(r.path))
        return max(fitting, key=lambda r: (len(r.host) + len(r.path), len(r.host)), default=None)

    def terms(self, url: str) -> dict[str, int]:
        """The different terms that stand in an address as whole words, with their weights."""
        text = unquote(url).lower()
        found = {}
        for end, (term, weight) in self.words.iter(text) if len(self.words) else ():
            around = text[max(end - len(term), 0) : end - len(term) + 1] + text[end + 1 : end + 2]
            if not any(map(str.isalnum, around)):
                found[term] = weight
        return found

    def judge(self, url: str | None) -> tuple[str, str, str | None, list[str], str]:
        host, path = split_address(url)
        rule = self.rule(host, path)
        if rule:
            return host, path, rule.host + rule.path, [], rule.verdict
        terms = self.terms(url or "")
        return host, path, None, sorted(terms), "block" if sum(terms.values()) >= self.soft_limit else "allow"


def judged(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
) -> DataFrame:
    """pages with a column `judged`: host, path, the rule that decided, the terms found and the verdict.

    Only the column url is sent to Python.
    """
    judge = None

    @F.pandas_udf(JUDGEMENT)
    def verdicts(urls: pd.Series) -> pd.DataFrame:
        nonlocal judge
        judge = judge or UrlJudge(rules, strict, soft, soft_limit)
        names = ["host", "path", "rule", "terms", "verdict"]
        return pd.DataFrame([judge.judge(u) for u in urls], columns=names)

    return pages.withColumn("judged", verdicts("url"))
