"""URL filter: site rules and wildcard patterns indexed by their rarest literal token.

A *site rule* such as ``example.org/es/`` fits the host ``example.org`` and
its subdomains where the path starts with ``/es/``; the longest fitting rule
decides.  Where none fits, a url is blocked if a *word pattern* fits its host
and allowed otherwise.

Every rule has literal tokens that a url must contain for the rule to fit.
The rule is filed under the one that is rarest in the urls to judge.  A url's
own tokens then fetch the few rules worth trying, and only those run their
regular expression, so the cost per url does not grow with the rule list.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.sources.tables import read_table

TOKEN = re.compile(r"[0-9A-Za-z]+")
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class SiteRule:
    """``verdict`` for urls under ``site`` (host, slash, path prefix)."""

    site: str
    verdict: str

    @property
    def regex(self) -> str:
        return r"(?s)\A(?:[^/]*\.)?" + re.escape(self.site)

    @property
    def tokens(self) -> list[str]:
        # the last token may go on in the url unless the rule closes it
        return [m[0] for m in TOKEN.finditer(self.site) if m.end() < len(self.site)]


@dataclass(frozen=True)
class HostWord:
    """Blocks hosts that hold ``word`` between separators."""

    word: str
    verdict: str = "block"

    @property
    def regex(self) -> str:
        return rf"(?s)\A(?:[^/]*[^0-9a-z/])?{re.escape(self.word)}(?![0-9a-z])[^/]*(?:/|\Z)"

    @property
    def tokens(self) -> list[str]:
        return TOKEN.findall(self.word)


SITE_RULES = (
    SiteRule("org/", "allow"),
    SiteRule("example.org/es/", "block"),
    SiteRule("example.org/en/1", "block"),
    SiteRule("com/fr/", "allow"),
    SiteRule("com/de/", "block"),
)

# host words of link farms, drug shops, gambling and adult sites
HOST_WORDS = tuple(
    HostWord(w)
    for w in ("adult", "bet", "casino", "pills", "porn", "sex", "spam", "viagra", "warez", "xxx")
)


class RuleIndex:
    """Rules filed under their rarest token; ``judge`` tries only those a url's tokens fetch."""

    def __init__(self, rules: Sequence[SiteRule | HostWord], counts: dict[str, int]):
        self.by_token: dict[str, list] = defaultdict(list)
        self.always: list = []
        for rule in rules:
            entry = (rule, re.compile(rule.regex))
            if rule.tokens:
                rarest = min(rule.tokens, key=lambda t: (counts.get(t, 0), t))
                self.by_token[rarest].append(entry)
            else:
                self.always.append(entry)

    def judge(self, host: str, path: str) -> tuple[str | None, str, str | None]:
        """(site rule or None, verdict, host word or None)."""
        address = host + path
        fetched = [e for t in set(TOKEN.findall(address)) for e in self.by_token.get(t, ())]
        fits = [rule for rule, regex in [*self.always, *fetched] if regex.match(address)]
        sites = [r for r in fits if isinstance(r, SiteRule)]
        if sites:
            best = min(sites, key=lambda r: (-len(r.site), r.site, r.verdict))
            return best.site, best.verdict, None
        words = sorted(r.word for r in fits)
        return (None, "block", words[0]) if words else (None, "allow", None)


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#``; A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """Text between the host and the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def token_counts(addresses: DataFrame, rules: Sequence[SiteRule | HostWord]) -> dict[str, int]:
    """How often each token of the rules occurs in the column ``address``."""
    wanted = sorted({t for r in rules for t in r.tokens})
    tokens = F.explode(F.array_distinct(F.split("address", "[^0-9A-Za-z]+")))
    counted = (
        addresses.select(tokens.alias("token"))
        .where(F.col("token").isin(wanted))
        .groupBy("token")
        .count()
    )
    return {r["token"]: r["count"] for r in counted.collect()}


def filter_urls(
    pages: DataFrame,
    url: str = "url",
    site_rules: Sequence[SiteRule] = SITE_RULES,
    host_words: Sequence[HostWord] = HOST_WORDS,
) -> DataFrame:
    """All columns of ``pages`` as struct ``page`` plus host, path, rule, verdict and host_word.

    One row per input row, repeated rows included.  A NULL url or one without
    ``://`` has an empty host and path, which no rule fits, and is allowed.
    The rule lists travel to every task, so their size bounds a task's memory.
    """
    rules = [*site_rules, *host_words]
    split = pages.select(
        F.struct("*").alias("page"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")
    )
    index = RuleIndex(rules, token_counts(split.select(F.concat("host", "path").alias("address")), rules))

    @F.pandas_udf("rule string, verdict string, host_word string")
    def judged(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            yield pd.DataFrame(
                [index.judge(h, p) for h, p in zip(hosts, paths)],
                columns=["rule", "verdict", "host_word"],
                dtype=object,
            )

    return split.withColumn("judged", judged("host", "path")).select("page", "host", "path", "judged.*")


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict for the url of every page: page_id, host, path, rule, verdict, host_word."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return filter_urls(pages).select("page.page_id", "host", "path", "rule", "verdict", "host_word")
