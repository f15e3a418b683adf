"""Allow and block rules for URLs, applied as a range join of sorted keys.

A rule names a host and a path prefix and holds for the host, all its subdomains and all paths
that start with the prefix. Written with its labels reversed (``com, example, www``), a host sorts
directly before its subdomains, so each rule covers one interval of the sorted keys. Rules and
URLs are sorted alike and swept together once, keeping a stack of the rule hosts whose interval
is open. URLs are sorted within the partitions they were read in: nothing is shuffled, and a host
with many pages is spread over as many tasks as its rows were. Rules are sent to every task in
blocks of a fixed size, one sweep each; the longest match over all blocks wins.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import read_table

RULES_PER_SWEEP = 200_000


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str  # starts with "/"

    @property
    def text(self) -> str:
        return self.host + self.path


# The rules of the page filter.
PAGE_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z in lower case.
    Empty for a null URL and for one without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty like the host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _key(host: str) -> tuple[str, ...]:
    return tuple(reversed(host.split(".")))


class _HostRules:
    """The path rules of one host. Sorted prefixes nest; each knows the prefix around it."""

    def __init__(self, key: tuple[str, ...], rules: Iterable[Rule]):
        self.key = key
        self.rules = sorted(rules, key=lambda r: r.path)
        self.paths = [r.path for r in self.rules]
        self.around: list[int] = []
        open_: list[int] = []
        for i, path in enumerate(self.paths):
            while open_ and not path.startswith(self.paths[open_[-1]]):
                open_.pop()
            self.around.append(open_[-1] if open_ else -1)
            open_.append(i)

    def longest(self, path: str) -> Rule | None:
        i = bisect_right(self.paths, path) - 1
        while i >= 0 and not path.startswith(self.paths[i]):
            i = self.around[i]
        return self.rules[i] if i >= 0 else None


class RuleSweep:
    """Finds the longest rule for each key of a sequence sorted by host."""

    def __init__(self, rules: Sequence[Rule]):
        by_host: dict[tuple[str, ...], list[Rule]] = {}
        for r in rules:
            by_host.setdefault(_key(r.host), []).append(r)
        self.hosts = [_HostRules(key, by_host[key]) for key in sorted(by_host)]
        self.following = 0
        self.open: list[_HostRules] = []

    def _close(self, key: tuple[str, ...]) -> None:
        while self.open and key[:len(self.open[-1].key)] != self.open[-1].key:
            self.open.pop()

    def longest(self, key: tuple[str, ...], path: str) -> Rule | None:
        while self.following < len(self.hosts) and self.hosts[self.following].key <= key:
            self._close(self.hosts[self.following].key)
            self.open.append(self.hosts[self.following])
            self.following += 1
        self._close(key)
        found = [r for host in self.open if (r := host.longest(path))]
        return max(found, key=lambda r: rank(r.text), default=None)


def rank(rule: str) -> tuple[int, int]:
    """Longer rules win, then those with the longer host."""
    return len(rule), rule.index("/")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null where none holds) and ``verdict``.

    The longest rule wins; of equally long ones, the one with the longer host. URLs without a
    rule, null URLs and texts that are no URL get ``default``. The four columns replace columns of
    the same names; every input row gives one row."""
    ordered = sorted({(r.host, r.path): r for r in rules}.values(), key=lambda r: (_key(r.host), r.path))
    blocks = [ordered[i:i + RULES_PER_SWEEP] for i in range(0, len(ordered), RULES_PER_SWEEP)]

    judged = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col)),
                                "rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    judged = judged.withColumn("_key", F.reverse(F.split("host", r"\."))).sortWithinPartitions("_key")
    for block in blocks:
        judged = judged.mapInArrow(_sweeper(block), judged.schema)
    return judged.drop("_key")


def _sweeper(block: Sequence[Rule]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sweep = RuleSweep(block)
        for batch in batches:
            keys, paths, rules, verdicts = (batch.column(c).to_pylist() for c in ("_key", "path", "rule", "verdict"))
            for i, (key, path) in enumerate(zip(keys, paths)):
                r = sweep.longest(tuple(key), path)
                if r and (rules[i] is None or rank(r.text) > rank(rules[i])):
                    rules[i], verdicts[i] = r.text, r.verdict
            new = {"rule": pa.array(rules, pa.string()), "verdict": pa.array(verdicts, pa.string())}
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in batch.schema.names], names=batch.schema.names)
    return run


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).drop("url")


# The same result in DuckDB, over a view named pages: the rules from longest to shortest.
PAGE_VERDICTS_SQL = r"""
WITH p AS (
  SELECT page_id,
         translate(regexp_extract(coalesce(url, ''), '(?s)^.*?://([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '(?s)^.*?://[^/?#]*([^?#]*)', 1) AS path
  FROM pages
), r AS (
  SELECT *, CASE
    WHEN ('.' || host) LIKE '%.www.example.com' AND starts_with(path, '/en/') THEN 'www.example.com/en/'
    WHEN ('.' || host) LIKE '%.example.com' AND starts_with(path, '/en/') THEN 'example.com/en/'
    WHEN ('.' || host) LIKE '%.net' AND starts_with(path, '/es/') THEN 'net/es/'
    WHEN ('.' || host) LIKE '%.net' AND starts_with(path, '/fr/') THEN 'net/fr/'
    WHEN ('.' || host) LIKE '%.com' AND starts_with(path, '/') THEN 'com/'
  END AS rule FROM p
)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('example.com/en/', 'net/es/', 'net/fr/') THEN 'block' ELSE 'allow' END AS verdict
FROM r
"""
