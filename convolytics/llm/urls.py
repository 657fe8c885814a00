"""URL allowlists and blocklists, matched with a trie of reversed host labels and path segments.

A rule consists of a host and a path. It matches that host and all its subdomains when its path is a
string prefix of the URL's path: ``example.org/en/1`` matches ``www.example.org/en/12.html``.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convolytics.errors import InputError
from convolytics.functions.evaluation import with_pushdown_barrier
from convolytics.operators.joins import lookup_join, estimate_row_weight
from convolytics.sources.tables import create_literal_df
from convolytics.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
# About 100,000 rules, whose trie uses roughly 100 MB in each Python worker.
MAX_TRIE_BYTES = 2 << 20

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Matches the credentials, trailing dot and port that may surround a hostname.
_HOST_STRIP_PATTERN = r"(?s)\A.*@|\.?(:[0-9]*)?\z"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)
_MATCH_DDL = "struct<length: int, host_length: int, verdict: string, rule: string>"
_ROOT = 0

# A matching rule, with the fields of ``_MATCH_ARROW_TYPE``. The largest tuple takes precedence.
Match = tuple[int, int, str, str]


class RuleTrie(NamedTuple):
    """Trie with integer node ids, keyed by reversed host labels and then by full path segments.

    The text after a rule's last slash may be only a prefix of a segment. These endings are indexed
    by node and length, so matching takes one lookup per length regardless of the number of rules.
    """

    labels: dict[tuple[int, str], int]
    segments: dict[tuple[int, str], int]
    endings: dict[int, dict[int, dict[str, Match]]]

    @classmethod
    def of(cls, rules: Iterable[tuple[str, str, str]]) -> "RuleTrie":
        """Build a trie from (host, path, verdict) rules, which must be unique by host and path."""
        trie = cls({}, {}, {})
        for host, path, verdict in rules:
            *dir_segments, ending = path.split("/")
            node = _ROOT
            for edges, tokens in (trie.labels, _labels(host)), (
                trie.segments,
                dir_segments,
            ):
                for token in tokens:
                    node = edges.setdefault(
                        (node, token), len(trie.labels) + len(trie.segments) + 1
                    )
            match = len(host + path), len(host), verdict, host + path
            trie.endings.setdefault(node, {}).setdefault(len(ending), {})[
                ending
            ] = match
        return trie

    def longest_match(self, host: str, path: str) -> Match | None:
        """Return the matching rule with the highest precedence, or None if no rule matches."""
        segments = path.split("/")
        matches = (
            endings[segment[:length]]
            for domain_node in _walk_trie(self.labels, _ROOT, _labels(host))
            for path_node, segment in zip(
                _walk_trie(self.segments, domain_node, segments), segments
            )
            for length, endings in self.endings.get(path_node, {}).items()
            if segment[:length] in endings
        )
        return max(matches, default=None)


def _labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


def _walk_trie(
    edges: dict[tuple[int, str], int], node: int, tokens: Iterable[str]
) -> Iterator[int]:
    """Yield ``node`` and its descendants along ``tokens``, stopping at the first missing edge."""
    yield node
    for token in tokens:
        if (node := edges.get((node, token))) is None:
            return
        yield node


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def build_rule_table(
    spark: SparkSession, allowlist: Iterable[str], blocklist: Iterable[str]
) -> DataFrame:
    """Build a rules DataFrame from two small lists of entries such as ``example.org/es/``."""
    rows = [
        (host, slash + rest, verdict)
        for verdict, entries in {ALLOW: allowlist, BLOCK: blocklist}.items()
        for host, slash, rest in (entry.partition("/") for entry in entries)
    ]
    return create_literal_df(spark, rows, "host string, path string, verdict string")


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    non_null = rules.select("host", "path", "verdict").dropna(
        subset=["host", "verdict"]
    )
    if not non_null.filter(~F.col("verdict").isin(ALLOW, BLOCK)).isEmpty():
        raise InputError(f"A rule's verdict must be {ALLOW} or {BLOCK}")
    normalized = non_null.fillna({"path": ""}).withColumn(
        "host", _ascii_lower(F.col("host"))
    )
    return materialize(
        normalized.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    )


def _match_in_trie(urls: DataFrame, rules: DataFrame) -> DataFrame:
    broadcast_trie = urls.sparkSession.sparkContext.broadcast(
        tuple(RuleTrie.of(rules.collect()))
    )

    @F.arrow_udf(_MATCH_DDL)
    def match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        trie = RuleTrie(*broadcast_trie.value)
        return pa.array(
            map(trie.longest_match, hosts.to_pylist(), paths.to_pylist()),
            _MATCH_ARROW_TYPE,
        )

    return urls.withColumn("match", with_pushdown_barrier(match("host", "path")))


def _match_by_joins(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Match rules using joins instead of a trie: look up the rule path lengths for each domain
    suffix of a URL, then join on the URL's path prefix of each length."""
    rules, rule_weight = rules.toDF("domain", "prefix", "verdict"), estimate_row_weight(
        rules
    )
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    depths = F.sequence(F.lit(0), F.size(F.split("host", r"\.")))
    domains = F.transform(
        depths,
        lambda depth: F.call_function("substring_index", "host", F.lit("."), -depth),
    )
    candidates = (
        urls.select("host", "path").distinct().withColumn("domain", F.explode(domains))
    )
    prefixes = F.transform("lengths", lambda length: F.left("path", length))
    candidates = lookup_join(
        candidates, materialize(prefix_lengths), ["domain"], weight=4 * rule_weight
    )
    candidates = materialize(
        candidates.withColumn("prefix", F.explode(prefixes)).drop("lengths")
    )

    rule = F.concat("domain", "prefix")
    match = F.struct(F.length(rule), F.length("domain"), "verdict", rule).cast(
        _MATCH_DDL
    )
    matches = lookup_join(candidates, rules, ["domain", "prefix"], weight=rule_weight)
    best_matches = materialize(
        matches.groupBy("host", "path").agg(F.max(match).alias("match"))
    )
    return lookup_join(
        urls, best_matches, ["host", "path"], "left", estimate_row_weight(best_matches)
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    bare_hosts: bool = True,
    max_trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Return each page's ``host``, ``path``, matched ``rule`` and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. The longest matching rule wins,
    ties go to the longer host, and a rule on both lists blocks. If no rule matches, ``rule`` is null
    and the verdict is ``default``. Hosts are case-insensitive for A-Z; paths are case-sensitive.
    With ``bare_hosts``, credentials, the port and a trailing dot are stripped before matching.

    A URL that is null or lacks ``://`` has an empty host and path. A rule with an empty host matches
    every host, a rule with a null path matches every path, and a rule with a null host or verdict
    is ignored. Rows are evaluated independently, so duplicates and null ``page_id`` values are
    preserved and empty input gives empty output. URLs are never truncated. Other columns are ignored.

    If the rules total at most ``max_trie_bytes``, the trie is broadcast and pages are not shuffled.
    Larger rule sets are never collected to one machine; joins produce the same results instead.
    """
    if default not in (ALLOW, BLOCK):
        raise InputError(f"The default verdict must be {ALLOW} or {BLOCK}")
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    if bare_hosts:
        host = F.regexp_replace(host, _HOST_STRIP_PATTERN, "")
    urls = pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))

    rules = _deduplicate_rules(rules)
    (rule_bytes,) = rules.agg(
        F.zeroifnull(F.sum(F.octet_length(F.concat("host", "path")) + 1))
    ).first()
    matched = (_match_in_trie if rule_bytes <= max_trie_bytes else _match_by_joins)(
        urls, rules
    )
    verdict = F.coalesce("match.verdict", F.lit(default)).alias("verdict")
    return matched.select("page_id", "host", "path", "match.rule", verdict)
