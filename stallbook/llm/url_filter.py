"""URL allowlist and blocklist matching, using a broadcast trie of reversed host labels and path segments."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# The trie has a few nodes per rule, so this limit bounds the broadcast size.
MAX_RULE_CHARACTERS = 64_000_000

# Sentinel trie keys that cannot collide with a host label or path segment.
_PATHS, _ENDINGS = 0, 1


def classify_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = ALLOW
) -> DataFrame:
    """Add the `host`, `path`, matching `rule` and `verdict` columns for each `url`.

    `rules` are (verdict, pattern) pairs, such as ("block", "example.org/ads/"). A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest matching pattern takes precedence. Ties go to
    the longer host, and "block" overrides "allow" for identical patterns. If no rule matches, `rule` is null and the
    verdict is `default`.

    The host extends from the first "://" to the next "/", "?" or "#", with A-Z lowercased. The path extends from there
    to "?" or "#". Both are empty if the URL is null or has no "://". Rows are classified independently. Existing
    columns are preserved unless they share a name with one of the four output columns.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"unknown verdict {default!r}")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))
    result_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})

    @F.arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = (
            find_longest_match(trie.value, *url)
            for url in zip(hosts.to_pylist(), paths.to_pylist())
        )
        return pa.array([match or (None, default) for match in matches], result_type)

    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed_df = pages.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )
    best_match = match_rules("host", "path")
    return parsed_df.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """Build a nested-dict trie keyed by reversed host labels, complete path segments, then the last segment prefix."""
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    root: dict = {}
    total_chars = 0
    for verdict, pattern in rules:
        host, slash, path = pattern.partition("/")
        total_chars += len(pattern)
        if verdict not in (ALLOW, BLOCK) or not host:
            raise ValueError(f"not a rule: {verdict!r} {pattern!r}")
        if total_chars > MAX_RULE_CHARACTERS:
            raise ValueError(
                f"the rules have more than {MAX_RULE_CHARACTERS} characters"
            )
        host = host.translate(lowercase_table)
        path = slash + path
        *segments, last_segment = path.split("/")
        node = root
        for key in (
            *reversed(host.split(".")),
            _PATHS,
            *segments,
            _ENDINGS,
            len(last_segment),
        ):
            node = node.setdefault(key, {})
        if last_segment not in node or verdict == BLOCK:
            node[last_segment] = (host + path, verdict)
    return root


def find_longest_match(trie: Mapping, host: str, path: str) -> tuple[str, str] | None:
    """Return the (pattern, verdict) of the longest rule matching the URL, or None if no rule matches."""
    best_match = None
    node = trie
    for label in reversed(host.split(".")):
        if (node := node.get(label)) is None:
            break
        for rule in _iter_path_rules(node.get(_PATHS), path):
            if best_match is None or len(rule[0]) >= len(best_match[0]):
                best_match = rule
    return best_match


def _iter_path_rules(node: Mapping | None, path: str) -> Iterator[tuple[str, str]]:
    for segment in path.split("/"):
        if node is None:
            return
        for length, rules_by_prefix in node.get(_ENDINGS, {}).items():
            if rule := rules_by_prefix.get(segment[:length]):
                yield rule
        node = node.get(segment)
