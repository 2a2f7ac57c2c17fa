"""URL allowlist and blocklist matching using a trie of reversed host labels and path segments."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.tasks import sanitize_text, with_computed_columns

ALLOW, BLOCK = "allow", "block"

# Limit the total length of all rules to bound the size of the broadcast trie.
MAX_RULE_CHARACTERS = 50_000_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HOST_CLEANUP_PATTERN = r"(?s)\A.*@|\.?(:[0-9]*)?\z"
_PATH_SEGMENT_PATTERN = re.compile(r"[^/]*/|[^/]+")
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True, slots=True)
class Rule:
    """Matches URLs on `host` or its subdomains whose path starts with `path`. Only the host is case-insensitive."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}."
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def precedence(self) -> tuple[int, int, bool]:
        """Return a sort key that prefers the longest rule, then the longest host, then block over allow."""
        return len(self.name), len(self.host), self.verdict == BLOCK


@dataclass(slots=True)
class _TrieNode:
    """Trie node with children keyed by host label or path segment. Segments keep a trailing slash to avoid collisions.

    `rules` is keyed by the part of each rule's path after the last slash.
    """

    children: dict[str, _TrieNode] = field(default_factory=dict)
    rules: dict[str, Rule] = field(default_factory=dict)
    longest_tail: int = -1


class RuleTrie:
    """Index of URL rules. Lookup time depends on the URL's length, not on the number of rules."""

    def __init__(self, rules: Iterable[Rule]):
        self._root = _TrieNode()
        total_chars = 0
        for rule in rules:
            total_chars += len(rule.name)
            if total_chars > MAX_RULE_CHARACTERS:
                raise ValueError(
                    f"The rules have more than {MAX_RULE_CHARACTERS} characters."
                )
            self._add(rule)

    def match(self, host: str, path: str) -> Rule | None:
        """Return the highest-precedence matching rule, or None. `host` must be lowercase."""
        matches = (
            rule
            for host_node in self._sites(host)
            for rule in _iter_matching_rules(host_node, path)
        )
        return max(matches, key=Rule.precedence, default=None)

    def _add(self, rule: Rule) -> None:
        *segments, tail = rule.path.split("/")
        node = self._root
        for edge in (
            *reversed(rule.host.translate(_TO_LOWER).split(".")),
            *(f"{segment}/" for segment in segments),
        ):
            node = node.children.setdefault(edge, _TrieNode())
        node.rules[tail] = max(node.rules.get(tail, rule), rule, key=Rule.precedence)
        node.longest_tail = max(node.longest_tail, len(tail))

    def _sites(self, host: str) -> Iterator[_TrieNode]:
        node = self._root
        for label in reversed(host.split(".")):
            if (node := node.children.get(label)) is None:
                return
            yield node


def _iter_matching_rules(node: _TrieNode, path: str) -> Iterator[Rule]:
    for segment in (*_PATH_SEGMENT_PATTERN.findall(path), ""):
        prefixes = (
            segment[:length]
            for length in range(min(node.longest_tail, len(segment)) + 1)
        )
        yield from (node.rules[prefix] for prefix in prefixes if prefix in node.rules)
        if not segment.endswith("/") or (node := node.children.get(segment)) is None:
            return


def apply_url_rules(
    pages_df: DataFrame,
    rules: Iterable[Rule],
    *,
    default: str = ALLOW,
    bare_hosts: bool = False,
    url_col: str = "url",
) -> DataFrame:
    """Add or replace the `host`, `path`, `rule` (name of the best matching rule) and `verdict` columns.

    The host extends from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased. The
    path extends from there to the next `?` or `#`. Both are empty if the URL is null or has no `://`.
    `bare_hosts` strips the userinfo, port and trailing dot from the host so they cannot bypass a rule.
    If no rule matches, `rule` is null and the verdict is `default`. Rows are evaluated independently,
    with no deduplication or URL length limit. Empty input produces empty output.
    """
    broadcast_trie = pages_df.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def evaluate_rules(hosts: pa.Array, paths: pa.Array) -> tuple:
        matched_rules = list(
            map(broadcast_trie.value.match, hosts.to_pylist(), paths.to_pylist())
        )
        rule_names = [rule.name if rule else None for rule in matched_rules]
        return (
            hosts,
            paths,
            rule_names,
            [rule.verdict if rule else default for rule in matched_rules],
        )

    host, path = (
        F.regexp_extract(sanitize_text(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    if bare_hosts:
        host = F.regexp_replace(host, _HOST_CLEANUP_PATTERN, "")
    return with_computed_columns(
        pages_df,
        [host, path],
        evaluate_rules,
        "host string, path string, rule string, verdict string",
    )
