"""URL filtering with glob rules, matched by one bit-parallel automaton.

Every rule becomes a run of bits in one wide mask (as many machine words as the rules need).
A URL is read once, character by character, and each step advances all rules together
(Shift-And), so the cost of a URL does not depend on the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

ALLOW, BLOCK = "allow", "block"
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@dataclass(frozen=True)
class UrlRule:
    """Applies ``verdict`` to ``host`` and its subdomains where the path starts with ``path``.

    ``*`` stands for any run of characters: within the host it stops at the first slash.
    """

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path of a URL: the host follows the first ``://`` and has A-Z lower-cased;
    the path ends before ``?`` or ``#``. Both are empty for NULL or text without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    for mark in "?#":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


class RuleAutomaton:
    """All rules as one Shift-And automaton over the canonical text ``.host/path``.

    Rules are laid out from the longest to the shortest (in list order when equal), so the
    lowest accepting bit names the rule that wins.
    """

    def __init__(self, rules: Sequence[UrlRule]):
        self.rules = sorted(rules, key=lambda r: -len(r.text))
        self.accept: dict[int, UrlRule] = {}
        self.symbols: dict[str, int] = {}
        self.starts = self.host_loops = self.path_loops = self.final = 0
        bit = 0
        for rule in self.rules:
            self.starts |= 1 << bit
            in_path = False
            for c in "." + rule.text:
                if c == "*":
                    if in_path:
                        self.path_loops |= 1 << (bit - 1)
                    self.host_loops |= 1 << (bit - 1)
                    continue
                in_path = in_path or c == "/"
                self.symbols[c] = self.symbols.get(c, 0) | 1 << bit
                bit += 1
            self.final |= 1 << (bit - 1)
            self.accept[bit - 1] = rule

    def match(self, host: str, path: str) -> UrlRule | None:
        """The longest rule that fits, or None."""
        symbols, starts, carry = self.symbols, self.starts, ~self.starts
        state = hits = 0
        # A subdomain may precede a rule's host, so rules can start at every host character.
        for c in "." + host:
            state = (((state << 1) & carry | starts) & symbols.get(c, 0)) | (state & self.host_loops)
        # A rule without a path is complete only where the host ends.
        hits |= state & self.final
        for c in path:
            state = ((state << 1) & carry & symbols.get(c, 0)) | (state & self.path_loops)
            if not state:
                break
            hits |= state & self.final
        return self.accept[(hits & -hits).bit_length() - 1] if hits else None


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], id_col: str = "page_id",
               url_col: str = "url", default: str = ALLOW) -> DataFrame:
    """One row per input row: id, host, path, the winning rule's text and the verdict.

    URLs that no rule fits get ``default`` and a NULL rule; so do NULL, empty and malformed
    URLs. Repeated rows are judged separately, and other input columns are not read.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = RuleAutomaton(rules)
        for batch in batches:
            parts = [split_url(u) for u in batch.column(1).to_pylist()]
            won = [automaton.match(h, p) for h, p in parts]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([h for h, _ in parts], pa.string()),
                pa.array([p for _, p in parts], pa.string()),
                pa.array([r and r.text for r in won], pa.string()),
                pa.array([r.verdict if r else default for r in won], pa.string()),
            ], names=[id_col, "host", "path", "rule", "verdict"])

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, url_col).mapInArrow(
        judge, f"`{id_col}` {kind}, host string, path string, rule string, verdict string")
