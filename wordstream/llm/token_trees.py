"""Token counts that follow edits without encoding whole texts again."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordstream.llm.common import text_or_empty

LEAF = 256
# Units whose counts are remembered, and the characters that such a unit has at most.
MEMO_UNITS, MEMO_CHARS = 1_000_000, 64
SPACE = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Pre-tokens of byte-level vocabularies may start with white space but never
#: go from another character into it, so a text can be cut there.
UNIT = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
IS_SPACE = re.compile(f"[{SPACE}]")
_counters: dict[str, "UnitCounter"] = {}


class UnitCounter:
    """Token counts of short units of text, remembered up to ``MEMO_UNITS``."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.memo: dict[str, int] = {}

    def counts(self, units: list[str]) -> list[int]:
        new = list(set(units).difference(self.memo))
        if len(self.memo) + len(new) > MEMO_UNITS:
            self.memo, new = {}, list(set(units))
        for unit, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.memo[unit] = len(found.ids)
        found = list(map(self.memo.__getitem__, units))
        for unit in new:
            if len(unit) > MEMO_CHARS:
                del self.memo[unit]
        return found


def counter(path: str) -> UnitCounter:
    """The counter of a tokenizer file, loaded once per Python process."""
    if path not in _counters:
        _counters[path] = UnitCounter(path)
    return _counters[path]


class TokenTree:
    """Characters and tokens of a text, summed over a binary tree of its parts.

    Node 1 is the root and node ``i`` has the children ``2i`` and ``2i + 1``.
    Leaves hold about ``LEAF`` characters, cut where tokens cannot cross.
    """

    def __init__(self, leaves: list[tuple[int, int]]):
        self.width = 1 << max(len(leaves) - 1, 0).bit_length()
        self.chars, self.tokens = [0] * 2 * self.width, [0] * 2 * self.width
        for i, (chars, tokens) in enumerate(leaves):
            self.chars[self.width + i], self.tokens[self.width + i] = chars, tokens
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    @classmethod
    def of(cls, text: str, count: UnitCounter) -> "TokenTree":
        return cls(leaves_of(text, count))

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def leaves(self) -> list[tuple[int, int]]:
        return [x for x in zip(self.chars[self.width:], self.tokens[self.width:]) if x[0]]

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` (the last one if beyond), and where it starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if at - start >= self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        """Set one leaf and the sums above it."""
        self.chars[leaf], self.tokens[leaf] = chars, tokens
        while leaf > 1:
            leaf //= 2
            self._sum(leaf)

    def edit(self, text: str, start: int, end: int, new: str, count: UnitCounter) -> tuple[str, int]:
        """Replace ``text[start:end]`` by ``new``; returns the text after it and
        how many characters were encoded again.

        Those are the touched leaves, and neighbours while the seam to them is
        no place where a text can be cut.
        """
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        after = text[:start] + new + text[end:]
        first, low = self.find(start)
        last, high = self.find(max(end - 1, start))
        high += self.chars[last]
        grown = len(after) - len(text)
        cut = lambda i: i in (0, len(after)) or bool(IS_SPACE.match(after, i) and not IS_SPACE.match(after, i - 1))
        while low > 0 and not cut(low):
            first, low = self.find(low - 1)
        while high < len(text) and not cut(high + grown):
            last, at = self.find(high)
            high = at + self.chars[last]
        region = after[low:high + grown]
        if len(region) > 2 * LEAF:
            # Cut into leaves of normal size, so that the next edit here touches few of them.
            held = list(zip(self.chars, self.tokens))
            kept = lambda a, b: [leaf for leaf in held[a:b] if leaf[0]]
            self.__init__(kept(self.width, first) + leaves_of(region, count) + kept(last + 1, 2 * self.width))
            return after, len(region)
        for leaf in range(first + 1, last + 1):
            if self.chars[leaf]:
                self.put(leaf, 0, 0)
        self.put(first, len(region), sum(count.counts(UNIT.findall(region))))
        return after, len(region)


def leaves_of(text: str, count: UnitCounter) -> list[tuple[int, int]]:
    """Characters and tokens of the parts of a text, cut after about ``LEAF`` characters."""
    leaves, chars, tokens = [], 0, 0
    units = UNIT.findall(text)
    for unit, n in zip(units, count.counts(units)):
        chars, tokens = chars + len(unit), tokens + n
        if chars >= LEAF:
            leaves.append((chars, tokens))
            chars = tokens = 0
    return leaves + [(chars, tokens)] * bool(chars)


def count_tokens(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``text``, ``tokens`` and ``leaves`` (characters and tokens of the
    text's parts): the state from which later edits are counted.

    ``tokenizer`` is a byte-level vocabulary file.  A null text counts as empty.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.iloc[at:at + 512]
                found = [leaves_of(t, counter(tokenizer)) for t in part["text"]]
                yield part.assign(tokens=[sum(n for _, n in leaves) for leaves in found],
                                  leaves=[[{"chars": c, "tokens": n} for c, n in leaves] for leaves in found])

    return docs.select(F.col(doc_id).alias("id"), text_or_empty(text).alias("text")).mapInPandas(
        count, f"id {kind}, text string, tokens long, leaves array<struct<chars:int,tokens:int>>")


def apply_edits(counted: DataFrame, tokenizer: str) -> DataFrame:
    """The state of ``count_tokens`` after each row's ``edits``.

    ``edits`` is an array of ``start``, ``end`` (code points, end exclusive) and
    ``text``, applied in order, each to what the one before left; places beyond
    the text mean its end.  A null array changes nothing.  Adds ``before``, the
    tokens until then, and ``encoded``, the characters that were encoded again.
    """
    kind = counted.schema["id"].dataType.simpleString()

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, leaves, edits in zip(batch["id"], batch["text"], batch["leaves"], batch["edits"]):
                tree, encoded = TokenTree([(x["chars"], x["tokens"]) for x in leaves]), 0
                before = tree.tokens[1]
                for edit in edits if edits is not None else ():
                    text, n = tree.edit(text, edit["start"], edit["end"], edit["text"] or "", counter(tokenizer))
                    encoded += n
                rows.append((key, text, tree.tokens[1], [dict(chars=c, tokens=n) for c, n in tree.leaves()],
                             before, encoded))
            yield pd.DataFrame(rows, columns=["id", "text", "tokens", "leaves", "before", "encoded"])

    return counted.select("id", "text", "leaves", "edits").mapInPandas(
        apply, f"id {kind}, text string, tokens long, leaves array<struct<chars:int,tokens:int>>, "
               "before long, encoded long")
