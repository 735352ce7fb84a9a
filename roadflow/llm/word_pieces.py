"""Token counts under greedy longest-match word pieces, in time linear in the text.

The vocabulary is a trie whose nodes carry a failure link and the number of tokens that are
complete once the link is followed. A word's token count is thus the sum of these numbers on
the way through the automaton; its pieces are never built.
"""

from __future__ import annotations

import functools
import json
import unicodedata

import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits a lower-cased text into words; white space belongs to none.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
END = "</w>"


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> list[tuple[bytes, bool]]:
    """(bytes, ends a word) of each token of a byte-level tokenizer file with word ends."""
    with open(path, encoding="utf-8") as file:
        tokens = json.load(file)["model"]["vocab"]
    letters = byte_letters()
    return [(bytes(letters[c] for c in t.removesuffix(END)), t.endswith(END)) for t in tokens if all(c in letters for c in t.removesuffix(END))]


class Automaton(dict):
    """Number of tokens of a word, as a dictionary that remembers the first words it has seen.

    The last byte of a word is a symbol of its own (256 more), so that only tokens which end
    words can end there. Every single symbol counts as a token.
    """

    def __init__(self, vocabulary: list[tuple[bytes, bool]], remembered: int = 500_000):
        super().__init__()
        self.remembered = remembered
        self.moves: dict[int, int] = {}
        whole = [False]
        made: list[tuple[int, int]] = [(0, 0)]
        for token in [(bytes([b]), end) for b in range(256) for end in (False, True)] + vocabulary:
            node = 0
            for symbol in self.symbols(*token):
                to = self.moves.get(node << 9 | symbol)
                if to is None:
                    to = self.moves[node << 9 | symbol] = len(whole)
                    whole.append(False)
                    made.append((node, symbol))
                node = to
            whole[node] = True
        self.link, self.popped = [0] * len(whole), [0] * len(whole)
        depth = [0] * len(whole)
        for node in range(1, len(whole)):
            depth[node] = depth[made[node][0]] + 1
        for node in sorted(range(1, len(whole)), key=depth.__getitem__):
            if whole[node]:
                self.popped[node] = 1
                continue
            before, symbol = made[node]
            at, popped = self.link[before], self.popped[before]
            while at << 9 | symbol not in self.moves:
                popped += self.popped[at]
                at = self.link[at]
            self.link[node], self.popped[node] = self.moves[at << 9 | symbol], popped

    @staticmethod
    def symbols(data: bytes, end: bool) -> list[int]:
        return [*data[:-1], data[-1] + 256 * end] if data else []

    def __missing__(self, word: str) -> int:
        node = total = 0
        for symbol in self.symbols(word.encode("utf-8", "replace"), True):
            to = self.moves.get(node << 9 | symbol)
            while to is None:
                total += self.popped[node]
                node = self.link[node]
                to = self.moves.get(node << 9 | symbol)
            node = to
        while node:
            total += self.popped[node]
            node = self.link[node]
        if len(self) < self.remembered:
            self[word] = total
        return total

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; null is the empty text."""
        text = unicodedata.normalize("NFC", text or "").lower()
        return sum(map(self.__getitem__, regex.findall(WORDS, text)))


@functools.lru_cache(maxsize=1)
def _automaton(shared: Broadcast) -> Automaton:
    """One automaton per worker process, for all of its tasks."""
    return Automaton(shared.value)


def count_tokens(documents: DataFrame, vocabulary: list[tuple[bytes, bool]], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens) of every document; null and empty texts have none. Other columns are ignored."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([_automaton(shared).count(t) for t in texts], dtype="int64")

    return documents.select(F.col(key), count(text).alias("n_tokens"))
