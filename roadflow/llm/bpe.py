"""Byte-level BPE encoding and decoding.

Most pieces of a text are short: they are merged as the ranks say and remembered. Merging
takes time with the square of the length, so for long pieces the ranks are compiled into a
finite-state transducer that reads a piece byte by byte and writes token ids. A prefix of
the input has exactly one encoding, so the open question after each byte is only which of
the tokens that have begun will be completed. A state is that set of begun tokens with the ids that
lead to each; ids on which all agree are written at once. States and moves are made
when a text first needs them. The first ones, up to a bound, are kept for the next
texts; later ones are made again each time, which changes the speed but not the ids.
"""

from __future__ import annotations

import base64
import codecs
import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits a text into the pieces that are encoded separately.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Splits a text at the same places, but less often: a word keeps the space before it and its punctuation.
WORDS = r" ?\S+|\s+(?!\S)|\s+"
#: Both patterns compiled, as they are used for every text and every new word.
split_pieces, split_words = regex.compile(PIECES).findall, regex.compile(WORDS).findall
#: Bytes up to which a piece is merged step by step; longer words are not remembered.
SHORT = 48
#: Stands for two neighbours that make no token.
NO_TOKEN = 1 << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer(dict):
    """Maps a word or piece of text to its token ids, packed as little-endian 32-bit integers.

    As a dictionary it remembers the first ``remembered`` short words and pieces it has seen.
    """

    def __init__(self, ranks: dict[bytes, int], moves: int = 350_000, remembered: int = 1_000_000):
        super().__init__()
        self.ranks, self.most_moves, self.remembered = ranks, moves, remembered
        self.packed = {i: i.to_bytes(4, "little") for i in ranks.values()}

    @functools.cached_property
    def start(self) -> dict:
        """The first state, made with the tables of all states when a long piece first needs them."""
        self.tokens = {i: t for t, i in self.ranks.items()}
        self.children: dict[int, int] = {}
        self.token_at = [-1]
        for token, i in self.ranks.items():
            node = 0
            for byte in token:
                key = node << 8 | byte
                node = self.children.get(key, 0)
                if not node:
                    node = self.children[key] = len(self.token_at)
                    self.token_at.append(-1)
            self.token_at[node] = i
        self.inner = {key >> 8 for key in self.children}  # nodes within a longer token
        self.adjacent: dict[int, bool] = {}
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.states: dict[tuple, dict] = {}
        self.made = 0
        return self._state((-1, (((), 0),)))

    def merged(self, data: bytes, least: int = 1) -> list[int]:
        """Encode by the definition: join the neighbours of lowest rank, leftmost first.

        Ends when none can be joined, or with ``least`` tokens.
        """
        get = self.ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        joined = [get(a + b, NO_TOKEN) for a, b in zip(parts, parts[1:])]
        while len(parts) > least:
            rank = min(joined)
            if rank == NO_TOKEN:
                break
            i = joined.index(rank)
            part = parts[i] = parts[i] + parts.pop(i + 1)
            del joined[i]
            if i:
                joined[i - 1] = get(parts[i - 1] + part, NO_TOKEN)
            if i < len(joined):
                joined[i] = get(part + parts[i + 1], NO_TOKEN)
        return [self.ranks[p] for p in parts]

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; none for a single byte."""
        if token not in self.halves:
            parts = self.merged(self.tokens[token], 2)
            self.halves[token] = tuple(parts) if len(parts) == 2 else None
        return self.halves[token]

    def _follows(self, before: int, token: int) -> bool:
        """Whether the merges leave ``token`` standing after ``before`` (-1: at the start).

        Undoes the merges of both from the latest back to the earliest: they stand
        unless, at some time, the two tokens then next to each other would have merged
        before the one that the merges really made next.
        """
        if before < 0:
            return True
        key = before << 20 | token
        found = self.adjacent.get(key)
        if found is None:
            left, right, found, next_merge = before, token, True, 1 << 40
            while found:
                if self.ranks.get(self.tokens[left] + self.tokens[right], 1 << 40) < next_merge:
                    found = False
                a, b = self._halves(left), self._halves(right)
                if a and (left > right or not b):
                    next_merge, left = left, a[1]
                elif b:  # of equal merges the one further left comes first
                    next_merge, right = right + 1, b[0]
                else:
                    break
            if len(self.adjacent) < self.most_moves:
                self.adjacent[key] = found
        return found

    def _state(self, key: tuple) -> dict:
        """A state's moves by byte; under -1 the ids to write if the piece ends here, under -2 its key."""
        state = self.states.get(key)
        if state is None:
            state = {-1: b"".join(map(self.packed.__getitem__, key[1][-1][0])), -2: key}
            if self.made < self.most_moves:
                self.states[key] = state
        return state

    def _move(self, state: dict, byte: int) -> tuple[dict, bytes]:
        last, begun = state[-2]
        now, whole, children, token_at = [], None, self.children, self.token_at
        for ids, node in begun:
            node = children.get(node << 8 | byte)
            if node is not None:
                token = token_at[node]
                if whole is None and token >= 0 and self._follows(ids[-1] if ids else last, token):
                    whole = (*ids, token)
                if node in self.inner:
                    now.append((ids, node))
        now.append((whole, 0))
        agreed = 0
        for column in zip(*(ids for ids, _ in now)):
            if column.count(column[0]) < len(now):
                break
            agreed += 1
        out = b""
        if agreed:
            out = b"".join(map(self.packed.__getitem__, whole[:agreed]))
            last = whole[agreed - 1]
            now = [(ids[agreed:], node) for ids, node in now]
        if all(ids for ids, _ in now):
            last = -1  # what was written no longer matters
        move = self._state((last, tuple(now))), out
        if self.made < self.most_moves:
            self.made += 1
            state[byte] = move
        return move

    def encode_piece(self, data: bytes) -> bytes:
        state, out = self.start, []
        for byte in data:
            move = state.get(byte) or self._move(state, byte)
            state = move[0]
            if move[1]:
                out.append(move[1])
        out.append(state[-1])
        return b"".join(out)

    def __missing__(self, word: str) -> bytes:
        letters = word.isascii() and word.removeprefix(" ").isalpha()  # a single piece; most words are
        pieces = [word] if letters else split_pieces(word)
        if len(pieces) > 1:
            ids = b"".join(map(self.__getitem__, pieces))
        else:
            data = word.encode("utf-8", "replace")
            ids = b"".join([self.packed[i] for i in self.merged(data)]) if len(data) <= SHORT else self.encode_piece(data)
        if len(self) < self.remembered and len(word) <= SHORT:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text; null is the empty text."""
        return b"".join(map(self.__getitem__, split_words(text or "")))


def decode(ids: Iterable[np.ndarray], tokens: dict[int, bytes]) -> Iterator[str]:
    """Text of a stream of id arrays, as soon as its characters are complete.

    The UTF-8 decoder keeps the bytes of a character that a later token ends.
    Bytes that are no UTF-8 become U+FFFD.
    """
    utf8 = codecs.getincrementaldecoder("utf-8")("replace")
    for part in ids:
        yield utf8.decode(b"".join(map(tokens.__getitem__, part.tolist())))
    yield utf8.decode(b"", True)


@functools.lru_cache(maxsize=1)
def _transducer(shared: Broadcast) -> Transducer:
    """One transducer per worker process, so that its states serve all of its tasks."""
    return Transducer(shared.value)


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text: (key, n_tokens, ids), ids as little-endian 32-bit integers.

    Null and empty texts give no ids. Rows with equal or null keys are encoded each
    for itself; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(_transducer(shared).encode)

    encoded = documents.select(F.col(key), encode(text).alias("ids"))
    return encoded.select(key, F.expr("length(ids) div 4").alias("n_tokens"), "ids")


def decode_texts(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the text of the ``ids`` column; null ids give the empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast({i: t for t, i in ranks.items()})

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: "".join(decode(_parts(x or b""), shared.value)))

    return encoded.withColumn("decoded", text("ids"))


def _parts(ids: bytes, size: int = 1 << 16) -> Iterator[np.ndarray]:
    for i in range(0, len(ids), 4 * size):
        yield np.frombuffer(ids[i : i + 4 * size], "<u4")
