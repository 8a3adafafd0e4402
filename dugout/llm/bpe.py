"""Byte-pair encoding and decoding by per-prefix dynamic programming.

For every prefix of a piece of text, byte-pair encoding ends in exactly one
token. That token is found among the vocabulary entries that end there (by an
Aho-Corasick automaton) as the one that can follow the last token of what is
left before it; following these choices back from the end gives the encoding,
in time linear in the text however long the piece is.

The vocabulary is a byte-level BPE file of the ``tokenizers`` library without
normaliser. Results equal that library's, with added tokens found in the text
encoded as such. Ids are packed as little-endian unsigned 32-bit integers, as
training shards store them. Null and empty texts have no tokens.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.common import prepare

#: Characters of the Unicode property White_Space.
SPACE = r"\t-\r \x85\xa0  -     　"
#: Text falls into words with their leading space and runs of white space; both sides of every cut encode alone.
CHUNK = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: The byte-level split pattern.
PIECE = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: Encoded texts and token pairs that a worker remembers of each kind before it starts afresh.
REMEMBERED = 400_000
#: Stands for the last token of an empty text.
NOTHING = -1
RESULT = "ids binary, decoded string"


def vocabulary_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in ``folder`` (by default the one named by TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def remember(known: dict[str, bytes], text: str, ids: bytes) -> None:
    if len(known) >= REMEMBERED:
        known.clear()
    if len(text) < 100:
        known[text] = ids


class PrefixCoder:
    """Encoder and decoder for one vocabulary, given as the JSON text of its file."""

    def __init__(self, spec: str):
        import ahocorasick
        import regex

        spec = json.loads(spec)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.rank, self.parts = {}, {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, whole = vocab[left], vocab[right], vocab[left + right]
            self.rank[a, b] = rank
            self.parts.setdefault(whole, (rank, a, b))
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of |= {i: content.encode() for content, i in added.items()}
        self.added = {content: array("I", [i]).tobytes() for content, i in added.items()}
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.automaton = ahocorasick.Automaton()
        for i in vocab.values():
            self.automaton.add_word(self.bytes_of[i].decode("latin-1"), (i, len(self.bytes_of[i])))
        self.automaton.make_automaton()
        self.pieces = regex.compile(PIECE)
        self.edge = lru_cache(maxsize=None)(self._edge)
        self.apart: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces that stand at one end of a token while it is merged, each with the rank that ends it."""
        out, until = [], float("inf")
        while True:
            out.append((token, until))
            if token not in self.parts:
                return out
            until, *both = self.parts[token]
            token = both[side]

    def follows(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart: no merge across the cut comes before those beside it.

        Equal merges go from left to right, so one across the cut wins against
        an equal one in the right token and loses against one in the left.
        """
        for x, x_until in self.edge(left, 1):
            for y, y_until in self.edge(right, 0):
                rank = self.rank.get((x, y))
                if rank is not None and rank < x_until and rank <= y_until:
                    return False
        return True

    def encode_piece(self, piece: bytes) -> list[int]:
        # The entry after the last prefix stands for the empty one, which index -1 finds.
        last, apart = [None] * len(piece) + [NOTHING], self.apart
        for end, (token, length) in self.automaton.iter(piece.decode("latin-1")):
            if last[end] is None:
                pair = last[end - length], token
                fits = apart.get(pair)
                if fits is None:
                    if len(apart) >= REMEMBERED:
                        apart.clear()
                    fits = apart[pair] = pair[0] == NOTHING or self.follows(*pair)
                if fits:
                    last[end] = token
        out, at = [], len(piece) - 1
        while at >= 0:
            out.append(last[at])
            at -= len(self.bytes_of[last[at]])
        return out[::-1]

    def encode_chunk(self, chunk: str) -> bytes:
        out = []
        for piece in self.pieces.findall(chunk):
            ids = self.known.get(piece)
            if ids is None:
                ids = array("I", self.encode_piece(piece.encode())).tobytes()
                remember(self.known, piece, ids)
            out.append(ids)
        ids = b"".join(out)
        remember(self.chunks, chunk, ids)
        return ids

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text."""
        out, known = [], self.chunks.get
        for part in self.split_added.split(text or "") if self.split_added else [text or ""]:
            if part in self.added:
                out.append(self.added[part])
            else:
                out.extend([known(c) or self.encode_chunk(c) for c in CHUNK.findall(part)])
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """Text of packed ids."""
        return b"".join(map(self.bytes_of.__getitem__, array("I", ids))).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _coder(spec: str) -> PrefixCoder:
    return PrefixCoder(spec)


def encoded(text: Column, vocabulary: str, spark) -> Column:
    """Struct column ``(ids, decoded)``: the packed ids of a text and what they decode to.

    ``vocabulary`` is a path that the Spark driver can read; the file, a few
    megabytes whatever the data, is sent to the workers.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = prepare(spark).sparkContext.broadcast(file.read())

    @F.pandas_udf(RESULT)
    def run(texts: pd.Series) -> pd.DataFrame:
        coder = _coder(spec.value)
        ids = [coder.encode(t) for t in texts]
        return pd.DataFrame({"ids": ids, "decoded": [coder.decode(i) for i in ids]})

    return run(text)


def with_tokens(docs: DataFrame, vocabulary: str | None = None, text: str = "text", ids: str = "ids",
                n_tokens: str = "n_tokens", decoded: str = "decoded") -> DataFrame:
    """``docs`` with packed token ids, their number and the text they decode to.

    A column that already has one of the new names is replaced.
    """
    path = vocabulary or vocabulary_file()
    out = docs.withColumn("_tokens", encoded(F.col(text), path, docs.sparkSession))
    return out.withColumns({ids: F.col("_tokens.ids"), decoded: F.col("_tokens.decoded"),
                            n_tokens: (F.octet_length("_tokens.ids") / 4).cast("bigint")}).drop("_tokens")
