"""Packing of documents into training sequences of bounded length.

The order of the documents is kept. Where the token stream is cut is decided by
dynamic programming: a cut costs the padding it causes plus a penalty for what it
cuts through (nothing between documents, little between sentences, much inside
one). A monotone queue holds the useful earlier cuts, so each possible cut is
looked at once.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: How the vocabulary's tokenizer splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: White space without end, for which the fast encoder's pattern runs out of stack.
ENDLESS = 100_000
ENDLESS_SPACE = re.compile(rf"(?<!\s)\s{{{ENDLESS}}}")
#: Penalties, in tokens of padding, of a cut between sentences and inside one.
SENTENCE, INSIDE = 2, 8
#: Stretches without a sentence end get possible cuts this many tokens apart.
STRIDE = 16
#: Tokens that are cut at once.
BLOCK = 1 << 18


class Encoder:
    """Token ids of texts."""

    def __init__(self, folder: str):
        self.folder = folder
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding(
            "byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )
        names = [b""] * len(ranks)
        for token, rank in ranks.items():
            names[rank] = token
        self.ends_sentence = np.array([x.rstrip(b"\"')]").endswith((b".", b"!", b"?", b"\n")) for x in names] + [True])
        self.starts_word = np.array([x[:1].isspace() for x in names] + [True])

    @functools.cached_property
    def patient(self) -> Tokenizer:
        """The same vocabulary in a slower encoder that takes any text."""
        return Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))

    def encode(self, text: str) -> np.ndarray:
        if len(text) >= ENDLESS and ENDLESS_SPACE.search(text):
            ids = np.array(self.patient.encode(text, add_special_tokens=False).ids)
        else:
            ids = self.encoding.encode_to_numpy(text, allowed_special="all")
        return ids.astype("<u4", copy=False)


def best_cuts(places: list[int], penalties: list[int], length: int) -> list[int]:
    """The places to cut at, the last one included, so that no part is longer than
    `length` and padding plus penalties is least. Neighbouring places must be at
    most `length` apart."""
    # In the queue: (cost so far + place, place, its number); costs rise, places too.
    queue = deque([(0, 0, -1)])
    before = []
    for i, (place, penalty) in enumerate(zip(places, penalties)):
        while queue[0][1] < place - length:
            queue.popleft()
        cost, _, previous = queue[0]
        before.append(previous)
        cost += length + penalty
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, place, i))
    cuts, i = [], len(places) - 1
    while i >= 0:
        cuts.append(places[i])
        i = before[i]
    return cuts[::-1]


def possible_cuts(ids: np.ndarray, ends: np.ndarray, encoder: Encoder) -> tuple[np.ndarray, np.ndarray]:
    """Places after which the stream may be cut, and their penalties."""
    sentence = np.flatnonzero(encoder.ends_sentence[ids[:-1]] & encoder.starts_word[ids[1:]]) + 1
    natural = np.union1d(sentence, ends)
    gaps = np.flatnonzero(np.diff(natural, prepend=0) > 2 * STRIDE)
    inside = [np.arange((natural[g - 1] if g else 0) + STRIDE, natural[g], STRIDE) for g in gaps]
    places = np.union1d(natural, np.concatenate(inside)) if inside else natural
    penalties = np.where(np.isin(places, natural), SENTENCE, INSIDE)
    penalties[np.searchsorted(places, ends)] = 0
    return places, penalties


class Stream:
    """Documents waiting to be cut into sequences, in order."""

    def __init__(self, encoder: Encoder, length: int, first_sequence: int):
        self.encoder, self.length, self.sequence = encoder, length, first_sequence
        self.docs: list[tuple] = []  # (id, waiting tokens, tokens already placed)
        self.waiting = 0

    def add(self, doc_id: object, text: str | None) -> None:
        ids = np.append(self.encoder.encode(text or ""), np.zeros(1, dtype="<u4"))
        self.docs.append((doc_id, ids, 0))
        self.waiting += len(ids)

    def cut(self, last: bool) -> pd.DataFrame:
        """Pieces of all full sequences; unless it is the `last`, the final sequence waits for more."""
        ids = np.concatenate([x[1] for x in self.docs])
        doc_ends = np.cumsum([len(x[1]) for x in self.docs])
        places, penalties = possible_cuts(ids, doc_ends, self.encoder)
        cuts = np.array(best_cuts(places.tolist(), penalties.tolist(), self.length))
        if not last:
            cuts = cuts[:-1]
        upto = cuts[-1]
        edges = np.union1d(doc_ends[doc_ends <= upto], cuts)
        starts = np.concatenate(([0], edges[:-1]))
        doc = np.searchsorted(doc_ends, starts, "right")
        sequence = np.searchsorted(cuts, starts, "right")
        placed = np.array([x[2] for x in self.docs])
        doc_starts = np.concatenate(([0], doc_ends[:-1]))
        pieces = pd.DataFrame({
            "doc_id": pd.Series([self.docs[i][0] for i in doc], dtype=object),
            "start": starts - doc_starts[doc] + placed[doc], "length": edges - starts,
            "ids": [ids[a:b].tobytes() for a, b in zip(starts, edges)],
            "doc_tokens": (placed + np.diff(doc_ends, prepend=0))[doc],
            "sequence_id": self.sequence + sequence, "offset": starts - np.concatenate(([0], cuts))[sequence],
        })
        rest = int(np.searchsorted(doc_ends, upto, "right"))
        self.docs = self.docs[rest:]
        if self.docs:
            doc_id, waiting, done = self.docs[0]
            used = upto - doc_starts[rest]
            self.docs[0] = (doc_id, waiting[used:], done + used)
        self.waiting -= upto
        self.sequence += len(cuts)
        return pieces


def _packer(folder: str, length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def pack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stream = Stream(Encoder(folder), length, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc_id, text in zip(batch.iloc[:, 0].astype(object), batch.iloc[:, 1]):
                stream.add(None if pd.isna(doc_id) else doc_id, text)
                if stream.waiting >= BLOCK:
                    yield stream.cut(last=False)
        if stream.docs:
            yield stream.cut(last=True)

    return pack_partition


def pack(docs: DataFrame, tokenizers: str, doc_id: str = "doc_id", text: str = "text", length: int = 1024) -> DataFrame:
    """Pieces of documents in sequences of at most `length` tokens.

    `tokenizers` is the folder of vocabulary files, the same on every executor.
    Each document is its token ids and a final 0; NULL and empty texts are that 0
    alone. One row for each piece: the document's id, `start` (its tokens before
    the piece), `length`, `ids` (little-endian, 32 bits each), `doc_tokens`,
    `sequence_id` and `offset` in the sequence. Documents follow each other as in
    the input's partitions; each partition ends its own last sequence.
    """
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[doc_id].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ])
    return docs.select(doc_id, text).mapInPandas(_packer(tokenizers, length), schema)
