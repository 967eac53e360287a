"""Encodings of text chunks, kept so that a repeated word is encoded once per worker."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import islice

#: Chunks that a worker remembers; at about 200 bytes each this bounds the cache to some 100 MB.
REMEMBERED = 500_000


class ChunkCache:
    """Token ids of chunks as little-endian 32-bit integers, from ``encode_all(chunks)``."""

    def __init__(self, encode_all: Callable[[list[str]], Iterable[bytes]], remembered: int = REMEMBERED):
        self.encode_all, self.remembered = encode_all, remembered
        self.known: dict[str, bytes] = {}

    def learn(self, chunks: set[str]) -> None:
        """Encodes what is not known yet.

        A full cache keeps its oldest quarter: frequent chunks turn up early.
        """
        if len(self.known) > self.remembered:
            self.known = dict(islice(self.known.items(), self.remembered // 4))
        new = list(chunks.difference(self.known))
        if new:
            self.known.update(zip(new, self.encode_all(new), strict=True))

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of each text, given as its chunks in order.

        The distinct chunks are looked up in the large cache once; a small dictionary
        of them then serves all texts.
        """
        distinct = set().union(*texts)
        self.learn(distinct)
        own = dict(zip(distinct, map(self.known.__getitem__, distinct), strict=True)).__getitem__
        return [b"".join(map(own, chunks)) for chunks in texts]
