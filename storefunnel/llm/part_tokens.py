"""Token ids of many texts whose parts recur."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from storefunnel.llm.words import Texts, Words

# Distinct parts remembered by a task; beyond that it starts anew.
REMEMBERED = 800_000


class PartTokens:
    """Ids of texts that are the ids of their parts one after another.

    ``parts`` divides texts into parts, and ``encode`` turns some parts (given
    by where they start and end) into ids and the number of ids of each. Every
    distinct part is encoded once and looked up from then on.
    """

    def __init__(
        self,
        parts: Callable[[Texts], Words],
        encode: Callable[[Texts, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    ):
        self.parts, self.encode = parts, encode
        self._forget()

    def _forget(self) -> None:
        self.place: dict[int, int] = {}
        self.ids = np.zeros(0, dtype=np.int32)
        self.begin = np.zeros(1, dtype=np.int64)

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and each text's range in them."""
        parts = self.parts(texts)
        hashes, example, which = np.unique(
            texts.span_hashes(parts.starts, parts.ends), return_index=True, return_inverse=True
        )
        if len(self.place) + len(hashes) > REMEMBERED:
            self._forget()
        keys = hashes.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.place]
        if new:
            at = example[new]
            ids, lengths = self.encode(texts, parts.starts[at], parts.ends[at])
            self.place.update((keys[i], len(self.begin) - 1 + k) for k, i in enumerate(new))
            self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(lengths)])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        place = np.fromiter(map(self.place.__getitem__, keys), dtype=np.int64, count=len(keys))[which]
        begin, lengths = self.begin[place], self.begin[place + 1] - self.begin[place]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], lengths)], ends[parts.first]
