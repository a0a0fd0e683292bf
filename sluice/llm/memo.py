"""Looking up the words of many texts at once, and remembering those that keep coming back."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

# Words looked up at once, unless one text has more.
TOGETHER = 1 << 17


class RecentWords:
    """``compute``'s results (never None) per distinct word; those not asked for in a while are forgotten.

    About ``most`` characters of words are held in each of two generations. When
    the newer one is full it becomes the older one, from which words still in use are taken over.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], most: int) -> None:
        self.compute, self.most = compute, most
        self.recent: dict[str, object] = {}
        self.older: dict[str, object] = {}
        self.size = 0

    def __call__(self, words: list[str]) -> list:
        found = list(map(self.recent.get, words))
        new = {word for word, one in zip(words, found) if one is None}
        if new:
            if self.size > self.most:
                self.older, self.recent, self.size = self.recent, {}, 0
            self.size += sum(map(len, new))
            known = {word: self.older[word] for word in new & self.older.keys()}
            unknown = list(new.difference(known))
            known.update(zip(unknown, self.compute(unknown)))
            self.recent.update(known)
            found = [known[word] if one is None else one for word, one in zip(words, found)]
        return found

    def texts(self, texts: list[str | None], split: Callable[[str], list[str]]) -> Iterator[list]:
        """The results for the words that ``split`` finds in each text; none for an empty or NULL one."""
        first = 0
        while first < len(texts):
            words, ends = [], []
            while first < len(texts) and len(words) < TOGETHER:
                words += split(texts[first]) if texts[first] else []
                ends.append(len(words))
                first += 1
            found = self(words)
            yield from (found[a:b] for a, b in zip([0, *ends], ends))


def rows(batches: Iterable[pa.RecordBatch], results: Callable[[list], Iterable]) -> Iterator[tuple]:
    """Each row's id with the result for its text, from batches of ids and texts."""
    for batch in batches:
        yield from zip(batch.column(0).to_pylist(), results(batch.column(1).to_pylist()))
