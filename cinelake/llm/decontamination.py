"""Passages of benchmark items in training documents, found with a suffix automaton.

The automaton holds every run of words of every item. Reading a document word by word, it gives at each word the
length of the longest run that ends there and occurs in some item.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.common import as_bytes, map_columns

# Word characters are digits, letters and all bytes beyond ASCII; A-Z are lower-cased, the rest separates words.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if WORD.match(bytes([c])) else 32 for c in range(256))
PAIR_BITS = 20
# Words of a benchmark whose automaton is in memory at a time, and bytes of documents read with each of several.
PART_WORDS = 500_000
GATHER_BYTES = 100_000_000


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TO_WORDS).split()


@dataclass
class PassageFinder:
    """Finds windows of ``window`` consecutive words of any item; an item of fewer words is one window."""

    items: list[tuple[str | None, list[bytes]]]
    window: int = 10
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    moves: list[dict[int, int]] = field(default_factory=lambda: [{}])

    def __post_init__(self) -> None:
        self.vocabulary: dict[bytes, int] = {}
        coded = [(item, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for item, words in self.items if words]
        for _, ids in coded:
            state = 0
            for word in ids:
                state = self._extend(state, word)
        self.shortest = min((min(len(ids), self.window) for _, ids in coded), default=0)
        self.pairs = np.zeros(1 << PAIR_BITS, bool)
        self.full: dict[int, set[str | None]] = {}  # state of a window's words: the items that hold it
        self.short: dict[int, list[tuple[int, str | None]]] = {}  # state of a short item's words: its length and id
        for item, ids in coded:
            self.pairs[_pair_codes(np.array(ids, np.int64))] = True
            state = 0
            for n, word in enumerate(ids, 1):
                state = self.moves[state][word]
                if n >= self.window:
                    self.full.setdefault(self._window_state(state), set()).add(item)
            if len(ids) < self.window:
                self.short.setdefault(state, []).append((len(ids), item))

    def _add(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.moves.append(moves)
        return len(self.length) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of the run that ``last`` stands for, with ``word`` added."""
        if word in self.moves[last]:
            return self._exact(last, word)
        new, state = self._add(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._exact(state, word)
        return new

    def _exact(self, state: int, word: int) -> int:
        """The state behind ``word`` whose longest run is that of ``state`` plus the word, split off if need be."""
        target = self.moves[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.moves[target]))
        self.link[target] = copy
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = copy
            state = self.link[state]
        return copy

    def _window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a run that ends in ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """The spans of ``words`` covered by windows, as merged (start, end), and the items whose windows occur."""
        spans: list[tuple[int, int]] = []
        items: set[str | None] = set()
        if not self.shortest or len(words) < self.shortest:
            return spans, items
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        for start, end in self._likely(ids):
            state = matched = 0
            for at, word in enumerate(ids[start:end].tolist(), start + 1):
                while state and word not in self.moves[state]:
                    state = self.link[state]
                    matched = self.length[state]
                if word not in self.moves[state]:
                    continue
                state, matched = self.moves[state][word], matched + 1
                if matched >= self.window:
                    items |= self.full[self._window_state(state)]
                    _cover(spans, at - self.window, at)
                if self.short:
                    above = state
                    while above > 0:
                        for size, item in self.short.get(above, ()):
                            if size <= matched:
                                items.add(item)
                                _cover(spans, at - size, at)
                        above = self.link[above]
        return spans, items

    def _likely(self, ids: np.ndarray) -> list[tuple[int, int]]:
        """Stretches as long as the shortest window, or longer, whose words, and pairs of them, items may hold."""
        inside = ids >= 0
        if self.shortest > 1:
            inside = inside[1:] & inside[:-1] & self.pairs[_pair_codes(ids)]
        edges = np.flatnonzero(np.diff(np.concatenate(([0], inside.view(np.int8), [0]))))
        starts, ends = edges[::2], edges[1::2] + (self.shortest > 1)
        long = ends - starts >= self.shortest
        return list(zip(starts[long].tolist(), ends[long].tolist(), strict=True))


def _pair_codes(ids: np.ndarray) -> np.ndarray:
    return (ids[:-1] * 40503 + ids[1:] * 2654435761) & ((1 << PAIR_BITS) - 1)


def _cover(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Add a span that ends last, merged with those it touches."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))


class PartedFinder:
    """Finds the windows of a benchmark in parts, with the automaton of one part in memory at a time."""

    def __init__(self, parts: list[list[tuple[str | None, bytes]]], window: int) -> None:
        self.parts, self.window = parts, window
        self.only = self._finder(parts[0]) if len(parts) == 1 else None

    def _finder(self, part: list[tuple[str | None, bytes]]) -> PassageFinder:
        return PassageFinder([(item, text.split()) for item, text in part], self.window)

    def find(self, texts: list[bytes | None]) -> list[tuple[int, list[tuple[int, int]], set[str | None]]]:
        """For each text its number of words, the merged spans of all parts, and the items found."""
        found = [(0, [], set()) for _ in texts]
        for part in self.parts:
            finder = self.only or self._finder(part)
            for at, text in enumerate(texts):
                words = split_words(text)
                spans, items = finder.find(words)
                _, known, named = found[at]
                found[at] = len(words), _merged(known, spans), named | items
        return found


def _merged(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> list[tuple[int, int]]:
    if not a or not b:
        return a or b
    spans: list[tuple[int, int]] = []
    for start, end in sorted(a + b):
        if spans and spans[-1][1] >= start:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans


def benchmark_parts(
    items: Iterable[tuple[str | None, bytes | None]], window: int, part_words: int
) -> list[list[tuple[str | None, bytes]]]:
    """Items as (id, words joined by blanks), in parts of about ``part_words`` words.

    A longer item is cut into pieces that overlap by one word less than a window, so that each window is in a piece.
    """
    parts: list[list[tuple[str | None, bytes]]] = [[]]
    room = part_words
    for item, text in items:
        words = split_words(text)
        for start in range(0, max(len(words) - window, 0) + 1, part_words):
            piece = words[start : start + part_words + window - 1]
            if len(piece) > room and parts[-1]:
                parts.append([])
                room = part_words
            parts[-1].append((item, b" ".join(piece)))
            room -= len(piece)
    return parts


def _shared_parts(benchmark: DataFrame, window: int, part_words: int) -> Broadcast:
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).distinct().toLocalIterator()
    parts = benchmark_parts(((item, text and bytes(text)) for item, text in rows), window, part_words)
    return benchmark.sparkSession.sparkContext.broadcast(parts)


def _map_texts(docs: DataFrame, make: Callable[..., dict[str, object]], schema: str, parts: Broadcast, window: int) -> DataFrame:
    """Apply ``make``; with several parts to many texts at once, as each call then builds every part's automaton."""
    several = {"rows": 1 << 31, "gather": GATHER_BYTES} if len(parts.value) > 1 else {}
    return map_columns(docs, make, schema, prepare=lambda: PartedFinder(parts.value, window), **several)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_words: int = PART_WORDS) -> DataFrame:
    """Return (doc_id, n_words, n_hit, items, spans) for every row of ``docs`` (doc_id, text).

    A window is ``window`` consecutive words of an item of ``benchmark`` (item_id, text), or all words of a shorter
    item. ``spans`` are the stretches of document words inside occurrences of windows, as (first, end) word numbers;
    ``n_hit`` counts their words and ``items`` names the items concerned, as sorted strings. Null and empty texts
    have no words and no hit; items without words are never found, and one without an id counts as hit but is not
    named. Repeated rows come back as often as given. Other columns are ignored. The benchmark may have any size: a
    task holds its text, and the automaton of ``part_words`` words at a time. The parts change no result.
    """
    parts = _shared_parts(benchmark, window, part_words)

    def make(batch: pa.RecordBatch, finder: PartedFinder) -> dict[str, object]:
        out: dict[str, list] = {"n_words": [], "n_hit": [], "items": [], "spans": []}
        for n_words, spans, found in finder.find(as_bytes(batch.column("text"))):
            out["n_words"].append(n_words)
            out["n_hit"].append(sum(end - start for start, end in spans))
            out["items"].append(sorted(item for item in found if item is not None))
            out["spans"].append([{"first": start, "end": end} for start, end in spans])
        return {"doc_id": batch.column("doc_id"), **out}

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, n_hit long, items array<string>, spans array<struct<first: int, end: int>>"
    return _map_texts(docs.select("doc_id", "text"), make, schema, parts, window)


def cut_passages(texts: list[bytes | None], finder: PartedFinder, max_share: float) -> list[bytes | None]:
    """Each text without the words that ``finder`` hits, or None if they are over ``max_share`` of all its words."""
    texts = list(texts)
    totals: dict[int, int] = {}
    hits: Counter = Counter()
    left = [at for at, text in enumerate(texts) if text]
    while left:
        found, again = finder.find([texts[at] for at in left]), []
        for at, (n_words, spans, _) in zip(left, found, strict=True):
            if not spans:
                continue
            total = totals.setdefault(at, n_words)
            hits[at] += sum(end - start for start, end in spans)
            if hits[at] > max_share * total:
                texts[at] = None
                continue
            texts[at] = _without(texts[at], spans)
            again.append(at)  # what now meets may form a window again, so look once more
        left = again
    return texts


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    places = [match.span() for match in WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def remove_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, max_share: float = 0.5, part_words: int = PART_WORDS
) -> DataFrame:
    """``docs`` with benchmark passages cut from ``text``, and without rows of which they are the larger part.

    Passages are what ``find_passages`` hits: runs of ``window`` item words or more, and whole shorter items. A row
    is dropped when over ``max_share`` of its words are hit. ``n_chars``, where there is such a column, follows the
    new text. All other columns and all rows without a hit stay as they are, null and empty texts included.
    """
    parts = _shared_parts(benchmark, window, part_words)

    def make(batch: pa.RecordBatch, finder: PartedFinder) -> dict[str, object]:
        texts = as_bytes(batch.column("text"))
        cut = cut_passages(texts, finder, max_share)
        keep = pa.array([new is not None or old is None for old, new in zip(texts, cut, strict=True)], pa.bool_())
        columns = {name: batch.column(name) for name in batch.schema.names}
        columns["text"] = pa.array(cut, pa.binary()).cast(pa.string())
        return {name: column.filter(keep) for name, column in columns.items()}

    plain = docs.toDF(*[f"c{i}" if name != "text" else name for i, name in enumerate(docs.columns)])
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in plain.schema)
    cut = _map_texts(plain, make, schema, parts, window).toDF(*docs.columns)
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
