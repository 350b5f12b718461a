"""Toxicity scores of documents, robust against disguised spelling.

Disguise is treated as a noisy channel: letters may have been written as digits or symbols, stretched, or set apart.
Each disguised word becomes a lattice of the letters it may stand for, and the Viterbi path under a character model of
the corpus restores it. A logistic model over the restored words and their beginnings then scores the document.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.common import as_bytes, bound_batches, map_columns, returning_memory, stored

# The letters that a digit or symbol may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c", "£": "l",
}
# Classes of the character model: 0 is a word's edge, 1 to 26 are a to z, 27 is any other letter.
CLASSES = 28
BYTE_CLASS = np.array(
    [b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 27 if b >= 128 else 0 for b in range(256)], np.int32
)
# What disguises a word: marks between its letters, lookalikes before the first or behind any letter, tripled letters.
MARK = re.compile(r"[^a-z\u0080-\uffff]")
LOOKALIKE_FIRST = re.compile(r"[^\w\s]*[\d@$!|+€(£]")
LOOKALIKE_OR_TRIPLE = re.compile(r"[^\W\d_][\d@$!|+€£]|([^\W\d_])\1\1")
LETTERS = re.compile(r"[^\W\d_]+")
# A path through a long word is settled each time after this many stretches of equal characters.
SETTLE_AFTER = 40
# Words of so many characters or fewer, side by side, may be pieces of a longer one.
PIECE = 4
PUNCTUATION = ".,;:?!\"'"
# Marks a term that several different words of a document share.
AGAIN = "+"


def count_characters(docs: DataFrame) -> np.ndarray:
    """How often each class of character follows each two others, over all texts: an array of CLASSES cubed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                raw = b"  ".join(text or b"" for text in as_bytes(batch.column("text").slice(at, 500)))
                codes = BYTE_CLASS[np.frombuffer(b"  " + raw + b" ", np.uint8)]
                total += np.bincount(codes[:-2] * CLASSES**2 + codes[1:-1] * CLASSES + codes[2:], minlength=CLASSES**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["code", "n"])

    counts = np.zeros(CLASSES**3, np.int64)
    for code, n in docs.select("text").mapInArrow(returning_memory(count), "code long, n long").groupBy("code").agg(F.sum("n")).collect():
        counts[code] = n
    return counts


def letter_costs(counts: np.ndarray) -> np.ndarray:
    """Minus the log probability of a class after two others, smoothed by what follows the second alone."""
    three = counts.reshape(CLASSES, CLASSES, CLASSES).astype(float)
    two = three.sum(0) + 0.5
    two /= two.sum(1, keepdims=True)
    return -np.log((three + 5 * two) / (three.sum(2, keepdims=True) + 5))


class Restorer:
    """Restores disguised words by the cheapest path through the letters they may stand for."""

    def __init__(self, costs: np.ndarray) -> None:
        self.costs = costs.tolist()

    def options(self, word: str) -> list[tuple[str, ...]]:
        """For each stretch of equal characters, what it may have been."""
        found = []
        for char, run in groupby(word):
            size = len(list(run))
            letters = LOOKALIKES.get(char, char if char.isalpha() else "")
            if size > 2 or not letters:  # stretched letters are one or two; marks set letters apart
                found.append(tuple(x for one in letters for x in (one, one * 2)) or ("",))
            else:
                found.append(tuple(one * size for one in letters))
        return found

    def restore(self, word: str) -> str:
        paths, settled = {(0, 0): (0.0, "")}, []
        for place, options in enumerate([*self.options(word), (" ",)], 1):
            ahead: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, text) in paths.items():
                for option in options:
                    x, y, total = a, b, cost
                    for char in option:
                        code = ord(char) - 96 if "a" <= char <= "z" else 0 if char == " " else 27
                        total += self.costs[x][y][code]
                        x, y = y, code
                    if (x, y) not in ahead or total < ahead[x, y][0]:
                        ahead[x, y] = (total, text + option)
            paths = ahead
            if place % SETTLE_AFTER == 0:
                state = min(paths, key=paths.get)
                settled.append(paths[state][1])
                paths = {state: (0.0, "")}
        return "".join([*settled, min(paths.values())[1]]).strip()


def is_disguised(word: str) -> bool:
    """Whether a word in lower case may hide another; takes time in proportion to its length."""
    first, last = LETTERS.search(word), LETTERS.search(word[::-1])
    if not first or not last:
        return False
    inside = MARK.search(word, first.start() + 1, len(word) - last.start() - 1)
    return bool(inside or LOOKALIKE_FIRST.match(word) or LOOKALIKE_OR_TRIPLE.search(word))


def word_terms(word: str, restorer: Restorer) -> set[str]:
    """What a word adds to a document's features: its runs of letters and the restored word, each with its beginnings.

    Those are the first four, five and six letters of longer ones; short ones count only whole.
    """
    words = set(LETTERS.findall(word))
    if is_disguised(word):
        words.add(restorer.restore(word.strip(".,;:?\"'")))
    return {term for one in words if one for term in (("=" + one, one[:4], one[:5], one[:6]) if len(one) > 3 else ("=" + one,))}


def joined_pieces(words: list[str], wanted: set[str], longest: int) -> set[str]:
    """Wanted words that short words side by side make together, and joined ones that hold lookalikes."""
    found = set()
    bare = [word.strip(PUNCTUATION) or word if len(word) <= PIECE + 3 else word for word in words]
    for first, start in enumerate(bare):
        if len(start) > PIECE:
            continue
        joined = start
        for count, piece in enumerate(bare[first + 1 : first + longest], 2):
            if len(piece) > PIECE or len(joined) + len(piece) > longest:
                break
            joined += piece
            if (len(joined) > 3 or len(joined) == count) and (joined in wanted or not joined.isalpha()):
                found.add(joined)
    return found


def lower_words(text: str | None) -> list[str]:
    """The text's words in lower case, with stretches of four or more single characters as one word more."""
    words = (text or "").lower().split()
    if len(words) > 3:
        single = np.fromiter(map(len, words), np.int32, len(words)) == 1
        edges = np.flatnonzero(np.diff(np.concatenate(([0], single.view(np.int8), [0]))))
        words += ["".join(words[a:b]) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True) if b - a > 3]
    return words


class TermFinder:
    """Finds the terms of texts; what words add is kept for up to ``keep`` words."""

    def __init__(self, costs: np.ndarray, wanted: frozenset[str] | None = None, keep: int = 100_000) -> None:
        self.restorer, self.wanted, self.keep = Restorer(costs), wanted, keep
        self.known: dict[str, set[str]] = {}
        self.plain: set[str] = set()  # words that add nothing wanted
        self.whole = {term.removeprefix("=").removesuffix(AGAIN) for term in wanted or ()}
        self.longest = max(map(len, self.whole), default=0)

    def find(self, texts: list[str | None]) -> list[set[str]]:
        split = [lower_words(text) for text in texts]
        if self.whole:
            split = [words + list(joined_pieces(words, self.whole, self.longest)) for words in split]
        if len(self.plain) + len(self.known) > self.keep:
            self.known, self.plain = {}, set()
        for word in set().union(*split).difference(self.plain, self.known):
            terms = word_terms(word, self.restorer)
            if self.wanted is not None:
                terms = {term for term in terms if term in self.wanted or term + AGAIN in self.wanted}
            if terms:
                self.known[word] = terms
            else:
                self.plain.add(word)
        return [self._terms(self.known.keys() & set(words)) for words in split]

    def _terms(self, words: set[str]) -> set[str]:
        """The words' terms, and once more, marked, those that several different words share."""
        terms: set[str] = set()
        again: set[str] = set()
        for word in words:
            own = self.known[word]
            again |= terms & own
            terms |= own
        return terms.union(term + AGAIN for term in again)


@dataclass
class ToxicityModel:
    costs: np.ndarray
    weights: dict[str, float]
    bias: float


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 20_000, max_terms: int = 2_000) -> ToxicityModel:
    """Fit the model on documents (doc_id, text) whose ``labels`` (doc_id, toxic) are 0 or 1.

    The character model counts all of ``docs``. The classifier learns from a sample of about ``max_docs`` labelled
    documents, chosen by a hash of their ids, each text once; its terms are the ``max_terms`` that most exceed in
    toxic documents what their frequency elsewhere explains. Labels that are null or name no document are unused. If
    the sample lacks toxic or clean documents, every text scores the share of toxic ones.
    """
    bound_batches(docs.sparkSession)
    costs = letter_costs(count_characters(docs))
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    total = labels.count()
    if total > max_docs:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * max_docs / total))
    sample = docs.select("doc_id", "text").join(labels, "doc_id").groupBy(F.xxhash64("text").alias("copy")).agg(
        F.first("text").alias("text"), F.max("toxic").alias("toxic")
    )
    sample = stored(sample.select("text", "toxic"))
    sizes = {toxic: n for toxic, n in sample.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    model = ToxicityModel(costs, {}, math.log((toxic + 0.5) / (clean + toxic + 1) / ((clean + 0.5) / (clean + toxic + 1))))
    if clean and toxic:
        terms = _telling_terms(sample, costs, clean, toxic, max_terms)
        if terms:
            model = ToxicityModel(costs, *_fit(sample, costs, terms))
    return model


def _telling_terms(sample: DataFrame, costs: np.ndarray, clean: int, toxic: int, max_terms: int) -> list[str]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TermFinder(costs)
        for batch in batches:
            for at in range(0, batch.num_rows, 250):  # the words and terms of few texts at a time are in memory
                rows = batch.slice(at, 250)
                found: tuple[Counter, Counter] = (Counter(), Counter())
                for terms, label in zip(finder.find(rows.column("text").to_pylist()), rows.column("toxic").to_pylist(), strict=True):
                    found[label].update(terms)
                terms = list(found[0].keys() | found[1].keys())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms, pa.string()), *(pa.array([one[t] for t in terms], pa.int64()) for one in found)],
                    names=["term", "clean", "toxic"],
                )

    share = toxic / (clean + toxic)
    excess = F.expr(f"(toxic - (clean + toxic) * {share}) / sqrt((clean + toxic) * {share} * {1 - share} + 1)")
    counts = sample.mapInArrow(returning_memory(count), "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    best = counts.where("toxic > 2").withColumn("excess", excess).where("excess > 3")
    return [row.term for row in best.orderBy(F.desc("excess"), "term").limit(max_terms).collect()]


def _fit(sample: DataFrame, costs: np.ndarray, terms: list[str]) -> tuple[dict[str, float], float]:
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizerModel

    wanted = frozenset(terms)

    def make(batch: pa.RecordBatch, finder: TermFinder) -> dict[str, object]:
        return {"terms": [sorted(x) for x in finder.find(batch.column("text").to_pylist())], "label": batch.column("toxic")}

    rows = map_columns(sample, make, "terms array<string>, label double", prepare=lambda: TermFinder(costs, wanted))
    encoder = CountVectorizerModel.from_vocabulary(terms, "terms", "features").setBinary(True)
    fitted = LogisticRegression(regParam=0.0002, elasticNetParam=1.0, standardization=False, maxIter=60).fit(
        encoder.transform(rows).select("features", "label")
    )
    weights = fitted.coefficients.toArray()
    return {term: float(w) for term, w in zip(terms, weights, strict=True) if w}, float(fitted.intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with the score, from 0 to 1, of each whole ``text`` in the column ``name``.

    Only the text counts; a null or empty one has no terms and scores low. Every row and column stays, except a
    column that is already called ``name``.
    """
    docs = docs.drop(name)
    wanted = frozenset(model.weights)

    def make(batch: pa.RecordBatch, finder: TermFinder) -> dict[str, object]:
        found = finder.find(batch.column("text").to_pylist())
        sums = [model.bias + sum(model.weights.get(term, 0.0) for term in sorted(terms)) for terms in found]
        scores = 1 / (1 + np.exp(-np.clip(np.array(sums, float), -500, 500)))
        return {**{column: batch.column(column) for column in batch.schema.names}, "score": scores}

    plain = docs.toDF(*[column if column == "text" else f"c{i}" for i, column in enumerate(docs.columns)])
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in plain.schema) + ", score double"
    scored = map_columns(plain, make, schema, prepare=lambda: TermFinder(model.costs, wanted))
    return scored.toDF(*docs.columns, name)
