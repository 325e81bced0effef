"""Identify languages by unigram models over the pieces of a fixed vocabulary.

A word can be cut into pieces in many ways.  Its probability in a language is
the sum over all of them, which a forward pass gives without listing them.
The piece probabilities are learnt by expectation maximisation: a forward and
a backward pass tell how often each piece is expected in the training words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.rows import some_rows
from vitrine.llm.vocabulary import SPACE, plain_pieces
from vitrine.session import checkpoint

UNKNOWN = "und"
#: Only words of letters are scored, in lower case; some of what this finds are other number signs.
LETTERS = re.compile(r"[^\W\d_]+")
#: Characters of a word worked on at once.
PART = 48
#: Words that are cut at once, and words whose scores a task keeps.
AT_ONCE, KEPT = 20_000, 500_000
#: Probabilities are multiplied by this for every character, to stay near one.
PER_CHARACTER = 12.0


@dataclass
class LanguageModel:
    languages: list[str]
    trie: Trie
    #: Scaled probability of each piece (rows) in each language (columns); the last row is for other characters.
    weights: np.ndarray


def fit(
    labelled: DataFrame, vocabulary: str, *, text_col: str = "text", label_col: str = "lang",
    sample: int = 4_000, rounds: int = 2,
) -> LanguageModel:
    """Learn from about ``sample`` rows of ``labelled``, spread evenly over it by a hash of the text.

    ``vocabulary`` is the path of a SentencePiece model file; only its list of
    pieces is used.  Rows without a label or text don't count.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("lang")).dropna()
    words = checkpoint(
        some_rows(rows, sample)
        .select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
        .where("word <> ''")
        .groupBy("lang", "word")
        .count()
    )
    languages = [r.lang for r in words.select("lang").distinct().orderBy("lang").collect()]
    names = plain_pieces(vocabulary)
    trie = Trie(names)
    scale = PER_CHARACTER ** np.array([*map(len, names), 1.0])[:, None]
    weights = np.full((len(names) + 1, len(languages)), 1 / len(names)) * scale
    for _ in range(rounds if languages else 0):
        model = words.sparkSession.sparkContext.broadcast(LanguageModel(languages, trie, weights))
        found = (
            words.mapInPandas(lambda batches, m=model: _expected(batches, m.value), "piece int, lang int, n double")
            .groupBy("piece", "lang")
            .agg(F.sum("n").alias("n"))
            .toPandas()  # at most one row for each piece and language
        )
        counts = np.full(weights.shape, 0.1)
        np.add.at(counts, (found["piece"].to_numpy(), found["lang"].to_numpy()), found["n"].to_numpy())
        counts[-1] = counts.mean()
        weights = counts / counts.sum(axis=0) * scale
    return LanguageModel(languages, trie, weights)


def language_column(spark, model: LanguageModel):
    """A column function: text to a struct of ``lang`` and ``score``, the probability of that language.

    Null texts and those without a letter are ``und`` with score 0, and so is
    everything if the model knows no language.  The whole text counts.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def language(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(shared.value)
        for batch in texts:
            yield scores.best(batch.tolist())

    return language


class WordScores:
    """Scores texts word by word and remembers the words' scores."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.index: defaultdict[str, int] = defaultdict()
        self.index.default_factory = self.index.__len__
        self.logs = np.zeros((0, len(self.model.languages)))

    def best(self, texts: list[str | None]) -> pd.DataFrame:
        """The best language of each text and its probability."""
        totals = np.zeros((len(texts), len(self.model.languages)))
        scored = np.zeros(len(texts), bool)
        waiting: list[tuple[int, np.ndarray]] = []
        for i, text in enumerate(texts):
            words = letter_words(text) if text and self.model.languages else []
            scored[i] = bool(words)
            for at in range(0, len(words), AT_ONCE):
                index = self.index
                waiting.append((i, np.array([index[word] for word in words[at : at + AT_ONCE]], np.int32)))
                if len(index) - len(self.logs) > AT_ONCE:
                    self._add(totals, waiting)
        self._add(totals, waiting)
        found = pd.DataFrame({"lang": UNKNOWN, "score": np.zeros(len(texts))})
        if scored.any():
            best = totals[scored].argmax(axis=1)
            found.loc[scored, "lang"] = np.array(self.model.languages, object)[best]
            found.loc[scored, "score"] = 1 / np.exp(totals[scored] - totals[scored].max(axis=1)[:, None]).sum(axis=1)
        return found

    def _add(self, totals: np.ndarray, waiting: list[tuple[int, np.ndarray]]) -> None:
        """Score the words not seen before, add up those of the waiting texts, and make room."""
        newest = reversed(self.index)
        new = [next(newest) for _ in range(len(self.index) - len(self.logs))][::-1]
        if new:
            self.logs = np.concatenate([self.logs, word_logs(new, self.model)])
        for i, words in waiting:
            totals[i] += self.logs[words].sum(axis=0)
        waiting.clear()
        if len(self.index) > KEPT:
            self._forget()


def letter_words(text: str) -> list[str]:
    """The maximal runs of letters of a text, in lower case."""
    words = LETTERS.findall(text.lower())
    if all(map(str.isalpha, words)):
        return words
    return [part for word in words for part in "".join([c if c.isalpha() else " " for c in word]).split()]


def word_logs(words: list[str], model: LanguageModel) -> np.ndarray:
    """The log of each word's scaled probability in each language, summed over all its segmentations.

    Words go through in parts.  What has been reached near a part's end is
    carried over into the next one, so that pieces may lie across the border.
    """
    words = [SPACE + word for word in words]
    logs = np.zeros((len(words), len(model.languages)))
    left, at, known = np.arange(len(words)), 0, np.ones((len(words), 1, len(model.languages)))
    while len(left):
        before = known.shape[1] - 1
        lattice = Lattice([words[i][at - before : at + PART] for i in left], model.trie)
        reached = lattice.forward(model.weights, known)
        last = lattice.first + lattice.length
        logs[left] += np.log(reached[last])
        at += PART
        more = np.array([len(words[i]) > at for i in left])
        left, last = left[more], last[more]
        near = np.arange(-min(at, model.trie.longest), 1)
        known = reached[last[:, None] + near] / reached[last][:, None]
    return logs


def _parts(words: list[str]) -> tuple[list[str], np.ndarray]:
    """Words to learn from; long ones in parts."""
    parts, owner = [], []
    for i, word in enumerate(words):
        word = SPACE + word
        for at in range(0, len(word), PART):
            parts.append(word[at : at + PART])
            owner.append(i)
    return parts, np.array(owner, np.int64)


class Trie:
    """The pieces of a vocabulary as a tree of characters, in arrays."""

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces), default=1)
        edges: dict[int, int] = {}
        ends = {}
        for i, piece in enumerate(pieces):
            node = 0
            for char in piece:
                node = edges.setdefault(node << 21 | ord(char), len(edges) + 1)
            ends[node] = i
        self.keys = np.array(sorted(edges), np.int64)
        self.child = np.array([edges[key] for key in self.keys.tolist()], np.int64)
        self.piece = np.full(len(edges) + 1, -1)
        self.piece[list(ends)] = list(ends.values())

    def step(self, nodes: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The child of each node by a character, 0 if there is none."""
        wanted = nodes << 21 | chars
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.child[at], 0)


class Lattice:
    """All ways to cut words into pieces, as arcs between the positions of each word."""

    def __init__(self, words: list[str], trie: Trie):
        self.length = np.array([len(w) for w in words], np.int64)
        self.first = np.concatenate([[0], np.cumsum(self.length + 1)[:-1]]).astype(np.int64)
        self.states = int(self.length.sum() + len(words))
        # a zero after each word leads nowhere in the trie, so no piece runs into the next word
        chars = np.frombuffer("".join([word + "\0" for word in words]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        at = np.flatnonzero(np.arange(self.states) != np.repeat(self.first + self.length, self.length + 1))
        begin, node, size = at, np.zeros(len(at), np.int64), 0
        starts, ends, pieces = [], [], []
        while len(at):
            node = trie.step(node, chars[at + size])
            size += 1
            piece = trie.piece[node]
            found = piece >= 0 if size > 1 else np.ones(len(at), bool)  # a character outside the vocabulary is -1
            starts.append(at[found])
            ends.append(at[found] + size)
            pieces.append(piece[found])
            at, node = at[node > 0], node[node > 0]
        self.start, self.end, self.piece = (np.concatenate([begin[:0], *x]) for x in (starts, ends, pieces))
        self.place = self.end - np.repeat(self.first, self.length + 1)[self.start]

    def forward(self, weights: np.ndarray, known: np.ndarray | None = None) -> np.ndarray:
        """For each position: the summed weight of all ways to reach it from the word's start.

        ``known`` has these sums for the first positions of each word, if more than the start is known.
        """
        return self._pass(self.start, self.end, self.place, self.first, weights, known)

    def backward(self, weights: np.ndarray) -> np.ndarray:
        """For each position: the summed weight of all ways from it to the word's end."""
        last = self.first + self.length
        to_end = np.repeat(last, self.length + 1)[self.start] - self.start
        return self._pass(self.end, self.start, to_end, last, weights)

    def _pass(self, source, target, step, seeds, weights, known=None) -> np.ndarray:
        reached = np.zeros((self.states, weights.shape[1]))
        known = np.ones((len(seeds), 1, weights.shape[1])) if known is None else known
        done = known.shape[1] - 1
        reached[seeds[:, None] + np.arange(done + 1)] = known
        order = np.lexsort((target, step))
        source, target, piece = source[order], target[order], self.piece[order]
        cuts = np.searchsorted(step[order], np.arange(1, step.max(initial=0) + 2))
        for low, high in zip(cuts[done:], cuts[done + 1 :]):
            heads = np.flatnonzero(np.diff(target[low:high], prepend=-1))
            reached[target[low:high][heads]] = np.add.reduceat(
                reached[source[low:high]] * weights[piece[low:high]], heads, axis=0
            )
        return reached


def _expected(batches: Iterator[pd.DataFrame], model: LanguageModel) -> Iterator[pd.DataFrame]:
    """How often each piece is expected in the words of each language."""
    counts = np.zeros(model.weights.shape)
    for batch in batches:
        column = batch["lang"].map({lang: i for i, lang in enumerate(model.languages)}).to_numpy()
        times, words = batch["count"].to_numpy(), batch["word"].tolist()
        for at in range(0, len(words), AT_ONCE):
            parts, owner = _parts(words[at : at + AT_ONCE])
            lattice = Lattice(parts, model.trie)
            ahead, behind = lattice.forward(model.weights), lattice.backward(model.weights)
            word = np.repeat(np.arange(len(parts)), lattice.length + 1)[lattice.start]
            lang = column[at:][owner[word]]
            whole = ahead[(lattice.first + lattice.length)[word], lang]
            share = ahead[lattice.start, lang] * model.weights[lattice.piece, lang] * behind[lattice.end, lang] / whole
            cell = (lattice.piece % len(counts)) * counts.shape[1] + lang
            counts += np.bincount(cell, share * times[at:][owner[word]], counts.size).reshape(counts.shape)
    piece, lang = np.nonzero(counts)
    yield pd.DataFrame({"piece": piece, "lang": lang, "n": counts[piece, lang]}).astype({"piece": "int32", "lang": "int32"})
