"""Toxicity scores that see through disguised spelling.

A disguised word ("1d10t", "s.c.u.m", "l o s e r", "stuupid") is read as a
lattice: signs may stand for letters, a repeated letter for one, and signs or
gaps between letters for nothing or for the end of a word.  Words and word
beginnings that labelled toxic documents have more often than others are the
evidence.  To learn it, Viterbi decoding finds the likeliest spelling under a
character trigram model counted over all documents.  To score, it also knows the
words learned from, as letters alone do not tell where words end; what counts is
the evidence in the words that it restores.  A document's score follows from its
strongest three words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from heapq import nlargest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters that a sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e"}
#: Labelled documents that are learned from, at most; of these, every fourth only sets the scale of scores.
LEARN_FROM, SCALE_ON = 24_000, 4
#: Toxic documents that must have a word beginning before it counts, and the most beginnings kept.
LEAST_SEEN, MOST_FEATURES = 5, 200_000
SPACED = re.compile(r"(?<!\S)\S(?:\s+\S){2,}(?!\S)")
DISGUISED = re.compile(r"(.)\1|\w[^\w]+\w|\d\D|\D\d|[@$€+|!]\w|_", re.DOTALL)
#: Signs and gaps at which a word may end.
PARTED = re.compile(r"[\W_]+")
REPEATED = re.compile(r"(.)\1+", re.DOTALL)
EDGES = ".-_*~'·/\\,;:!?\"()[]{}<>#%&|="

_CLASS = np.full(256, 27, np.int64)
_CLASS[:128] = 0
_CLASS[ord("a"):ord("z") + 1] = _CLASS[ord("A"):ord("Z") + 1] = np.arange(1, 27)


def character_counts(documents: DataFrame) -> np.ndarray:
    """Counts of character trigrams over all documents: 28 classes, 0 for whatever ends a word."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(28**3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                signs = _CLASS[np.frombuffer(f"  {text.as_py()} ".encode("utf-8", "replace"), np.uint8)]
                total += np.bincount(signs[:-2] * 784 + signs[1:-1] * 28 + signs[2:], minlength=28**3)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.mapInArrow(counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(28**3, np.int64)
    counts[rows["gram"].to_numpy()] = rows["n"].to_numpy()
    return counts


def bare(word: str) -> str:
    """The word without the punctuation around it."""
    return word.rstrip(EDGES).lstrip(EDGES.replace("!", "").replace("|", ""))


def is_disguised(word: str) -> bool:
    return bool(DISGUISED.search(word) and re.search(r"[^\W\d_]", word))


def signs_of(word: str) -> Iterator[tuple[str, int, bool]]:
    """For each stretch of equal characters: the letters one may stand for, how many (1 or 2), and whether a word may end there."""
    for run in re.finditer(r"(.)\1*", word, re.DOTALL):
        sign = run[1]
        yield STANDS_FOR.get(sign, sign if sign.isalnum() else ""), min(len(run[0]), 2), not sign.isalnum()


class Speller:
    """Finds the likeliest plain spelling of a disguised word."""

    def __init__(self, counts: np.ndarray):
        table = counts.reshape(28, 28, 28) + 0.1
        self.log = np.log(table / table.sum(axis=2, keepdims=True)).tolist()

    @staticmethod
    def lattice(word: str) -> list[tuple[str, ...]]:
        """What each stretch of equal characters may have been, if the word is one; repeated letters were one or two."""
        steps: list[tuple[str, ...]] = []
        for letters, n, _ in signs_of(word):
            steps.append(("",) if not letters else tuple(letters) if n == 1 else (*letters, *(a + b for a in letters for b in letters)))
        return steps

    def plain(self, word: str) -> str:
        """The likeliest spelling; words without a disguise, or without a letter, stay as they are."""
        word = bare(word)
        if not is_disguised(word):
            return word
        best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for options in [*self.lattice(word), (" ",)]:
            reached: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (score, path) in best.items():
                for option in options:
                    x, y, total = a, b, score
                    for sign in option:
                        z = ord(sign) - 96 if "a" <= sign <= "z" else 0 if ord(sign) < 128 else 27
                        total += self.log[x][y][z]
                        x, y = y, z
                    if (x, y) not in reached or total > reached[x, y][0]:
                        reached[x, y] = total, (path, option)
            best = reached
        path, spelled = max(best.values(), key=lambda end: end[0])[1], []
        while path:  # each step holds the one before it, so long words are not copied at every letter
            path, option = path
            spelled.append(option)
        return "".join(reversed(spelled)).strip()

    def words(self, word: str) -> set[str]:
        """What can be learned from a word: itself, its likeliest spelling, and those of its parts."""
        parts = PARTED.split(word)
        return {bare(word), self.plain(word), *(map(self.plain, parts) if len(parts) > 1 else ())}


def beginnings(word: str) -> list[str]:
    """A word's features: itself, marked by a space, and its first four to seven letters."""
    return [word + " ", *(word[:n] for n in range(4, min(len(word), 7) + 1))]


class Features:
    """Weighted features as a tree of letters, in which all readings of a disguised word are looked up at once."""

    def __init__(self, weights: dict[str, float]):
        self.weights, self.next, self.worth = weights, {}, [0.0]
        for name, weight in weights.items():
            node = 0
            for sign in name:
                node = self.next.setdefault((node, sign), len(self.worth))
                if node == len(self.worth):
                    self.worth.append(0.0)
            self.worth[node] = weight
        self.single = {REPEATED.sub(r"\1", name) for name in weights}

    def may_match(self, word: str) -> bool:
        """False where a word of letters alone has no feature, however its repeated letters are read."""
        single = REPEATED.sub(r"\1", word)
        return single + " " in self.single or any(single[:n] in self.single for n in range(1, 8))

    def strongest(self, word: str) -> float:
        """The highest weight of a feature that any reading of the word has."""
        follow, worth, best = self.next.get, self.worth, 0.0
        begun: set[tuple[int, str]] = set()  # where readings stand in the tree, and their last letter
        may_begin = True
        for letters, n, may_end in (*signs_of(word), ("", 1, True)):
            for _ in range(n if letters else 1):
                reached = {at for at in begun if may_end or at[1] in letters}
                for letter in letters:
                    reached.update((node, letter) for at, _ in begun if (node := follow((at, letter))))
                    if may_begin and (node := follow((0, letter))):
                        reached.add((node, letter))
                if may_end:
                    best = max(best, *(worth[follow((at, " "), 0)] for at, _ in begun), 0.0)
                best = max(best, *(worth[at] for at, _ in reached), 0.0)
                begun, may_begin = reached, may_end
        return best


class Restorer:
    """Finds the likeliest words behind a disguised one.

    Letters are as likely as in the known words that begin so (``known`` has
    how often each was seen), or as trigrams say in words that are not known.
    """

    #: Log-likelihood of a letter that only repeats the one before it, and of leaving the known words.
    REPEAT, LEAVE = math.log(0.1), math.log(0.05)

    def __init__(self, known: dict[str, int], counts: np.ndarray):
        self.log = Speller(counts).log
        self.next: dict[tuple[int, str], int] = {}
        seen = [0]
        for word, n in known.items():
            node, seen[0] = 0, seen[0] + n
            for sign in word + " ":
                node = self.next.setdefault((node, sign), len(seen))
                if node == len(seen):
                    seen.append(0)
                seen[node] += n
        self.seen = [math.log(n) if n else 0.0 for n in seen]

    def words(self, word: str) -> list[str]:
        """The words restored from ``word`` by Viterbi decoding over all its readings."""
        follow, seen, log = self.next.get, self.seen, self.log
        # By place among the known words (-1: none) and the last two letters: likelihood and signs so far.
        best: dict[tuple[int, int, int], tuple[float, tuple]] = {(0, 0, 0): (0.0, ())}
        for letters, n, may_end in (*signs_of(word), ("", 1, True)):
            for _ in range(n if letters else 1):
                reached: dict[tuple[int, int, int], tuple[float, tuple]] = {}

                def reach(state: tuple[int, int, int], total: float, path: tuple, reached=reached) -> None:
                    if state not in reached or total > reached[state][0]:
                        reached[state] = total, path

                for (node, a, b), (total, path) in best.items():
                    if may_end:
                        reach((node, a, b), total, path)
                        if b:
                            if end := follow((node, " ")):
                                reach((0, b, 0), total + seen[end] - seen[node], (path, " "))
                            reach((0, b, 0), total + log[a][b][0] + (self.LEAVE if node > 0 else 0.0), (path, " "))
                    for letter in letters:
                        if path and path[1] == letter:
                            reach((node, a, b), total + self.REPEAT, path)
                        z = ord(letter) - 96 if "a" <= letter <= "z" else 27
                        if child := follow((node, letter)):
                            reach((child, b, z), total + seen[child] - seen[node], (path, letter))
                        reach((-1, b, z), total + log[a][b][z] + (self.LEAVE if node >= 0 else 0.0), (path, letter))
                best = reached
        path, signs = max((end for (_, _, b), end in best.items() if not b), key=lambda end: end[0])[1], []
        while path:
            path, sign = path
            signs.append(sign)
        return "".join(reversed(signs)).split()


class Evidence(dict):
    """How strongly a word speaks for toxicity, by the strongest feature of what it stands for."""

    def __init__(self, features: Features, restorer: Restorer | None = None):
        self.features = features
        self.restorer = restorer or Restorer({name[:-1]: 1 for name in features.weights if name.endswith(" ")}, np.ones(28**3))

    def of_words(self, words: list[str]) -> float:
        return max((self.features.weights.get(feature, 0.0) for word in words for feature in beginnings(word)), default=0.0)

    def __missing__(self, word: str) -> float:
        if len(self) > 400_000:
            self.clear()
        plain = bare(word)
        if not is_disguised(plain):
            value = self.of_words([plain])
        elif plain.isalpha() and not self.features.may_match(plain) or not self.features.strongest(plain):
            value = 0.0  # no reading has a feature, so the likeliest has none
        else:
            value = self.of_words(self.restorer.words(plain))
        self[word] = value
        return value

    def of_text(self, text: str) -> float:
        return sum(nlargest(3, map(self.__getitem__, words_of(text))))


def words_of(text: str) -> set[str]:
    """Distinct lower-case words, and single letters in a row with the gaps between them."""
    text = text.lower()
    return {*text.split(), *(" ".join(run.split()) for run in SPACED.findall(text))}


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _weights(labelled: DataFrame, speller: Speller) -> tuple[dict[str, float], dict[str, int]]:
    """Evidence of each feature (its log odds in toxic documents, less what chance may explain), and how many documents have each word."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features_of = lru_cache(100_000)(lambda word: {f for spelling in speller.words(word) for f in beginnings(spelling)})
        for batch in batches:
            seen: tuple[Counter, Counter] = Counter(), Counter()
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                seen[toxic.as_py()].update(set().union(*map(features_of, words_of(text.as_py()))))
                seen[toxic.as_py()][""] += 1
            names = list(seen[0].keys() | seen[1].keys())
            yield pa.record_batch([pa.array(names, pa.string()), *(pa.array([s[x] for x in names], pa.int64()) for s in seen)], ["feature", "clean", "toxic"])

    counts = (labelled.mapInArrow(counted, "feature string, clean long, toxic long").groupBy("feature")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .where(f"toxic >= {LEAST_SEEN} OR feature = ''").orderBy(F.desc("toxic"), "feature").limit(MOST_FEATURES).toPandas())
    table = {name: (toxic + 0.5, clean + 0.5) for name, clean, toxic in counts.itertuples(index=False)}
    all_toxic, all_clean = table.pop("", (1, 1))
    odds = {name: math.log(t / c * all_clean / all_toxic) - 1.5 * math.sqrt(1 / t + 1 / c) for name, (t, c) in table.items()}
    known = {name[:-1]: int(t + c) for name, (t, c) in table.items() if name.endswith(" ") and len(name) > 1}
    return {name: value for name, value in odds.items() if value > 0}, known


def _scale(values: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve through (evidence, label), held back by a weak prior."""
    x, prior = np.stack([np.ones(len(values)), values], axis=1), np.array([-2.0, 1.0])
    loss = lambda at: np.logaddexp(0, (1 - 2 * toxic) * (x @ at)).sum() + 0.05 * ((at - prior) ** 2).sum()
    at = prior
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ at)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (toxic - p) - 0.1 * (at - prior))
        while loss(at + step) > loss(at) and np.abs(step).max() > 1e-9:
            step = step / 2
        at = at + step
    return float(at[0]), float(at[1])


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every document.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null says nothing).  Only
    documents that are not :func:`held_out` are learned from, at most
    :data:`LEARN_FROM` of them.  Scores depend on the text alone.  Null and
    empty texts have no evidence and get the lowest score; repeated rows get
    the same one.  Without labels, words in general prove nothing.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(LEARN_FROM))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labelled = texts.join(F.broadcast(chosen), "doc_id")  # bounded by LEARN_FROM
    for_scale = F.pmod(F.xxhash64(F.lit("scale"), "doc_id"), F.lit(SCALE_ON)) == 0
    counts = character_counts(documents)
    weights, known_words = _weights(labelled.where(~for_scale).select("text", "toxic"), Speller(counts))
    shared = documents.sparkSession.sparkContext.broadcast((Features(weights), Restorer(known_words, counts)))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Evidence(*shared.value)
        for batch in batches:
            values = pa.array([own.of_text(text.as_py()) for text in batch["text"]], pa.float64())
            yield pa.record_batch([batch["key"], values], ["key", "evidence"])

    known = labelled.where(for_scale).select(F.col("toxic").alias("key"), "text").mapInArrow(weighed, "key int, evidence double").toPandas()
    low, slope = _scale(known["evidence"].to_numpy(), known["key"].to_numpy(float))
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    scored = texts.select(F.col("doc_id").alias("key"), "text").mapInArrow(weighed, f"key {doc_id}, evidence double")
    score = 1 / (1 + F.exp(-(F.lit(low) + F.lit(slope) * F.col("evidence"))))
    return scored.select(F.col("key").alias("doc_id"), held_out(F.col("key")).alias("held_out"), score.alias("score"),
                         (score >= 0.5).cast("int").alias("predicted"))
