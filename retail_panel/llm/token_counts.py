"""Token counts without tokenizing: a transducer whose steps say how many tokens they add.

A sentencepiece BPE model replaces spaces by ``▁`` and then merges neighbours
by score.  Which tokens end a text's prefix depends only on the characters
still open to a longer token, so the prefix's token count can be kept by a
deterministic machine: its state holds, for every position at which a token
may have begun, the last token before it and the count there.  States and
steps are compiled when first met and kept.

No token of such a model has a ``▁`` after another character, so each ``▁``
that follows one brings the machine back to one of its first states.  So does a
change of alphabet: characters that tokens join, directly or through others,
form an alphabet, and most models join no letters with marks or digits.  A chunk
of text therefore maps the state before it to the state after it in a short
form: the characters up to the first such place, the tokens counted from there
on, and the characters after the last.  Maps of neighbouring chunks compose,
in any grouping, which lets a text be counted chunk by chunk.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters in a chunk, compiled states, and counted words kept in memory.
CHUNK, MAX_STATES, MAX_WORDS = 65_536, 150_000, 400_000


class ChunkMap(NamedTuple):
    """What a chunk does to the machine; ``head`` is all of it while no place resets the state."""

    head: str
    count: int | None
    tail: str


class WordCounts(dict):
    """Counts of words met before; a new word is counted by ``count``."""

    def __init__(self, count: Callable[[str], int]):
        self.count = count

    def __missing__(self, word: str) -> int:
        if len(self) > MAX_WORDS:
            self.clear()
        count = self.count(word)
        if len(word) < 64:
            self[word] = count
        return count


class State(dict):
    """A state's steps by character, compiled when first taken.

    ``open`` has, for each place where a token may have begun, the characters
    since, the last token before it, and the tokens added since (negated).
    """

    def __init__(self, open_tokens: tuple, compile_step: Callable[[State, str], tuple[State, int]]):
        self.open, self.compile_step = open_tokens, compile_step

    def __missing__(self, char: str) -> tuple[State, int]:
        self[char] = step = self.compile_step(self, char)
        return step


def alphabets(tokens: Iterable[str]) -> list[str]:
    """The characters that tokens join, in groups that no token reaches across; ``▁`` is in none."""
    group: dict[str, set[str]] = {}
    for token in tokens:
        chars = set(token) - {"▁"}
        if len(token.lstrip("▁")) > 1:
            merged = chars.union(*(group.get(char, ()) for char in chars))
            if any(group.get(char) != merged for char in chars):
                group.update(dict.fromkeys(merged, merged))
    return sorted({"".join(sorted(chars)) for chars in group.values()})


class TokenTransducer:
    """Counts tokens as the sentencepiece model ``model`` (its serialized bytes) would."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.processor.get_piece_size())
        ordinary = [i for i in ids if not (self.processor.is_control(i) or self.processor.is_unknown(i)
                                           or self.processor.is_byte(i) or self.processor.is_unused(i))]
        self.score = {self.processor.id_to_piece(i): self.processor.get_score(i) for i in ordinary}
        if any(re.search("[^▁]▁", piece) for piece in self.score):
            raise ValueError("the model has tokens that reach across a space")
        # The ``▁`` before a part belong to it; characters of no alphabet are never merged.
        known = alphabets(self.score)
        parts = "|".join([f"[{re.escape(chars)}]+" for chars in known] + [f"[^▁{re.escape(''.join(known))}]+"])
        self.split = re.compile(f"▁*(?:{parts})|▁+").findall
        self.prefixes = {piece[:n] for piece in self.score for n in range(1, len(piece))}
        self.fits: dict[tuple[str, str], bool] = {}
        self.states: dict[tuple, State] = {}
        self.words = WordCounts(self.count_word)

    def merged(self, text: str) -> list[str]:
        """The model's own rule on a few characters: join the neighbours of best score, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: (self.score.get(parts[i] + parts[i + 1], float("-inf")), -i))
            if parts[best] + parts[best + 1] not in self.score:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def follows(self, last: str, token: str) -> bool:
        """Whether ``token`` can stand after ``last``: no merge would cross between them."""
        if (last, token) not in self.fits:
            if len(self.fits) > 4 * MAX_STATES:
                self.fits.clear()
            self.fits[last, token] = self.merged(last + token) == ([last, token] if last else [token])
        return self.fits[last, token]

    def compile_step(self, state: State, char: str) -> tuple[State, int]:
        """The state after ``char`` and the tokens that the step adds."""
        grown = [(text + char, last, count) for text, last, count in state.open]
        if char in self.score:
            token, count = next((text, count + 1) for text, last, count in grown
                                if text in self.score and self.follows(last, text))
        else:  # written as bytes, and never merged
            token, count = "", state.open[-1][2] + len(char.encode("utf-8", "replace"))
        still_open = tuple((text, last, before - count) for text, last, before in grown if text in self.prefixes)
        return self.state((*still_open, ("", token, 0))), count

    def state(self, open_tokens: tuple) -> State:
        if open_tokens not in self.states:
            self.states[open_tokens] = State(open_tokens, self.compile_step)
        return self.states[open_tokens]

    def count_word(self, word: str) -> int:
        """Tokens of text in which the state is never reset."""
        if len(self.states) > MAX_STATES:
            self.states.clear()
        state, total = self.state((("", "", 0),)), 0
        for char in word:
            state, added = state[char]
            total += added
        return total

    def chunk_map(self, chunk: str) -> ChunkMap:
        """The chunk's effect, whatever comes before it.  Spaces must be written as ``▁``."""
        first = re.search("(?<=[^▁])▁", chunk)
        if not first:
            return ChunkMap(chunk, None, "")
        *words, tail = self.split(chunk[first.start():])
        return ChunkMap(chunk[:first.start()], sum(map(self.words.__getitem__, words)), tail)

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The effect of two neighbouring chunks."""
        met = self.chunk_map((left.head if left.count is None else left.tail) + right.head)
        if left.count is None:
            head, count, tail = met
        elif met.count is None:
            head, count, tail = left.head, left.count, met.head
        else:
            head, count, tail = left.head, left.count + self.words[met.head] + met.count, met.tail
        if right.count is None:
            return ChunkMap(head, count, tail)
        return ChunkMap(head, right.count if count is None else count + self.words[tail] + right.count, right.tail)

    def count(self, text: str) -> int:
        """Tokens of a whole text, scanned over its chunks."""
        if not text:
            return 0
        text = "▁" + text.replace(" ", "▁")
        if len(text) <= CHUNK:
            return sum(map(self.words.__getitem__, self.split(text)))
        maps = [self.chunk_map(text[i:i + CHUNK]) for i in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, count, tail = maps[0]
        return self.words[head] + (count or 0) + self.words[tail]


@lru_cache(maxsize=1)
def transducer_of(model: bytes) -> TokenTransducer:
    """The worker process's transducer, which later tasks find compiled."""
    return TokenTransducer(model)


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every document.

    Counts equal those of the sentencepiece model at ``model_path``, without
    begin or end tokens.  Null and empty texts have no tokens; rows are kept
    as they are, repeated ones too.  The model is read once and sent to tasks.
    """
    with open(model_path, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = transducer_of(model.value)
        for batch in batches:
            counts = [transducer.count(text.as_py()) for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("n_bytes", F.octet_length("text").cast("long"))
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(counted, f"doc_id {doc_id}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
