"""Token counts from a finite-state transducer compiled from a tokenizer's vocabulary.

Byte-pair encoding looks global, but neighbouring tokens decide everything: a sequence of tokens is the encoding of its
text exactly if each two neighbours are the encoding of theirs. So a reader needs to know, for every place where a token
that is still open may have begun, only the last token before it. These are finitely many states, and reading a character
changes the state and the number of tokens so far by a fixed amount. States and transitions are compiled when first met.

No token holds a space after another character, so from each such space on counts don't depend on what came before. A
chunk of text thus maps any state before it to one state and count after it, but for its first few characters; such maps
are composed in any grouping, and no text needs to be read as a whole.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import ship_package

SPACE = "▁"
RESTART = re.compile(f"(?<=[^{SPACE}]){SPACE}")
CHUNK = 1 << 16
# States are compiled anew beyond this number, which bounds the memory of a task.
MOST_STATES = 1 << 19

# For each start of an open token: its characters, the token before it, and tokens up to there less those up to here.
State = tuple[tuple[str, str, int], ...]
FRESH: State = (("", "", 0),)


class Chunk(NamedTuple):
    """What a chunk does to a count: ``head`` depends on the state before it, the rest adds ``tokens`` and ends in ``end``."""

    head: str
    tokens: int = 0
    end: State | None = None


class Transducer:
    """Counts the tokens of text in which spaces are written as ``SPACE``."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.starts = {t[:k] for t in scores for k in range(1, len(t))}
        self.pairs = {t[i:i + 2] for t in scores for i in range(len(t) - 1)}
        if any(p[1] == SPACE != p[0] for p in self.pairs):
            raise ValueError("tokens that span words are not supported")
        self.clear()

    def clear(self) -> None:
        self.states: list[State] = []
        self.steps: list[dict[str, tuple[int, int]]] = []
        self.numbers: dict[State, int] = {}
        self.stands = functools.cache(self._stands)

    def number(self, state: State) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
        return self.numbers[state]

    def _stands(self, before: str, token: str) -> bool:
        """Whether the encoding of both together is these two tokens: merge the best pair, the first of equals."""
        parts = list(before + token)
        while True:
            merged = [self.scores.get(a + b, -float("inf")) for a, b in zip(parts, parts[1:])]
            best = max(merged, default=-float("inf"))
            if best == -float("inf"):
                return parts == [t for t in (before, token) if t]
            at = merged.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def compile(self, state: int, char: str) -> tuple[int, int]:
        """The transition of a state at a character: next state and tokens added."""
        if char not in self.scores:
            # Spelled in bytes, which nothing joins.
            return self.number(FRESH), len(char.encode())
        ended = ((begun + char, before, tokens) for begun, before, tokens in self.states[state])
        going = list(ended)
        token, added = next((t, n + 1) for t, before, n in going if t in self.scores and self.stands("", t)
                            and self.stands(before, t))
        # What cannot join the next token need not be remembered.
        kept = [(t, before if before and before[-1] + t[0] in self.pairs else "", n - added)
                for t, before, n in going if t in self.starts]
        return self.number((*kept, ("", token, 0))), added

    def run(self, text: str, state: State = FRESH) -> tuple[int, State]:
        """Tokens that ``text`` adds after ``state``, and the state behind it."""
        at, tokens, steps = self.number(state), 0, self.steps
        for char in text:
            try:
                at, added = steps[at][char]
            except KeyError:
                steps[at][char] = at, added = self.compile(at, char)
            tokens += added
        return tokens, self.states[at]

    def chunk(self, text: str) -> Chunk:
        if len(self.states) > MOST_STATES:
            self.clear()
        restart = RESTART.search(text)
        return Chunk(text[:restart.start()], *self.run(text[restart.start():])) if restart else Chunk(text)

    def compose(self, a: Chunk, b: Chunk) -> Chunk:
        """The map of two chunks in a row; associative, so that chunks can be joined in any grouping."""
        if a.end is None and b.head[:1] == SPACE and a.head[-1:] not in ("", SPACE):
            a = Chunk(a.head, 0, FRESH)
        if a.end is None:
            return Chunk(a.head + b.head, b.tokens, b.end)
        tokens, end = self.run(b.head, a.end)
        return Chunk(a.head, a.tokens + tokens + b.tokens, b.end or end)

    def count(self, text: str, width: int = CHUNK) -> int:
        """Tokens of a text, whose chunk maps are composed pair by pair."""
        maps = [self.chunk(text[k:k + width]) for k in range(0, len(text), width)] or [Chunk("")]
        while len(maps) > 1:
            joined = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = joined + maps[2 * len(joined):]
        return self.run(maps[0].head)[0] + maps[0].tokens


@functools.cache
def transducer(model: str) -> Transducer:
    """The transducer of a sentencepiece BPE model with byte fallback; one for each Python worker and model."""
    found = sentencepiece.SentencePieceProcessor(model_file=model)
    plain = [i for i in range(found.get_piece_size())
             if not (found.is_byte(i) or found.is_control(i) or found.is_unknown(i) or found.is_unused(i))]
    probe = "Ａ  a \n"
    if found.decode(found.encode(probe)) != probe or found.encode("a") != found.encode("a ")[:1]:
        raise ValueError(f"{model} changes texts before it encodes them")
    return Transducer({found.id_to_piece(i): found.get_score(i) for i in plain})


def token_counts(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every document, as the library encodes it without special tokens.

    The library begins every text but the empty one with a space. Null texts are empty and have no tokens.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        found = transducer(model)
        for texts in batches:
            yield pa.array([found.count(SPACE + x.replace(" ", SPACE)) if x else 0 for x in texts.to_pylist()], pa.int64())

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                       counted.asNondeterministic()("text").alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > limit)
