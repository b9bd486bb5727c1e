"""Language of a text by cross-parsing against suffix automata of labelled text."""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

UNDETERMINED = "und"
# Labelled texts that are learned from, at most, for each language.
SAMPLE_TEXTS = 64
# Letters of those texts that an automaton is built of; all texts have their part in them.
SAMPLE_CHARS = 40_000
# Texts are parsed in pieces of this many letters, many pieces at once.
PIECE = 256
PIECES_AT_ONCE = 1 << 14

PAD, SPACE = 0, 1


class Alphabet:
    """Numbers for the UTF-8 bytes of lower-case letters, so that all letters differ; all that is not a letter is one space."""

    def __init__(self, texts: list[str]):
        self.is_letter = np.zeros(0x110000, bool)
        self.is_letter[[c for c in range(0x110000) if chr(c).isalpha()]] = True
        used = sorted({b for t in texts for b in set(self.letters(t).encode())} - {ord(" ")})
        # bytes that no sample has are alike: none continues a phrase
        self.codes = np.full(256, len(used) + 2, np.uint8)
        self.codes[used] = np.arange(len(used)) + 2
        self.codes[ord(" ")] = SPACE
        self.size = len(used) + 3

    def letters(self, text: str) -> str:
        """A text's letters in lower case and one space between words."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        keep = self.is_letter[points]
        points = np.where(keep, points, np.uint32(ord(" ")))
        keep[1:] |= keep[:-1]
        return points[keep].tobytes().decode("utf-32-le")

    def encode(self, text: str) -> np.ndarray:
        """Codes of a text's words, each between spaces; none if it has no letter."""
        letters = self.letters(text).rstrip()
        return self.codes[np.frombuffer(f" {letters} ".encode() if letters else b"", np.uint8)]


def suffix_automaton(codes: np.ndarray) -> tuple[list[dict[int, int]], list[int]]:
    """The smallest automaton that accepts every substring: transitions of its states, and how often each is reached.

    State 0 is the start.
    """
    moves, link, length, times, last = [{}], [-1], [0], [0], 0
    for c in codes.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        times.append(1)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                times.append(0)
                link[q] = link[new] = copy
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
        last = new
    for state in sorted(range(1, len(moves)), key=length.__getitem__, reverse=True):
        times[link[state]] += times[state]
    times[0] = 0
    return moves, times


class Parser:
    """Counts a text's phrases: each is the longest match with a sample from where it starts."""

    def __init__(self, sample: np.ndarray, letters: int):
        moves, times = suffix_automaton(sample)
        # the last state is that of a letter which the sample does not have, a phrase by itself
        table = np.full((len(moves) + 1, letters), len(moves) * letters, np.int32)
        for c, to in moves[0].items():
            table[:, c] = to * letters
        # where a state has no transition, a phrase ends and the next begins with this letter
        table = ~table
        for state, out in enumerate(moves):
            for c, to in out.items():
                table[state, c] = to * letters
        table[:, PAD] = 0
        self.table, self.letters = table.ravel(), letters
        self.bits = math.log2(len(sample) + 1)
        # of the bits that point to one place in the sample, the share that points to any of a phrase's places
        self.open = 1 - np.log2(np.maximum([*times, 1], 1)) / self.bits

    def parse(self, pieces: np.ndarray, first: np.ndarray, before: int = 0) -> np.ndarray:
        """The state after each letter, inverted where a phrase has ended before it.

        Pieces are columns, parsed side by side.  One that is not the
        ``first`` of its text goes on in the state that the piece to its left
        ends in (``before`` for the leftmost), so its beginning is parsed
        again, up to where both ways meet.
        """
        states = np.empty(pieces.shape, np.int32)
        state = np.zeros(pieces.shape[1], np.int32)
        for k, letters in enumerate(pieces):
            states[k] = self.table[state + letters]
            state = states[k] ^ (states[k] >> 31)
        at = np.flatnonzero(~first)
        while len(at):
            state = np.where(at > 0, states[-1, at - 1], np.int32(before))
            state ^= state >> 31
            for k, letters in enumerate(pieces):
                new, old = self.table[state + letters[at]], states[k, at]
                states[k, at] = new
                state = new ^ (new >> 31)
                apart = state != old ^ (old >> 31)
                at, state = at[apart], state[apart]
                if not len(at):
                    break
            at = at[at + 1 < len(first)] + 1
            at = at[~first[at]]
        return states


def _equal_parts(texts: list[np.ndarray], total: int) -> np.ndarray:
    """All texts one after the other, the longest cut to one length so that ``total`` codes are left at most."""
    left = total
    for k, size in enumerate(sorted(map(len, texts))):
        part = left // (len(texts) - k)
        if size > part:
            return np.concatenate([t[:part] for t in texts])
        left -= size
    return np.concatenate(texts)


@functools.lru_cache(maxsize=2)
def _compile(samples: tuple[tuple[str, tuple[str, ...]], ...], sample_chars: int) -> tuple[Alphabet, list[Parser]]:
    """Alphabet and parsers; compiled once in each process."""
    alphabet = Alphabet([t for _, texts in samples for t in texts])
    return alphabet, [Parser(_equal_parts([alphabet.encode(t) for t in texts], sample_chars), alphabet.size)
                      for _, texts in samples]


class LanguageModel:
    """A sample of text for each language, and its automaton."""

    def __init__(self, samples: dict[str, list[str]], sample_chars: int = SAMPLE_CHARS):
        self.samples = tuple((lang, tuple(texts)) for lang, texts in sorted(samples.items())
                             if any(c.isalpha() for t in texts for c in t))
        self.sample_chars = sample_chars
        self.alphabet, self.parsers = _compile(self.samples, sample_chars)

    def __reduce__(self) -> tuple:
        return LanguageModel, (dict(self.samples), self.sample_chars)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its share of the likelihood.

        A phrase costs as many bits as it takes to point into the language's
        sample, so the cheapest language has the fewest normalised phrases.
        The text's last phrase could go on, so it costs only the bits that
        tell its places from others: a common word is cheap.
        """
        if not self.samples:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        encoded = [self.alphabet.encode(t or "") for t in texts]
        counts = np.array([-(-len(c) // PIECE) for c in encoded])
        pieces = np.full((counts.sum(), PIECE), PAD, np.uint8)
        for codes, at in zip(encoded, np.cumsum(counts) - counts):
            pieces[at:at + -(-len(codes) // PIECE)].reshape(-1)[:len(codes)] = codes
        of = np.repeat(np.arange(len(texts)), counts)
        first = np.diff(of, prepend=-1) > 0
        # where the last letter of a text is
        ends = np.flatnonzero(np.diff(of, append=len(texts)) > 0)
        rows = np.array([len(c) for c in encoded if len(c)], np.int64) - 1
        cost = np.zeros((len(self.parsers), len(texts)))
        for k, parser in enumerate(self.parsers):
            before = 0
            for at in range(0, len(pieces), PIECES_AT_ONCE):
                here = slice(at, at + PIECES_AT_ONCE)
                states = parser.parse(np.ascontiguousarray(pieces[here].T), first[here], before)
                before = states[-1, -1]
                cost[k] += np.bincount(of[here], (states < 0).sum(0), len(texts))
                ending = (ends >= at) & (ends < at + PIECES_AT_ONCE)
                last = states[rows[ending] % PIECE, ends[ending] - at]
                cost[k, of[ends[ending]]] += parser.open[(last ^ (last >> 31)) // parser.letters]
            cost[k] *= parser.bits
        best = cost.argmin(0)
        score = 1 / np.exp2(np.maximum(cost.min(0) - cost, -1000)).sum(0)
        names = [lang for lang, _ in self.samples]
        known = [bool(len(c)) for c in encoded]
        return ([names[k] if ok else UNDETERMINED for k, ok in zip(best, known)], np.where(known, score, 0.0))


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Learn from at most ``sample_texts`` texts and ``sample_chars`` letters of each language.

    Texts are dealt to ``sample_texts`` bins by their hash; the one with the
    smallest hash in each bin is taken, so the choice is spread over the whole
    table and depends on nothing but the texts.  Of a long text, a part counts
    that begins at a place given by its hash.  Rows without text or language
    are left out.
    """
    rows = (labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
            .where("lang is not null and text is not null"))
    taken = rows.groupBy("lang", F.pmod("hash", F.lit(sample_texts))).agg(F.min("hash").alias("hash"))
    taken = taken.select("lang", "hash")
    # up to four times the share of each text, as others are shorter
    part = max(1, 4 * sample_chars // sample_texts)
    start = F.pmod("hash", F.greatest(F.length("text") - part, F.lit(0)) + 1) + 1
    found = (rows.join(F.broadcast(taken), ["lang", "hash"], "left_semi")  # sample_texts rows a language
             .select("lang", "hash", F.substring("text", start.cast("int"), F.lit(part)).alias("text")).distinct().orderBy("lang", "hash").collect())
    samples: dict[str, list[str]] = {}
    for row in found:
        samples.setdefault(row["lang"], []).append(row["text"])
    return LanguageModel(samples, sample_chars)


def language_column(model: LanguageModel, text: str) -> Column:
    """``lang`` and ``score`` (0 to 1) of a text column; ``und`` and 0 for texts without a letter."""
    @F.arrow_udf("lang string, score double")
    def of(texts: pa.Array) -> pa.Array:
        names, scores = model.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    return of(text)
