"""SentencePiece encoding and decoding as a weighted finite-state transducer."""

from __future__ import annotations

import functools
import math
import re
from array import array

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, functions as F

SPACE = "▁"
# Words and beginnings of words whose ids a Python worker remembers, at most.
KNOWN_WORDS = 500_000
LONGEST_KNOWN = 48


def _fields(message: bytes) -> dict[int, list[int | bytes]]:
    """The fields of a serialised protocol buffer by number."""
    found: dict[int, list[int | bytes]] = {}
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        size = {1: 8, 5: 4}.get(tag & 7)
        if tag & 7 == 0:
            found.setdefault(tag >> 3, []).append(number())
            continue
        size = size or number()
        found.setdefault(tag >> 3, []).append(message[at:at + size])
        at += size
    return found


def _rules(charsmap: bytes) -> dict[str, str]:
    """What a normaliser writes for which letters.

    The stored map is a double-array trie of UTF-8 bytes, whose leaves point
    to the replacements behind it.  It is walked level by level.
    """
    size = int.from_bytes(charsmap[:4], "little")
    units, texts = np.frombuffer(charsmap[4:4 + size], "<u4"), charsmap[4 + size:]
    base = (units >> 10) << ((units & 512) >> 6)
    rules, keys, nodes, labels = {}, [b""], np.zeros(1, np.uint32), np.arange(1, 256, dtype=np.uint32)
    while len(nodes):
        below = base[nodes][:, None] ^ nodes[:, None] ^ labels
        found = (below < len(units)) & ((units[np.minimum(below, len(units) - 1)] & 0x800000FF) == labels)
        keys = [keys[k] + bytes([b + 1]) for k, b in np.argwhere(found).tolist()]
        nodes = below[found]
        for key, node in zip(keys, nodes.tolist()):
            if units[node] >> 8 & 1:
                at = int(units[node ^ int(base[node])]) & 0x7FFFFFFF
                rules[key.decode()] = texts[at:texts.index(b"\0", at)].decode()
    return rules


class PieceTransducer:
    """Maps text to piece ids and back, as the model's own library does.

    Three transducers are composed.  The normaliser replaces letters by the
    model's rules and puts the mark of a space before the text and for every
    space.  The lexicon has an arc for each piece, from its letters to its id,
    and one for each letter that no piece has, to its UTF-8 bytes' ids.  The
    path of least total cost through the arcs that a text allows (the shortest
    one in the tropical semiring) gives its ids.

    In a scoring (unigram) model an arc costs the piece's negative score.  In
    a merging (BPE) model arcs are free, but a grammar is composed too: two
    pieces may be neighbours only if merging their joined letters leaves them
    apart.  One path is left, which the model's merges lead to.
    """

    def __init__(self, model: bytes):
        self.model = model
        model = sentencepiece.SentencePieceProcessor(model_proto=model)
        parts = _fields(model.serialized_model_proto())
        trainer, normaliser = _fields(parts[2][0]), _fields(parts[3][0])
        self.merging = trainer.get(3) == [2]
        if trainer.get(3, [1]) not in ([1], [2]) or trainer.get(35) != [1]:
            raise ValueError("only scoring (unigram) and merging (BPE) models with byte fallback are supported")
        charsmap = normaliser.get(2, [b""])[0]
        self.rules = _rules(charsmap) if charsmap else {}
        self.ruled = re.compile(f"[{re.escape(''.join({k[0] for k in self.rules}))}]") if self.rules else None
        self.longest_rule = max(map(len, self.rules), default=0)
        self.one_space = normaliser.get(4, [1]) == [1]
        self.mark_first = normaliser.get(3, [1]) == [1]
        names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
        special = [model.is_byte(k) or model.is_control(k) or model.is_unknown(k) for k in range(len(names))]
        self.ids = {p: k for k, p in enumerate(names) if not special[k]}
        self.codes = {p: k.to_bytes(4, "little") for p, k in self.ids.items()}
        self.names = [None if s else p for p, s in zip(names, special)]  # none: a byte of an unknown letter
        self.rank = {p: -model.get_score(k) for p, k in self.ids.items()}
        self.cost = dict.fromkeys(self.ids, 0.0) if self.merging else self.rank
        # a letter's bytes cost more than any piece, by as much as the library asks for
        self.bytes_cost = 0.0 if self.merging else max(self.rank.values()) + 10
        self.longest = max(map(len, self.ids))
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.output = [b"" if s else p.replace(SPACE, " ").encode() for p, s in zip(names, special)]
        for byte, k in enumerate(self.bytes):
            self.output[k] = bytes([byte])
        # No piece has a space's mark after another letter, or a line's end: text can be cut there.
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids):
            raise ValueError("the model has pieces of several words")
        self.words = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self.follows: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def __reduce__(self) -> tuple:
        return transducer, (self.model,)

    def _may_follow(self, a: str, b: str) -> bool:
        """Whether merging the letters of ``a + b``, best rank and then leftmost first, leaves a and b apart."""
        found = self.follows.get((a, b))
        if found is None:
            if len(self.follows) > KNOWN_WORDS:
                self.follows.clear()
            parts, rank = list(a + b), self.rank
            while True:
                best = min(((rank[m], k) for k in range(len(parts) - 1) if (m := parts[k] + parts[k + 1]) in rank),
                           default=None)
                if best is None:
                    break
                parts[best[1]:best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
            found = self.follows[a, b] = parts == [a, b]
        return found

    def _ids(self, piece: str) -> bytes:
        """Output of the lexicon: the piece's id, or those of a letter's bytes."""
        return self.codes.get(piece) or b"".join([self.bytes[b].to_bytes(4, "little") for b in piece.encode()])

    def _only_path(self, word: str) -> bytes:
        """Ids of a word's pieces in a merging model.

        The path to a place ends in one piece, and up to there it is the path
        to that piece's start.  So paths are found by their last piece, and
        words that begin alike share theirs.
        """
        for start in range(max(0, len(word) - self.longest), len(word)):
            piece = word[start:]
            if piece not in self.ids and start < len(word) - 1:
                continue
            if not start:
                return self._ids(piece)
            before = self._word(word[:start])
            last = self.names[int.from_bytes(before[-4:], "little")]
            if last is None or self._may_follow(last, piece):
                return before + self._ids(piece)
        raise ValueError("no path: the model's pieces cannot be made by merging")

    def _cheapest_path(self, word: str) -> bytes:
        """Ids of a word's pieces, place by place: ``last[k]`` is the last piece on the cheapest path to place k."""
        costs, last = [0.0], [""]
        for end in range(1, len(word) + 1):
            least, best = math.inf, ""
            for start in range(max(0, end - self.longest), end):
                piece = word[start:end]
                cost = costs[start] + self.cost.get(piece, self.bytes_cost if end == start + 1 else math.inf)
                if cost < least and (not self.merging or not start or self._may_follow(last[start], piece)):
                    least, best = cost, piece
                    if self.merging:
                        break  # the only path
            costs.append(least)
            last.append(best)
        path, end = [], len(word)
        while end:
            path.append(self._ids(last[end]))
            end -= len(last[end])
        return b"".join(reversed(path))

    def _word(self, word: str) -> bytes:
        if len(word) > LONGEST_KNOWN:
            return self._cheapest_path(word)
        found = self.known.get(word)
        if found is None:
            found = self._only_path(word) if self.merging else self._cheapest_path(word)
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            self.known[word] = found
        return found

    def normalise(self, text: str) -> str:
        """The text after the model's rules, the longest that fits first, and without the spaces that it drops."""
        if self.ruled:
            parts, at = [], 0
            while found := self.ruled.search(text, at):
                start = found.start()
                size = next((n for n in range(self.longest_rule, 0, -1) if text[start:start + n] in self.rules), 0)
                parts += [text[at:start], self.rules[text[start:start + size]] if size else text[start]]
                at = start + (size or 1)
            text = "".join(parts) + text[at:]
        return re.sub("  +", " ", text).lstrip(" ").rstrip(" " + SPACE) if self.one_space else text

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a text; none for a null or empty text."""
        text = self.normalise(text or "")
        if not text:
            return np.zeros(0, np.int32)
        marked = (SPACE if self.mark_first else "") + text.replace(" ", SPACE)
        known = self.known.get
        return np.frombuffer(b"".join([known(w) or self._word(w) for w in self.words.findall(marked)]), np.int32)

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text of piece ids.  A mark of a space in the encoded text comes back as a space."""
        out = self.output
        text = b"".join([out[k] for k in (ids.tolist() if isinstance(ids, np.ndarray) else ids)])
        return text[self.mark_first and text[:1] == b" ":].decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def transducer(model: bytes) -> PieceTransducer:
    """The transducer of a serialised model; compiled once in each process."""
    return PieceTransducer(model)


def read_transducer(model_file: str) -> PieceTransducer:
    """The transducer of a model file, which only this process needs to see."""
    with open(model_file, "rb") as file:
        return transducer(file.read())


def encoded_column(model: PieceTransducer, text: str) -> Column:
    """Piece ids of a text column, and whether they decode to the text again.

    ``ids`` is empty for null and empty texts; ``restored`` says whether
    decoding gives the normalised text back (marks of a space count as spaces).

    Texts go to Python a hundred at a time, since a batch of Arrow's holds
    thousands of whole texts and all their ids, in Spark and in Python.
    """
    def of(text: str | None) -> tuple[array, bool]:
        text = text or ""
        ids = model.encode(text)
        return array("i", ids.tobytes()), model.decode(ids) == model.normalise(text).replace(SPACE, " ")

    return F.udf(of, "ids array<int>, restored boolean", useArrow=False)(text)


def decoded_column(model: PieceTransducer, ids: str) -> Column:
    """The texts of a column of piece ids; null stays null."""
    @F.arrow_udf("string")
    def of(lists: pa.Array) -> pa.Array:
        return pa.array([None if x is None else model.decode(x) for x in lists.to_pylist()], pa.string())

    return of(ids)
