"""Repair of conversations whose turns are missing, empty, repeated, cut off or by the wrong speaker.

A good conversation is an optional system turn and then pairs of a user's and
an assistant's turn.  The cheapest edits that lead there are found over the
sequence of each conversation's roles and faults.  Conversations look alike in
that respect, so their sequences are compressed by one grammar (Re-Pair): the
commonest pair of symbols becomes a new symbol, again and again.  For every
symbol there is a table of the cheapest edits from each state of a good
conversation to each other; that of a pair is the min-plus product of its
parts' tables.  So a stretch that many conversations have is solved once.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from ..session import work_dir

BLANKS = " \t\n\x0b\x0c\r"
INSERT, DELETE, REROLE, CUT_OFF = 3, 4, 3, 3  # costs; CUT_OFF is for keeping a turn that breaks off
# States: nothing yet, after the system's turn, after a user's, after an assistant's.  Each with the role that must follow.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
# Inserts that make a conversation whole after the last turn.
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
# Symbols of the grammar that are made in one pass over the sequences, and in all.
PAIRS_AT_ONCE = 64
MOST_PAIRS = 256
FIRST_PAIR = 0x4E00
# Letters of text, or of sequences, that a task gathers before it passes them on.
HELD_LETTERS = 1 << 20

# A way to reach a state: cost, place among the ways to other states in the order of their edits, and the edits.
# Edits are a rope: a string, or a pair of ropes.
Way = tuple[int, int, "str | tuple"]
Ways = dict[int, Way]


def _ranked(ways: dict[int, tuple[int, tuple, str | tuple]]) -> Ways:
    places = {state: k for k, state in enumerate(sorted(ways, key=lambda s: ways[s][1]))}
    return {state: (cost, places[state], edits) for state, (cost, _, edits) in ways.items()}


def _then(ways: Ways, table: dict[int, Ways]) -> Ways:
    """The cheapest ways through ``table`` after ``ways``; of equal ones that with the least edits.

    Edits lead from a state to one other only, and all ways have the same
    turns behind them.  So ways to different states differ before either ends,
    and their places are enough to compare them, whatever follows.
    """
    best: dict[int, tuple[int, tuple, tuple]] = {}
    for middle, (cost, place, edits) in ways.items():
        for state, (more, later, rest) in table[middle].items():
            if state not in best or (cost + more, place) < (best[state][0], best[state][1][0]):
                best[state] = cost + more, (place, later), (edits, rest)
    return _ranked(best)


def _turn_table(symbol: str) -> dict[int, Ways]:
    """The ways past one turn, with inserts before it.

    ``s``, ``u`` and ``a`` are turns of these roles and ``x`` of others, in
    upper case if they break off; ``-`` is a turn that must go.
    """
    def ways(state: int) -> Ways:
        found = []
        for inserts in range(3):
            cost, edits = INSERT * inserts, "I" * inserts
            found.append((state, cost + DELETE, edits + "D"))
            if symbol != "-":
                cost += CUT_OFF * symbol.isupper()
                found.append((NEXT[state], cost + REROLE, edits + "R"))
                if symbol.lower() == ROLE[NEXT[state]][0]:
                    found.append((NEXT[state], cost, edits + "K"))
                if symbol.lower() == "s" and state == START:
                    found.append((SYSTEM, cost, edits + "K"))
            state = NEXT[state]
        return _ranked({s: min((c, (e,), e) for to, c, e in found if to == s) for s in {to for to, _, _ in found}})

    return {state: ways(state) for state in NEXT}


def _written(rope: str | tuple) -> str:
    parts, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            left += part[::-1]
    return "".join(parts)


class EditTables:
    """The tables of all symbols of a grammar: single turns, then ``pairs`` in the order in which they were made."""

    def __init__(self, pairs: tuple[str, ...] = ()):
        self.pairs = {pair: chr(FIRST_PAIR + k) for k, pair in enumerate(pairs)}
        self.tables = {symbol: _turn_table(symbol) for symbol in "suaxSUAX-"}
        for (first, second), symbol in self.pairs.items():
            one, two = self.tables[first], self.tables[second]
            self.tables[symbol] = {state: _then(one[state], two) for state in NEXT}

    def cheapest(self, turns: str) -> tuple[int, str]:
        """Cost and edits that repair a sequence of turns."""
        for pair, symbol in self.pairs.items():
            turns = turns.replace(pair, symbol)
        ways: Ways = {START: (0, 0, "")}
        for symbol in turns:
            ways = _then(ways, self.tables[symbol])
        cost, _, state = min((cost + INSERT * len(CLOSING[s]), place, s) for s, (cost, place, _) in ways.items())
        return cost, _written((ways[state][2], CLOSING[state]))


@functools.lru_cache(maxsize=1)
def _edit_tables(pairs: tuple[str, ...]) -> EditTables:
    return EditTables(pairs)


def common_pairs(sequences: DataFrame, column: str) -> list[str]:
    """The grammar of a column of sequences: pairs of symbols, later ones made of earlier ones.

    Counts cover all sequences; at most ``MOST_PAIRS`` pairs come to the
    driver.  What stays uncompressed is solved symbol by symbol.
    """
    pairs: list[str] = []
    left = sequences.groupBy(F.col(column).alias("turns")).agg(F.count("*").alias("n"))
    while len(pairs) < MOST_PAIRS:
        found = (left.select(F.explode(F.regexp_extract_all("turns", F.lit("(?=(..))"), 1)).alias("pair"), "n")
                 .groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "pair")
                 .limit(min(PAIRS_AT_ONCE, MOST_PAIRS - len(pairs))).collect())
        if not found:
            break
        turns = F.col("turns")
        for row in found:
            turns = F.replace(turns, F.lit(row.pair), F.lit(chr(FIRST_PAIR + len(pairs))))
            pairs.append(row.pair)
        left = left.select(turns.alias("turns"), "n").checkpoint()
    return pairs


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batched(rows: Iterable[tuple], schema: pa.Schema, letters: int) -> Iterator[pa.RecordBatch]:
    """Rows as batches that hold about ``HELD_LETTERS`` in column number ``letters``."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += len(row[letters]) + 64
        if size > HELD_LETTERS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _schema(conv_id: pa.DataType, **columns: pa.DataType) -> pa.Schema:
    return pa.schema([("conv_id", conv_id), *columns.items()])


def _read_sequences(conv_id: pa.DataType):
    """Per conversation its turns as symbols, and counts; reads rows in order and holds no turns."""
    count = pa.int64()
    schema = _schema(conv_id, turns=pa.string(), gaps=count, blank=count, duplicate=count, truncated=count, illegal=count)

    def sequences(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, turns in groupby(rows, key=itemgetter(0)):
            symbols, faults, illegal, distinct = bytearray(), dict.fromkeys("bdt", 0), 0, 0
            first = last = before = None
            for _, number, role, fault in turns:
                if fault is None:  # names a conversation without a turn
                    continue
                if number is not None and (last is None or number != last):
                    first, last, distinct = number if first is None else first, number, distinct + 1
                illegal += before is not None and before + role not in ("su", "ua", "au")
                before = role
                if fault:
                    faults[fault] += 1
                symbols += {"": role, "t": role.upper()}.get(fault, "-").encode()
            gaps = last - first + 1 - distinct if distinct else 0
            yield key, symbols.decode(), gaps, *faults.values(), illegal

    return lambda batches: _batched(sequences(_rows(batches)), schema, 1)


def _apply_edits(conv_id: pa.DataType):
    """The turns of repaired conversations; each conversation's edits come before its turns."""
    schema = _schema(conv_id, place=pa.int64(), role=pa.string(), text=pa.string())

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, turns in groupby(rows, key=itemgetter(0)):
            state, place = START, 0
            for edit in next(turns)[1]:
                _, _, role, text = next(turns) if edit != "I" else (None, None, None, "")
                if edit == "D":
                    continue
                state = SYSTEM if edit == "K" and role[:1] == "s" else NEXT[state]
                yield key, place, role if edit == "K" else ROLE[state], text
                place += 1

    return lambda batches: _batched(repaired(_rows(batches)), schema, 3)


def _hash_turns(conv_id: pa.DataType):
    schema = _schema(conv_id, sha256=pa.string())

    def hashes(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, turns in groupby(rows, key=itemgetter(0)):
            found = hashlib.sha256()
            for _, place, role, text in turns:
                found.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield key, found.hexdigest()

    return lambda batches: _batched(hashes(_rows(batches)), schema, 1)


def _read_turns(turns: DataFrame, columns: tuple[str, ...], present: Column | None) -> DataFrame:
    """Turns with fixed names, and what orders those with the same number."""
    conv_id, turn, role, text = columns
    read = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"),
                        (F.lit(True) if present is None else F.coalesce(present, F.lit(False))).alias("present"))
    return read.withColumn("mark", F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))))


def _key_type(turns: DataFrame) -> tuple[str, pa.DataType]:
    """The type of conversation ids, for Spark and for Arrow."""
    found = turns.schema["conv_id"].dataType
    return found.simpleString(), {T.LongType(): pa.int64(), T.IntegerType(): pa.int32()}.get(found, pa.string())


COLUMNS = ("conv_id", "turn", "role", "text")


def conversation_repairs(turns: DataFrame, columns: tuple[str, ...] = COLUMNS, present: Column | None = None) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    ``columns`` name the conversation (a number or text), the number of the
    turn, its role and its text.  Turns are taken by number, nulls first, and
    turns with one number in an order of their own that does not change.  A
    null role or text is read as a space.  Rows for which ``present`` is not
    true only name a conversation, which then has no turns.

    Returns one row per conversation, a null id included: ``gaps`` (missing
    numbers), how many turns are ``blank``, ``duplicate`` (role and text came
    before) or else ``truncated`` (no ``.``, ``!`` or ``?`` at the end), how
    many neighbours have ``illegal`` roles, the ``cost`` of the repair, and
    ``audit``, a letter for each edit in order: Keep, Delete (a must for blank
    and duplicate turns), Rerole, Insert.  Of equally cheap repairs it is the
    first in the order of letters.  An empty table gives no rows.

    A conversation is read in order, so one task reads it, without its texts.
    """
    work_dir(turns.sparkSession)
    read = _read_turns(turns, columns, present)
    end = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    initial = F.substring("role", 1, 1)
    # repeats are looked for within the partitions by conversation, so rows are shuffled once
    short = (read.select("conv_id", "turn", "mark", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("role"),
                         end.alias("end"), "present").repartition("conv_id"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "present", "mark").orderBy("turn")) > 1
    fault = (F.when(~F.col("present"), None).when(F.col("end") == "", "b").when(F.col("again"), "d")
             .when(F.col("end").isin(".", "!", "?"), "").otherwise("t"))
    kind, arrow = _key_type(read)
    sequences = (short.withColumn("again", earlier).sortWithinPartitions("conv_id", "turn", "mark")
                 .select("conv_id", "turn", "role", fault.alias("fault"))
                 .mapInArrow(_read_sequences(arrow), f"conv_id {kind}, turns string, gaps long, blank long, "
                                                     "duplicate long, truncated long, illegal long").checkpoint())
    pairs = tuple(common_pairs(sequences, "turns"))

    @F.arrow_udf("cost long, audit string")
    def cheapest(turns: pa.Array) -> pa.Array:
        found = [_edit_tables(pairs).cheapest(t) for t in turns.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.int64()),
                                           pa.array([f[1] for f in found], pa.string())], ["cost", "audit"])

    return (sequences.withColumn("repair", cheapest("turns"))
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit"))


def repaired_turns(turns: DataFrame, repairs: DataFrame, columns: tuple[str, ...] = COLUMNS,
                   present: Column | None = None) -> DataFrame:
    """The turns of the repaired conversations: ``(conv_id, place, role, text)``, with places from 0.

    ``repairs`` come from :func:`conversation_repairs` for the same turns.
    Each conversation's rows stand together and in order.
    """
    read = _read_turns(turns, columns, present)
    kind, arrow = _key_type(read)
    # a conversation's edits sort before its turns; so no join is needed, and no conversation is held in memory
    edits = repairs.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"),
                           F.lit(None).cast("binary").alias("mark"), F.col("audit").alias("edits"),
                           F.lit("").alias("role"), F.lit("").alias("text"))
    rows = read.where("present").select("conv_id", F.lit(1), "turn", "mark", F.lit(""), "role", "text")
    return (edits.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "mark")
            .select("conv_id", "edits", "role", "text")
            .mapInArrow(_apply_edits(arrow), f"conv_id {kind}, place long, role string, text string"))


def checked_conversations(turns: DataFrame, columns: tuple[str, ...] = COLUMNS, present: Column | None = None) -> DataFrame:
    """:func:`conversation_repairs` with ``repaired_sha256``, the hash of the repaired conversation.

    It is that of the lines ``role:text``, by which repaired copies of a
    conversation are recognised; without turns, that of an empty text.
    """
    repairs = conversation_repairs(turns, columns, present).checkpoint()
    repaired = repaired_turns(turns, repairs, columns, present)
    kind, arrow = _key_type(repaired)
    hashes = repaired.mapInArrow(_hash_turns(arrow), f"conv_id {kind}, sha256 string").withColumnRenamed("conv_id", "of")
    found = F.coalesce("sha256", F.sha2(F.lit(""), 256))
    return (repairs.join(hashes, F.col("conv_id").eqNullSafe(F.col("of")), "left")
            .select(*repairs.columns, found.alias("repaired_sha256")))
