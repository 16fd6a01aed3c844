"""Repair of the structure of conversations by weighted CYK parsing.

A whole conversation is empty, or an optional system turn and then pairs of a user's
and an assistant's turn. The cheapest edits that make one whole are found with a
grammar in Chomsky normal form. Its nonterminals are pairs (p, q) of places in the
pattern and stand for all runs of turns that lead from p to q, so that
``(p, q) -> (p, r) (r, q)`` are its only rules with two parts. A row is kept, gets
another role, or is deleted, which leads from p to p. Insertions need no row; their
closure is added to the cells of the rows on both sides.

The chart is filled by length of span, and each cell holds the least (cost, audit) per
nonterminal, where the audit is the edits' initials in order. As a run of turns may be
cut anywhere, long conversations are parsed in blocks of rows, and the blocks' cells
are parsed like rows again: the work grows with the length, not with its cube.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebars.llm import turns as conversation_turns

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

#: Places in the pattern: at the start, after the system turn, after a user's and after an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
PLACES = range(4)
#: Role initials that lead from one place to the next.
LEADS = {
    (START, SYSTEM): "s", (START, USER): "u", (SYSTEM, USER): "u", (USER, ASSISTANT): "a", (ASSISTANT, USER): "u",
}
WHOLE = ((START, START), (START, ASSISTANT))
ROLES = {"u": "user", "a": "assistant"}

#: Rows, or cells of blocks, that are parsed together.
BLOCK = 8

WHITE_SPACE = " \t\n\x0b\x0c\r"

Cell = dict[tuple[int, int], tuple[int, str]]


def _joined(left: Cell, right: Cell, into: Cell) -> Cell:
    """Apply the rules to two neighbouring spans, and keep the least results in ``into``."""
    for (p, r), (cost, audit) in left.items():
        for q in PLACES:
            if (r, q) in right:
                more, rest = right[r, q]
                found = cost + more, audit + rest
                if (p, q) not in into or found < into[p, q]:
                    into[p, q] = found
    return into


@cache
def _insertions() -> Cell:
    """The cheapest insertions that lead from one place to another, none included."""
    one: Cell = {lead: (INSERT_COST, INSERT) for lead, role in LEADS.items() if role in ROLES}
    closure: Cell = {(p, p): (0, "") for p in PLACES}
    for _ in PLACES:
        closure = _joined(closure, one, dict(closure))
    return closure


@cache
def _row_cell(mark: str) -> Cell:
    """The edits of one row, given its mark (see ``with_faults``), with insertions around it."""
    edits: Cell = {(p, p): (DELETE_COST, DELETE) for p in PLACES}
    if mark != "x":
        more = TRUNCATED_COST if mark.isupper() else 0
        for lead, role in LEADS.items():
            if role == mark.lower():
                edits[lead] = more, KEEP
            elif role in ROLES:
                edits[lead] = more + REROLE_COST, REROLE
    return _joined(_joined(_insertions(), edits, {}), _insertions(), {})


def _parsed(cells: list[Cell]) -> Cell:
    """Fill the chart over a few neighbouring cells, by length of span; return the whole span's cell."""
    chart = {(i, i + 1): cell for i, cell in enumerate(cells)}
    for length in range(2, len(cells) + 1):
        for i in range(len(cells) - length + 1):
            cell: Cell = {}
            for cut in range(i + 1, i + length):
                _joined(chart[i, cut], chart[cut, i + length], cell)
            chart[i, i + length] = cell
    return chart[0, len(cells)]


@lru_cache(100_000)
def _block_cell(marks: str) -> Cell:
    return _parsed([_row_cell(mark) for mark in marks])


def cheapest_repair(marks: str) -> tuple[int, str]:
    """(cost, audit) of the cheapest edits of rows with these marks; of equal ones the audit first in ASCII."""
    if not marks:
        return 0, ""
    cells = [_block_cell(marks[i : i + BLOCK]) for i in range(0, len(marks), BLOCK)]
    while len(cells) > 1:
        cells = [_parsed(cells[i : i + BLOCK]) for i in range(0, len(cells), BLOCK)]
    return min(cells[0][goal] for goal in WHOLE if goal in cells[0])


def repaired(rows: Iterable[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """Apply an audit to (role, text) rows. Inserted turns have an empty text."""
    rows, place = iter(rows), START
    for edit in audit:
        role, text = (None, "") if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = ROLES["a" if place == USER else "u"]
        place = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
        yield role, text


# --- tables ---------------------------------------------------------------------------


def with_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault, mark): each row's first fault, null if it has none.

    ``blank``: nothing but white space; ``duplicate``: an earlier row of the conversation
    has the same role and text; ``truncated``: the text does not end with ``.``, ``!`` or
    ``?``. The mark tells the parser what it needs: the role's initial (``o`` for roles
    of no use), in upper case if truncated, or ``x`` if the row has to go.
    """
    ended = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    order = [F.col("turn").asc_nulls_first()]
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = rows.repartition("conv_id").withColumn("_digest", F.sha2("text", 256))
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "_digest").orderBy(*order))
    fault = F.when(ended == "", "blank").when(nth > 1, "duplicate").when(~F.right(ended, F.lit(1)).isin(".", "!", "?"), "truncated")
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    return keyed.withColumn("fault", fault).withColumn("mark", mark).drop("_digest")


_PLANS = pa.schema([(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string())])
_FOLLOWS = {("s", "u"), ("u", "a"), ("a", "u")}


def _plan(conv_id: Any, rows: Iterable[tuple]) -> tuple:
    marks, faults, illegal = [], {"blank": 0, "duplicate": 0, "truncated": 0}, 0
    first = last = previous = None
    distinct = 0
    for _, turn, initial, fault, mark in rows:
        marks.append(mark)
        if fault:
            faults[fault] += 1
        illegal += previous is not None and (previous, initial) not in _FOLLOWS
        previous = initial
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
    gaps = last - first + 1 - distinct if distinct else 0
    return conv_id, gaps, *faults.values(), illegal, *cheapest_repair("".join(marks))


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return conversation_turns.batched((_plan(*run) for run in conversation_turns.streamed(batches)), _PLANS)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The faults of every conversation and the cheapest edits that make it whole.

    Rows are (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit). ``gaps``
    counts turn numbers missing between the first and the last, ``illegal`` neighbouring
    roles that may not follow one another. Rows are taken by turn, nulls first, and within
    a turn by role and a digest of their text. A null text is blank and a null role
    unknown. Tasks keep one letter per row of a conversation, never its texts. An empty
    table gives no rows, and other columns are ignored.
    """
    rows = conversation_turns.in_order(with_faults(turns)).select("conv_id", "turn", F.substring("role", 1, 1), "fault", "mark")
    names = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return rows.mapInArrow(_planned, names)


_TURNS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for conv_id, run in conversation_turns.streamed(batches):
            audit = next(run)[2]
            for turn, (role, text) in enumerate(repaired((row[1:] for row in run), audit)):
                yield conv_id, turn, role, text

    return conversation_turns.batched(rows(), _TURNS)


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations as (conv_id, turn, role, text), turns numbered from 0.

    ``plans`` are those of ``plan_repairs`` for the same turns. Every plan travels ahead of
    its rows, so texts are read as a stream; the turns of a conversation follow one another.
    """
    rows = turns.select("conv_id", F.lit(True).alias("_row"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ahead = plans.select("conv_id", F.lit(False).alias("_row"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    return conversation_turns.in_order(ahead.unionByName(rows), "_row").select("conv_id", "role", "text").mapInArrow(_applied, "conv_id long, turn long, role string, text string")


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for conv_id, run in conversation_turns.streamed(batches):
            digest = hashlib.sha256()
            for i, (_, role, text) in enumerate(run):
                digest.update(f"{chr(10) * (i > 0)}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    return conversation_turns.batched(rows(), _DIGESTS)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) over the lines ``role:text`` of turns in the order of ``apply_repairs``."""
    return turns.select("conv_id", "role", "text").mapInArrow(_digested, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, plans: DataFrame, conversations: DataFrame) -> DataFrame:
    """The plans with a digest of each repaired conversation, for all ids of ``conversations``.

    Conversations without any row have zeros, an empty audit and the digest of an empty text.
    """
    ids = conversations.select("conv_id").distinct()
    digests = conversation_digests(apply_repairs(turns, plans))
    plans, digests = plans.withColumnRenamed("conv_id", "_plan"), digests.withColumnRenamed("conv_id", "_done")
    found = ids.join(plans, F.col("conv_id").eqNullSafe(F.col("_plan")), "left").join(digests, F.col("conv_id").eqNullSafe(F.col("_done")), "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
