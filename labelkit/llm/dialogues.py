"""Repair of conversations whose turns are missing, repeated, empty or out of turn.

A whole conversation is an optional system turn followed by pairs of a user and an assistant turn:

    conversation -> nothing | pairs | system pairs
    pairs        -> pair | pairs pair
    pair         -> user assistant

A generalised LR parser reads the damaged turns. Where an edit is possible, its stack forks: a turn
can be kept, given another role, deleted, or preceded by inserted turns. Stacks with equal tops
behave alike from then on and merge into the cheapest, of equally cheap ones that whose edits come
first in the alphabet. The links from top to top that remain are the graph of the repairs.

Long conversations are parsed in blocks of turns, each from every possible top, and a second
pass over these small results links the blocks, so no task holds a conversation.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelkit.llm.common import map_rows, stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
FAULTS = ("blank", "duplicate", "truncated")

# What can lie on top of a stack: nothing, a system turn, an unanswered user turn, or whole pairs.
TOPS = EMPTY, SYSTEM, USER, PAIRS = range(4)
SHIFTS = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): PAIRS, (PAIRS, "u"): USER}
EXPECTED = {EMPTY: "u", SYSTEM: "u", USER: "a", PAIRS: "u"}  # the role that an inserted or changed turn takes
TO_INSERT_AT_END = {EMPTY: 0, SYSTEM: 2, USER: 1, PAIRS: 0}
ROLES = {"u": "user", "a": "assistant"}

# A turn is one letter: by row its role (system, user, assistant, other), by column its fault (none, then FAULTS).
LETTERS = ("ABCD", "EFGH", "IJKL", "MNOP")
TURNS = {letter: (role, fault) for role, row in zip("suao", LETTERS) for fault, letter in enumerate(row)}


@lru_cache(maxsize=None)
def _moves(top: int, turn: str) -> list[tuple[int, int, str]]:
    """Ways past one turn from a stack top: new top, cost, edits."""
    role, fault = TURNS[turn]
    extra, moves, inserted = TRUNCATED_COST * (fault == 3), [], ""
    for _ in TOPS:
        cost = COSTS[INSERT] * len(inserted)
        moves.append((top, cost + COSTS[DELETE], inserted + DELETE))
        if fault not in (1, 2):
            moves.append((SHIFTS[top, EXPECTED[top]], cost + extra + COSTS[REROLE], inserted + REROLE))
            if (top, role) in SHIFTS:
                moves.append((SHIFTS[top, role], cost + extra + COSTS[KEEP], inserted + KEEP))
        top, inserted = SHIFTS[top, EXPECTED[top]], inserted + INSERT
    return moves


def _merge(paths: list[tuple]) -> dict[int, tuple]:
    """The least path for each top. Paths are (top, cost, order, ...), ``order`` by their edits;
    afterwards it is the place among the remaining ones.

    Two different lists of edits that end in the same turn never begin with one another, so
    whichever comes first stays first, whatever follows.
    """
    least: dict[int, tuple] = {}
    for path in paths:
        if path[0] not in least or path[1:3] < least[path[0]][1:3]:
            least[path[0]] = path
    places = sorted(path[2] for path in least.values())
    return {top: (top, path[1], places.index(path[2]), *path[3:]) for top, path in least.items()}


@lru_cache(maxsize=20_000)
def parse(turns: str, entry: int) -> dict[int, tuple[int, int, str]]:
    """Cheapest edits of ``turns`` from one stack top to each other: cost, place in the
    alphabet among them, and edits."""
    tops, links = {entry: (entry, 0, 0)}, []
    for turn in turns:
        tops = _merge([(new, cost + more, (place, edits), old, edits)
                       for old, cost, place, *_ in tops.values() for new, more, edits in _moves(old, turn)])
        links.append({top: path[3:] for top, path in tops.items()})
    found = {}
    for top, (_, cost, place, *_) in tops.items():
        at, edits = top, []
        for link in reversed(links):
            at, edit = link[at]
            edits.append(edit)
        found[top] = cost, place, "".join(reversed(edits))
    return found


def link_blocks(blocks: list[list[list[int]]]) -> tuple[int, list[tuple[int, int]]]:
    """The cheapest way through a conversation's blocks, each a list of (entry, exit, cost, place):
    its cost, and entry and exit of every block."""
    tops, links = {EMPTY: (EMPTY, 0, 0)}, []
    for block in blocks:
        tops = _merge([(leave, tops[enter][1] + cost, (tops[enter][2], place), enter)
                       for enter, leave, cost, place in block if enter in tops])
        links.append({top: path[3] for top, path in tops.items()})
    cost, _, at = min((cost + COSTS[INSERT] * TO_INSERT_AT_END[top], place, top) for top, cost, place, *_ in tops.values())
    ways = []
    for link in reversed(links):
        ways.append((link[at], at))
        at = link[at]
    return cost, ways[::-1]


def edited_roles(turns: str, entry: int, edits: str) -> list[tuple[int | None, str | None]]:
    """For each edit the place of the turn it takes (null: an inserted one) and its new role (null: its own)."""
    top, at, out = entry, 0, []
    for edit in edits:
        role = TURNS[turns[at]][0] if edit == KEEP else EXPECTED[top]
        if edit != DELETE:
            out.append((None if edit == INSERT else at, None if edit == KEEP else ROLES[role]))
            top = SHIFTS[top, role]
        at += edit != INSERT
    return out


class Repair(NamedTuple):
    """``report`` has one row per conversation, ``turns`` one per turn of the repaired conversations."""

    report: DataFrame
    turns: DataFrame


def _letter(role: Column, fault: Column) -> Column:
    row = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.substring(role, 1, 1)), F.lit(0)), F.lit(4))
    row = F.when(F.length(role) == 0, 4).otherwise(row)
    return F.substring(F.lit("".join(LETTERS)), (row - 1) * 4 + fault + 1, F.lit(1))


def repair_conversations(conversations: DataFrame, block: int = 4096) -> Repair:
    """Find the cheapest edits that make every conversation whole.

    ``conversations`` holds ``conv_id``, ``turn``, ``role`` and ``text``; turns are read by ``turn`` (nulls
    first), equal ones by role and text. A turn's first fault counts: blank (no visible character),
    duplicate (role and text came before) or truncated (doesn't end in ``.``, ``!`` or ``?``). Blank and
    duplicate turns must be deleted; a truncated one costs more to keep.

    ``report``: ``conv_id``, ``gaps`` (numbers missing between the lowest and highest turn), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours that no whole conversation has), ``cost``
    and ``audit`` (one letter per edit: K, R, D or I). ``turns``: ``conv_id``, ``place`` (a sortable number
    pair), ``role``, ``text``. A null role or text counts as one blank, a null ``conv_id`` is one
    conversation, exactly repeated rows are duplicates, other columns are ignored, and an empty
    table gives empty results.
    """
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), *(
        F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    order = ["conv_id", "turn", "role", "text"]
    # numbers within a partition are consecutive, and blocks never cross partitions
    ordered = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("at", F.monotonically_increasing_id()), "ordered-turns")
    seen = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    firsts = ordered.groupBy("conv_id", seen).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    end = F.substring(F.regexp_extract("text", "([^ \\t-\\r])[ \\t-\\r]*\\z", 1), 1, 1)
    fault = F.when(end == "", 1).when(F.col("first").isNull(), 2).when(~end.isin(".", "!", "?"), 3).otherwise(0)
    letters = ordered.join(firsts, "at", "left").select("conv_id", "turn", "at", _letter(F.col("role"), fault).alias("letter"))

    in_block = F.array_sort(F.collect_list(F.struct("at", "letter")))
    blocks = stored(letters.groupBy("conv_id", F.floor(F.col("at") / block).alias("block")).agg(in_block.alias("turns")).select(
        "conv_id", "block", F.col("turns.at").alias("at"), F.array_join("turns.letter", "").alias("letters")), "turn-blocks")

    def parsed():
        def ways(conv_id, number: int, letters: str) -> tuple:
            found = [[entry, leave, cost, place] for entry in TOPS for leave, (cost, place, _) in parse(letters, entry).items()]
            roles = "".join(TURNS[letter][0] for letter in letters)
            illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
            return conv_id, number, found, roles[0], roles[-1], illegal

        return ways

    id_type = rows.schema["conv_id"].dataType.simpleString()
    ways = map_rows(blocks.select("conv_id", "block", "letters"), f"conv_id {id_type}, block long, ways array<array<int>>, first string, "
                    "last string, illegal long", parsed)
    ways = ways.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "ways", "first", "last", "illegal"))).alias("blocks"))

    def linked():
        def link(conv_id, blocks: list[dict]) -> tuple:
            cost, tops = link_blocks([b["ways"] for b in blocks])
            seams = sum(a["last"] + b["first"] not in ("su", "ua", "au") for a, b in zip(blocks, blocks[1:]))
            chosen = [(b["block"], *way, 0) for b, way in zip(blocks, tops)]
            chosen[-1] = (*chosen[-1][:3], TO_INSERT_AT_END[tops[-1][1]])
            return conv_id, cost, seams + sum(b["illegal"] for b in blocks), chosen

        return link

    links = stored(map_rows(ways, f"conv_id {id_type}, cost long, illegal long, "
                            "blocks array<struct<block long, entry int, leave int, inserts int>>", linked), "turn-links")
    same = F.col("b.conv_id").eqNullSafe(F.col("w.conv_id")) & (F.col("b.block") == F.col("w.block"))
    chosen = blocks.alias("b").join(links.select("conv_id", F.inline("blocks")).alias("w"), same).select(
        "b.conv_id", "b.block", "b.at", "b.letters", "w.entry", "w.leave", "w.inserts")

    def edited():
        def edit(conv_id, number: int, at: list[int], letters: str, entry: int, leave: int, inserts: int) -> tuple:
            edits = parse(letters, entry)[leave][2] + INSERT * inserts
            turns = [(i, None if turn is None else at[turn], role) for i, (turn, role) in enumerate(edited_roles(letters, entry, edits))]
            return conv_id, number, edits, turns

        return edit

    edits = stored(map_rows(chosen, f"conv_id {id_type}, block long, edits string, "
                            "turns array<struct<i int, at long, new_role string>>", edited), "turn-edits")

    audits = edits.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "edits"))).alias("audit"))
    numbers = letters.groupBy("conv_id", "turn").agg(*(
        F.count_if(F.col("letter").isin([row[i] for row in LETTERS])).alias(name) for i, name in enumerate(FAULTS, 1)))
    span = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    numbers = numbers.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).alias("gaps"), *(F.sum(name).alias(name) for name in FAULTS))
    report = numbers.alias("n").join(links.alias("l"), F.col("n.conv_id").eqNullSafe(F.col("l.conv_id"))).join(
        audits.alias("a"), F.col("n.conv_id").eqNullSafe(F.col("a.conv_id"))).select(
        "n.*", "l.illegal", "l.cost", F.array_join("a.audit.edits", "").alias("audit"))

    placed = edits.select("conv_id", "block", F.inline("turns"))
    old = placed.where(F.col("at").isNotNull()).join(ordered.select("at", "role", "text"), "at")
    new = placed.where(F.col("at").isNull()).withColumns({"role": F.col("new_role"), "text": F.lit("")})
    turns = old.unionByName(new).select("conv_id", F.struct("block", "i").alias("place"), F.coalesce("new_role", "role").alias("role"), "text")
    return Repair(report, turns)
