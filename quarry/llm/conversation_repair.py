"""Repair conversations whose turns are missing, repeated, empty, cut off or out of order.

A repaired conversation is empty, or an optional system message followed by
pairs of a user's and an assistant's message.  Rows can be kept, given another
role or deleted, and empty messages inserted, each at a cost; the cheapest
list of edits wins, of equally cheap ones the first in ASCII order.

Branch and bound finds it: a depth-first search with an explicit stack, whose
lower bounds come from a pass over the remaining rows, whose incumbent is the best
(cost, edits) so far, and which drops a node that another prefix reached better.

Long conversations are cut into pieces of at most ``PIECE`` rows.  Each piece is
solved for every state it can begin and end in, all in parallel, and the
pieces' few solutions are then put together.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import WORD_PATTERN, arrow_map, stored

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
CUT_OFF_COST = 5  # for a cut-off message that stays
#: What a row has been found to be.
SOUND, BLANK, DUPLICATE, TRUNCATED = "0", "1", "2", "3"

#: Which roles may follow in which state: nothing yet, after the system's, a user's, an assistant's message.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
LEGAL = ("su", "ua", "au")

PIECE_BITS = 8
PIECE = 1 << PIECE_BITS
NEVER = 1 << 60


# ---- one piece ---------------------------------------------------------------------------------

def moves(state: int, role: str, fault: str) -> Iterator[tuple[str, int, int]]:
    """Edits of a row in a state, in ASCII order: edit, cost, state after it."""
    yield DELETE, COST[DELETE], state
    if fault not in (BLANK, DUPLICATE):
        extra = CUT_OFF_COST if fault == TRUNCATED else 0
        if role in NEXT[state]:
            yield KEEP, COST[KEEP] + extra, NEXT[state][role]
        for other in ROLES:
            if other != role and other in NEXT[state]:
                yield REROLE, COST[REROLE] + extra, NEXT[state][other]


def inserted(state: int) -> int:
    """The state after an inserted message; only one role fits."""
    return NEXT[state]["a" if state == USER else "u"]


def lower_bounds(roles: str, faults: str, ends: tuple[int, ...]) -> list[list[int]]:
    """For every row and state, what the rows from there on cost at least."""
    bounds = [[0 if s in ends else NEVER for s in range(4)]]
    for k in range(len(roles), -1, -1):
        if k < len(roles):
            after = bounds[-1]
            bounds.append([min(cost + after[to] for _, cost, to in moves(s, roles[k], faults[k])) for s in range(4)])
        here = bounds[-1]
        for _ in range(3):  # up to three messages may have to be inserted in a row
            for s in range(4):
                here[s] = min(here[s], COST[INSERT] + here[inserted(s)])
    return bounds[::-1]


def cheapest_edits(roles: str, faults: str, start: int = START, ends: tuple[int, ...] = COMPLETE) -> tuple[int, str] | None:
    """The cheapest edits that lead from state ``start`` to one of ``ends``, or None if there are none.

    ``roles`` and ``faults`` have one character a row.
    """
    bounds = lower_bounds(roles, faults, ends)
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, start, 0, "")]
    while stack:
        row, state, cost, edits = stack.pop()
        bound = cost + bounds[row][state]
        if bound >= NEVER or (best and (bound, edits) > (best[0], best[1][: len(edits)])):
            continue
        if (row, state) in reached and reached[row, state] <= (cost, edits):
            continue
        reached[row, state] = (cost, edits)
        if row == len(roles) and state in ends and (best is None or (cost, edits) < best):
            best = (cost, edits)
        ahead = [(row, inserted(state), cost + COST[INSERT], edits + INSERT)]
        if row < len(roles):
            ahead += [(row + 1, to, cost + c, edits + edit) for edit, c, to in moves(state, roles[row], faults[row])]
        stack += sorted(ahead, key=lambda node: node[3], reverse=True)
    return best


def repaired_rows(roles: str, edits: str, state: int) -> tuple[list[tuple[int | None, str | None]], int]:
    """The rows left after ``edits``: each one's number (None: inserted) and new role (None: as it was), and the state at the end."""
    rows, row = [], 0
    for edit in edits:
        if edit == KEEP:
            rows.append((row, None))
            state = NEXT[state][roles[row]]
        elif edit != DELETE:
            rows.append((None if edit == INSERT else row, ROLES["a" if state == USER else "u"]))
            state = inserted(state)
        row += edit != INSERT
    return rows, state


# ---- whole tables ------------------------------------------------------------------------------

def ordered_rows(conversations: DataFrame) -> DataFrame:
    """Rows numbered in order of conversation and turn, with what is wrong with each; stored."""
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "digest")]
    rows = rows.withColumn("digest", F.md5("text"))
    return stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("position", F.monotonically_increasing_id()),
                  "conversation-rows")


def _faults(rows: DataFrame) -> DataFrame:
    """Each row's first fault and its role's initial; a role that is none of the three is ``-``."""
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min("position").alias("position")).select("position", F.lit(True).alias("first"))
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    found = rows.select("conv_id", "turn", "position", F.substring("role", 1, 1).alias("initial"),
                        F.when(~F.col("text").rlike(WORD_PATTERN), BLANK).when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND).alias("fault"))
    fault = F.when(F.col("fault") == BLANK, BLANK).when(F.col("first").isNull(), DUPLICATE).otherwise(F.col("fault"))
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-")
    return found.join(first, "position", "left").select("conv_id", "turn", "position", initial.alias("initial"), fault.alias("fault"))


def _solve_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ways = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
    for batch in batches:
        solved = []
        for roles, faults, pieces in zip(*(batch.column(k).to_pylist() for k in ("initials", "faults", "pieces"))):
            # An only piece begins and ends a conversation; others are solved for every way to begin and end.
            asked = [(START, COMPLETE)] if pieces == 1 else [(s, (e,)) for s in range(4) for e in range(4)]
            found = [(s, ends[0], cheapest_edits(roles, faults, s, ends)) for s, ends in asked]
            solved.append([{"start": s, "end": e, "cost": way[0], "edits": way[1]} for s, e, way in found if way])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(solved, ways)], names=[*batch.schema.names, "ways"])


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept = pa.list_(pa.struct([("position", pa.int64()), ("role", pa.string())]))
    for batch in batches:
        costs, audits, illegal, rows = [], [], [], []
        for pieces in batch.column("parts").to_pylist():
            if len(pieces) == 1:
                best = pieces[0]["ways"][0]["cost"], pieces[0]["ways"][0]["edits"], (pieces[0]["ways"][0]["edits"],)
            else:
                states = {START: (0, "", ())}
                for piece in pieces:
                    after: dict[int, tuple[int, str, tuple]] = {}
                    for way in piece["ways"]:
                        if way["start"] in states:
                            cost, edits, parts = states[way["start"]]
                            reached = cost + way["cost"], edits + way["edits"], (parts, way["edits"])
                            if way["end"] not in after or reached[:2] < after[way["end"]][:2]:
                                after[way["end"]] = reached
                    states = after
                best = min((states[s] for s in COMPLETE if s in states), key=lambda way: way[:2])
                chain, parts = best[2], []
                while chain:
                    chain, edits = chain
                    parts.append(edits)
                best = *best[:2], parts[::-1]
            state, left, initials = START, [], "".join(p["initials"] for p in pieces)
            for piece, edits in zip(pieces, best[2]):
                found, state = repaired_rows(piece["initials"], edits, state)
                left += [{"position": None if k is None else piece["first"] + k, "role": role} for k, role in found]
            costs.append(best[0])
            audits.append(best[1])
            illegal.append(sum(initials[k : k + 2] not in LEGAL for k in range(len(initials) - 1)))
            rows.append(left)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(rows, kept)],
                                         names=["conv_id", "illegal", "cost", "audit", "rows"])


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find every conversation's cheapest repair.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Rows of a conversation are taken by turn, nulls first, then role and text.
    Null roles and texts are empty; a null ``conv_id`` is a conversation of its own.

    Returns two tables.  One row per conversation: ``gaps`` (missing turns between the first and the last),
    ``blank``, ``duplicate`` and ``truncated`` rows by their first fault, ``illegal`` neighbours,
    ``cost`` and ``audit``, the edits' initials.  And the repaired rows: ``conv_id``, ``place`` from 0, ``role`` and ``text``.
    """
    ordered = ordered_rows(conversations)
    rows = stored(_faults(ordered), "conversation-faults")
    kind = str(dict(ordered.dtypes)["conv_id"])
    cells = F.array_sort(F.collect_list(F.struct("position", "initial", "fault")))
    pieces = (rows.groupBy("conv_id", F.shiftright("position", PIECE_BITS).alias("piece")).agg(cells.alias("cells"))
              .select("conv_id", F.col("cells")[0]["position"].alias("first"), F.array_join("cells.initial", "").alias("initials"),
                      F.array_join("cells.fault", "").alias("faults"), F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("pieces")))
    # Solving takes time but few bytes: a stated number of partitions keeps Spark from merging them into one task.
    tasks = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    solved = arrow_map(pieces.repartition(tasks, "conv_id", "first"), _solve_pieces, f"conv_id {kind}, first long, initials string, faults string, pieces long, "
                       "ways array<struct<start: int, end: int, cost: long, edits: string>>")
    parts = solved.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "initials", "ways"))).alias("parts"))
    repaired = stored(arrow_map(parts, _join_pieces, f"conv_id {kind}, illegal long, cost long, audit string, rows array<struct<position: long, role: string>>"),
                      "conversation-repairs")

    counted = rows.groupBy(F.col("conv_id").alias("id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(name) for fault, name in ((BLANK, "blank"), (DUPLICATE, "duplicate"), (TRUNCATED, "truncated"))])
    summary = repaired.join(counted, F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    left = repaired.select("conv_id", F.posexplode("rows").alias("place", "row")).select("conv_id", "place", "row.position", F.col("row.role").alias("new_role"))
    texts = ordered.select("position", "role", "text")
    return summary, (left.join(texts, "position", "left")
                     .select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's ``role:text`` lines in order of ``place``.

    A hash takes its input in order, so a task reads a conversation's rows one after another; it holds one batch of them.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        current, running = None, None
        for batch in batches:
            done = []
            for conversation, place, line in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = conversation, sha256()
                else:
                    running.update(b"\n")
                running.update(line.encode("utf-8", "surrogatepass"))
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], batch.schema.field(0).type), pa.array([d for _, d in done], pa.string())],
                                                 names=["conv_id", "sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field(0).type), pa.array([running.hexdigest()])], names=["conv_id", "sha256"])

    lines = (rows.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
             .repartition("conv_id").sortWithinPartitions("conv_id", "place"))
    return arrow_map(lines, digest, f"conv_id {dict(rows.dtypes)['conv_id']}, sha256 string")
