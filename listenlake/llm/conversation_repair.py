"""Repair conversations at the least cost, so that user and assistant take turns.

A repaired conversation is empty, or an optional system turn and then pairs of a
user's and an assistant's turn. Edits, by their letters in an audit, are

    D  delete a turn            4   the only choice for blank and repeated turns
    I  insert an empty turn     3
    K  keep a turn              0   3 more if its text is cut short
    R  give a turn another role 3   3 more if its text is cut short

Costs are worked out from the last turn to the first. Of the cheapest audits the
one that is first in the alphabet is taken: the arcs that cheapest audits use are
ranked by the letters that follow them, 1, then 2, 4, 8 and so on, while a pointer
of each arc moves on as many arcs. The first arc comes from the ranks, and the
pointers give the letter at any place of the audit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
STOPS = (".", "!", "?")
INITIALS = ("s", "u", "a")
LETTERS = np.array(list("DIKR"))
NEVER = 1 << 40
# States: nothing yet, after system, after user, after assistant.
ACCEPTED = np.array([0, NEVER, NEVER, 0])
# The state that an inserted or renamed turn leads to, and the one that a kept turn of each initial leads to.
MADE = np.array([2, 2, 3, 2])
KEPT = np.array([[1, 2, -1, -1], [-1, 2, -1, -1], [-1, -1, 3, -1], [-1, 2, -1, -1]])
MADE_ROLES = np.array(["", "", "user", "assistant"])


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` in order, with the first fault of each and how it follows the one before.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are dropped.
    Turns follow ``turn``, NULL first, then role and text. NULL roles and texts
    are empty. Adds ``position`` from 1, ``fault`` (``blank``: white space only;
    ``duplicate``: role and text seen earlier; ``truncated``: no final stop; or
    NULL), ``illegal`` (a role that cannot follow the one before) and ``new_turn``
    (a turn number not yet seen).
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    pair = F.concat(F.lag(F.left("role", F.lit(1))).over(order), F.left("role", F.lit(1)))
    placed = rows.select(
        "*", F.row_number().over(order).alias("position"), F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"))
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    said = F.rtrim("text", F.lit(BLANKS))
    return placed.withColumn("fault", F.when(said == "", "blank").when(F.row_number().over(alike) > 1, "duplicate").when(
        ~F.right(said, F.lit(1)).isin(*STOPS), "truncated"))


def cheapest_edits(starts: np.ndarray, roles: np.ndarray, faults: np.ndarray) -> tuple[np.ndarray, ...]:
    """The cheapest edits of many conversations at once, one conversation after another.

    Returns arrays of the conversation's number, the place in its audit, the letter's
    number, the row in the conversation, the state before and the cost.

    ``starts`` are the first rows of all conversations, ``roles`` numbers of
    ``INITIALS`` (3: another), ``faults`` 0 for none, 1 for a cut text and 2 for a
    turn that has to go.
    """
    many, rows = len(starts), len(roles)
    sizes = np.diff([*starts, rows])
    # Every conversation has a place for each row and one for its end, and four states at each place.
    firsts = starts + np.arange(many)
    row_of = np.repeat(starts - firsts, sizes + 1) + np.arange(rows + many)
    last = np.zeros(rows + many, bool)
    last[firsts + sizes] = True
    role, fault = (np.append(own, 0)[np.where(last, rows, row_of)] for own in (roles, faults))
    extra = np.where(fault == 2, NEVER, 3 * fault)
    extra[last] = NEVER
    kept = KEPT.T[role]
    weights = np.stack([np.broadcast_to(np.where(last, NEVER, 4)[:, None], kept.shape), np.full(kept.shape, 3),
                        np.where(kept < 0, NEVER, extra[:, None]), np.broadcast_to(3 + extra[:, None], kept.shape)], axis=2)
    ahead = np.minimum(np.arange(rows + many) + 1, rows + many - 1)[:, None]
    targets = np.stack([4 * ahead + np.arange(4), 4 * np.arange(rows + many)[:, None] + MADE, 4 * ahead + np.maximum(kept, 0),
                        4 * ahead + MADE], axis=2)
    costs = np.full((rows + many, 4), NEVER)
    costs[last] = ACCEPTED
    flat = costs.reshape(-1)
    by_size = np.argsort(-sizes, kind="stable")
    ends, falling = (firsts + sizes)[by_size], -sizes[by_size]
    for back in range(sizes.max(initial=-1) + 1):
        at = ends[:np.searchsorted(falling, -back, "right")] - back
        if back:
            costs[at] = (weights[at][:, :, [0, 2, 3]] + flat[targets[at][:, :, [0, 2, 3]]]).min(axis=2)
        for _ in range(2):  # at most a user's and an assistant's turn are worth inserting together
            costs[at] = np.minimum(costs[at], 3 + costs[at][:, MADE])
    # Arcs on cheapest audits, and one more for the end of all of them.
    used = (weights + flat[targets] == costs[:, :, None]).reshape(-1) & (np.repeat(flat, 4) < NEVER)
    arcs = np.flatnonzero(used)
    end = len(arcs)
    number = np.full(len(used), end)
    number[arcs] = np.arange(end)
    ranks = np.append(arcs % 4 + 1, 0)
    least = number.reshape(-1, 4)[np.arange(len(flat)), used.reshape(-1, 4).argmax(axis=1)]
    pointers = [np.append(least[targets.reshape(-1)[arcs]], end)]
    while (pointers[-1] != end).any():
        both = ranks * (end + 5) + ranks[pointers[-1]]
        ranks = np.unique(both, return_inverse=True)[1]
        pointers.append(pointers[-1][pointers[-1]])
    choices = number.reshape(-1, 4)[4 * firsts]
    place = choices[np.arange(many), np.where(choices == end, end + 5, ranks[choices]).argmin(axis=1)]
    # Lengths and letters by powers of two.
    lengths, at = (place != end).astype(np.int64), place
    for power in range(len(pointers) - 1, -1, -1):
        onwards = pointers[power][at]
        lengths += (onwards != end).astype(np.int64) << power
        at = np.where(onwards == end, at, onwards)
    owner = np.repeat(np.arange(many), lengths)
    number_in = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    at = place[owner]
    for power, pointer in enumerate(pointers):
        at = np.where(number_in >> power & 1, pointer[at], at)
    arc = arcs[at]
    return owner, number_in, arc % 4, row_of[arc // 16] - starts[owner], arc // 4 % 4, weights.reshape(-1)[arc]


def plan_edits(numbered: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation of :func:`number_turns`.

    Returns ``conv_id``, ``step`` from 1, ``edit`` (its letter), ``position`` (of the
    turn edited; NULL for an inserted one), ``new_role`` (of inserted and renamed
    turns) and ``cost``. A task holds some 2,000 bytes for each turn of its longest
    conversation, and no texts.
    """
    fault = F.when(F.col("fault") == "truncated", 1).when(F.col("fault").isNotNull(), 2).otherwise(0)
    role = F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, INITIALS)), F.left("role", F.lit(1))), F.lit(0)), F.lit(4)) - 1
    coded = numbered.select("conv_id", "position", role.cast("int").alias("role"), fault.alias("fault"))

    def plan(rows: pa.Table) -> pa.RecordBatch:
        position, roles, faults = (rows.column(name).to_numpy() for name in ("position", "role", "fault"))
        starts = np.flatnonzero(position == 1)
        owner, step, letter, row, state, cost = cheapest_edits(starts, roles, faults)
        made = np.isin(letter, (1, 3))
        return pa.RecordBatch.from_arrays([
            rows.column("conv_id").combine_chunks().take(pa.array(starts[owner])), pa.array(step + 1, pa.int64()), pa.array(LETTERS[letter]),
            pa.array(row + 1, pa.int64(), mask=letter == 1), pa.array(MADE_ROLES[MADE[state]], pa.string(), mask=~made), pa.array(cost, pa.int64())],
            ["conv_id", "step", "edit", "position", "new_role", "cost"])

    def plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # the last conversation may go on in the next batch
        for batch in batches:
            starts = np.flatnonzero(batch.column("position").to_numpy() == 1)
            if len(starts) and (waiting or starts[-1]):
                yield plan(pa.Table.from_batches([*waiting, batch.slice(0, starts[-1])]))
                waiting = []
            waiting.append(batch.slice(starts[-1]) if len(starts) else batch)
        if waiting:
            yield plan(pa.Table.from_batches(waiting))

    ids = numbered.schema["conv_id"].dataType.simpleString()
    return (coded.repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .mapInArrow(plans, f"conv_id {ids}, step bigint, edit string, position bigint, new_role string, cost bigint"))


def repaired_turns(numbered: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``step``, ``role`` and ``text``, inserted texts being empty."""
    turns = numbered.select(F.col("conv_id").alias("_conv"), F.col("position").alias("_position"), "role", "text")
    left = edits.where("edit <> 'D'")
    return left.join(turns, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("position") == F.col("_position")), "left").select(
        "conv_id", "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_report(numbered: DataFrame, edits: DataFrame) -> DataFrame:
    """One row a conversation: its faults, the cost of repair and the audit.

    ``gaps`` counts turn numbers missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` turns by their first fault; ``illegal`` roles
    that cannot follow the one before.
    """
    def faults(name: str):
        return F.count_if(F.col("fault") == name).alias(name)

    counts = numbered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("bigint").alias("gaps"),
        faults("blank"), faults("duplicate"), faults("truncated"), F.count_if("illegal").alias("illegal"))
    audits = edits.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.sum("cost").alias("cost"), F.sort_array(F.collect_list(F.struct("step", "edit"))).alias("steps"))
    return counts.join(audits, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").select(
        *counts.columns, F.coalesce("cost", F.lit(0)).cast("bigint").alias("cost"),
        F.coalesce(F.array_join("steps.edit", ""), F.lit("")).alias("audit"))
