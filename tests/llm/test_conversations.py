"""Conversation repair against a search of all edits, and chat texts read back. All turns are made up for these tests."""

import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from listenlake.llm import chat_format
from listenlake.llm import conversation_repair as repair

TURNS = "conv_id bigint, turn bigint, role string, text string, step int, cost int"
STATES = re.compile(r"(s?(ua)*u?)?\Z")
WHOLE = re.compile(r"(s?(ua)+)?\Z")


def cheapest(rows):
    """Cost, audit and turns of the best repair, by trying edits in order of cost and letters."""
    seen, faults = set(), []
    for role, text in rows:
        said = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap = [(0, "", 0, "", ())]
    while True:
        cost, audit, at, roles, kept = heapq.heappop(heap)
        if at == len(rows) and WHOLE.match(roles):
            return faults, cost, audit, list(kept)
        edits = [("I", 3, at, role, "") for role in ("user", "assistant")]
        if at < len(rows):
            edits.append(("D", 4, at + 1, None, None))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 * (faults[at] == "truncated")
                edits += [("K", extra, at + 1, *rows[at])] + [("R", 3 + extra, at + 1, role, rows[at][1]) for role in ("user", "assistant")]
        for letter, price, after, role, text in edits:
            if role is None:
                heapq.heappush(heap, (cost + price, audit + letter, after, roles, kept))
            elif role and STATES.match(roles + role[0]):
                heapq.heappush(heap, (cost + price, audit + letter, after, roles + role[0], (*kept, (role, text))))


@pytest.mark.parametrize("batch", [10_000, 3])  # a conversation may go on in the next batch of rows
def test_repairs_equal_a_search_of_all_edits(spark, batch):
    rng = random.Random(5)
    rows = [(conv, rng.choice([None, 0, 1, 2, 3, 6]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
             rng.choice(["Yes.", "No!", "well", " \n", None, f"Number {rng.randint(0, 9)}?"]), 0, 0)
            for conv in range(60) for _ in range(rng.randint(1, 6))] + [(None, 1, "user", "Who?", 0, 0)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    numbered = repair.number_turns(spark.createDataFrame(rows, TURNS))
    edits = repair.plan_edits(numbered)
    report = {row.conv_id: row for row in repair.repair_report(numbered, edits).collect()}
    turns = repair.repaired_turns(numbered, edits).orderBy("step").collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert set(report) == {row[0] for row in rows}
    for conv, found in report.items():
        own = sorted(((turn is not None, turn or 0, role or "", text or "") for id_, turn, role, text, *_ in rows if id_ == conv))
        faults, cost, audit, kept = cheapest([row[2:] for row in own])
        assert (found.cost, found.audit) == (cost, audit)
        assert [found.blank, found.duplicate, found.truncated] == [faults.count(name) for name in ("blank", "duplicate", "truncated")]
        assert [(row.role, row.text) for row in turns if row.conv_id == conv] == kept
        numbers = {row[1] for row in own if row[0]}
        assert found.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_repairs_of_no_conversations(spark):
    numbered = repair.number_turns(spark.createDataFrame([], TURNS))
    assert repair.repair_report(numbered, repair.plan_edits(numbered)).count() == 0


def test_chat_texts_read_back(spark):
    tricky = [r"<|end|> <\|end|> \<| <\\|", "a<", "|b", "", None, "<|turn|>user", "x\ny" * 500]
    part = "struct<kind: string, text: string, reference: string, units: bigint>"
    rows = [(1, at, "assistant" if at % 2 else "us<|er", [("text", text, None, None)], "x") for at, text in enumerate(tricky)]
    rows += [(2, 1, "assistant", [("text", "See <", None, None), ("image", None, "a.png", 3), ("text", "|and ", None, None),
                                  ("audio", None, "b.wav", None), (None, "more", None, None)], "x"),
             (2, None, None, None, "x"), (2, 1, "user", [("document", "ignored", "c.pdf", 2)], "x")]
    turns = spark.createDataFrame(rows, f"conv_id bigint, turn bigint, role string, parts array<{part}>, formatted string")
    made = chat_format.format_conversations(turns)
    read = {row.conv_id: row for row in made.select("*", chat_format.read_turns(F.col("formatted")).alias("turns"),
                                                    chat_format.learned_text(F.col("formatted"), F.col("learned")).alias("said")).collect()}
    assert [tuple(turn) for turn in read[1].turns] == [("assistant" if at % 2 else "us<|er", text or "") for at, text in enumerate(tricky)]
    assert read[1].said == "".join(text or "" for text in tricky[1::2]) and read[1].attachments == []
    assert [tuple(turn) for turn in read[2].turns] == [("", ""), ("assistant", "See <|and more"), ("user", "")]
    assert [(one.kind, one.reference, one.tokens) for one in read[2].attachments] == [("image", "a.png", 768), ("audio", "b.wav", 25), ("document", "c.pdf", 1024)]
    assert read[2].attachment_tokens == 1817 and read[2].said == "See <|and more" and read[2].n_turns == 3
    assert chat_format.format_conversations(turns.limit(0)).count() == 0
