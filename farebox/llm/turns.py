"""Repairing the structure of conversations: who speaks when, and turns that are broken.

A conversation may start with a system turn and then alternates between user and
assistant, ending with the assistant. The repair with the least cost is found over
signatures, one letter a turn for its role and fault. Signatures sorted from their ends
form an automaton in which equal endings are one path (a DAWG shared by suffix). For each
of its nodes and each state of the grammar, the least cost to the end and the edit that
starts it are computed once, whatever number of conversations ends that way.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.lines import SPACE
from farebox.session import new_run_dir

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
NEVER = 1 << 60
INSERT_COST, DELETE_COST, ROLE_COST, TRUNCATED_COST = 5, 2, 1, 5
# What a new or changed turn's role must be in each state, and the state that follows it.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Signature letters: the role's initial, in upper case if the turn is truncated; x for other roles, - for turns that must go.
MUST_GO, OTHER = "-", "x"

Node = tuple[tuple[int, str], ...]  # by state: the least cost to the end, and the first edit's initial


def follows(state: int, initial: str) -> int | None:
    """The state after a turn that is kept, or None if the grammar has no place for it."""
    if initial == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if initial == ROLES[NEXT[state]][0] else None


def with_insertions(best: list[tuple[int, str]]) -> Node:
    """The node once turns may also be inserted; two can follow each other, so the step is repeated."""
    for _ in range(2):
        best = [min(found, (INSERT_COST + best[NEXT[state]][0], "I")) for state, found in enumerate(best)]
    return tuple(best)


END = with_insertions([(0 if state in COMPLETE else NEVER, "") for state in range(4)])


def node_before(letter: str, after: Node) -> Node:
    """The node of a turn whose successors start at the node ``after``.

    Each edit leads to one state, so equal costs are told apart by the edit's initial alone.
    """
    extra = TRUNCATED_COST if letter.isupper() else 0
    best = []
    for state in range(4):
        edits = [(DELETE_COST + after[state][0], "D")]
        if letter != MUST_GO:
            edits.append((ROLE_COST + extra + after[NEXT[state]][0], "R"))
            kept = follows(state, letter.lower())
            if kept is not None:
                edits.append((extra + after[kept][0], "K"))
        best.append(min(edits))
    return with_insertions(best)


def cheapest_edits(signature: str, path: list[Node]) -> str:
    """The initials of the cheapest edits; ``path`` has the nodes from the end to the first turn."""
    state, edits, at = START, [], 0
    while True:
        edit = path[len(signature) - at][state][1]
        if not edit:
            return "".join(edits)
        edits.append(edit)
        if edit == "K":
            state = follows(state, signature[at].lower())
        elif edit != "D":
            state = NEXT[state]
        at += edit != "I"


def cost_signatures(signatures: DataFrame) -> DataFrame:
    """The cost and ``audit`` (the edits' initials) of each distinct ``signature``.

    Rows are sorted by their ends, so a task keeps one path of nodes and computes only those
    that a signature doesn't share with the one before it.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, path = "", [END]
        for batch in batches:
            costs, audits = [], []
            for ending, signature in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                shared = next((i for i, (a, b) in enumerate(zip(last, ending, strict=False)) if a != b), min(len(last), len(ending)))
                del path[shared + 1:]
                for letter in ending[shared:]:
                    path.append(node_before(letter, path[-1]))
                last = ending
                costs.append(path[-1][START][0])
                audits.append(cheapest_edits(signature, path))
            yield pa.RecordBatch.from_pydict({"signature": batch.column(1), "cost": pa.array(costs, pa.int64()),
                                              "audit": pa.array(audits, pa.string())})

    endings = signatures.select(F.reverse("signature").alias("ending"), "signature").distinct()
    return endings.repartitionByRange("ending").sortWithinPartitions("ending") \
        .mapInArrow(walk, "signature string, cost long, audit string")


def gather_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: counts of faults, the signature, and the turns in order."""
    speaker, initial = Window.partitionBy("conv_id").orderBy("turn", "role", "text"), F.substring("role", 1, 1)
    text = F.btrim("text", F.lit(SPACE))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")) \
        .withColumn("place", F.row_number().over(speaker)) \
        .withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))) \
        .withColumn("fault", F.when(text == "", "blank").when(F.col("copy") > 1, "duplicate")
                    .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated")) \
        .withColumn("pair", F.concat(F.lag(initial).over(Window.partitionBy("conv_id").orderBy("place")), initial))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
    letter = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(letter)) \
        .otherwise(letter)
    gaps = F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))
    gathered = F.sort_array(F.collect_list(F.struct("place", letter.alias("letter"), "role", "text")))
    return rows.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"), gathered.alias("turns")) \
        .withColumn("signature", F.array_join("turns.letter", ""))


def edited(turns: Column, audit: Column) -> Column:
    """The turns (an array of structs with role and text) after the edits of an audit."""

    @F.arrow_udf("array<struct<role: string, text: string>>")
    def edit_all(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for conversations, audits in batches:
            yield pa.array([edit_turns(*pair) for pair in zip(conversations.to_pylist(), audits.to_pylist(), strict=True)],
                           pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    return edit_all(turns, audit)


def edit_turns(turns: list[dict], audit: str) -> list[dict]:
    state, rest, found = START, iter(turns), []
    for edit in audit:
        turn = {"text": ""} if edit == "I" else next(rest)
        if edit != "D":
            state = follows(state, turn["role"][0]) if edit == "K" else NEXT[state]
            found.append({"role": turn["role"] if edit == "K" else ROLES[state], "text": turn["text"]})
    return found


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (conv_id, turn, role, text) with its faults and cheapest repair.

    ``gaps`` counts numbers missing between the first and the last turn. ``blank``, ``duplicate``
    and ``truncated`` count turns by their first fault: no text, role and text seen before in the
    conversation, no full stop, question or exclamation mark at the end. ``illegal`` counts
    neighbours whose roles can't follow each other. ``repaired`` holds the turns that remain, as an
    array of role and text, ``cost`` the least cost of getting there, and ``audit`` one letter per edit:

    * K keeps a turn, for 0; R makes it the user's or the assistant's, for 1. A truncated turn adds 5.
    * D deletes a turn, for 2. Blank and duplicate turns must go.
    * I inserts an empty turn, for 5.

    Of equally cheap repairs the one whose audit comes first in ASCII is taken. Turns follow
    their numbers, those without one first, and equal numbers are ordered by role and text. A
    null role or text counts as one space. A null ``conv_id`` is a conversation of its own. No
    rows give no rows; other columns are left out. A conversation has to fit into one row.
    """
    spark = turns.sparkSession
    stored = f"{new_run_dir(spark, 'turns')}/conversations"
    gather_conversations(turns).write.parquet(stored)
    conversations = spark.read.parquet(stored)
    costs = cost_signatures(conversations.select("signature"))
    return conversations.join(costs, "signature").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        edited(F.transform("turns", lambda t: F.struct(t["role"], t["text"])), F.col("audit")).alias("repaired"))
