"""Repeated lines, manifests and conversation repair against plain versions, on rows made up for the tests."""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from farebox.llm import lines, merkle, turns
from farebox.llm.sampling import share_package

SPACE = " \t\n\x0b\x0c\r"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# made-up texts: shared lines of 20 characters and more, with odd spaces and letters, short ones, none
NOTICE, SHORT, ACCENT = "All rights reserved by us", "nineteen characters", "déjà vu ÉTÉ encore une fois"
TEXTS = {1: f"{NOTICE}\nfirst\n{NOTICE} ", 2: f"second\n\t{NOTICE.upper()}\r\n{ACCENT}\n", 3: f"{SHORT}\n{NOTICE}\n{SHORT}",
         4: f"{SHORT}\n{NOTICE}\n\n{NOTICE}\nlast", 5: f"{SHORT}\n{ACCENT}", 6: None, 7: "", 8: "\n", 9: ACCENT.lower(),
         10: f"{ACCENT}\n" + "\n".join(f"line {i % 7} of a very long text" for i in range(3000)),
         11: "\n".join(f"line {i % 5} of a very long text" for i in range(2000)) + "\nend", 12: "line 3 of a very long text"}


def kept_plainly(rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))  # str.lower would change É too
    held = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(-1 if doc is None else doc)
    drop = lambda doc, k: len(k) >= 20 and len(held[k]) >= 3 and max(held[k]) != (-1 if doc is None else doc)
    for doc, text in rows:
        found = (text or "").split("\n")
        rest = [x for x in found if not drop(doc, key(x))]
        yield doc, "\n".join(rest), len(found), len(found) - len(rest)


@pytest.mark.parametrize("repeats", [[], [(3, TEXTS[4]), (3, TEXTS[3]), (None, TEXTS[1]), (None, "x\n" + NOTICE)]])
def test_repeated_lines_stay_in_one_document(spark, repeats):
    rows = [*TEXTS.items(), *repeats]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, `a.b` int, lines int").repartition(3)
    found = lines.drop_repeated_lines(table)
    assert found.columns == ["doc_id", "text", "a.b", "lines"]
    assert Counter((r.doc_id, *r.lines) for r in found.collect()) == Counter(kept_plainly(rows))
    assert sum(r[3] for r in kept_plainly(rows)) > 100
    assert lines.drop_repeated_lines(table.limit(0)).count() == 0


def plain_tree(digests):
    """The root and each leaf's siblings, by whole levels."""
    members, siblings = [[i] for i in range(len(digests))], [[] for _ in digests]
    while len(digests) > 1:
        runs = [range(i, min(i + 3, len(digests))) for i in range(0, len(digests), 3)]
        for run in runs:
            for node, leaf in ((n, leaf) for n in run for leaf in members[n]):
                siblings[leaf] += [digests[n] for n in run if n != node]
        digests, members = ([sha("".join(digests[n] for n in run)) for run in runs], [sum((members[n] for n in run), []) for run in runs])
    return digests[0], siblings


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifests_match_trees_built_by_whole_levels(spark, levels):
    share_package(spark)
    sizes = {None: 2, "": 1, "a": 40, "b": 27, "c": 28, "z": 10, "é": 3}  # repeated keys in every source of several rows
    rows = [(i // 2 if i else None, s, f"text {i // 3}") for s, n in sizes.items() for i in range(n)]
    random.Random(3).shuffle(rows)
    table = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, text string, root string") \
        .withColumn("leaf", merkle.row_digest("doc_id", "source", "text")).repartition(4)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[1]].append((-1 if row[0] is None else row[0], sha("".join(map(field, row)))))
    trees = {s: plain_tree([d for _, d in sorted(by_source[s])]) for s in sizes}
    root, above = plain_tree([trees[s][0] for s in sizes])  # the sizes are listed in order of their source
    want = Counter((s, key, leaf, trees[s][0], root, sha("".join(trees[s][1][i] + above[place])))
                   for place, s in enumerate(sizes) for i, (key, leaf) in enumerate(sorted(by_source[s])))
    found = merkle.build_manifest(table, levels=levels).select("*", merkle.folded_root(F.col("leaf"), F.col("witness")).alias("folded"),
                                                               merkle.witness_digest(F.col("witness")).alias("proof")).collect()
    assert Counter((r.source, -1 if r.doc_id is None else r.doc_id, r.leaf.hex(), r.subroot.hex(), r.root.hex(), r.proof.hex())
                   for r in found) == want
    assert all(r.folded == r.root for r in found)
    other = merkle.fold_witness(hashlib.sha256(b"changed").digest(), bytes(found[0].witness))
    assert other != found[0].root
    assert merkle.build_manifest(table.limit(0)).count() == 0


def plain_repair(rows):
    """Every way to edit a few turns, cheapest and then first in ASCII: (cost, audit, turns)."""
    seen, options = set(), []
    for role, text in rows:
        bare = text.strip(SPACE)
        gone, cut = not bare or (role, text) in seen, not bare.endswith((".", "!", "?"))
        seen.add((role, text))
        options.append([(2, "D", None)] + ([] if gone else [(5 * cut, "K", (role, text)), (5 * cut + 1, "R", ("user", text)),
                                                             (5 * cut + 1, "R", ("assistant", text))]))
    # two insertions would cost more than deleting all of at most four turns
    insertions = [[]] + [[(at, (5, "I", (role, "")))] for at in range(len(rows) + 1) for role in ("user", "assistant")]
    best = (99,)
    for edits in itertools.product(*options):
        for insertion in insertions:
            edited = list(edits)
            for at, edit in insertion:
                edited.insert(at, edit)
            left = [turn for _, _, turn in edited if turn]
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in left)):
                best = min(best, (sum(e[0] for e in edited), "".join(e[1] for e in edited), left))
    return best


def test_conversations_get_the_cheapest_repair(spark):
    share_package(spark)
    rng, roles = random.Random(5), ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Well.", "Well.", "Why?", "cut off", " \t", "", None, "So!\n"]
    talks = {c: [(t, rng.choice(roles), rng.choice(texts)) for t in range(rng.choice([1, 2, 3, 4]))] for c in range(150)}
    table = spark.createDataFrame([(c, *row, "clash") for c, talk in talks.items() for row in talk],
                                  "conv_id long, turn long, role string, text string, cost string").repartition(3)
    found = {r.conv_id: r for r in turns.repair_conversations(table).collect()}
    assert len(found) == len(talks)
    for conv, talk in talks.items():
        cost, audit, left = plain_repair([(" " if r is None else r, " " if x is None else x) for _, r, x in talk])
        assert (found[conv].cost, found[conv].audit, [tuple(t) for t in found[conv].repaired]) == (cost, audit, left), talk
    assert turns.repair_conversations(table.limit(0)).count() == 0


def test_faults_are_counted_in_turn_order(spark):
    # a made-up conversation: a gap at 2, two turns numbered 3, one without a number, and a very long text
    talk = [(4, "assistant", "Yes. " * 50_000), (None, "user", "Hello there."), (1, "user", "Hello there."), (3, "user", "and then"),
            (3, "assistant", "Fine."), (5, "user", " ")]
    table = spark.createDataFrame([(7, *t) for t in talk], "conv_id long, turn long, role string, text string")
    row = turns.repair_conversations(table).first()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (1, 1, 1, 1, 1)
    assert row.audit == "KDDDKD" and row.cost == 8
