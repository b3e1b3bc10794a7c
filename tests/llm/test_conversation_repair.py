"""Conversation repair against a plain search over whole strings; all turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from covary.llm import conversation_repair as C

TURNS = "conv_id long, turn long, role string, text string"
MADE = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def brute_force(rows):
    """Numbers of a conversation's report and its repaired lines, from rows (turn, role, text)."""
    rows = sorted(((t, r or " ", x or " ") if x != "" else (t, r or " ", x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    turns = {t for t, _, _ in rows if t is not None}
    seen, faults = set(), []
    for _, role, text in rows:
        spoken = re.findall("[^\x20\x09-\x0D]", text)
        faults.append("blank" if not spoken else "again" if (role, text) in seen else "" if spoken[-1] in ".!?" else "cut")
        seen.add((role, text))
    best = {"": (0, "", ())}

    def put(found, state, way):
        found[state] = min(found.get(state, way), way, key=lambda w: w[:2])

    def insert():
        for _ in range(3):
            for state, (cost, audit, lines) in list(best.items()):
                put(best, MADE[state], (cost + 3, audit + "I", (*lines, f"{NAMES[MADE[state]]}:")))

    insert()
    for (_, role, text), fault in zip(rows, faults, strict=True):
        found = {}
        for state, (cost, audit, lines) in best.items():
            put(found, state, (cost + 4, audit + "D", lines))
            if fault not in ("blank", "again"):
                extra = cost + 3 * (fault == "cut")
                put(found, MADE[state], (extra + 3, audit + "R", (*lines, f"{NAMES[MADE[state]]}:{text}")))
                if role[:1] == MADE[state] or (role[:1] == "s" and not state):
                    put(found, role[:1], (extra, audit + "K", (*lines, f"{role}:{text}")))
        best = found
        insert()
    cost, audit, lines = min((best[s] for s in ("", "a") if s in best), key=lambda w: w[:2])
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, faults.count("blank"), faults.count("again"), faults.count("cut"), illegal, cost, audit), lines


@pytest.fixture(scope="module")
def conversations():
    rnd = random.Random(11)
    out = {}
    for k in range(60):
        roles = rnd.choices(["system", "user", "assistant", "tool", None], [1, 6, 5, 1, 1], k=rnd.randint(1, 14))
        texts = [rnd.choice(["Yes.", "No!", "And then", " \n", "", None, "Why? ", f"Number {j}."]) for j in range(len(roles))]
        out[k] = [(rnd.choice([j, j, j, j + 1, None]), role, text) for j, (role, text) in enumerate(zip(roles, texts, strict=True))]
        out[k] += rnd.choices(out[k], k=rnd.randint(0, 2))
    return out


@pytest.mark.parametrize("chunk", [512, 2])
def test_repair_matches_brute_force(spark, conversations, monkeypatch, chunk):
    monkeypatch.setattr(C, "CHUNK", chunk)
    rows = [(k, *row) for k, turns in conversations.items() for row in turns] + [(None, 1, "user", "Nobody's.")]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 AS chunk", "'x' AS said", "0 AS place")
    report, repaired = C.repair_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    digests = {r.conv_id: r.sha256 for r in C.digest_conversations(repaired).collect()}
    assert set(found) == set(conversations)
    for k, rows in conversations.items():
        want, lines = brute_force(rows)
        assert found[k] == want
        assert digests.get(k) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_repair_of_many_copies_and_long_texts(spark):
    long = "word " * 400_000 + "end."
    rows = [(1, 0, "user", long), (1, 1, "assistant", "Yes.")] + [(1, 1, "assistant", "Yes.")] * 1500 + [(1, 2, "user", "So?")]
    report, repaired = C.repair_conversations(spark.createDataFrame(rows, TURNS))
    only = report.first()
    assert (only.duplicate, only.audit, only.cost) == (1500, "KK" + "D" * 1500 + "KI", 4 * 1500 + 3)
    assert [(r.role, r.text) for r in repaired.orderBy("chunk", "place").collect()] == [
        ("user", long), ("assistant", "Yes."), ("user", "So?"), ("assistant", "")
    ]


def test_repair_of_an_empty_table(spark):
    report, repaired = C.repair_conversations(spark.createDataFrame([], TURNS))
    assert report.count() == repaired.count() == C.digest_conversations(repaired).count() == 0


def test_audits_compare_like_their_text():
    rnd = random.Random(5)
    audits = C.Audits()
    nodes = [0]
    for _ in range(300):
        nodes.append(audits.add(rnd.choice(nodes[-20:]), rnd.choice("DIK")))
    for hashes in (audits.hash, [0] * len(audits.hash)):  # the second time every hash collides
        audits.hash = hashes
        for _ in range(3000):
            x, y = rnd.choice(nodes), rnd.choice(nodes)
            assert audits.less(x, y) == (audits.text(x) < audits.text(y))


def test_edits_pick_the_keys_of_their_turns_over_a_whole_batch():
    # chunks made up for the test: (conv_id, chunk, start, edits, initial, copies, turn_key, said)
    chunks = [
        (1, 0, C.START, "KDI", ["u", "u"], [1, 1], ["0", "1"], ["a", "b"]), (2, 0, C.START, "D", ["a"], [1], [""], ["c"]),
        (2, 1, C.START, "RDK", ["a", "a"], [2, 1], ["4", "5"], ["d", "e"]),
    ]
    names = ["conv_id", "chunk", "start", "edits", "initial", "copies", "turn_key", "said"]
    batch = C.pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in [(0, 0, 0, "", ["s"], [0], ["x"], ["x"]), *chunks]])
    left = [tuple(row.values()) for part in C._apply([batch.slice(1), batch.slice(0, 0)]) for row in part.to_pylist()]
    assert left == [(1, 0, 0, "0", "a", None), (1, 0, 1, None, None, "assistant"), (2, 1, 0, "4", "d", "user"), (2, 1, 1, "5", "e", None)]


def test_equal_turns_are_merged_without_a_sort(spark):
    # turns made up for the test
    rows = [(1, None, "user", "Hi."), (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, None, None, None), (1, None, " ", " "), (2, 2, "user", "Hi."), (None, 2, "user", "Hi.")]
    turns = spark.createDataFrame(rows, TURNS)
    merged = C._merged(C._keyed(turns))
    assert "SortAggregate" not in merged._jdf.queryExecution().executedPlan().toString()
    marked = C._marked(C._keyed(turns)).collect()
    assert sorted((r.conv_id, r.turn_key, r.initial, r.copies, r.blank, r.again, r.fault) for r in marked) == [
        (1, "", " ", 2, True, False, C.REFUSED), (1, "", "u", 1, False, False, C.SOUND),
        (1, "2", "u", 2, False, True, C.REFUSED), (2, "2", "u", 1, False, False, C.SOUND),
    ]
