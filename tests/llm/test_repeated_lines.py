"""Line runs that repeat, against a comparison of every pair of places. All texts are made up."""

import random

import pytest

from vitrine.llm.repeated_lines import remove_repeated_runs, removed_lines


def run(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    return {(r.doc_id, r.runs): r.text for r in remove_repeated_runs(docs).collect()}


def line(rng, words):
    return " ".join(f"v{rng.randrange(10**6)}" for _ in range(words))


def test_removes_later_runs_and_nothing_else(spark):
    rng = random.Random(5)
    shared = [[line(rng, rng.choice([2, 7, 30, 80])) for _ in range(12)] for _ in range(6)]
    rows, expected = [], {}
    told = set()
    for i in range(60):
        parts, left = [], []
        for _ in range(rng.randrange(1, 5)):
            own = [line(rng, rng.choice([1, 5, 40])) for _ in range(3)]
            which = rng.randrange(6)
            parts += own + shared[which]
            left += own + (shared[which] if which not in told else [])
            told.add(which)
        rows.append((i, "\n".join(parts), "x"))
        expected[i, "x"] = "\n".join(left)
    assert run(spark, rows) == expected


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_every_long_repeat_goes_and_no_first_one(spark, seed):
    """Every pair of places is compared: runs of 50 words that occurred before are gone, words without a repeat are not."""
    rng = random.Random(seed)
    pool = [line(rng, rng.choice([3, 9, 20, 60])) for _ in range(40)]
    rows = [(i, "\n".join(rng.choice(pool) if rng.random() < 0.3 else pool[(at + i) % 40] for at in range(rng.randrange(1, 30))), "x") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    removed = {r.id: {n for first, last in r.runs for n in range(first, last + 1)} for r in removed_lines(docs).collect()}
    before = []  # all earlier lines, texts apart
    for i, text, _ in rows:
        lines = text.split("\n")
        seen = before + lines
        must, may = set(), set()
        for a in range(len(lines)):
            for at in range(len(before) + a):
                b, words = 0, 0
                while a + b < len(lines) and seen[at + b] == lines[a + b]:
                    words += len(lines[a + b].split())
                    b += 1
                must.update(range(a, a + b) if words >= 50 else ())
                may.update(range(a, a + b) if words >= 25 else ())
        assert must <= removed.get(i, set()) <= may
        before += [*lines, None]


def test_short_repeats_stay_and_one_long_line_goes(spark):
    rng = random.Random(6)
    long, short = line(rng, 55), line(rng, 8)
    got = run(spark, [(1, f"{short}\n{long}\nend", "a"), (2, f"{short}\nx\n\n{long}\n\ny", "b")])
    assert got == {(1, "a"): f"{short}\n{long}\nend", (2, "b"): f"{short}\nx\n\n\ny"}


def test_repeats_within_one_text_keep_the_first(spark):
    got = run(spark, [(1, "\n".join(["same words here"] * 400), "a")])
    assert got == {(1, "a"): "same words here"}


def test_nulls_empty_texts_and_repeated_rows(spark):
    rows = [(None, None, None), (None, "", "a"), (3, " \n\n", "b"), (3, " \n\n", "c")]
    assert run(spark, rows) == {(i, r): t for i, t, r in rows}
    assert run(spark, []) == {}


def test_common_line_inside_a_longer_run(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for i in range(0, 90, 3):
        common, before, after = line(rng, 30), line(rng, 15), line(rng, 15)
        own = [line(rng, 40) for _ in range(3)]
        rows += [(i, f"{own[0]}\n{common}", "a"), *((i + n, "\n".join([own[n], before, common, after]), "a") for n in (1, 2))]
        expected |= {(i, "a"): rows[-3][1], (i + 1, "a"): f"{own[1]}\n{before}\n{after}", (i + 2, "a"): own[2]}
    assert run(spark, rows) == expected
