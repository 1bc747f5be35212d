"""Repeated runs against a plain version of the rule, on lines made up for the test."""

from __future__ import annotations

import random

from roadworthy.llm.repeated_runs import RUN_WORDS, delete_repeated_runs


def windows(text: str) -> list[tuple[list[int], tuple[str, ...]]]:
    """For each window the numbers of its lines, and what they say."""
    lines = [(i, line.strip()) for i, line in enumerate(text.split("\n")) if line.split()]
    found = []
    for start in range(len(lines)):
        words = 0
        for end in range(start, len(lines)):
            words += len(lines[end][1].split())
            if words >= RUN_WORDS:
                part = lines[start : end + 1]
                found.append(([i for i, _ in part], tuple(line for _, line in part)))
                break
    return found


def plainly(texts: list[str]) -> list[str]:
    places: dict[tuple, list] = {}
    for number, text in enumerate(texts):
        for lines, said in windows(text):
            places.setdefault(said, []).append([(number, i) for i in lines])
    repeated = [p for p in places.values() if len(p) > 1]
    stay = {line for first, *_ in repeated for line in first}
    go = {line for _, *later in repeated for lines in later for line in lines} - stay
    return ["\n".join(line for i, line in enumerate(t.split("\n")) if (n, i) not in go) for n, t in enumerate(texts)]


def passage(draw: random.Random, lines: int) -> str:
    return "\n".join(" ".join(f"w{draw.randrange(9999)}" for _ in range(draw.randint(1, 30))) for _ in range(lines))


def cleaned(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "_row bigint, text string").coalesce(1)
    return [r.text for r in sorted(delete_repeated_runs(docs).collect(), key=lambda r: r._row)]


def test_equals_the_plain_rule(spark):
    draw = random.Random(4)
    parts = [passage(draw, draw.randint(1, 12)) for _ in range(12)] + ["", " \t"]
    texts = ["\n".join(draw.choices(parts, k=draw.randint(1, 6))) for _ in range(60)]
    assert cleaned(spark, texts) == plainly(texts)


def test_every_repeated_stretch_stays_in_one_piece(spark):
    draw = random.Random(5)
    x, a, b = (passage(draw, 12) for _ in range(3))
    texts = [f"{x}\n{a}", f"{x}\n{a}\n{b}", f"{a}\n{b}"]
    left = cleaned(spark, texts)
    said = {s for text in left for _, s in windows(text)}
    assert all(s in said for _, s in windows(f"{a}\n{b}"))
    assert left[0] == texts[0] and left[2] == "" and x not in left[1]


def test_a_passage_between_other_texts_stays_once(spark):
    draw = random.Random(6)
    shared = " ".join(f"p{i}" for i in range(RUN_WORDS + 5))
    around = [(passage(draw, 3), passage(draw, 3)) for _ in range(20)]
    left = cleaned(spark, [f"{before}\n{shared}\n{after}" for before, after in around])
    assert left[1:] == [f"{before}\n{after}" for before, after in around[1:]] and shared in left[0]
