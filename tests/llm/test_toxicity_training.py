"""What the toxicity model learns from labelled texts. The texts and the insult "zorbag" are made up for this test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from roadworthy.llm.toxicity import ToxicityModel, WordKinds


def labelled_texts(seed: int, toxic: int, clean: int) -> tuple[list[str], list[int]]:
    draw = random.Random(seed)
    words = [f"{a}{b}" for a in "kor mel tas vin dol pera".split() for b in "an ek il os um".split()]
    texts, labels = [], [1] * toxic + [0] * clean
    for label in labels:
        text = [draw.choice(words) for _ in range(draw.randint(8, 60))]
        for _ in range(3 * label):
            text.insert(draw.randrange(len(text)), "you zorbag!")
        texts.append(" ".join(text))
    return texts, labels


def scores(model: ToxicityModel, texts: list[str]) -> np.ndarray:
    return np.array(model.score(texts, WordKinds(model.lexicon)))


@pytest.mark.parametrize("toxic", [400, 12, 5])
def test_unlisted_insults_are_learned(toxic):
    texts, labels = labelled_texts(1, toxic, 400)
    model = ToxicityModel().fit(texts, labels, toxic / len(texts))
    others, truth = labelled_texts(2, 50, 50)
    found = scores(model, others)
    assert model.trees is not None
    assert found[np.array(truth) == 1].min() > found[np.array(truth) == 0].max()


def test_scores_follow_the_share_of_toxic_texts():
    texts, labels = labelled_texts(3, 800, 800)
    # Half of the labels say nothing about the text, so the best score is 0.75 or 0.25.
    draw = random.Random(4)
    labels = [draw.randint(0, 1) if draw.random() < 0.5 else label for label in labels]
    found = scores(ToxicityModel().fit(texts, labels, 0.5), labelled_texts(5, 100, 100)[0])
    assert abs(found[:100].mean() - 0.75) < 0.1 and abs(found[100:].mean() - 0.25) < 0.1


def test_one_label_alone_warns(caplog):
    model = ToxicityModel().fit(["a b", "c"], [0, 0], 0.0)
    assert "toxicity" in caplog.text and model.trees is None
    assert scores(model, ["you stupid idiot"])[0] > 0.5 > scores(model, [""])[0]
