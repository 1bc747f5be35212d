"""Toxicity classifier: boosted trees over a dozen rates of a text, calibrated to a probability.

The rates are: words of the abuse lexicon, how close they stand to words that address
the reader, capitals, punctuation, and disguised words (letters with digits or symbols
between them). A lexicon of English insults is built in; further words and word stems,
also of other languages, are learned from labelled texts.

At most ``TRAINING_TEXTS`` labelled texts of up to ``TRAINING_BYTES`` bytes are used, half of each
label as far as there are enough: one part yields the lexicon, another the trees, a third the
isotonic calibration, so that no part judges what it was made from. With fewer than ``PARTS`` texts of
either label, all three learn from all of them; words enter the lexicon from ``LEAST_TEXTS`` toxic texts on, so with
fewer the scores are rough. Scoring reads whole texts
where they lie. Null and empty texts have all rates zero. Where one label is missing, nothing can be learned: a warning
says so, and the score grows with the share of built-in insults.
"""

from __future__ import annotations

import logging
import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.llm.batches import map_texts
from roadworthy.llm.boosting import BoostedTrees, isotonic
from roadworthy.llm.byte_filters import training_sample
from roadworthy.llm.storage import in_fold
from roadworthy.sources.tables import read_table

log = logging.getLogger(__name__)

TRAINING_TEXTS = 8000
TRAINING_BYTES = 20_000
# A stem enters the lexicon if found in this many toxic texts, and this many times as many toxic as other ones.
LEAST_TEXTS = 4
LEAST_RATIO = 8
STEM_LENGTHS = (4, 5, 6)
REMEMBERED_WORDS = 400_000
NEAR_WORDS = 4
# The labelled texts are dealt into this many parts: four for the lexicon, three for the trees, one for the calibration.
PARTS = 8

INSULTS = """clown creep disgusting dumb filth freak garbage idiot imbecile jerk loser lunatic moron
parasite pathetic pig scum stupid trash ugly vermin worthless""".split()
ADDRESS = """you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos
ti tú tus usted ustedes vosotros""".split()

LEXICON, READER, CAPITALS, DISGUISED = 1, 2, 4, 8
DISGUISE = re.compile(r"[^\W\d_][\d@$*!#+]+[^\W\d_]").search
MARKS = ".,;:!?\"'()[]{}«»¡¿…-*"


def stems(word: str) -> list[str]:
    """A lower-case word as a whole, marked by a final space, and its first letters."""
    return [word + " ", *(word[:n] for n in STEM_LENGTHS if len(word) > n)]


class WordKinds(dict):
    """Remembers for each word as written which kinds it belongs to, as bits."""

    def __init__(self, lexicon: frozenset[str]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, written: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        word = written.strip(MARKS)
        lower = word.lower()
        kinds = LEXICON * (not self.lexicon.isdisjoint(stems(lower))) | READER * (lower in ADDRESS)
        kinds |= CAPITALS * (len(word) > 1 and word.isupper()) | DISGUISED * bool(DISGUISE(word))
        self[written] = kinds
        return kinds


def text_rates(text: str, kinds: WordKinds) -> list[float]:
    """The features of one text."""
    codes = np.frombuffer(bytes(map(kinds.__getitem__, text.split())), "u1")
    n = max(len(codes), 1)
    abuse, reader = np.flatnonzero(codes & LEXICON), np.flatnonzero(codes & READER)
    near = 0
    if len(abuse) and len(reader):
        after = np.searchsorted(reader, abuse)
        gaps = np.minimum(
            np.abs(reader[np.minimum(after, len(reader) - 1)] - abuse), np.abs(reader[np.maximum(after - 1, 0)] - abuse)
        )
        near = int((gaps <= NEAR_WORDS).sum())
    rate = lambda count: count / n
    return [
        rate(len(abuse)),
        float(np.log1p(len(abuse))),
        rate(near),
        rate(len(reader)),
        rate(np.count_nonzero(codes & CAPITALS)),
        rate(np.count_nonzero(codes & DISGUISED)),
        rate(text.count("!")),
        rate(text.count("?")),
        rate(text.count("*")),
        float(np.log1p(len(codes))),
    ]


def learn_lexicon(texts: list[str], labels: np.ndarray) -> frozenset[str]:
    """The insults, with words and stems that are far more often in toxic texts than in others."""
    found = {0: Counter(), 1: Counter()}
    for text, label in zip(texts, labels.tolist()):
        words = {w.strip(MARKS).lower() for w in set(text.split())}
        found[label].update({s for w in words if w for s in stems(w)})
    learned = {s for s, n in found[1].items() if n >= LEAST_TEXTS and n >= LEAST_RATIO * (found[0][s] + 0.25)}
    return frozenset(learned | {w + " " for w in INSULTS})


class ToxicityModel:
    def __init__(self) -> None:
        self.lexicon = learn_lexicon([], np.array([]))
        self.trees: BoostedTrees | None = None

    def rates(self, texts: list[str], kinds: WordKinds) -> np.ndarray:
        return np.array([text_rates(t, kinds) for t in texts]).reshape(len(texts), -1)

    def fit(self, texts: list[str], labels: list[int], share: float) -> "ToxicityModel":
        """``share``: the share of toxic texts among all, to which the probabilities are calibrated."""
        target = np.array(labels)
        if len(set(labels)) < 2:
            log.warning("only %d label(s) to learn toxicity from; texts are scored by a fixed list of insults", len(set(labels)))
            return self
        # Both labels are dealt evenly, so that every part holds both.
        part, order = np.zeros(len(texts), "i8"), np.random.default_rng(5)
        for label in (0, 1):
            own = order.permutation(np.flatnonzero(target == label))
            part[own] = np.arange(len(own)) % PARTS
        few = min(labels.count(0), labels.count(1)) < PARTS
        first, middle, last = (few | (part < 4)), (few | ((part > 3) & (part < 7))), (few | (part == 7))
        self.lexicon = learn_lexicon([t for t, own in zip(texts, first) if own], target[first])
        rates = self.rates(texts, WordKinds(self.lexicon))
        self.trees = BoostedTrees().fit(rates[middle], target[middle])
        weights = np.where(target == 1, share / target.mean(), (1 - share) / (1 - target.mean()))
        self.steps = isotonic(self.trees.predict(rates[last]), target[last], weights[last])
        return self

    def score(self, texts: list[str], kinds: WordKinds) -> list[float]:
        rates = self.rates(texts, kinds)
        if self.trees is None:
            return (rates[:, 0] / (rates[:, 0] + 0.02)).tolist()
        odds = self.trees.predict(rates)
        # A trace of the uncalibrated score keeps texts on one step in order.
        return (0.99 * np.interp(odds, *self.steps) + 0.01 / (1 + np.exp(-odds))).tolist()


def train_toxicity(docs: DataFrame, labelled: DataFrame) -> ToxicityModel:
    """The model fitted to (doc_id, label) rows."""
    texts, labels = training_sample(docs, labelled, TRAINING_TEXTS, TRAINING_BYTES)
    share = labelled.agg(F.avg("label")).first()[0] or 0.0
    return ToxicityModel().fit(texts, labels, share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The other columns of ``docs`` with ``score``, the probability that the text is toxic."""

    def prepare():
        kinds = WordKinds(model.lexicon)
        return lambda texts: [model.score(texts, kinds)]

    return map_texts(docs, text_col, "score double", prepare)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; those of the first of five folds are held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~in_fold("doc_id", 5, 0) & F.col("toxic").isNotNull())
    model = train_toxicity(docs, labels.select("doc_id", F.col("toxic").cast("int").alias("label")))
    return score_toxicity(docs, model).select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
