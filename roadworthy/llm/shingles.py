"""Word shingles of many texts at once, and their weighted minwise signatures, in numpy."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
SPACE_BYTES = b"\t\n\x0b\x0c\r "
# Arrivals drawn one by one per shingle before the rest is drawn for all components together.
ROUNDS = 6

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of each text, A-Z as a-z, and the text it is from."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", "u1")
    letters = np.arange(256, dtype="u1")
    letters[65:91] += 32
    in_word = np.ones(256, bool)
    in_word[list(SPACE_BYTES)] = False
    edges = np.flatnonzero(np.diff(in_word[data].view("i1"))) + 1
    starts, ends = edges[::2], edges[1::2]
    # Sums of byte value times a power of an odd number; dividing by the power at the word's start makes places equal.
    factor = 0x5851F42D4C957F2D
    power = np.full(len(data), factor, "u8")
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    inverse = np.full(len(data), pow(factor, -1, 1 << 64), "u8")
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(letters.astype("u8") + _GOLDEN)[data] * power)])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    text_starts = np.cumsum([1, *[len(t) + 1 for t in texts]])
    return hashes, np.searchsorted(text_starts, starts, "right") - 1


def text_shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different shingles of each text: the text's number, the shingle's hash and how often it occurs.

    A text of one to four words has one shingle with all of them. Sorted by text, then hash.
    """
    words, owner = word_hashes(texts)
    n = np.bincount(owner, minlength=len(texts))
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, "u8")])
    own = np.concatenate([owner, np.full(SHINGLE_WORDS, -1)])
    total = np.zeros(len(words), "u8")
    for i in range(SHINGLE_WORDS):
        word = np.where(own[i : i + len(words)] == owner, padded[i : i + len(words)], np.uint64(0))
        total = mix(total * _GOLDEN + word + np.uint64(1))
    first = np.concatenate([[0], np.cumsum(n)[:-1]])[owner]
    place = np.arange(len(words)) - first
    whole = place <= np.maximum(n[owner] - SHINGLE_WORDS, 0)
    owner, total = owner[whole], total[whole]
    order = np.argsort(total, kind="stable")
    order = order[np.argsort(owner[order], kind="stable")]
    owner, total = owner[order], total[order]
    new = np.ones(len(total), bool)
    new[1:] = (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return owner[at], total[at], np.diff([*at, len(total)])


def signatures(owner: np.ndarray, shingles: np.ndarray, weights: np.ndarray, texts: int, size: int) -> np.ndarray:
    """ProbMinHash: for each text and component the shingle that arrives there first.

    Each shingle sends arrivals at a rate equal to its weight, each to a random component,
    at times that depend on the shingle alone. So two texts agree in a component with the
    probability Jaccard similarity of their weighted shingles. A shingle stops once its next
    arrival is later than all first arrivals of its text.
    """
    first = np.full(texts * size, np.inf)
    winner = np.zeros(texts * size, "u8")
    time = np.zeros(len(shingles))

    def arrive(cell: np.ndarray, when: np.ndarray, shingle: np.ndarray) -> None:
        np.minimum.at(first, cell, when)
        won = when == first[cell]
        winner[cell[won]] = shingle[won]

    def waiting(seed: np.ndarray) -> np.ndarray:
        return -np.log(((seed >> np.uint64(11)).astype("f8") + 0.5) / (1 << 53))

    for turn in range(ROUNDS):
        seed = mix(shingles ^ mix(np.array([turn + 1], "u8")))
        time = time + waiting(seed) / weights
        last = first.reshape(texts, size).max(1)
        going = time < last[owner]
        owner, shingles, weights, time, seed = (x[going] for x in (owner, shingles, weights, time, seed))
        arrive(owner * size + (mix(seed) % np.uint64(size)).astype("i8"), time, shingles)
    going = time < first.reshape(texts, size).max(1)[owner]
    # What is left of each shingle's process is, for every component, one more exponential waiting time.
    owner, shingles, weights, time = (x[going] for x in (owner, shingles, weights, time))
    block = max(1, (1 << 20) // size)
    for i in range(0, len(shingles), block):
        part = slice(i, i + block)
        seed = mix(shingles[part, None] ^ mix(np.arange(1, size + 1, dtype="u8") * _GOLDEN))
        when = time[part, None] + waiting(seed) * size / weights[part, None]
        cell = owner[part, None] * size + np.arange(size)
        arrive(cell.ravel(), when.ravel(), np.repeat(shingles[part], size))
    return winner.reshape(texts, size)
