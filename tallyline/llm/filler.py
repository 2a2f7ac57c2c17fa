"""Pseudo-words for synthetic training examples, so that the default models learn structure rather than vocabulary."""

from __future__ import annotations

from random import Random

# Common English, German, French and Spanish stop words.
_STOP_WORDS = "the of and to in is on at by for with a der die und von mit am le la de et les des el en que".split()
_CONSONANTS = "bcdfghklmnprstvz"
_VOWELS = "aaeeiioouéü"


def generate_word(rng: Random) -> str:
    syllables = (
        rng.choice(_CONSONANTS) + rng.choice(_VOWELS) for _ in range(rng.randint(1, 4))
    )
    return "".join(syllables) + rng.choice(["", "n", "r", "st"])


def generate_words(rng: Random, count: int) -> str:
    words = (
        rng.choice(_STOP_WORDS) if rng.random() < 0.3 else generate_word(rng)
        for _ in range(count)
    )
    return " ".join(words)
