"""Synthetic text for the corpus operator tests."""

import random
import re

DOCS_SCHEMA = "doc_id bigint, text string"

# Texts with no words, and with characters that resemble ASCII whitespace or letters but must not be treated as such.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\x00",
    "a b c\x1fd\x85e",
    "İ K É é ß 漢字 😀",
    "x" * 70_000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def generate_random_words(seed, n_words, n_kinds=100_000):
    """Return ``n_words`` random words from a vocabulary of size ``n_kinds``."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(n_kinds)}" for _ in range(n_words)]


def replace_random_words(words, seed, n_edits):
    """Return a copy of ``words`` with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(seed)
    edited_words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        edited_words[position] = f"e{rng.randrange(3)}"
    return edited_words


def join_word_lists(*word_lists):
    return " ".join(word for words in word_lists for word in words)


def generate_synthetic_text(syllables, seed, n_words):
    """Return a text of random words built from the given syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
