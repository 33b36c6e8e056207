"""Synthetic test texts and simple reference implementations to compare results against."""

import os
import random
import re
import string

from tokenizers import Tokenizer

from reelmine.llm.tokenization import DEFAULT_TOKENIZER

# The operators' internal column names, added to the input to test for name collisions.
CONFLICTING_COLUMNS = "variant string, document string, key string, size string, kept string, score string"
PLACEHOLDER_VALUES = ("x",) * 6

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n",
    "word",
    "Two\x0bwords",
    "naïve café\u00a0déjà 東京 タワー 🙂🙂 ÉCOLE école",
    "a\x00b a\x00 a  \u3000 b \u2003\u2003 it's   isn't\n\n\nend ",
    "<|endoftext|> and<|endoftext|>on",
    "y" * 5_000,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, width: int) -> frozenset[tuple[str, ...]]:
    words = split_words((text or "").translate(_ASCII_LOWER))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def is_similar(left: frozenset, right: frozenset, threshold_percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )


def generate_text(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    return " ".join(f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random words replaced, deleted, inserted or uppercased."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = generate_text(rng, 1)
        words[index] = rng.choice(
            [new_word, "", f"{words[index]} {new_word}", words[index].upper()]
        )
    return " ".join(words)


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))
