"""Test language identification against a pure Python reference implementation."""

import unicodedata
from collections import Counter

import pytest

from reelmine.llm.language import drop_unidentified, identify_languages, learn_profiles
from tests.llm.corpus import EDGE_CASE_TEXTS, CONFLICTING_COLUMNS, PLACEHOLDER_VALUES
from tests.support.comparison import assert_same_rows, to_sorted_rows
from tests.support.frames import create_df

SCHEMA = f"lang string, text string, {CONFLICTING_COLUMNS}"
LABELED_ROWS = [
    (
        "en",
        "The weather is fine today, and the children are playing in the garden with their dog.",
    ),
    (
        "en",
        "There is nothing that they would rather do than sing and think of the other things.",
    ),
    (
        "de",
        "Das Wetter ist heute schön, und die Kinder spielen mit ihrem Hund im großen Garten.",
    ),
    (
        "de",
        "Es gibt nichts, was sie lieber täten als zu singen und sich über die Dinge zu freuen.",
    ),
    ("ru", "Сегодня хорошая погода, и дети играют в саду со своей собакой."),
    ("twin", "Сегодня хорошая погода, и дети играют в саду со своей собакой."),
    ("hi", "हिन्दी में किताबें हैं"),
    ("en", None),
    ("digits", "12 34"),
    (None, "unlabeled words"),
]


def rank_ngrams(texts: list[str | None], size: int) -> dict[str, int]:
    chars = [" "]
    for char in " ".join(filter(None, texts)):
        is_attached_mark = unicodedata.category(char)[0] == "M" and chars[-1] != " "
        chars.append(char.lower()[0] if char.isalpha() or is_attached_mark else " ")
    padded_words = [f" {word} " for word in "".join(chars).split()]
    counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


@pytest.fixture(scope="module")
def labeled(spark):
    return create_df(
        spark, [(*row, *PLACEHOLDER_VALUES) for row in LABELED_ROWS], SCHEMA
    )


def test_predicts_language_with_smallest_out_of_place_distance(spark, labeled):
    texts = [
        *EDGE_CASE_TEXTS,
        "1 + 2 = ³",
        "the thing",
        "die Dinge",
        "СОБАКА",
        "𝒜 İ",
        "sing " * 200_000,
    ]
    texts += ["the thing"] * 600 + ["हिन्दी में", "scho\u0308n", "1\u0301\u0301 \u0301"]
    profiles = {
        language: rank_ngrams(
            [text for label, text in LABELED_ROWS if label == language], 150
        )
        for language in ("de", "en", "hi", "ru", "twin")
    }

    def get_expected_prediction(text: str | None) -> tuple[str, float]:
        doc_ranks = rank_ngrams([text], 40)
        distance, language = min(
            (
                sum(
                    abs(ranks[ngram] - doc_ranks[ngram]) if ngram in ranks else 150
                    for ngram in doc_ranks
                ),
                language,
            )
            for language, ranks in profiles.items()
        )
        return (
            (language, 1 - distance / (150 * len(doc_ranks)))
            if doc_ranks
            else ("und", 0.0)
        )

    docs_df = create_df(
        spark,
        [(str(i), text, *PLACEHOLDER_VALUES) for i, text in enumerate(texts)],
        SCHEMA,
    )
    result_df = identify_languages(
        docs_df, learn_profiles(labeled, size=150), document_size=40
    )
    assert result_df.columns == [*docs_df.columns, "lang_pred"]
    expected = [
        (str(i), *get_expected_prediction(text)) for i, text in enumerate(texts)
    ]
    assert_same_rows(result_df.select("lang", "lang_pred", "score"), expected)


def test_drops_texts_in_unknown_languages(spark, labeled):
    texts = [
        "They sing in the garden",
        "W Szczebrzeszynie chrząszcz",
        "東京タワー",
        "1234",
        None,
    ]
    rows = [(None, text, *PLACEHOLDER_VALUES) for text in texts]
    filtered_df = drop_unidentified(
        create_df(spark, rows, SCHEMA), learn_profiles(labeled)
    )
    assert to_sorted_rows(filtered_df) == rows[:1]


def test_empty_training_data_identifies_no_languages(spark, labeled):
    empty_df = create_df(spark, [], SCHEMA)
    profiles = learn_profiles(empty_df)
    assert to_sorted_rows(identify_languages(empty_df, profiles)) == []
    assert set(
        to_sorted_rows(identify_languages(labeled, profiles)["lang_pred", "score"])
    ) == {("und", 0)}


def test_rejects_too_many_languages(labeled):
    with pytest.raises(ValueError, match="more than 2"):
        learn_profiles(labeled, size=10, max_languages=2)
