"""Tests for toxicity scores against two full Kneser-Ney reference models in pure Python.

All texts are synthetic: `grump` is a toxic word, and `go away` is a toxic bigram of benign words.
"""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from reelmine.llm import budgets
from reelmine.llm.kernels.bigrams import STEM_BYTES
from reelmine.llm.labels import join_labels
from reelmine.llm.toxicity import Smoothing, ToxicityModel
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support.comparison import assert_same_rows, to_dict, to_sorted_rows
from tests.support.frames import create_df

LABELED_SCHEMA = "text string, toxic int, key string, count string"
END, UNKNOWN = b"", b"?"


def generate_comment(rng: random.Random, *insults: str) -> str:
    words = [
        *generate_text(rng, 40, vocabulary=150).split(),
        "go w1",
        "w2 away",
        "Go, w3",
        *insults,
    ]
    words += [f"w{rng.randrange(150)} away", f"rare{rng.randrange(10**6)}"]
    return " ".join(rng.sample(words, len(words)))


RNG = random.Random(13)
TRAINING_ROWS = [(generate_comment(RNG), 0) for _ in range(400)] + [
    (None, 0),
    ("grump", None),
    ("w1", 7),
]
TRAINING_ROWS += [
    (generate_comment(RNG, insult), 1) for insult in ["GRUMP!", "go away"] * 25
]
TRAINING_ROWS += [
    (generate_comment(RNG, f"nitwit{suffix}"), 1)
    for suffix in "s ted tery ism ly ish".split()
]


def tokenize(text: str | None) -> list[bytes]:
    terms = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").lower().encode())
    subwords = (
        subword for term in terms for subword in (term[:STEM_BYTES], term[STEM_BYTES:])
    )
    return [END, *filter(None, subwords), END]


def kept(count: int) -> float:
    return count - 0.75 if count > 1 else 0


def estimate_toxic_rate(toxic_count: float, count: int, prior: float) -> float:
    """Return the smoothed rate if its odds are significantly beyond a factor of four from the prior's."""
    odds = prior / (1 - prior)
    clamped_rate = min(
        max(toxic_count / count, odds / (odds + 4)), odds / (odds + 1 / 4)
    )
    outcomes = (toxic_count, clamped_rate), (count - toxic_count, 1 - clamped_rate)
    is_significant = (
        sum(n * math.log(n / count / rate) for n, rate in outcomes if n > 0) >= 3
    )
    return (toxic_count + prior) / (count + 1) if is_significant else prior


class ReferenceModel:
    """Language model for one class that stores every probability and normalizes by summation."""

    def __init__(self, label: int) -> None:
        counts = Counter()
        toxic_counts = Counter()
        bigram_rates = defaultdict(list)
        for text, row_label in TRAINING_ROWS:
            counts.update(pairwise(tokenize(text)) if row_label in (0, 1) else ())
            toxic_counts.update(pairwise(tokenize(text)) if row_label == 1 else ())
        for bigram, count in counts.items():
            bigram_rates[bigram[1]].append(toxic_counts[bigram] / count)
        base_rate = sum(map(sum, bigram_rates.values())) / len(counts)
        word_rates = {
            word: estimate_toxic_rate(sum(rates), len(rates), base_rate)
            for word, rates in bigram_rates.items()
        }

        def compute_lift(rate: float) -> float:
            return rate / base_rate if label else (1 - rate) / (1 - base_rate)

        pseudocount = sum(
            len(rates) - kept(len(rates)) for rates in bigram_rates.values()
        ) / (len(bigram_rates) + 1)
        unigram_weights = {
            word: compute_lift(word_rates[word]) * kept(len(rates))
            for word, rates in bigram_rates.items()
        }
        self.lower = {
            word: (n + pseudocount) / len(counts)
            for word, n in {**unigram_weights, UNKNOWN: 0}.items()
        }
        self.seen = defaultdict(Counter)
        self.backoff = Counter()
        for (context, word), count in counts.items():
            rate = word_rates[word]
            if (context, word) == (b"go", b"away"):
                rate = estimate_toxic_rate(toxic_counts[context, word], count, rate)
            self.seen[context][word] = compute_lift(rate) * kept(count)
            self.backoff[context] += count - kept(count)

    def log_likelihood(self, text: str | None) -> float:
        total = 0.0
        bigrams = Counter(pairwise(tokenize(text)))
        for (context, word), count in bigrams.items():
            seen = self.seen[context]
            backoff = self.backoff[context] or 1
            weight = seen[word] + backoff * self.lower.get(word, self.lower[UNKNOWN])
            total += count * math.log(
                weight / (seen.total() + backoff * sum(self.lower.values()))
            )
        return total / bigrams.total()


@pytest.fixture(scope="module")
def model(spark):
    return ToxicityModel.learn(
        create_df(spark, TRAINING_ROWS, LABELED_SCHEMA).repartition(3)
    )


def predictions(spark, model: ToxicityModel, texts: list[str]) -> list[int]:
    scored = model.score(
        create_df(spark, enumerate(texts), "doc_id bigint, text string")
    )
    return list(to_dict(scored.select("doc_id", "predicted")).values())


@pytest.mark.parametrize("entries", [1_000_000, 20], ids=["broadcast", "joined"])
def test_log_ratio_matches_reference_models(spark, model, configure, entries):
    configure({budgets.MODEL_ENTRIES.setting: entries})
    texts = [
        generate_comment(RNG, *insults) for insults in ([], ["grump"], ["go away"] * 2)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[1],
        generate_text(RNG, 150_000, vocabulary=60) + " grump",
    ]
    toxic_model = ReferenceModel(1)
    benign_model = ReferenceModel(0)
    expected = [
        (t, "x", toxic_model.log_likelihood(t) - benign_model.log_likelihood(t))
        for t in texts
    ]

    schema = "text string, total string, score string, digest string, document string"
    scored = model.score(create_df(spark, [(text, "x") for text in texts], schema))
    assert model.entry_count > 100
    assert (
        scored.columns == "text total score digest document log_ratio predicted".split()
    )
    assert_same_rows(scored.select("text", "total", "log_ratio"), expected)


def test_detects_insults_in_unseen_texts_and_word_forms(spark, model):
    texts = [
        generate_comment(RNG, insult) for insult in ("Grump", "go away", "nitwitless")
    ]
    assert predictions(spark, model, texts) == [1, 1, 1]
    texts = [*(generate_comment(RNG) for _ in range(50)), *EDGE_CASE_TEXTS]
    assert set(predictions(spark, model, texts)) == {0}


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    docs = create_df(spark, TRAINING_ROWS[-70:], LABELED_SCHEMA)
    path = f"{tmp_path}/model"
    for trained_model in (ToxicityModel.learn(docs.where("toxic = 1")), model):
        trained_model.save(path)
        assert to_sorted_rows(
            ToxicityModel.load(spark, path).score(docs)
        ) == to_sorted_rows(trained_model.score(docs))
    spark.read.parquet(path).where("key IS NULL OR key % 2 = 0").write.parquet(
        f"{tmp_path}/part"
    )
    with pytest.raises(ValueError, match="whole toxicity model"):
        ToxicityModel.load(spark, f"{tmp_path}/part")


def test_duplicate_toxic_texts_do_not_cause_false_positives(spark):
    benign_text = generate_comment(RNG)
    rows_with_duplicates = TRAINING_ROWS + [(f"{benign_text} grump", 1)] * 100
    model = ToxicityModel.learn(create_df(spark, rows_with_duplicates, LABELED_SCHEMA))
    assert predictions(spark, model, [benign_text, f"{benign_text} grump"]) == [0, 1]


def test_falls_back_to_prior_with_fewer_than_two_classes(spark, model):
    for rows, expected_label in (([], 0), ([("grump", 0)], 0), ([("grump", 1)], 1)):
        trained_model = ToxicityModel.learn(create_df(spark, rows, LABELED_SCHEMA))
        assert predictions(spark, trained_model, ["grump", None]) == [expected_label, 0]
    assert to_sorted_rows(model.score(create_df(spark, [], LABELED_SCHEMA))) == []
    with pytest.raises(ValueError, match="discount"):
        Smoothing(discount=0)


@pytest.mark.parametrize(
    "limits", [{}, {"FILTER_BYTES": 128}], ids=["roomy", "crowded"]
)
def test_filter_based_label_lookup_matches_inner_join(spark, shrink, limits):
    shrink(**limits)
    ids = [*range(2_000), 3, None]
    labels = [
        (n, RNG.choice([0, 0, 0, 1, None, 2])) for n in [*range(0, 3_000, 3), None]
    ]
    labels += [(1, 0), (1, 1), (2, 1), (2, 1), (3, 1)]
    docs = create_df(
        spark, [(n, "x", "y") for n in ids], "doc_id int, guess string, toxic string"
    )
    actual = join_labels(
        docs, create_df(spark, labels, "doc_id bigint, toxic int"), "toxic"
    )
    valid_labels = [
        (n, toxic) for n, toxic in labels if n is not None and toxic in (0, 1)
    ]
    assert_same_rows(
        actual,
        [(n, "x", toxic) for n, toxic in valid_labels for _ in range(ids.count(n))],
    )
