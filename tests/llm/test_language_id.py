"""Tests for language identification on held-out texts. The test languages are synthetic."""

import itertools
import random
import string

import numpy as np
import pytest

import corpus_pipeline
from reelmine.llm import language_id
from reelmine.llm.kernels.svm import OneVersusOne, fit_linear_svm
from reelmine.llm.language_families import FAMILY_SIZE
from tests.helpers import rows
from tests.llm.corpus import generate_synthetic_text

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "de": "sch ung ein ge ber ich",
    "nl": "sch ing een ge ver ij",
    "en": "th ing an wh ver ly",
    "es": "ción os la de ña que",
    "pt": "ção os da de nha que",
    "zz": "жи ко ра ть ны ще",
}


def make_labelled_examples(seeds, n_words=40):
    return [
        (generate_synthetic_text(syllables, seed, n_words), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def training(frame):
    return frame(
        [
            *make_labelled_examples(range(40)),
            *make_labelled_examples([0]) * 50,
            (None, "fr"),
            ("123", "fr"),
            ("abc", None),
        ],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(training):
    return language_id.fit_language_model(training, examples_per_class=30)


def test_model_classifies_by_family_then_language(model):
    assert (model.families.labels, len(model.families.weights)) == (
        ["germanic", "other", "romance"],
        3,
    )
    assert {
        family: (classifier.labels, len(classifier.weights))
        for family, classifier in model.languages.items()
    } == {
        "germanic": (["de", "en", "nl"], 3),
        "romance": (["es", "pt"], 1),
        "other": (["zz"], 0),
    }


def test_predicts_language_of_held_out_texts(frame, model):
    mixed_language_text = (
        generate_synthetic_text(SYLLABLES["de"], 1, 3_000)
        + " "
        + generate_synthetic_text(SYLLABLES["pt"], 1, 30_000)
    )
    docs_df = frame(
        [*make_labelled_examples(range(100, 150)), (mixed_language_text, "pt")],
        LABELLED_SCHEMA,
    )
    predictions = language_id.identify_languages(docs_df, model).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_texts_without_letters_are_undetermined(frame, model):
    docs_df = frame(
        [(text, "de", "clash") for text in (None, "", "12 ½ 😀 ?", "12 ½ 😀 ?")],
        f"{LABELLED_SCHEMA}, score string",
    )
    assert (
        rows(
            language_id.identify_languages(docs_df, model).select("lang_pred", "score")
        )
        == [("und", 0.0)] * 4
    )
    assert (
        language_id.identify_languages(frame([("字", None)], LABELLED_SCHEMA), model)
        .first()
        .lang_pred
        in SYLLABLES
    )
    assert rows(language_id.identify_languages(frame([], LABELLED_SCHEMA), model)) == []


def test_model_is_independent_of_partitioning(training, model):
    refitted_model = language_id.fit_language_model(
        training.distinct().repartition(3), examples_per_class=30
    )
    assert np.array_equal(refitted_model.families.weights, model.families.weights)


@pytest.mark.parametrize(
    ("labelled", "expected"), [([], ("und", 0.0)), ([("abc", "en")], ("en", 1.0))]
)
def test_fewer_than_two_languages_require_no_svm(frame, labelled, expected):
    model = language_id.fit_language_model(frame(labelled, LABELLED_SCHEMA))
    assert (
        language_id.identify_languages(frame([("xyz",)], "text string"), model).first()[
            1:
        ]
        == expected
    )


def test_learns_family_hierarchy_for_200_unlisted_labels(spark, frame):
    rng, syllables_by_lang = random.Random(1), {}
    for family in range(25):
        family_syllables = [
            "".join(rng.choices(string.ascii_lowercase, k=3)) for _ in range(6)
        ]
        for member in range(8):
            lang_syllables = [
                "".join(rng.choices(string.ascii_lowercase, k=3)) for _ in range(3)
            ]
            syllables_by_lang[f"{chr(97 + member)}{family:02}_Latn"] = " ".join(
                family_syllables + lang_syllables
            )

    def make_labelled_df(seeds):
        examples = [
            (generate_synthetic_text(syllables, seed, 60), lang)
            for lang, syllables in syllables_by_lang.items()
            for seed in seeds
        ]
        return frame(examples, LABELLED_SCHEMA)

    def collect_classifiers(model):
        if isinstance(model, OneVersusOne):
            return [model]
        return [
            model.families,
            *(
                classifier
                for submodel in model.languages.values()
                for classifier in collect_classifiers(submodel)
            ),
        ]

    model = language_id.fit_language_model(make_labelled_df(range(4)))
    assert (
        max(len(classifier.labels) for classifier in collect_classifiers(model))
        <= FAMILY_SIZE
    )
    assert sum(
        len(classifier.weights) for classifier in collect_classifiers(model)
    ) < 4 * len(syllables_by_lang)
    predictions = language_id.identify_languages(
        make_labelled_df([8, 9]), model
    ).collect()
    assert (
        np.mean([row.lang_pred == row.lang and row.score > 0.5 for row in predictions])
        >= 0.98
    )
    assert corpus_pipeline.keep_known_languages(
        spark, make_labelled_df(range(3)), ""
    ).count() == 3 * len(syllables_by_lang)


def test_one_versus_one_vote_matches_brute_force():
    rng = np.random.default_rng(1)
    labels = list("abcde")
    features = rng.normal(size=(200, 3))
    weights = rng.normal(0, 0.3, (10, 4))

    def predict_row(row):
        margins = {label: [] for label in labels}
        for (first, second), (*coefficients, bias) in zip(
            itertools.combinations(labels, 2), weights
        ):
            margins[first].append(row @ coefficients + bias)
            margins[second].append(-margins[first][-1])
        winner = max(
            labels,
            key=lambda label: (
                sum(margin > 0 for margin in margins[label]),
                min(margins[label]),
            ),
        )
        return winner, pytest.approx(1 / (1 + np.exp(-4 * min(margins[winner]))))

    assert list(zip(*OneVersusOne(labels, weights).vote(features))) == list(
        map(predict_row, features)
    )


def test_fit_rejects_too_many_languages(training, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 5)
    with pytest.raises(ValueError, match="too many"):
        language_id.fit_language_model(training)


def test_linear_svm_minimizes_squared_hinge_loss():
    features = np.random.default_rng(0).normal(size=(60, 3)) + np.repeat(
        [[1], [-1]], 30, axis=0
    )
    labels = np.repeat([1, -1], 30)
    weights = fit_linear_svm(features, np.arange(60) < 30, cost=0.5)
    signed_features = np.column_stack([features, np.ones(60)]) * labels[:, None]
    assert weights == pytest.approx(
        np.maximum(1 - signed_features @ weights, 0) @ signed_features, abs=0.05
    )
