"""Tests for toxicity scoring. The insults and surrounding texts are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    create_documents_df,
    generate_random_words,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows, get_sample_data_dir
from tillcast.llm.queries import toxicity_scores
from tillcast.llm.segments import ExtremeValues, find_maximal_segments
from tillcast.llm.toxic_lexicon import MARKER_PRIOR, Priors
from tillcast.llm.toxicity import (
    drop_toxic,
    fit_logistic_regression,
    fit_toxicity,
    score_toxicity,
)

INSULTS = ["grobnik", "snarfle", "vexwit", "plonkard", "plonkish", "plonkery"]
COPIED_WORDS = generate_random_words(77, 150)


def labels(spark, rows):
    return (
        add_conflicting_columns(create_df(spark, rows, "doc_id long, label int"))
        .drop("toxic")
        .withColumnRenamed("label", "toxic")
    )


def make_toxic_text(seed, words):
    rng, words = random.Random(seed), list(words)
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            make_toxic_text(n, generate_random_words(n, 80, 400))
            if n % 8 == 0
            else prose(n, 80, 400)
        )
        for n in range(480)
    ]
    near_duplicates = [
        f"{make_toxic_text(0, COPIED_WORDS)} copy{n}" for n in range(100)
    ]
    label_rows = [
        *((n, int(n % 8 == 0 or n >= 480)) for n in range(580)),
        (0, 0),
        (None, 1),
        (1, None),
        (9000, 0),
        (9003, 0),
    ]
    return fit_toxicity(
        create_documents_df(
            spark, [*enumerate(texts + near_duplicates), *make_edge_case_rows("plain")]
        ),
        labels(spark, label_rows),
    )


def reference_maximal_segments(scores, offset=0):
    """Find all maximal segments by taking the highest-scoring one and recursing on either side of it."""
    spans = [
        (sum(scores[a : b + 1]), a, b)
        for a in range(len(scores))
        for b in range(a, len(scores))
    ]
    total, first, last = max(spans, default=(0, 0, 0))
    if total <= 0:
        return []
    right_segments = reference_maximal_segments(scores[last + 1 :], offset + last + 1)
    return [
        *reference_maximal_segments(scores[:first], offset),
        (offset + first, offset + last, total),
        *right_segments,
    ]


def test_maximal_segments_match_recursive_reference():
    rng = random.Random(0)
    for _ in range(300):
        density = rng.random()
        scores = [
            rng.uniform(0.1, 4) if rng.random() < density / 2 else -1.0
            for _ in range(rng.randrange(45))
        ]
        marker_positions = [
            position for position, score in enumerate(scores) if score > 0
        ]
        segments = find_maximal_segments(
            marker_positions, [scores[position] for position in marker_positions], -1.0
        )
        assert np.ravel(segments) == pytest.approx(
            np.ravel(reference_maximal_segments(scores))
        )


def test_p_values_are_calibrated_for_short_and_long_texts():
    rng = np.random.default_rng(0)

    def simulate_segment_scores(n_tokens):
        marker_positions = np.flatnonzero(rng.random(n_tokens) < 0.005)
        return [
            score
            for *_, score in find_maximal_segments(
                marker_positions, rng.exponential(2, len(marker_positions)), -0.3
            )
        ]

    null_distribution = ExtremeValues.fit(
        np.array(simulate_segment_scores(2_000_000)), 2_000_000
    )
    for n_tokens in (200, 5000):
        max_scores = np.array(
            [max(simulate_segment_scores(n_tokens), default=0) for _ in range(2000)]
        )
        assert np.mean(
            null_distribution.p_values(max_scores, n_tokens) <= 0.05
        ) == pytest.approx(0.05, abs=0.02)


@pytest.mark.parametrize("strength, marker_share", [(10.0, 0.01), (300.0, 0.001)])
def test_fit_recovers_priors_from_simulated_counts(strength, marker_share):
    rng, size = np.random.default_rng(0), 200_000
    neutral_rates = rng.beta(0.1 * strength, 0.9 * strength, size)
    marker_rates = rng.beta(*MARKER_PRIOR, size)
    toxic_counts = rng.binomial(
        30, np.where(rng.random(size) < marker_share, marker_rates, neutral_rates)
    )
    toxic_counts, n_tokens = np.unique(toxic_counts, return_counts=True)
    assert Priors.fit(0.1, toxic_counts, 30 - toxic_counts, n_tokens) == Priors(
        0.1, strength, marker_share
    )


def test_logistic_regression_clamps_negative_slope_to_zero():
    intercept, slope = fit_logistic_regression(
        np.array([3.0, 2.0, 0, 0, 0, 0]), np.array([0, 0, 0, 0, 1, 1])
    )
    assert intercept < 0 and slope == 0


def test_finds_all_passages_at_code_point_offsets_in_long_text(spark, model):
    passage = "Grobnik, you VEXWIT snarfle plonkard"
    filler = f" 😀É {prose(1, 50_000, 400)} "
    text = filler + passage + filler + passage
    ((_, score, passages),) = score_toxicity(
        create_documents_df(spark, [(1, text)]), model
    ).collect()
    assert (
        score > 0.7
        and [text[span.start : span.end] for span in passages] == [passage] * 2
    )


def test_stems_match_unseen_forms_and_near_duplicates_do_not_bias_neutral_words(
    spark, model
):
    texts = [
        f"{prose(1, 40, 400)} plonkoid plonkster plonky",
        " ".join(COPIED_WORDS),
        prose(2, 80, 400),
    ]
    scores = collect_sorted_rows(
        score_toxicity(create_documents_df(spark, enumerate(texts)), model),
        "doc_id",
        "score",
    )
    assert [score >= 0.7 for _, score in scores] == [True, False, False]


def test_scores_edge_case_rows_and_preserves_clean_rows(spark, model):
    clean_rows = make_edge_case_rows(prose(3, 30, 400))
    toxic_text = make_toxic_text(5, generate_random_words(5, 30, 400))
    documents_df = create_documents_df(
        spark, [*clean_rows, (1, toxic_text), (None, toxic_text)]
    )
    scores = [
        score
        for (score,) in collect_sorted_rows(
            score_toxicity(documents_df, model), "score"
        )
    ]
    assert (
        len(set(scores[:-2])) == 1
        and 0 <= scores[0] < 0.1
        and 0.7 < scores[-2] == scores[-1] <= 1
    )
    assert collect_sorted_rows(
        drop_toxic(documents_df, model, 0.7)
    ) == collect_sorted_rows(create_documents_df(spark, clean_rows))


def test_empty_training_set_yields_neutral_scores(spark):
    empty_model = fit_toxicity(create_documents_df(spark, []), labels(spark, []))
    assert score_toxicity(create_documents_df(spark, []), empty_model).collect() == []
    assert collect_sorted_rows(
        score_toxicity(create_documents_df(spark, [(1, "grobnik")]), empty_model)
    ) == [(1, 0.5, [])]


def test_held_out_precision_and_recall_on_sample_data(spark):
    true_labels = dict(read_sample_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    predictions = collect_sorted_rows(
        toxicity_scores(spark, get_sample_data_dir("sf0.1")).filter("held_out"),
        "doc_id",
        "predicted",
    )
    predicted, actual = np.array(
        [
            (prediction, true_labels[doc_id])
            for doc_id, prediction in predictions
            if doc_id in true_labels
        ]
    ).T
    assert actual[predicted == 1].mean() > 0.95 and predicted[actual == 1].mean() > 0.85
