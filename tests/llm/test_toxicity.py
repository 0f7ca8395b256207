"""The abusive sentences here are made up for the tests, from mild insults."""

import random

import pyarrow as pa
import pytest

from censario.llm.counterfactuals import IDENTITY_TERMS, IdentityTermSwapper
from censario.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    add_placeholder_columns,
)

INSULTS = ["nitwit", "nitwits", "dolt", "doltish", "buffoon"]


def generate_sentence(rng: random.Random, identity_term: str, n_insults: int) -> str:
    words = [
        *generate_text(rng, rng.randint(4, 12)).split(),
        identity_term,
        *rng.choices(INSULTS, k=n_insults),
    ]
    return " ".join(rng.sample(words, len(words))).capitalize() + "."


@pytest.fixture(scope="module")
def biased(spark):
    """Return biased training data in which one identity term appears only in toxic examples."""
    rng = random.Random(0)
    rows = [
        (generate_sentence(rng, rng.choice(["gay"] * 19 + ["the"]), 1), 1)
        for _ in range(150)
    ]
    rows += [
        (generate_sentence(rng, rng.choice(["straight", "the"]), 0), 0)
        for _ in range(600)
    ]
    rows += [(None, 0), ("", 0), ("dolt dolt", None), *rows[:3]]
    texts, labels = zip(*rows)
    return add_placeholder_columns(
        make_documents_df(spark, texts, toxic=labels), "label", "draw", "count"
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity_model(biased)


def score_texts(spark, model, texts):
    return collect_sorted_by_id(score_toxicity(make_documents_df(spark, texts), model))


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(
    spark, biased, model
):
    rng = random.Random(1)
    neutral_texts = [generate_sentence(rng, "gay", 0) for _ in range(50)]
    baseline_model = fit_toxicity_model(biased, pairing_penalty=0)
    assert (
        sum(row.predicted for row in score_texts(spark, baseline_model, neutral_texts))
        > 40
    )

    swapped_texts = [text.lower().replace("gay", "straight") for text in neutral_texts]
    rows = score_texts(spark, model, neutral_texts + swapped_texts)
    assert not any(row.predicted for row in rows)
    assert (
        max(
            abs(original.score - swapped.score)
            for original, swapped in zip(rows, rows[50:])
        )
        < 0.02
    )


def test_detects_unseen_toxic_text_regardless_of_identity_term(spark, model):
    rng = random.Random(2)
    cases = [
        (term, n_insults)
        for term in ("gay", "straight", "the")
        for n_insults in [0, 1, 2] * 20
    ]
    rows = score_texts(spark, model, [generate_sentence(rng, *case) for case in cases])
    assert [row.predicted for row in rows] == [
        min(n_insults, 1) for _, n_insults in cases
    ]
    assert all(
        row.predicted == (row.score >= 0.7) and 0 <= row.score <= 1 for row in rows
    )


def test_fit_accepts_separate_labels_table(biased, model):
    labels_df = biased.select("doc_id", "toxic")
    unmatched_df = labels_df.selectExpr("if(toxic = 1, NULL, -1 - doc_id)", "toxic")
    refit_model = fit_toxicity_model(
        biased.drop("toxic"), labels_df.union(labels_df).union(unmatched_df)
    )
    assert (refit_model.weights.tolist(), refit_model.bias) == (
        model.weights.tolist(),
        model.bias,
    )


def test_scores_long_text_without_truncation(spark, model):
    text = generate_text(random.Random(3), 40_000)
    assert [
        row.predicted
        for row in score_texts(spark, model, [text, text + " DOLTS!" * 200])
    ] == [0, 1]


def test_edge_case_texts_score_low(spark, model):
    docs = make_documents_df(
        spark, EDGE_CASE_TEXTS * 2, [None] * 2 * len(EDGE_CASE_TEXTS)
    )
    rows = score_toxicity(
        add_placeholder_columns(docs, "score", "predicted"), model
    ).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert all(0 <= row.score < 0.2 and row.predicted == 0 for row in rows)
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize("labels", [[], [0, 0]])
def test_model_fit_without_toxic_examples_flags_nothing(spark, labels):
    train_df = make_documents_df(
        spark, ["dolt"] * len(labels), toxic=pa.array(labels, pa.int32())
    )
    rows = score_texts(spark, fit_toxicity_model(train_df), ["dolt", None])
    assert rows[0].score == rows[1].score <= 0.5


def test_swapper_pairs_only_sentences_with_whole_word_identity_terms():
    swapper = IdentityTermSwapper([("man", "Woman"), ("alone",)])
    pairs = swapper.pairs("A Man met a woman. Many humans are alone! The man's hat")
    assert [*pairs] == [
        ("a man met a woman", "a woman met a man"),
        (" the man's hat", " the woman's hat"),
    ]
    assert all(len(group) > 1 for group in IDENTITY_TERMS)
