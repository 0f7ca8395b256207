import random

import pyarrow as pa
import pytest

from censario.llm.language import fit_language_model, identify_languages
from censario.llm.sampling import sample_per_label
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    add_placeholder_columns,
)

KNOWN_LANGUAGES = ["aa", "bb", "cc"]

# Gives language "aa" a second, synthetic script.
LATIN_TO_GREEK = {
    code: code - ord("a") + ord("α") for code in range(ord("a"), ord("z"))
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, rng.randint(5, 150), lang), lang)
        for lang in KNOWN_LANGUAGES * 60
    ]
    rows += [
        (generate_text(rng, 60).translate(LATIN_TO_GREEK), "aa") for _ in range(15)
    ]
    rows += [(generate_text(rng, 400, "cc"), "bb") for _ in range(8)]
    rows += [(generate_text(rng, 60, "dd"), None), (None, "aa"), ("123", "ee")]
    texts, langs = zip(*rows)
    return fit_language_model(
        add_placeholder_columns(
            make_documents_df(spark, texts, lang=langs), "label", "draw"
        )
    )


def test_classifies_unseen_texts_of_any_length_despite_label_noise(spark, model):
    rng = random.Random(1)
    cases = [
        (lang, n_words)
        for lang in KNOWN_LANGUAGES
        for n_words in [4, 10, 50, 500] * 10 + [40_000]
    ]
    texts = [generate_text(rng, n_words, lang) for lang, n_words in cases]
    rows = collect_sorted_by_id(
        identify_languages(make_documents_df(spark, texts), model)
    )
    assert [row.lang_pred for row in rows] == [lang for lang, _ in cases]
    assert all(0 < row.score <= 1 and not row.rejected for row in rows)


def test_second_script_gets_separate_centroid(spark, model):
    text = generate_text(random.Random(2), 100).translate(LATIN_TO_GREEK)
    (row,) = identify_languages(make_documents_df(spark, [text]), model).collect()
    assert row.lang_pred == "aa" and row.score > 0.85
    assert sorted(set(model.languages)) == KNOWN_LANGUAGES


def test_rejects_unknown_languages_by_centroid_distance(spark, model):
    rng = random.Random(3)
    texts = [
        generate_text(rng, 80, "dd"),
        "日本語のテキストです",
        rng.randbytes(300).hex(),
    ]
    rows = identify_languages(make_documents_df(spark, texts), model).collect()
    assert all(row.rejected and row.lang_pred in KNOWN_LANGUAGES for row in rows)


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, "\u0301"] * 2, [None] * (2 * len(EDGE_CASE_TEXTS) + 2)
    )
    rows = identify_languages(
        add_placeholder_columns(docs, "score", "rejected"), model
    ).collect()
    assert len(rows) == 2 * len(set(rows))
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in KNOWN_LANGUAGES
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_model_fit_without_labels_rejects_only_texts_without_letters(spark):
    docs = make_documents_df(
        spark, ["some words", "123"], lang=pa.nulls(2, pa.string())
    )
    model = fit_language_model(docs)
    rows = collect_sorted_by_id(identify_languages(docs, model))
    assert [(row.lang_pred, row.rejected) for row in rows] == [
        ("und", False),
        ("und", True),
    ]
    assert identify_languages(docs.limit(0), model).collect() == []


def test_sample_per_label_caps_size_and_deduplicates(spark):
    texts = [*map(str, range(1000)), *["copy"] * 30]
    labels = ["many"] * 1000 + ["few"] * 30
    sample_df = sample_per_label(make_documents_df(spark, texts, label=labels), 50)
    label_counts = dict(sample_df.groupBy("label").count().collect())
    assert label_counts["few"] == 1 and 30 <= label_counts["many"] <= 50
