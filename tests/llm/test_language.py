import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import language
from airtally.llm.language import LanguageModel
from airtally.llm.suffix_automaton import build_transitions, count_phrases
from tests.llm import brute_force
from tests.llm.building import documents, table, collect_sorted_tuples, words

# Synthetic languages, two of which share an alphabet.
VOCABULARIES = {
    "aa": words("aa", 300),
    "bb": words("bb", 300),
    "cc": words("cc", 300, "абвгдежзик"),
}


def make_language_text(lang: str, seed: int, count: int = 30) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARIES[lang], k=count))


def make_labelled_df(spark, samples):
    return table(
        spark, "documents", [(None, text, lang, None, None) for lang, text in samples]
    )


@settings(deadline=None, max_examples=300)
@given(
    st.text("abc\x00", max_size=60), st.lists(st.text("abcd", max_size=30), min_size=1)
)
def test_suffix_automaton_phrase_counts_match_brute_force(sample, texts):
    padded_batch = np.array(
        [list(text.encode().ljust(30, b"\0")) for text in texts], np.uint8
    ).T
    expected = [brute_force.phrases(sample.encode(), text.encode()) for text in texts]
    assert (
        count_phrases(build_transitions(sample.encode()), padded_batch).tolist()
        == expected
    )


@pytest.fixture(scope="module")
def model(spark):
    sample_counts = {"aa": 400, "bb": 20, "cc": 60}
    samples = [
        (lang, make_language_text(lang, n))
        for lang, count in sample_counts.items()
        for n in range(count)
    ]
    samples += [samples[0]] * 300 + [
        ("tiny", "ab"),
        (None, "no label"),
        ("xx", None),
        ("yy", "123"),
    ]
    return LanguageModel.fit(make_labelled_df(spark, samples))


def test_predicts_language_of_unseen_texts_despite_class_imbalance(spark, model):
    assert [lang for lang, _, _ in model.automata] == ["aa", "bb", "cc", "tiny"]
    expected_langs = [*VOCABULARIES] * 40
    texts = [
        make_language_text(lang, 1_000 + n, 12).upper()
        for n, lang in enumerate(expected_langs)
    ]
    predictions = sorted(model.predict(documents(spark, enumerate(texts))).collect())
    assert [row.lang_pred for row in predictions] == expected_langs
    assert all(0 < row.score < 1 for row in predictions)


def test_prediction_uses_full_text_and_is_independent_of_other_rows(spark, model):
    mixed_text = f"... {make_language_text('aa', 1, 2_000)} {make_language_text('bb', 2, 100_000)}"
    docs = [(None, mixed_text), (1, "x"), (2, mixed_text), (3, "x "), (2, mixed_text)]
    predictions = model.predict(documents(spark, docs).coalesce(1)).collect()
    assert predictions[0].lang_pred == "bb"
    assert predictions[0][1:] == predictions[2][1:] == predictions[4][1:]


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = documents(
        spark, enumerate([None, "", " \n", "12 ٣ ... \U0001f600", "\u0301"])
    )
    assert set(collect_sorted_tuples(model.predict(docs_df), "lang_pred", "score")) == {
        ("und", 0.0)
    }
    assert model.predict(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("pairs", "expected"), [([], ("und", 0.0)), ([("aa", "ab")], ("aa", 1.0))]
)
def test_predicts_with_zero_or_one_training_language(spark, pairs, expected):
    predictions_df = LanguageModel.fit(make_labelled_df(spark, pairs)).predict(
        documents(spark, [(1, "word")])
    )
    assert collect_sorted_tuples(predictions_df, "lang_pred", "score") == [expected]


def test_model_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(language, "MODEL_CHARS", 2_048)
    train_df = make_labelled_df(
        spark, [(lang, make_language_text(lang, 0, 5_000)) for lang in ("aa", "bb")]
    )
    assert (
        1_900
        < sum(size for _, size, _ in LanguageModel.fit(train_df).automata)
        <= 2_048
    )
