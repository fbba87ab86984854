from dataclasses import replace
from random import Random

import numpy as np
import pytest

from stackroom.llm.languages import (
    design_codewords,
    filter_identified,
    predict_language,
    train_language_model,
)
from tests.llm.corpora import with_conflicting_columns
from tests.rows import create_df

# Synthetic test languages, each defined by its syllables.
SYLLABLES = {
    "aa": "ka ki ko ta ti to na",
    "bb": "sch ung ber ich ein tz",
    "cc": "eau oi ré que ment è",
    "dd": "ción ll os ez ñ ado",
    "ee": "ка ро ни ст ов ый",
    "ff": "語 の は 本 日 人",
    "gg": "th wh ing ed ly ou",
    "hh": "ää kk inen ssa yö",
}
SCHEMA = "lang string, text string"


def generate_sentence(rng, language, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [
        (language, generate_sentence(rng, language, 30))
        for language in [*SYLLABLES, *["aa"] * 8]
        for _ in range(30)
    ]
    rows += [(None, "unlabelled"), ("zz", None), ("zz", "123"), *rows[:5]]
    return train_language_model(
        with_conflicting_columns(create_df(spark, SCHEMA, rows)), per_language=25
    )


def test_identifies_language_of_held_out_texts(spark, model):
    rng = Random(1)
    rows = [
        (lang, generate_sentence(rng, lang, n_words).upper())
        for lang in SYLLABLES
        for n_words in (4, 40, 40_000)
    ]
    predictions = (
        create_df(spark, SCHEMA, rows)
        .select("lang", predict_language(spark, model).alias("verdict"))
        .collect()
    )
    assert model.languages == list(SYLLABLES)
    assert all(
        pred.lang == lang and 0 < pred.score <= 1 and not pred.ambiguous
        for lang, pred in predictions
    )


@pytest.mark.parametrize(
    ("languages", "least_distance"), [(2, 1), (4, 4), (6, 16), (8, 12), (100, 18)]
)
def test_codewords_meet_min_hamming_distance(languages, least_distance):
    codewords = design_codewords(languages)
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ].min() >= least_distance


def test_decode_corrects_bit_errors_and_flags_ties(model):
    margins = model.codewords[2].copy()
    margins[:4] *= -1
    assert model.decode(margins)[::2] == ("cc", False)
    uniform_model = replace(model, reliability=np.ones(model.codewords.shape))
    assert uniform_model.decode((model.codewords[0] + model.codewords[1]) / 2)[2]


def test_filters_out_texts_without_letters_or_identifiable_language(spark, model):
    valid_text = generate_sentence(Random(2), "bb", 20)
    df = with_conflicting_columns(
        create_df(
            spark,
            SCHEMA,
            [
                (None, text)
                for text in (None, "", "12 !! ²", "ᚠᚢᚦ", valid_text, valid_text)
            ],
        )
    )
    assert [model.identify(text) for text in (None, "", "12 !! ²")] == [
        ("und", 0.0, False)
    ] * 3
    filtered_df = filter_identified(df, model)
    assert filtered_df.columns == df.columns and [
        row.text for row in filtered_df.collect()
    ] == [valid_text, valid_text]


def test_handles_empty_and_single_language_training_data(spark):
    df = create_df(spark, SCHEMA, [("aa", "kato")])
    assert train_language_model(df).identify("anything") == ("aa", 1.0, False)
    empty_model = train_language_model(df.limit(0))
    assert (
        empty_model.identify("kato") == ("und", 0.0, False)
        and filter_identified(df.limit(0), empty_model).isEmpty()
    )
    assert (
        filter_identified(
            create_df(spark, SCHEMA, [(None, "kato"), (None, "12"), (None, None)]),
            empty_model,
        ).count()
        == 1
    )
