import pytest

from tests.llm.corpora import (
    SYLLABLES,
    collect_by_key,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tradewatch.llm import queries
from tradewatch.llm.language import identify_language, learn_dictionaries

EXAMPLES_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(generate_text(n, 80, lang), lang) for lang in SYLLABLES for n in range(60)]
    rows += [
        (None, "en"),
        ("123", "xx"),
        (generate_text(1, 80, "ru"), None),
        *[("spam spam", "de")] * 40,
    ]
    return spark.createDataFrame(rows, EXAMPLES_SCHEMA)


@pytest.fixture(scope="module")
def dictionaries(examples):
    return learn_dictionaries(
        with_conflicting_columns(examples, "word", "count"), 40, 8192
    )


def test_dictionaries_are_bounded_and_independent_of_partitioning(
    examples, dictionaries
):
    assert (
        list(dictionaries) == ["de", "en", "ru"]
        and max(map(len, dictionaries.values())) <= 8192
    )
    assert learn_dictionaries(examples.repartition(5), 40, 8192) == dictionaries


@pytest.mark.parametrize("filler", ["'spam spam'", "string(id)"])
def test_sampling_ignores_duplicates_and_texts_without_letters(
    spark, examples, dictionaries, filler
):
    filler_df = spark.range(50_000).selectExpr(f"{filler} AS text", "'de' AS lang")
    assert learn_dictionaries(examples.union(filler_df), 40, 8192) == dictionaries


def test_identifies_unseen_texts_case_insensitively(spark, dictionaries):
    cases = [
        (generate_text(1000 + n, 40, lang), lang)
        for lang in SYLLABLES
        for n in range(20)
    ]
    cases += [
        (text.upper().replace(" ", "!! "), lang) for text, lang in cases[::7]
    ] + cases[:1]
    actual = collect_by_key(
        identify_language(
            make_documents_df(spark, [text for text, _ in cases]), dictionaries
        ),
        "doc_id",
    )
    assert [actual[n].lang_pred for n in range(len(cases))] == [
        lang for _, lang in cases
    ]
    assert all(row.accepted and 0 < row.score < 1 for row in actual.values())


def test_identifies_highly_repetitive_texts(spark, dictionaries):
    repetitive_texts = [
        " ".join(f"{word} " * 50 for word in words(9, 8, lang)) for lang in SYLLABLES
    ]
    actual = collect_by_key(
        identify_language(make_documents_df(spark, repetitive_texts), dictionaries),
        "doc_id",
    )
    assert [actual[n].lang_pred for n in range(len(SYLLABLES))] == list(SYLLABLES)


def test_long_text_is_not_truncated(spark, dictionaries):
    text = generate_text(1, 5000, "en") + generate_text(2, 60_000, "ru")
    assert (
        identify_language(make_documents_df(spark, [text]), dictionaries)
        .first()
        .lang_pred
        == "ru"
    )


def test_narrow_margins_and_ties_are_rejected(spark, dictionaries):
    mixed_texts = [
        f"{generate_text(5, 400 - n, 'en')} {generate_text(6, n, 'de')}"
        for n in range(0, 401, 2)
    ]
    actual = collect_by_key(
        identify_language(make_documents_df(spark, mixed_texts), dictionaries), "doc_id"
    )
    rejected_ids = [n for n, row in actual.items() if not row.accepted]
    assert rejected_ids and 50 < min(rejected_ids) and max(rejected_ids) < 150
    mixed_df = make_documents_df(spark, mixed_texts[100:101])
    identical_dictionaries = {"first": dictionaries["en"], "second": dictionaries["en"]}
    assert identify_language(mixed_df, identical_dictionaries).first()[-3:] == (
        "first",
        0.0,
        False,
    )
    assert identify_language(mixed_df, {"only": dictionaries["en"]}).first()[-3:] == (
        "only",
        1.0,
        True,
    )


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    docs = with_conflicting_columns(
        make_documents_df(spark, [None, "", " \n", "12 + 3 €", "😀"]),
        "score",
        "lang_pred",
    )
    assert {row[2:] for row in identify_language(docs, dictionaries).collect()} == {
        ("und", 0.0, False)
    }


def test_handles_empty_input(spark, dictionaries):
    assert learn_dictionaries(spark.createDataFrame([], EXAMPLES_SCHEMA)) == {}
    assert identify_language(make_documents_df(spark, ["word"]), {}).first()[2:] == (
        "und",
        0.0,
        False,
    )
    assert identify_language(make_documents_df(spark, []), dictionaries).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    docs = queries.read(spark, sample_dir, "documents")
    predictions_df = (
        queries.document_languages(spark, sample_dir)
        .join(docs, "doc_id")
        .filter("held_out")
    )
    accuracy, acceptance_rate = predictions_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(accepted))"
    ).first()
    assert accuracy > 0.97 and acceptance_rate > 0.97
