import pytest

import corpus_pipeline
from tests.llm.corpora import generate_text, with_conflicting_columns, words
from tradewatch.workspace import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, rows, labels):
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "score", "kept", "document", "id"
    )
    docs.coalesce(2).write.parquet(f"{folder}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return docs


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    clean = [
        (n, generate_text(n, 150, lang), lang, "hot", 1)
        for n, lang in enumerate(["en", "de"] * 30)
    ]
    clean += [
        (60, generate_text(60, 150), None, None, None),
        (61, generate_text(61, 20_000), "en", "long", 1),
    ]
    # Synthetic rows to drop: spam, blank text, numeric-only text and duplicates.
    spam = [
        (100 + n, "!! ".join(words(n, 90)).upper(), "en", "hot", 1) for n in range(20)
    ]
    blank = [(200, None, "en", "hot", None), (201, "", "en", "hot", 0)]
    numeric_texts = [" ".join(str(n + k**3) for k in range(99)) for n in range(6)]
    numeric = [(n, text, "en", "hot", 1) for n, text in enumerate(numeric_texts, 300)]
    duplicates = [
        clean[0],
        (400, *clean[1][1:]),
        (401, clean[2][1] + " More.", "en", "other", 1),
    ]
    labels = [(row[0], int(row not in spam)) for row in (clean + spam + numeric)[::2]]
    docs = write_tables(
        spark, tmp_path, clean + spam + blank + numeric + duplicates, labels
    )

    columns = docs.columns
    expected_by_stage = (clean + numeric + duplicates, clean + duplicates, clean)
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns
        assert sorted(docs.collect()) == sorted(
            (*row, *["clash"] * 4) for row in expected
        )
    pieces = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
    assert sorted(piece.doc_id for piece in pieces if piece.start == 0) == list(
        range(62)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1, 50), "en", "a", 1), (None,) * 5]]
)
def test_pipeline_handles_empty_and_minimal_input(spark, tmp_path, rows):
    write_tables(spark, tmp_path, rows, [])
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [piece.doc_id for piece in pieces] == [row[0] for row in rows[:1]]
