import pytest

import corpus_pipeline
from ledgercast.llm.corpus import read_table, store
from tests.llm.corpora import collect_by_id, apply_random_edits, random_words

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = random_words(100, 60)
ITEM = random_words(101, 30)
WORDS_BY_DOC_ID = {
    1: random_words(1, 200),
    2: apply_random_edits(random_words(1, 200), seed=1, edits=2),
    3: random_words(3, 150) + ["idiot", "stupid", "moron"],  # Synthetic toxic content
    4: random_words(3, 150),
    5: random_words(5, 100) + PASSAGE,
    6: PASSAGE + random_words(6, 100),
    7: PASSAGE,
    8: random_words(8, 100) + ITEM,
    9: [],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, " ".join(words), "en", "web", len(" ".join(words)))
        for doc_id, words in WORDS_BY_DOC_ID.items()
    ]
    rows += [rows[0], (10, None, None, None, None), (None, "no id", "en", "web", 5)]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    spark.createDataFrame([(1, 0), (3, 1)], "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, " ".join(ITEM))], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_drops_expected_document_from_previous_output(spark, folder):
    docs = source_df = read_table(spark, folder, "documents")
    remaining_ids = set(range(1, 11))
    for (_, run_stage), dropped_id in zip(corpus_pipeline.STAGES, [3, 2, 7, 8]):
        docs = store(run_stage(spark, docs, folder))
        remaining_ids.remove(dropped_id)
        assert (
            docs.dtypes == source_df.dtypes
            and collect_by_id(docs).keys() == remaining_ids
        )
    rows_by_id = collect_by_id(docs)
    assert rows_by_id[5].text.split() == WORDS_BY_DOC_ID[5] and rows_by_id[
        6
    ].text.split() == random_words(6, 100)
    assert rows_by_id[6].n_chars == len(rows_by_id[6].text) and rows_by_id[10] == (
        10,
        None,
        None,
        None,
        None,
    )


def test_full_pipeline_packs_retained_documents(spark, folder):
    assert collect_by_id(corpus_pipeline.run(spark, folder)).keys() == {
        1,
        4,
        5,
        6,
        9,
        10,
    }


def test_stages_return_no_rows_for_empty_input(spark, folder):
    empty_df = spark.createDataFrame([], DOCUMENT_SCHEMA).limit(0)
    assert all(
        run_stage(spark, empty_df, folder).isEmpty()
        for _, run_stage in corpus_pipeline.STAGES
    )
