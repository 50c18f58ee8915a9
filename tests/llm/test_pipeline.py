"""Test the corpus pipeline stages, running each on the previous stage's output."""

import corpus_pipeline
from careloop.llm.execution import settle
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_text,
    with_clashing_columns,
)


def write_corpus(spark, directory, rows, labels):
    documents = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "'en' AS lang", "bigint(length(text)) AS n_chars"
    )
    with_clashing_columns(documents, "removed", "others", "score", "ids").write.parquet(
        f"{directory}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{directory}/labels.parquet"
    )
    return str(directory)


def test_each_stage_applies_expected_transformation(spark, tmp_path):
    clean = {n: make_text(n, 80) for n in range(100, 130)}
    low_quality = {
        n: make_text(n, 80).upper().replace(" ", "!! ") for n in range(200, 215)
    }
    # The email address is synthetic test data.
    injected = {
        300: f"{clean[100]} more",
        301: f"{make_text(301, 90)}\n{clean[101]}",
        302: f"{make_text(302, 40)} jo@mail.example.com",
    }
    labels = [(n, int(n in clean)) for n in clean | low_quality]
    source = write_corpus(
        spark,
        tmp_path,
        [*(clean | low_quality | injected).items(), *EDGE_CASE_ROWS],
        labels,
    )

    docs = spark.read.parquet(f"{source}/documents.parquet")
    stage_texts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        schema = docs.schema
        docs = settle(stage(spark, docs, source))
        rows = docs.collect()
        assert docs.schema == schema
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )
        stage_texts.append(
            {row.doc_id: row.text for row in rows if row.doc_id in range(100, 400)}
        )
    assert stage_texts[0] == clean | injected
    assert stage_texts[1] == clean | {301: injected[301], 302: injected[302]}
    assert stage_texts[2] == stage_texts[1] | {301: make_text(301, 90)}
    assert stage_texts[3] == stage_texts[2] | {302: f"{make_text(302, 40)} <EMAIL>"}
    assert corpus_pipeline.pack_sequences(spark, docs, source).where(
        "start = 0"
    ).count() == len(stage_texts[3]) + len(set(EDGE_CASE_ROWS))


def test_removes_short_duplicate_lines_and_drops_emptied_documents(spark):
    licence = "All rights reserved."
    rows = [
        (1, f"{make_text(1, 9)}\n{licence}"),
        (2, f"{licence}\n{make_text(2, 9)}"),
        (3, licence),
        (4, "\n"),
        (5, "\n"),
    ]
    deduplicated_df = corpus_pipeline.cut_repeated_text(
        spark, spark.createDataFrame(rows, DOCUMENT_SCHEMA), ""
    )
    assert dict(deduplicated_df.collect()) == {
        1: rows[0][1],
        2: make_text(2, 9),
        4: "\n",
        5: "\n",
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
