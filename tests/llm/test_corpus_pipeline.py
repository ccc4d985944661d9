import corpus_pipeline
from logwright.workspace import write_and_read
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_document,
    documents,
    generate_text,
    sort_rows,
)


def collect_stage_outputs(spark, docs, data_dir) -> list:
    outputs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(
            write_and_read(
                stage(spark, outputs[-1], str(data_dir)), str(data_dir / name)
            )
        )
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    return [output.collect() for output in outputs[1:]]


def test_each_stage_transforms_edge_case_rows(spark, tmp_path):
    one_line = generate_text(20, 900, per_line=900)
    rows = [
        *EDGE_CASE_ROWS,
        make_document(20, one_line),
        make_document(21, one_line.upper().replace("É", "é")),
    ]
    docs = documents(spark, rows, clashing=True)
    docs = write_and_read(docs, str(tmp_path / "documents.parquet"))
    identified, line_deduped, deduped, mixed, segments = collect_stage_outputs(
        spark, docs, tmp_path
    )

    def get_ids(rows):
        return {row.doc_id for row in rows}

    assert get_ids(rows) - get_ids(identified) == {1, 2, 3, 10}
    assert get_ids(identified) - get_ids(line_deduped) == {4}
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert next(
        row.text for row in line_deduped if row.doc_id == 2**62
    ) == generate_text(7, 20)
    assert (
        get_ids(line_deduped) - get_ids(deduped) == {21}
        and len(deduped) == len(line_deduped) - 2
    )
    assert set(mixed) <= set(deduped) and len(mixed) > len(set(mixed))
    first_segment_ids = (
        (segment.doc_id,) for segment in segments if segment.start == 0
    )
    assert sort_rows(first_segment_ids) == sort_rows((row.doc_id,) for row in mixed)
    assert sort_rows(corpus_pipeline.run(spark, str(tmp_path))) == sort_rows(segments)


def test_deduplicates_long_lines_across_documents(spark, tmp_path):
    shared_line = generate_text(30, 60, per_line=60)
    texts = [
        f"{generate_text(31, 40)}\n{shared_line}",
        f"{generate_text(32, 40)}\n{shared_line}\n{generate_text(33, 40)}",
        shared_line,
    ]
    deduped = corpus_pipeline.line_dedup(spark, documents(spark, texts), str(tmp_path))
    expected = [texts[0], f"{generate_text(32, 40)}\n{generate_text(33, 40)}"]
    assert sort_rows(deduped.select("doc_id", "text", "n_chars")) == [
        (doc_id, text, len(text)) for doc_id, text in enumerate(expected)
    ]


def test_each_stage_handles_empty_corpus(spark, no_docs, tmp_path):
    assert collect_stage_outputs(spark, no_docs, tmp_path) == [[]] * 5
