"""Test that results are unchanged when every input task fails once mid-stream and is retried."""

import pytest
from pyspark import TaskContext

from logwright.llm.line_dedup import dedup_lines
from logwright.llm.mixing import MixConfig, plan_mix
from logwright.llm.packing import pack_documents
from logwright.llm.simhash import simhash_groups
from logwright.llm.substring_dedup import dedup_substrings
from logwright.llm.token_files import read_token_files, write_token_files
from logwright.llm.tokens import Vocabulary
from logwright.workspace import new_temp_path
from tests.llm.corpora import make_document, documents, generate_text, sort_rows


def through_token_files(docs):
    output_dir = new_temp_path(docs.sparkSession, "tokens")
    write_token_files(
        docs, output_dir, Vocabulary.load("word_bpe_49k.json", 1), block_bytes=2000
    )
    return read_token_files(docs.sparkSession, output_dir)


OPERATORS = {
    "lines": dedup_lines,
    "substrings": lambda docs: dedup_substrings(docs, block_bytes=2000),
    "simhash": simhash_groups,
    "mixing": lambda docs: plan_mix(docs, MixConfig((3, 1))),
    "packing": lambda docs: pack_documents(
        docs, Vocabulary.load("byte_bpe_50k.json", 1)
    ),
    "token files": through_token_files,
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_task_retries_do_not_change_results(spark, operator):
    def fail_once(batches):
        for i, batch in enumerate(batches):
            yield batch
            if i == 0 and TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    rows = [
        make_document(i, generate_text(i % 40, 60), source=str(i % 2))
        for i in range(60)
    ]
    docs = documents(spark, rows)
    assert sort_rows(operator(docs.mapInArrow(fail_once, docs.schema))) == sort_rows(
        operator(docs)
    )
