import pytest

from logwright.llm.tokens import Vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample(spark, sample_dir) -> list:
    return (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    )


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS, clashing=True)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [], clashing=True)


@pytest.fixture(scope="session", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def vocabulary(request) -> Vocabulary:
    return Vocabulary.load(request.param, end_id=1)
