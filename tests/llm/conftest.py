import os

import pytest
import tokenizers

from reeltone.llm import frames
from reeltone.llm.tokenization import DEFAULT_VOCABULARY, load_tokenizer
from tests.llm.support import make_edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), **make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def library_tokenizer():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


@pytest.fixture(scope="session")
def tokenizer(spark):
    return load_tokenizer(spark)


@pytest.fixture
def as_if_large(monkeypatch, session_setting):
    """Simulate large inputs by disabling broadcast joins and salting even keys with only a few rows."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(frames, "LEAST_ROWS_PER_SALT", 3)
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def written_plans(monkeypatch, spark):
    """Capture the optimized plan of every DataFrame written during a test."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def write_spy(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(write_spy))
    return plans
