"""Tests for the training-data jobs CLI."""

from reeltone.llm.__main__ import main
from reeltone.sources.stored import read_published


def test_runs_job_and_publishes_output(spark, odd_corpus, tmp_path, capsys):
    main(["embedding_neighbours", "--tables", odd_corpus, "--output", str(tmp_path)])
    assert (
        read_published(spark, str(tmp_path)).count() == 4
        and "query_id" in capsys.readouterr().out
    )
