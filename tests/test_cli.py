"""End-to-end tests for the CLI: argument parsing, console output and saved results."""

import shutil

import pytest

from reeltone.cli import WATCH_REQUIRED_OPTIONS, main
from reeltone.plans.catalog import discover_jobs
from reeltone.runtime import create_dataframe
from reeltone.sources.stored import read_published
from tests.made_up import as_csv, make_separable_records


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> list[list[str]]:
        main([str(arg) for arg in args])
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.strip("|").split("|")] for line in lines[1:]
        ]

    return run_cli


@pytest.fixture
def csv_folder(tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "reviews.csv").write_bytes(
        as_csv(make_separable_records(80, seed=3))
    )
    return tmp_path / "csv"


@pytest.fixture(scope="module")
def model(spark, separable_tables, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    main(
        [
            "train",
            "--tables",
            separable_tables,
            "--model",
            model_dir,
            "--features",
            "count_idf",
            "--family",
            "forest",
        ]
    )
    return model_dir


def test_jobs_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_jobs())


def test_run_prints_and_publishes_job_output(spark, run, separable_tables, tmp_path):
    output_rows = run(
        "run", "class_counts", "--tables", separable_tables, "--output", tmp_path
    )
    assert ["neutral", "1"] in output_rows
    assert read_published(spark, str(tmp_path)).count() == len(output_rows)


def test_classify_supports_custom_column_names_and_labels(spark, run, tmp_path):
    rows = [
        (n, text, int(sentiment == "positive"))
        for n, (text, sentiment) in enumerate(make_separable_records(200, 4))
    ]
    create_dataframe(spark, rows, "n INT, said STRING, liked INT").write.parquet(
        str(tmp_path / "table")
    )
    run(
        "classify",
        tmp_path / "table",
        "--id=n",
        "--text=said",
        "--class=liked",
        "--model",
        tmp_path / "model",
    )
    output_rows = run(
        "predict", *(text for _, text, _ in rows[:6]), "--model", tmp_path / "model"
    )
    assert {row[0][:50]: row[-1] for row in output_rows} == {
        text[:50]: str(label) for _, text, label in rows[:6]
    }


def test_classify_tsv_scores_converted_files(spark, run, csv_folder, tmp_path):
    run("convert", csv_folder, tmp_path / "tsv")
    run("classify-tsv", tmp_path / "tsv", "--output", tmp_path / "scored")
    assert (
        read_published(spark, str(tmp_path / "scored"))
        .filter("label = prediction")
        .count()
        == 80
    )


def test_ingest_loads_files(run, csv_folder, tmp_path):
    (report,) = run(
        "ingest", tmp_path / "missing", csv_folder, "--table", tmp_path / "table"
    )
    assert report[1:3] == ["80", "0"]


def test_study_accepts_single_file(run, csv_folder, tmp_path, monkeypatch):
    monkeypatch.setattr("reeltone.operators.families.TREE.grid", {"max_depth": (1, 2)})
    output_rows = run(
        "study",
        csv_folder / "reviews.csv",
        "--output",
        tmp_path / "report",
        "--families",
        "tree",
    )
    assert sorted(row[:2] for row in output_rows) == [
        ["tree", "default"],
        ["tree", "tuned"],
    ]


def test_search_resumes_after_trial_limit(run, separable_tables, tmp_path, monkeypatch):
    monkeypatch.setattr("reeltone.operators.families.TREE.grid", {"max_depth": (0, 2)})
    command = [
        "search",
        "tree",
        "--tables",
        separable_tables,
        "--folder",
        tmp_path,
        "--features",
        "count_idf",
    ]
    assert [row[2] for row in run(*command, "--max-trials", 2)] == ["2", "2"]
    assert [row[:3] for row in run(*command)] == [
        ["1", '{"max_depth": 2}', "5"],
        ["0", '{"max_depth": 0}', "5"],
    ]
    with pytest.raises(ValueError, match="new folder"):
        run(*command, "--no-cleaning")


def test_train_saves_tuned_model(run, separable_tables, tmp_path, monkeypatch):
    monkeypatch.setattr("reeltone.operators.families.TREE.grid", {"max_depth": (0, 2)})
    options = ["--family", "tree", "--features", "count_idf", "--no-cleaning", "--tune"]
    class_metrics = run(
        "train", "--tables", separable_tables, "--model", tmp_path, *options
    )
    assert [float(row[-1]) >= 0.95 for row in class_metrics] == [True, True]


def test_predict_and_score_use_saved_model(
    spark, run, model, separable_tables, tmp_path
):
    sentences = {
        "great, good, superb and wonderful " * 5: "positive",
        "bad, dull, weak and awful " * 5: "negative",
    }
    assert [row[-1] for row in run("predict", *sentences, "--model", model)] == list(
        sentences.values()
    )
    run(
        "score",
        f"{separable_tables}/review_feed.parquet",
        "--model",
        model,
        "--output",
        tmp_path,
    )
    assert read_published(spark, str(tmp_path)).count() == 42


@pytest.mark.parametrize("kind", WATCH_REQUIRED_OPTIONS)
def test_watch_processes_available_input(
    run, model, awkward_tables, csv_folder, tmp_path, kind
):
    for name in ("review_feed", "late_labels"):
        (tmp_path / name).mkdir()
        shutil.copy(f"{awkward_tables}/{name}.parquet", tmp_path / name)
    option_values = {
        "model": model,
        "tables": awkward_tables,
        "labels": tmp_path / "late_labels",
    }
    required_options = [
        f"--{name}={option_values[name]}" for name in WATCH_REQUIRED_OPTIONS[kind]
    ]
    input_dir = csv_folder if kind == "files" else tmp_path / "review_feed"
    assert run(
        "watch",
        kind,
        "--inbox",
        input_dir,
        "--folder",
        tmp_path / "job",
        *required_options,
    )


def test_watch_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "watch",
                "accuracy",
                "--inbox",
                "in",
                "--folder",
                "job",
                "--tables",
                "tables",
            ]
        )
    assert "needs --labels" in capsys.readouterr().err
