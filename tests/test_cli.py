import pytest

from labelgrove import Features, classify, cli
from labelgrove.jobs.registry import all_jobs


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    yield
    spark.sparkContext.setLogLevel("ERROR")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(name in help_tokens for name in all_jobs())


def test_job_accepts_cli_options_and_writes_result(spark, odd_dir, tmp_path):
    cli.main(
        ["stratified_kfold", odd_dir, "--folds", "3", "--output-dir", str(tmp_path)]
    )
    assert {
        row.fold for row in spark.read.parquet(str(tmp_path / "result")).collect()
    } == {0, 1, 2}


def test_invalid_input_prints_error_and_exits_nonzero(empty_dir, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["classification_study", empty_dir])
    assert "no rows to train on" in capsys.readouterr().err


def test_study_file_reconciles_row_counts_for_csv_with_missing_values(spark, tmp_path):
    # Synthetic rows where weight determines the class; ten have no weight and one has no class.
    lines = [
        f"{i},{'?' if i % 20 == 1 else 500 * (i % 2) + i},unused,{'ep'[i % 2]}"
        for i in range(200)
    ]
    (tmp_path / "finds.csv").write_text(
        "\n".join(["id,weight,note,class", *lines, "200,5,unused,?"])
    )
    options = [
        "--file-format",
        "csv",
        "--id-column",
        "id",
        "--feature-columns",
        "weight",
    ]
    cli.main(
        [
            "study_file",
            str(tmp_path / "finds.csv"),
            "class",
            *options,
            "--output-dir",
            str(tmp_path),
        ]
    )
    counts = {
        row.stage: row[1:]
        for row in spark.read.parquet(str(tmp_path / "row_counts")).collect()
    }
    logistic_stages = [
        counts[stage] for stage in ("logistic_train", "logistic_validation", "test")
    ]
    assert (counts["split"], counts["tree_train"]) == ((200, 1), (140, 0))
    assert list(map(sum, zip(*logistic_stages))) == [190, 10]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 10
    assert {
        row.n_test for row in spark.read.parquet(str(tmp_path / "summary")).collect()
    } == {counts["test"][0]}


def test_study_file_handles_csv_with_special_column_names_and_no_id(spark, tmp_path):
    # Synthetic rows where smell determines the class.
    lines = [
        f"{'xf?'[i % 3]},{'nf'[i % 2]},c,{i % 7 / 10},{'ep'[i % 2]}" for i in range(200)
    ]
    (tmp_path / "finds.csv").write_text(
        "\n".join(["cap-shape,the.smell,category,z,class", *lines])
    )
    options = ["--file-format", "csv", "--output-dir", str(tmp_path)]
    cli.main(["study_file", str(tmp_path / "finds.csv"), "class", *options])
    summary = spark.read.parquet(str(tmp_path / "summary")).collect()
    assert {(row.n_test, row.f1, row.verdict, row.root_feature) for row in summary} == {
        (30, 1.0, "tie", "the.smell")
    }
    assert summary[0].top_positive.startswith("the.smell_f, ")

    new_df = spark.createDataFrame(
        [("x", "f", "unseen", 0.25)], ["cap-shape", "the.smell", "category", "z"]
    )
    scored = classify(
        new_df, Features.infer(new_df, new_df.columns), str(tmp_path)
    ).first()
    assert (scored.z, scored.tree_prediction, scored.logistic_prediction) == (
        0.25,
        1,
        1,
    )
