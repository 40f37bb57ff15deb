"""Tests for the command-line interface."""

import pytest

from lendcart.cli import main


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 80 and all(line.endswith(".") for line in lines)


def test_loan_risk_prints_report(spark, data_dir, tmp_path, capsys):
    main(
        [
            "loan-risk",
            "bank_risk",
            str(tmp_path),
            "--data",
            data_dir,
            "--model",
            "forest",
        ]
    )
    stdout = capsys.readouterr().out
    for expected_text in ("Cleaned rows:", "Scored rows:", "Accuracy = 0.", "Risky = "):
        assert expected_text in stdout
    assert sorted(path.name for path in tmp_path.iterdir()) == ["notRisky", "risky"]


def test_loan_risk_accepts_split_options_and_prints_raw_outputs(
    spark, data_dir, tmp_path, capsys
):
    command = [
        "loan-risk",
        "bank_risk",
        str(tmp_path),
        "--data",
        data_dir,
        "--random-split",
    ]
    main([*command, "--weights", "1", "0"])
    assert "Accuracy = null" in capsys.readouterr().out
    reports = []
    for seed in "12":
        main([*command, "--seed", seed, "--raw-outputs"])
        reports.append(capsys.readouterr().out)
    assert "rawPrediction" in reports[0] and reports[0] != reports[1]


def test_model_release_and_rollback(spark, data_dir, tmp_path, capsys):
    table_paths = [
        f"{data_dir}/{name}.parquet" for name in ("bank_risk", "loan_intake")
    ]
    main(["release", *table_paths, str(tmp_path), "--version", "1"])
    assert "challenger" in capsys.readouterr().out
    main(["roll-back", str(tmp_path), "--to", "0"])
    assert capsys.readouterr().out == "Version 0 is live.\n"


def test_market_basket_stdout_matches_file_output(spark, tmp_path, capsys):
    (tmp_path / "baskets.txt").write_text("a b\na\n")
    command = [
        "market-basket",
        str(tmp_path / "baskets.txt"),
        "--min-confidence",
        "0.8",
    ]
    main(command)
    main([*command, "--out", str(tmp_path / "report")])
    file_output = "".join(
        part.read_text() for part in sorted(tmp_path.glob("report/part-*"))
    )
    assert (
        capsys.readouterr().out
        == file_output
        == "[a, b]\t1\n[a]\t2\n[b]\t1\n[b]\t[a]\t1.00\n"
    )


def test_query_writes_result(spark, data_dir, tmp_path):
    main(
        ["query", "missing_value_profile", data_dir, "--out", str(tmp_path / "profile")]
    )
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 16
    with pytest.raises(SystemExit, match="writes no files"):
        main(["query", "missing_value_profile", data_dir, "--files", str(tmp_path)])


def test_stream_processes_available_data_and_exits(spark, data_dir, tmp_path, capsys):
    source_dir = str(tmp_path / "feed")
    state_dir = str(tmp_path / "state")
    spark.read.parquet(f"{data_dir}/loan_intake.parquet").write.parquet(source_dir)
    main(["stream", "intake-quality", source_dir, state_dir])
    assert "2025-01-" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="needs --history"):
        main(["stream", "application-scoring", source_dir, state_dir])
