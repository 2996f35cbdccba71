from pathlib import Path

import pytest

from goalsheet.cli import main
from goalsheet.registry import get_all_jobs
from tests.support import rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_all_jobs())


def test_guide_has_section_for_every_job():
    guide = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "jobs.md")
        .read_text(encoding="utf-8")
    )
    assert {line[4:] for line in guide.splitlines() if line.startswith("### ")} == set(
        get_all_jobs()
    )


def test_job_parameters_are_exposed_as_cli_options(spark, sample_dir, output_dir):
    options = [
        "--places",
        "1",
        "--season-numbers",
        "1",
        "2",
        "--to-parquet",
        output_dir,
    ]
    main(["season_leaderboard", sample_dir, *options])
    assert set(rows(spark.read.parquet(output_dir), "season")) == {
        ("2015/2016",),
        ("2016/2017",),
    }


def test_csv_to_report_end_to_end(spark, tmp_path, output_dir, capsys):
    csv_path = tmp_path / "team.csv"
    header = "id,team_api_id,team_long_name,team_short_name"
    csv_path.write_bytes(
        f'{header}\r\n1,10,"Łąka, SAD",LAK\r\n2,10,D\'Or,DO\r\n'.encode()
    )

    main(["stage_csv", output_dir, "team_csv", str(csv_path)])
    main(["load_team_csv", output_dir, "--output-dir", output_dir])
    capsys.readouterr()
    main(["team_key_audit", output_dir])

    assert "|2|2|1|" in capsys.readouterr().out.replace(" ", "")


def test_imports_trusted_csv_as_input_table(spark, tmp_path, output_dir, capsys):
    # Synthetic player record.
    csv_path = tmp_path / "player.csv"
    csv_path.write_text(
        "id,player_name,birthday,height,weight\n1,Ann Other,1990-01-31,180,165\n"
    )

    main(["import_csv", output_dir, "player", str(csv_path)])
    capsys.readouterr()
    main(["optimal_bmi_count", output_dir])

    assert "|1|" in capsys.readouterr().out.replace(" ", "")


def test_logs_missing_column(spark, output_dir, caplog):
    spark.range(2).write.parquet(f"{output_dir}/team.parquet")
    main(["team_key_audit", output_dir])
    assert "team.team_api_id should be bigint but is missing" in caplog.text


def test_arrays_are_exported_to_csv_as_json(spark, data_dir, output_dir):
    input_dir = data_dir(team=[(1, 10, "Twins", None), (2, 20, "twins", None)])
    main(["shared_team_names", input_dir, "--to-csv", output_dir])
    assert rows(spark.read.csv(output_dir, header=True)) == [
        ("twins", "2", "[10,20]", "2")
    ]


def test_exits_with_error_if_table_exists(spark, empty_dir, output_dir):
    command = ["player_bmi", empty_dir, "--output-dir", output_dir]
    main(command)
    with pytest.raises(SystemExit, match="player_bmi exists"):
        main(command)
    main([*command, "--overwrite"])
