import pytest

from airtide.cli import main
from tests.compare import assert_same_rows, run_reference_query


@pytest.fixture
def run(spark, awkward, tmp_path):
    def run_command(line):
        main([*line.format(tmp_path).split(), "--input", awkward])

    return run_command


@pytest.mark.parametrize(
    "line",
    [
        "plan-backfill --output {0}",
        "ingest --feed same_day --store {0}",
        "ingest --new-files --store {0}",
        "service --new-files --store {0}/store --registry {0}/models",
        "repair --store {0}/store --output {0}/out",
        "archive --archive {0}",
        "release --output {0} --now 2025-03-09T02:00 --hours 0.5",
        *(
            f"stream --output {{0}} --hours 2 --job {j}"
            for j in ("closed-hours", "first-inserts")
        ),
        "list-files --store {0}",
        "quarantine --store {0}",
        "daily-view --output {0}",
        "retrain --registry {0}/models --model-copy {0}/copy --output {0}/out --task-rows 50",
        "cold-start --store {0}/store --registry {0}/models --model-copy {0}/copy --output {0}/out",
        "forecast-per-location --registry {0}/models --output {0}/out",
        "service --store {0}/store --registry {0}/models --now 2025-03-09T02:00",
        *(
            f"train --registry {{0}} --kind {kind}"
            for kind in ("per-location", "pm25-best")
        ),
        *(
            f"stream --output {{0}} --job {j}"
            for j in ("feed-join", "hourly-means", "errors")
        ),
    ],
)
def test_commands_handle_empty_tables(spark, nothing, tmp_path, line):
    main([*line.format(tmp_path).split(), "--input", nothing])


def test_named_query_is_written_as_parquet(spark, run, awkward, tmp_path):
    run("query --name series_gaps --output {0}/gaps")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/gaps"),
        run_reference_query("series_gaps", awkward),
    )


def test_stream_resumes_from_checkpoint(run, tmp_path):
    for _ in range(2):
        run("stream --job board --output {0}/live")
    assert len([*(tmp_path / "live/board/versions").glob("*.json")]) == 1


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("forecast --output {0}/out --horizon 25", "invalid choice"),
        ("forecast --output {0}/out --model-version 3", "no trees for that version"),
        ("forecast --output {0}/out --store {0}/none", "no table at"),
        ("load-csv --store {0}/store --csv-files {0}/none", "does not exist"),
        ("score-pm25 --output {0}/out --registry {0}/none", "holds no model"),
        ("forecast-partial --output {0}/out --store {0}/none", "no source of readings"),
        ("dashboard --output {0}/out --store {0}/none", "no source of readings"),
    ],
)
def test_invalid_arguments_exit_with_clear_error(run, capsys, line, complaint):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code != 0 and complaint in capsys.readouterr().err
