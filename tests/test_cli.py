import pyarrow.parquet as pq
import pytest

from flagfall.cli import main
from flagfall.sources.scratch import unique_suffix
from tests.rows import trip, write_file


@pytest.fixture
def flagfall(spark, tmp_path):
    """Yield a CLI runner that simulates a new process by using an unregistered warehouse name for each command."""

    def run(command, *args, landing=None, month=None):
        argv = [
            command,
            *args,
            "--warehouse",
            str(tmp_path / "warehouse"),
            "--name",
            f"cli_{unique_suffix()}",
        ]
        if landing:
            argv += [
                "--landing",
                str(tmp_path / landing),
                "--load-time",
                f"2024-{month}-01",
            ]
        return main(argv, spark)

    yield run
    spark.catalog.setCurrentDatabase("default")


def test_follow_ingests_files_once_and_unused_lists_superseded_directories(
    flagfall, tmp_path, capsys
):
    landing_file = tmp_path / "landing" / "a.parquet"
    write_file(landing_file, [trip(vendorid=None)])
    for month in ("06", "07"):
        assert flagfall("follow", landing="landing", month=month) == 0
    assert "not_null_vendor_id" in capsys.readouterr().out
    assert (
        flagfall("compact")
        == flagfall("fold")
        == flagfall("split")
        == flagfall("unused")
        == 0
    )
    unused_dir, test_results_dir = capsys.readouterr().out.splitlines()
    assert "/staging/test_results/" in test_results_dir
    assert pq.read_table(unused_dir.removeprefix("file:"))["file_name"].to_pylist() == [
        "a.parquet"
    ]


def test_missing_inputs_exit_with_error_message(flagfall, capsys):
    assert flagfall("transform") == flagfall("run", landing="nowhere", month="06") == 1
    stderr = capsys.readouterr().err
    assert "has not been built" in stderr and "there is no folder" in stderr
