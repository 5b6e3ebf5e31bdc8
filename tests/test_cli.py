"""End-to-end CLI tests, from input files to warehouse queries, using synthetic data."""

from __future__ import annotations

from pathlib import Path

import pytest

from ratinglake.cli import main
from ratinglake.jobs import JOBS
from ratinglake.sources.tables import Table
from tests.comparing import assert_same_rows

INPUT_FILES = {
    "business/a.csv": 'business_id,state,latitude,stars,categories\nb1,FL,1,4,Tea\nb1,PA,1,4.5,"Tea, Cake"\n',
    "user/a.csv": 'user_id,average_stars,friends\nu1,3.91,"u2, u3"\nu2,,None\n',
    "review/a.json": (
        '{"review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 5, "date": "2023-01-01"}\n'
        '{"review_id": "r2", "user_id": "u9", "business_id": "b1", "stars": 2.0, "date": "NaT"}\n'
    ),
}


@pytest.fixture
def command(spark, tmp_path):
    """Write the input files and return a CLI runner that expands ``@`` to the test's temporary directory."""
    for name, text in INPUT_FILES.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True)
        (tmp_path / "in" / name).write_text(text)

    def run(command_line: str, *extra_args: str, status: int = 0) -> None:
        assert (
            main(
                [
                    *(arg.replace("@", f"{tmp_path}/") for arg in command_line.split()),
                    *extra_args,
                ]
            )
            == status
        )

    return run


def test_pipeline_stages_run_individually(spark, command, tmp_path):
    command("publish user --source @in/user --topic @topic --quarantine @lines")
    command(
        "consume user --topic @topic --table @table --checkpoint @progress --quarantine @messages --real-friends"
    )
    command("compact user --table @table")
    command("export user --table @table --snapshots @snapshots --time 2024-01-02")
    command(
        "export user --table @mistyped --snapshots @snapshots --time 2024-01-03",
        status=1,
    )
    load_command = (
        "load user --snapshots @snapshots --target @dim_user --quarantine @items --time"
    )
    command(load_command, "2024-01-01", status=1)
    command(load_command, "2024-01-03")
    command(
        "restore user --snapshots @snapshots --topic @topic --table @restored --real-friends"
    )
    for table in ("dim_user", "restored"):
        stored_df = Table(spark, str(tmp_path / table)).read()
        assert_same_rows(
            stored_df.select("user_id", "friends_count"), [("u1", 2), ("u2", 0)]
        )


def test_lake_commands_run_end_to_end(spark, command, tmp_path, capsys):
    command("flow --sources @in --lake @lake --time 2024-01-01 --output @summary")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "summary")), [("Pennsylvania", 2, 1, 1, 3.5)]
    )

    command("consume-all --lake @lake")
    command("refresh --lake @lake --time 2024-01-02 --output @counts")
    counts_df = spark.read.parquet(str(tmp_path / "counts")).drop("snapshot_label")
    assert_same_rows(
        counts_df,
        [("dim_business", 1, 0, 1), ("dim_user", 2, 1, 1), ("fact_review", 2, 1, 1)],
    )

    command("superseded --table @lake/warehouse/dim_user")
    assert "dim_user/batches-000000000-000000000-" in capsys.readouterr().out

    query = "SELECT review_id, category FROM fact_review JOIN dim_business USING (business_id)"
    command("sql --lake @lake --output @answer", query)
    assert_same_rows(spark.read.parquet(str(tmp_path / "answer")), [("r1", "Tea")])


def test_reports_run_on_warehouse_loaded_by_flow(spark, command, tmp_path):
    command("flow --sources @in --lake @lake --time 2024-01-01")
    command("report --lake @lake --output @stored")
    command("report-live --lake @lake --time 2024-01-02 --output @live")
    expected = [
        ("sentiment", "Pennsylvania", 2),
        ("performance", "b1", 2),
        ("trends", "Tea", 1),
        ("trends", "Cake", 1),
    ]
    for output in ("stored", "live"):
        assert_same_rows(
            spark.read.parquet(str(tmp_path / output)).select(
                "report", "subject", "reviews"
            ),
            expected,
        )


def test_capture_and_replay(spark, command, awkward_dir, tmp_path, capsys):
    command("publish user --source @in/user --topic @topic --quarantine @lines")
    command(
        "capture user --topic @topic --table @table --feed @feed --replica @copy --checkpoint @c --quarantine @bad"
    )
    assert_same_rows(
        Table(spark, str(tmp_path / "copy")).read().select("user_id"),
        [("u1",), ("u2",)],
    )
    repairs_path = f"{awkward_dir}/message_repairs.parquet"
    command(
        "replay user --quarantine @bad --topic @topic --outcomes @outcomes --repairs",
        repairs_path,
    )
    assert "not_quarantined" in capsys.readouterr().out


def test_jobs_accept_run_times_and_clean_up_checkpoints(
    spark, command, awkward_dir, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_checkpoints = set(checkpoint_dir.glob("step-*"))
    command(
        "run daily_refresh --at 2030-01-01 --at 2030-01-02T06:00 --output @counts --data",
        awkward_dir,
    )
    labels_df = (
        spark.read.parquet(str(tmp_path / "counts")).select("snapshot_label").distinct()
    )
    assert_same_rows(labels_df, [("2030-01-01-00-00-00",), ("2030-01-02-06-00-00",)])
    command("run category_volume_forecast --at 2023-06-01 --data", awkward_dir)
    assert set(checkpoint_dir.glob("step-*")) == initial_checkpoints
    with pytest.raises(SystemExit, match="takes no --at"):
        command("run customer_sentiment --at 2030-01-01 --data", awkward_dir)


def test_lists_and_runs_jobs(command, awkward_dir, capsys):
    command("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    command("run customer_sentiment --data", awkward_dir)
    assert "positive_share" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no --root"):
        command("run customer_sentiment --root @lake --data", awkward_dir)
