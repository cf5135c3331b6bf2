import csv

import pytest

from quorate import cli, schemas
from quorate.storage.sitting_folders import SittingFolders
from quorate.storage.snapshots import read_snapshot
from quorate.storage.store import Store
from tests.comparison import get_file_mtimes, collect_sorted


def test_help_lists_all_jobs_and_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.COMMANDS | cli.QUERIES)


def test_query_applies_option_and_saves_csv(spark, tiny_dir, output):
    cli.main(
        [
            "nearest_allies",
            tiny_dir,
            "--count",
            "1",
            "--save",
            output,
            "--format",
            "csv",
        ]
    )
    rows = [
        row
        for path in get_file_mtimes(f"{output}/nearest_allies")
        for row in csv.DictReader(path.open(encoding="utf-8"))
    ]
    assert {row["ally_rank"] for row in rows} == {"1"}


def test_store_load_correct_publish_and_report_end_to_end(
    spark, tiny_dir, output, capsys
):
    cli.main(["load_store", tiny_dir, "--output", output])
    assert "inserted" in capsys.readouterr().out
    cli.main(["load_store", tiny_dir, "--output", output, "--corrections"])
    assert "unchanged" in capsys.readouterr().out
    keys = collect_sorted(Store(spark, output).ballots.read(), *schemas.BALLOTS.key)
    assert len(keys) == len(set(keys))
    cli.main(["publish_store", output])
    assert f"|{len(keys)}" in capsys.readouterr().out
    cli.main(["member_affinity", f"{output}/tables", "--save", output])
    view_rows = collect_sorted(read_snapshot(spark, output, "reports/member_affinity"))
    assert (
        view_rows
        and collect_sorted(read_snapshot(spark, output, "member_affinity")) == view_rows
    )


def test_loads_ingested_sittings_into_store(spark, tiny_dir, output):
    load_args = ["load_store", tiny_dir, "--output", output, "--ingested", output]
    with pytest.raises(FileNotFoundError):
        cli.main(load_args)
    cli.main(["update", tiny_dir, "--output", output])
    cli.main(load_args)
    roll_call_key = ("chamber_id", "vote_date", "roll_no")
    stored_keys = set(
        collect_sorted(Store(spark, output).ballots.read(), *roll_call_key)
    )
    assert stored_keys and stored_keys <= set(
        collect_sorted(SittingFolders(spark, output).read(), *roll_call_key)
    )
