"""Test the command-line interface."""

import pytest

from careloop import Store
from careloop.cli import build_parser, main
from careloop.config import CALLED, OVERDUE_PENDING_CALL, PROGRAM
from careloop.jobs import JOBS
from tests.tables import CARD, at, attribute, booking, collect_as_dict


@pytest.mark.parametrize("job", JOBS)
def test_job_help_includes_docstring_summary(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([job.__name__, "--help"])
    assert job.__doc__.splitlines()[0] in capsys.readouterr().out


def test_job_accepts_path_date_and_uid_options(spark, source, output):
    source_dir = source(
        tracker_events=[booking(1, "2025-03-01")],
        attribute_values=[attribute(1, CARD, CALLED)],
    )
    options = [
        "--as-of",
        "2025-03-02",
        "--working-list-attribute",
        PROGRAM.card_attribute,
    ]
    main(["sweep_overdue", "--source", source_dir, "--output", output, *options])
    updated_attributes = collect_as_dict(
        Store(spark, output).read("attribute_values"),
        "patient_id",
        "value",
        "lastupdated",
    )
    assert updated_attributes == {1: (OVERDUE_PENDING_CALL, at("2025-03-02"))}


def test_as_of_date_is_required(capsys):
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(["sweep_overdue", "--source", "tracker"])
    assert "required: --as-of" in capsys.readouterr().err


def test_report_is_printed_or_written_to_parquet(spark, source, output, capsys):
    source_dir = source(
        tracker_events=[
            booking(1, "03-01"),
            booking(2, "03-01", status="SKIPPED", deleted=True),
        ]
    )
    main(["select_events", "--source", source_dir])
    assert "SCHEDULE" in capsys.readouterr().out
    main(
        [
            "select_events",
            "--source",
            source_dir,
            "--statuses",
            "SKIPPED",
            "--with-deleted",
            "--result",
            output,
        ]
    )
    assert collect_as_dict(spark.read.parquet(output), "event_id", "status") == {
        2: "SKIPPED"
    }
