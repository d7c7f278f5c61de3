"""Test the CLI. All pages, including the malformed ones, are synthetic."""

from __future__ import annotations

import inspect

import pytest
from pyspark.errors import AnalysisException

from pushtide import cli
from pushtide.sinks.tables import read_published
from pushtide.sources.tables import PAGES
from tests.helpers import (
    at,
    write_landing_file,
    make_page_body,
    record,
    to_sorted_rows,
    to_arrow,
)


@pytest.fixture
def pages(spark, tmp_path) -> str:
    rows = [
        (
            1,
            1,
            at(10),
            "Ruby",
            make_page_body(record("a/x", 5, 4, "gem"), record("b/y", stars="n/a")),
        ),
        (
            2,
            1,
            at(25),
            "Ruby",
            make_page_body(record("a/x", 20, 9, "other"), record("c/z", 20, 2, "gem")),
        ),
        (3, 1, at(40), "Ruby", '{"message": "slow down"}'),
    ]
    write_landing_file(to_arrow(PAGES.schema, rows), tmp_path / "pages")
    return str(tmp_path / "pages")


def test_batch_job_accepts_paths_and_languages(spark, pages, tmp_path):
    cli.main(
        f"batch dashboard --pages {pages} --output {tmp_path} --languages Ruby C".split()
    )
    assert to_sorted_rows(read_published(spark, f"{tmp_path}/dashboard")) == [
        ("C", 0, 0, 0.0, ""),
        ("Ruby", 2, 2, 3.0, "(gem,2)"),
    ]
    quarantine = read_published(spark, f"{tmp_path}/quarantine")
    assert to_sorted_rows(quarantine.select("page_id", "item_no", "reason")) == [
        (1, 2, "bad_stars"),
        (3, 0, "api_error"),
    ]


def test_dashboard_stream_reads_collected_text(pages, tmp_path, capsys):
    cli.main(f"batch collect --pages {pages} --output {tmp_path}/collected".split())
    cli.main(
        f"stream dashboard --input {tmp_path}/collected/feed/commit=* --format text --once "
        f"--output {tmp_path}/live --checkpoint {tmp_path}/progress --show 5".split()
    )
    assert "|other|2    |0     |3.0      |(gem,2)  |" in capsys.readouterr().out


def test_collected_lines_replay_with_original_timestamps(pages, tmp_path, capsys):
    cli.main(f"batch collect --pages {pages} --output {tmp_path}/collected".split())
    cli.main(
        f"stream chart --input {tmp_path}/collected/feed_lines/commit=* --languages Ruby --once "
        f"--output {tmp_path}/chart --checkpoint {tmp_path}/progress --show 5".split()
    )
    assert "|09:00:00  |2          |" in capsys.readouterr().out


def test_query_accepts_as_of_timestamp(spark, odd_dir, tmp_path):
    as_of = "2022-03-14T11:00+02:00"
    cli.main(
        f"query pushed_asof --data-dir {odd_dir} --as-of {as_of} --output {tmp_path}".split()
    )
    assert to_sorted_rows(
        read_published(spark, str(tmp_path)).select("as_of").distinct()
    ) == [(at(0),)]


def test_invalid_arguments_raise_instead_of_producing_zeros(pages, tmp_path):
    output_option = f"--output {tmp_path}/output"
    with pytest.raises(ValueError, match="is not repo_sightings"):
        cli.main(f"batch report --sightings {pages} {output_option}".split())
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        cli.main(
            f"stream totals --input {pages}-x --checkpoint {tmp_path}/c {output_option}".split()
        )
    with pytest.raises(SystemExit):
        cli.main(
            f"batch dashboard --pages {pages} {output_option} --languages Go Go".split()
        )


@pytest.mark.parametrize(
    "kind, targets", [("batch", cli.BATCH_JOBS), ("stream", cli.STREAMS)]
)
def test_every_job_parameter_has_cli_option(kind, targets, capsys):
    parser = cli.build_parser()
    for name, target in targets.items():
        with pytest.raises(SystemExit):
            parser.parse_args([kind, name, "--help"])
        usage = capsys.readouterr().out
        for parameter in inspect.signature(target).parameters.keys() - {"spark"}:
            assert f"--{parameter.replace('_', '-')}" in usage
