"""Tests for the file validation job and the CLI. Storage account and container names are fictitious."""

import csv
import json
import logging
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from plumbline import Suite, ValueList, register_suite, satisfies
from plumbline.cli import main
from plumbline.jobs.intake.manifests import delivery_count_gate, delivery_report
from plumbline.jobs.validation.file_job import validate_file
from plumbline.plans.distributor import distributor_suite
from plumbline.sources.csv_parts import UnclosedQuoteError, read_delivery
from plumbline.sources.run_config import RunConfig
from plumbline.sources.tables import Tables
from tests.support import collect_sorted, make_df, session_without_broadcasts

HEADER = "DISTIBUTOR_ID,STATE,GENDER,AGE,SALARY\n"
VALID = HEADER + "D1,PARIS,F,40,51000\nD2,INDIA,M,12,0\n"
REPORT_HEADER = ["FileName", "ColumnName", "TestCaseID", "Result", "TestCase"]


def configuration(**overrides) -> str:
    storage = {"storageAccount": "example", "storageAccountContainer": "inbox"}
    return json.dumps(
        {**storage, "fileName": "DISTRIBUTOR", "runMode": "local", **overrides}
    )


def write_input_file(
    root: Path, content: str, name: str = "DISTRIBUTOR", part: str = "delivery.csv"
) -> None:
    input_dir = root / f"{name}_FILES" / name
    input_dir.mkdir(parents=True, exist_ok=True)
    (input_dir / part).write_text(content)


def read_output_rows(
    root: Path, suffix: str = "VALIDATION", delimiter: str = ","
) -> list[list[str]]:
    [file] = root.glob(f"*_FILES/*_{suffix}/*.csv")
    return list(csv.reader(file.read_text().splitlines(), delimiter=delimiter))


@pytest.fixture
def validate(spark, tmp_path):
    value_lists = {
        "registry": ValueList(make_df(spark, "id string", [("D1",), ("D2",)]), "id")
    }

    def run_validation(config: str | None = None, **kwargs):
        return validate_file(
            spark,
            config or configuration(),
            value_lists,
            local_root=str(tmp_path),
            **kwargs,
        )

    return run_validation


def test_each_run_overwrites_report_with_single_file_in_rule_order(validate, tmp_path):
    write_input_file(tmp_path, VALID)
    validate()
    header, *rows = read_output_rows(tmp_path)
    assert header == REPORT_HEADER
    assert [row[2:4] for row in rows] == [
        [f"DISTRIBUTOR_TC_{rule_no}", "Success"] for rule_no in range(17)
    ]
    assert rows[3] == [
        "DISTRIBUTOR",
        "STATE",
        "DISTRIBUTOR_TC_3",
        "Success",
        "Completeness(STATE|None)",
    ]

    write_input_file(tmp_path, VALID + 'D9, PARIS,"",forty,-1\n')
    validate()
    failed_rules = [
        rule_no
        for rule_no, row in enumerate(read_output_rows(tmp_path)[1:])
        if row[3] == "Failure"
    ]
    assert failed_rules == [0, 2, 5, 7, 10, 15]


def test_summary_is_logged_and_optionally_written(validate, tmp_path, caplog):
    write_input_file(tmp_path, VALID)
    with caplog.at_level(logging.INFO, logger="plumbline"):
        validate(with_summary=True)
    rows = read_output_rows(tmp_path, "SUMMARY", "\t")
    assert len(rows) == 17
    assert rows[1] == [
        "DISTRIBUTOR",
        "DISTIBUTOR_ID",
        "Completeness(DISTIBUTOR_ID,None)",
        "Success",
    ]
    assert "".join("\t".join(row) + "\n" for row in rows) in caplog.messages[-1]


@pytest.mark.parametrize("content", ["", HEADER])
def test_empty_file_is_skipped(validate, tmp_path, content):
    write_input_file(tmp_path, content)
    assert validate().isEmpty()
    assert not list(tmp_path.glob("*/*_VALIDATION"))


def test_missing_column_fails_all_rules_without_raising(validate, tmp_path):
    write_input_file(tmp_path, VALID.replace("DISTIBUTOR_ID", "DISTRIBUTOR"))
    validate()
    assert [row[3] for row in read_output_rows(tmp_path)[1:]] == ["Failure"] * 17


def test_each_part_file_is_parsed_with_its_own_header(validate, tmp_path):
    write_input_file(tmp_path, VALID)
    write_input_file(
        tmp_path,
        "salary,age,gender,state,distibutor_id,spare\n0,9,F,PARIS,D2,x\n",
        part="second [2] 100%.csv",
    )
    write_input_file(tmp_path, "NO,DATA\n", part="third.csv")
    result_df = validate()
    assert set(collect_sorted(result_df, "n_total", "result")) == {(3, "Success")}

    write_input_file(tmp_path, VALID.replace("SALARY", "BONUS"), part="fourth.csv")
    assert collect_sorted(validate(), "result") == [("Failure",)] * 17


def test_quoted_newline_does_not_split_row(validate, tmp_path):
    write_input_file(
        tmp_path,
        HEADER.strip()
        + ',A,B\nD1,PARIS,F,40,5,"one ""x""\n\ntwo","three\nfour"\nD2,"INDIA",M,12,0,,\n',
    )
    assert set(collect_sorted(validate(), "n_total", "result")) == {(2, "Success")}


@pytest.mark.parametrize("last_note", ["fine", '"quoted"', '"also open'])
def test_unclosed_quote_raises_read_error(validate, tmp_path, caplog, last_note):
    # The quoting is intentionally malformed.
    trailing_rows = "D9,x,x,x,x,\n" * 50 + f"D9,,,,,{last_note}\n"
    write_input_file(
        tmp_path, HEADER.strip() + ',NOTE\nD2,INDIA,M,12,0,"open\n' + trailing_rows
    )
    with pytest.raises(UnclosedQuoteError):
        validate()
    assert "Failed to read" in caplog.text and not list(tmp_path.glob("*/*_VALIDATION"))


def test_large_file_without_quoted_newlines_is_read_in_multiple_partitions(
    spark, tmp_path
):
    (tmp_path / "large.csv").write_text("A,B\n" + '"x, y",5" pipe\n' * 10_000)
    df = read_delivery(session_without_broadcasts(spark), str(tmp_path))
    assert df.rdd.getNumPartitions() > 1 and df.count() == 10_000


def test_custom_sql_rules_handle_malformed_numbers_in_ansi_mode(
    spark, validate, tmp_path
):
    rule_pairs = [
        (rule, satisfies(rule.condition.wording, rule.label))
        for rule in distributor_suite(["D1", "D2"]).rules
    ]
    sql_rules = [
        sql_rule.where(rule.scope.wording) if rule.scope else sql_rule
        for rule, sql_rule in rule_pairs
    ]
    register_suite(
        Suite.of(
            "FREE",
            [
                *sql_rules,
                satisfies("SALARY / AGE > 1", "SALARY should be above the age"),
            ],
        )
    )
    dirty_rows = "D1,PARIS,F,14.9,10\nD1,PARIS,F,forty,n/a\nD1,PARIS,F,100.5,-1\nD2,INDIA,M,0,0\n"
    for name in ("DISTRIBUTOR", "FREE"):
        write_input_file(tmp_path, VALID + dirty_rows, name)
    columns = "rule_no", "n_rows", "n_match"
    assert collect_sorted(validate(configuration(fileName="FREE")), *columns) == [
        *collect_sorted(validate(), *columns),
        (17, 6, 1),
    ]
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


@pytest.mark.parametrize(
    "config",
    [
        "{",
        "[]",
        "{}",
        configuration(runMode="test"),
        configuration(fileName="UNKNOWN"),
        configuration(runMode=1),
    ],
)
def test_invalid_config_error_is_logged_and_raised(validate, caplog, config):
    with pytest.raises(ValueError):
        validate(config)
    assert "Failed to use the run configuration" in caplog.text


def test_read_error_is_logged_and_raised(validate, caplog):
    with pytest.raises(AnalysisException):
        validate()
    assert "Failed to read" in caplog.text


def test_run_mode_determines_root_path():
    cluster_paths = RunConfig.from_json(configuration(runMode="CLUSTER")).paths()
    assert (
        cluster_paths.input
        == "abfss://inbox@example.dfs.core.windows.net/datafiles/DISTRIBUTOR_FILES/DISTRIBUTOR"
    )
    assert cluster_paths.report == f"{cluster_paths.input}_VALIDATION"
    assert (
        RunConfig.from_json(configuration()).paths("/data/").input
        == "/data/DISTRIBUTOR_FILES/DISTRIBUTOR"
    )


def test_empty_delivery_produces_empty_report(spark, awkward_dir):
    empty_df, populated_df = (
        delivery_report(Tables(spark, awkward_dir), delivery_id)
        for delivery_id in (65, 21)
    )
    assert (
        empty_df.dtypes
        == populated_df.dtypes
        == [(column, "string") for column in REPORT_HEADER]
    )
    assert (empty_df.count(), populated_df.count()) == (0, 17)


def test_count_gate_and_cli_write_header_only_report(spark, awkward_dir, tmp_path):
    delivery_count_gate(spark, awkward_dir, str(tmp_path))
    assert (
        main(["report", awkward_dir, "65", str(tmp_path / "asked_report")], spark) == 0
    )
    assert [file.read_text() for file in tmp_path.glob("*_report/*.csv")] == [
        ",".join(REPORT_HEADER) + "\n"
    ] * 2


def test_cli_validates_with_custom_suite(spark, tmp_path, monkeypatch):
    (tmp_path / "shop_suites.py").write_text(
        "from plumbline import Suite, contained_in_list, register_suite\n"
        "register_suite(Suite.of('SHOPS', [contained_in_list('CITY', 'cities')]))\n"
    )
    (tmp_path / "cities.txt").write_text("OSLO\n")
    monkeypatch.syspath_prepend(tmp_path)
    write_input_file(tmp_path, "CITY\nOSLO\nBERGEN\n", "SHOPS")
    command = [
        "validate",
        configuration(fileName="SHOPS"),
        "--local-root",
        str(tmp_path),
        "--suites",
        "shop_suites",
    ]
    command += ["--list", "cities", "text", str(tmp_path / "cities.txt"), "value"]
    assert (main(command, spark), main([*command, "--strict"], spark)) == (0, 1)
    assert read_output_rows(tmp_path)[1][:4] == [
        "SHOPS",
        "CITY",
        "SHOPS_TC_0",
        "Failure",
    ]


def test_cli_compares_two_files(spark, tmp_path):
    (tmp_path / "old.csv").write_text("KEY,A,B\nx,1.4,1\n")
    (tmp_path / "new.csv").write_text("KEY,A,B\n x ,0.5,2\n")
    command = [
        "compare",
        str(tmp_path / "old.csv"),
        str(tmp_path / "new.csv"),
        "--strict",
        "--grouping",
        "KEY",
    ]
    assert [main([*command, "--numeric", column], spark) for column in "AB"] == [0, 1]


def test_cli_lists_and_runs_jobs(spark, sample_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "row_quarantine: Split the records" in capsys.readouterr().out
    result_path = str(tmp_path / "result")
    assert (
        main(
            [
                "run",
                "row_quarantine",
                sample_dir,
                "--output-dir",
                str(tmp_path),
                "--result",
                result_path,
            ],
            spark,
        )
        == 0
    )
    assert collect_sorted(spark.read.parquet(result_path)) == collect_sorted(
        spark.read.parquet(f"{tmp_path}/records/table=quarantine")
    )
