"""Tests for conditions, rules, suites and their single-scan evaluation."""

import re

import pytest

from plumbline import (
    Check,
    Suite,
    ValueList,
    complete,
    conditions,
    contained_in,
    contained_in_list,
    non_negative,
    register_suite,
    satisfies,
    suite_for_file,
    suite_named,
    verify,
)
from plumbline.jobs.validation.suites import distributor_raw_results
from plumbline.operators import reports
from plumbline.plans.catalog import UnknownSuiteError
from plumbline.plans.distributor import distributor_suite
from tests.support import get_query_plan, collect_sorted, make_df

FILE_SCHEMA = (
    "DISTIBUTOR_ID string, STATE string, GENDER string, AGE string, SALARY string"
)
VALID_ROWS = [
    ("D1", "PARIS", "F", "40", "51000"),
    ("D2", "INDIA", "M", "12", "0"),
    ("D1", "OKLAHOMA", "M", "0", "0.0"),
]
SUITE = distributor_suite(allowed_ids=["D1", "D2"])

PROBES = {
    "5",
    "0",
    "0.0",
    "10.5",
    " 42 ",
    "abc",
    "",
    " ",
    "\t1",
    "-1",
    "-0.5",
    "101",
    "100.5",
    "1e2",
    "9" * 11,
    None,
}
TRUTH_TABLE = [
    (
        conditions.whole_between("v", 0, 100),
        {"5", "0", "0.0", "10.5", " 42 ", "\t1", "-0.5", "100.5"},
    ),
    (
        conditions.between("v", 0, 100.0),
        {"5", "0", "0.0", "10.5", " 42 ", "\t1", "1e2"},
    ),
    (conditions.integer_below("v", 5), {"0", "0.0", "\t1", "-1", "-0.5"}),
    (conditions.positive("v"), {"5", "10.5", " 42 ", "\t1", "101", "100.5", None}),
    (conditions.not_negative("v"), PROBES - {"-1", "-0.5"}),
    (conditions.equal_number("v", 0), {"0", "0.0"}),
    (conditions.equal_text("v", "0"), {"0"}),
    (conditions.blank("v"), {"", None}),
    (conditions.upper_case("v"), PROBES - {"abc", "1e2"}),
    (conditions.trimmed("v"), PROBES - {" 42 ", " "}),
    (conditions.is_null("v"), {None}),
    (conditions.not_null("v"), PROBES - {None}),
    (conditions.all_null(["v", "unset"]), {None}),
    (conditions.one_of("v", ["5", "42", ""]), {"5", "", None}),
    (conditions.one_of("v", []), {None}),
    (~conditions.blank("v") & conditions.expression("length(v) = 1"), {"5", "0", " "}),
]


def collect_rule_counts(result_df):
    return [
        row[1:]
        for row in collect_sorted(result_df, "rule_no", "n_rows", "n_match", "result")
    ]


def test_conditions_match_truth_table(spark):
    df = make_df(spark, "v string, unset string", [(value, None) for value in PROBES])
    suite = Suite.of(
        "PROBES", [satisfies(condition, "v probe") for condition, _ in TRUTH_TABLE]
    )
    matches = collect_sorted(
        verify(df, suite, by=["v"]).where("n_match = 1"), "rule_no", "v"
    )
    for rule_no, (condition, expected) in enumerate(TRUTH_TABLE):
        assert {
            value for matched_rule_no, value in matches if matched_rule_no == rule_no
        } == expected, condition.wording


def test_conditions_give_same_results_in_narrow_and_wide_suites(spark):
    narrow_df = make_df(spark, "v string", [(value,) for value in PROBES])
    wide_df = narrow_df.selectExpr(*[f"v AS v{i}" for i in range(4)])
    builders = [conditions.is_number, conditions.not_negative, conditions.positive]
    narrow_counts, wide_counts = (
        collect_rule_counts(
            verify(
                df,
                Suite.of(
                    "NUMBERS",
                    [
                        satisfies(build(col), col)
                        for col in df.columns
                        for build in builders
                    ],
                ),
            )
        )
        for df in (narrow_df, wide_df)
    )
    assert wide_counts == narrow_counts * 4


def test_valid_file_passes_all_rules_and_reports_full_constraint_text(spark):
    raw_results_df = reports.select_raw_results(
        verify(make_df(spark, FILE_SCHEMA, VALID_ROWS), SUITE)
    )
    results = collect_sorted(
        raw_results_df, "rule_no", "check_name", "constraint_status", "constraint_text"
    )
    assert [row[:3] for row in results] == [
        (rule_no, "DISTRIBUTOR", "Success") for rule_no in range(17)
    ]
    assert [results[rule_no][3] for rule_no in (0, 3, 8, 16)] == [
        "ComplianceConstraint(Compliance(DISTIBUTOR_ID contained in D1,D2,"
        "`DISTIBUTOR_ID` IS NULL OR `DISTIBUTOR_ID` IN ('D1','D2'),None))",
        "CompletenessConstraint(Completeness(STATE,None))",
        "ComplianceConstraint(Compliance(STATE should be UpperCase,"
        "COALESCE(GENDER, '') == COALESCE(UPPER(GENDER), ''),None))",
        "ComplianceConstraint(Compliance(SALARY should be zero when age < 15,SALARY == 0.0,Some(AGE < 15)))",
    ]


def test_rule_subject_can_differ_from_validated_column():
    assert (SUITE.rules[8].subject, SUITE.rules[8].column) == ("STATE", "GENDER")


def test_missing_column_fails_all_rules(spark):
    df = make_df(spark, FILE_SCHEMA, VALID_ROWS).withColumnRenamed(
        "DISTIBUTOR_ID", "DISTRIBUTOR"
    )
    assert collect_rule_counts(verify(df, SUITE)) == [(None, None, "Failure")] * 17


def test_isolate_missing_fails_only_affected_rules_including_custom_sql(spark):
    rules = [
        complete("id"),
        complete("gone"),
        satisfies("gone > 0", "gone"),
        complete("id").where("gone = 1"),
    ]
    result_df = verify(spark.range(3), Suite.of("PARTLY", rules), isolate_missing=True)
    assert collect_rule_counts(result_df) == [
        (3, 3, "Success"),
        *[(None, None, "Failure")] * 3,
    ]


def test_filters_and_thresholds_apply_per_rule(spark):
    rule = satisfies("id < 9", "id is small")
    rules = [
        rule.where("id < 5"),
        rule,
        rule.at_least(90),
        rule.at_least(91),
        rule.where("id < 0"),
    ]
    assert collect_rule_counts(verify(spark.range(10), Suite.of("SCOPES", rules))) == [
        (5, 5, "Success"),
        (10, 9, "Failure"),
        (10, 9, "Success"),
        (10, 9, "Failure"),
        (0, 0, "Failure"),
    ]


def test_supports_non_string_columns_and_special_characters_in_names(spark):
    df = make_df(
        spark,
        "`net.pay` double, `a b` int, tags array<string>",
        [(-0.5, 7, ["x"]), (0.5, None, None)],
    )
    rules = [
        non_negative("NET.PAY"),
        satisfies(conditions.trimmed("a b"), "trimmed"),
        contained_in("a b", ["7"]),
    ]
    result_df = verify(df, Suite.of("TYPED", [*rules, complete("tags")]))
    assert [n_match for _, n_match, _ in collect_rule_counts(result_df)] == [1, 2, 2, 1]


def test_value_list_lookup_does_not_duplicate_rows(either_spark):
    df = make_df(
        either_spark, "code string", [("a",)] * 900 + [("b",), ("A",), (None,)]
    )
    allowed_codes = ValueList(
        make_df(either_spark, "code string", [("a",), ("a",), ("b",), (None,)]), "code"
    )
    suite = Suite.of("CODES", [contained_in_list("code", "codes")])
    assert collect_rule_counts(verify(df, suite, {"codes": allowed_codes})) == [
        (903, 902, "Failure")
    ]
    with pytest.raises(ValueError, match="codes"):
        verify(df, suite)


@pytest.mark.parametrize("by", [[], ["_weight", "_outcomes_0"]])
def test_input_columns_do_not_collide_with_internal_columns(either_spark, by):
    names = "_weight _outcomes_0 _parsed_0 _listed_0 _list_value _is_member _salt _right_key_0 _covered".split()
    df = either_spark.range(3000).selectExpr(
        *[f"'7' AS {name}" for name in names], "IF(id > 0, '7', '8') AS result"
    )
    rules = [
        contained_in_list("result", "codes"),
        satisfies(conditions.positive("_parsed_0"), "positive"),
    ]
    rules += [satisfies(f"{name} = 7", name) for name in names]
    value_lists = {
        "codes": ValueList(make_df(either_spark, "code string", [("7",)]), "code")
    }
    result_df = verify(df, Suite.of("CLASHING", rules), value_lists, by=by)
    assert collect_rule_counts(result_df) == [
        (3000, 2999, "Failure"),
        *[(3000, 3000, "Success")] * 10,
    ]


def test_custom_sql_casts_only_valid_numeric_strings(spark):
    df = make_df(
        spark,
        "v string",
        [(text,) for text in (".", "1d", "-Infinity", "1\n", "NaN", " 1.9", "1e0")],
    )
    rules = [
        satisfies(sql, "v")
        for sql in ("v BETWEEN 0 AND 1", "v < 2.0", "v = 'NaN' OR v + 1 < 2.5")
    ]
    assert [
        n_match
        for _, n_match, _ in collect_rule_counts(verify(df, Suite.of("TEXT", rules)))
    ] == [1, 2, 2]


def test_rejects_grouping_column_that_collides_with_result_column(spark):
    with pytest.raises(ValueError, match="file_name"):
        verify(
            spark.range(1).toDF("file_name"),
            Suite.of("FILES", [complete("file_name")]),
            by=["file_name"],
        )


def test_hundreds_of_rules_share_one_scan(spark):
    suite = Suite.of(
        "WIDE",
        [satisfies(f"id < {limit}", f"id below {limit}") for limit in range(200)],
    )
    result_df = verify(spark.range(500), suite)
    assert len(re.findall(r"\) Range", get_query_plan(result_df))) == 1
    assert [n_match for _, n_match, _ in collect_rule_counts(result_df)] == list(
        range(200)
    )


def test_distributor_suite_prunes_columns_and_shuffles_only_counts(spark, sample_dir):
    plan = get_query_plan(distributor_raw_results(spark, sample_dir))
    assert plan.count("distributor_rows.parquet") == 1
    assert (
        "struct<distibutor_id:string,state:string,gender:string,age:string,salary:string>"
        in plan
    )
    assert "hashpartitioning" not in plan


def test_every_check_is_reported_with_its_severity(spark):
    failing_rule = satisfies("id > 0", "id is positive")
    passing_rule = complete("id")
    checks = [
        Check("fine", [passing_rule]),
        Check("doubtful", [passing_rule, failing_rule], "Warning"),
    ]
    statuses_df = reports.roll_up_statuses(
        verify(spark.range(2), Suite("SEVERAL", checks))
    )
    assert collect_sorted(
        statuses_df, "check_name", "check_status", "table_status"
    ) == [
        ("doubtful", "Warning", "Warning"),
        ("fine", "Success", "Warning"),
    ]


def test_resolves_suites_by_name_and_file_name():
    suite = register_suite(Suite.of("DISTRIBUTOR_BANKS", [complete("iban")]))
    assert suite_named("DISTRIBUTOR_BANKS") is suite
    assert suite_for_file("NEW_DISTRIBUTOR_BANKS").rules == suite.rules
    assert [check.name for check in suite_for_file("DISTRIBUTOR_2021").checks] == [
        "DISTRIBUTOR_2021"
    ]
    with pytest.raises(UnknownSuiteError):
        suite_for_file("distributor")
    with pytest.raises(ValueError, match="already registered"):
        register_suite(Suite.of("DISTRIBUTOR", [complete("iban")]))


@pytest.mark.parametrize(
    "declare",
    [
        lambda: Suite.of("EMPTY", []),
        lambda: Check("loud", [], "Fatal"),
        lambda: conditions.all_null([]),
    ],
)
def test_rejects_invalid_declarations(declare):
    with pytest.raises(ValueError):
        declare()
