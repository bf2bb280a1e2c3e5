"""Tests that the README's examples run and that it lists every job."""

import re
from pathlib import Path

import pytest

from plumbline.jobs.catalog import all_jobs

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
LOCAL_EXAMPLES = [
    code
    for code in re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    if "hdfs:" not in code
]


@pytest.mark.parametrize("code", LOCAL_EXAMPLES, ids=["verify", "compare"])
def test_example_prints_success_and_failure(spark, capsys, code):
    exec(code, {"spark": spark})
    output = capsys.readouterr().out
    assert "Success" in output and "Failure" in output


def test_every_job_is_listed():
    assert [name for name in all_jobs() if f"| `{name}` |" not in README] == []
