"""Tests that the documentation stays in sync with the code."""

import inspect
import re
from pathlib import Path

from plumbline.catalog import discover_jobs

ROOT = Path(__file__).parents[1]


def test_docs_list_each_job_with_its_docstring_summary():
    jobs_doc = (ROOT / "docs" / "jobs.md").read_text(encoding="utf-8")

    for name, job in discover_jobs().items():
        assert f"| `{name}` | {inspect.getdoc(job).splitlines()[0]} |" in jobs_doc


def test_readme_examples_run(spark, awkward, tmp_path, capsys):
    readme = (ROOT / "README.md").read_text(encoding="utf-8")

    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(
            example,
            {"spark": spark, "data_dir": awkward.folder, "output_dir": str(tmp_path)},
        )

    assert "Better than baseline" in capsys.readouterr().out
