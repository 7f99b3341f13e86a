"""Test that the README lists every stream and report and that its Python example runs."""

import re
from datetime import datetime
from pathlib import Path

from tests.compare import rows
from tillhouse import session
from tillhouse.cli import STREAMS
from tillhouse.publishing import REPORTS

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_every_stream_and_report_is_documented():
    assert [name for name in [*STREAMS, *REPORTS] if f"`{name}`" not in README] == []


def test_python_example_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "build_session", lambda: spark)
    example = re.search(r"```python\n(.*?)```", README, re.DOTALL)[1]
    namespace = {}
    exec(example.replace('"warehouse"', repr(str(tmp_path))), namespace)
    january, march, june = (datetime(2025, month, 1) for month in (1, 3, 6))
    assert rows(namespace["table"].read()) == [
        ("tea", 4, january, march),
        ("tea", 5, march, june),
    ]
    assert [(count.passed, count.failed) for count in namespace["counts"]] == [(3, 1)]
