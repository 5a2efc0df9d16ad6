"""Check that the documentation stays in sync with the code."""

import re
from pathlib import Path

from gridwright.queries.index import all_queries

ROOT = Path(__file__).resolve().parents[1]


def test_readme_example_runs(spark, data_root, capsys):
    [example] = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )
    exec(example, {"spark": spark, "tables": data_root / "sf0.001"})
    assert "province" in capsys.readouterr().out


def test_every_named_query_is_listed():
    documented_queries = re.findall(
        r"^\| `(\w+)` \|", (ROOT / "docs" / "queries.md").read_text(), re.MULTILINE
    )
    assert documented_queries == list(all_queries())
