"""Tests that docs/catalog.md stays in sync with the code."""

import inspect
from pathlib import Path

import pytest

from shopstream.cli import COMMANDS

CATALOG = (Path(__file__).parents[1] / "docs" / "catalog.md").read_text(
    encoding="utf-8"
)


@pytest.mark.parametrize("command", COMMANDS)
def test_catalog_lists_every_cli_function_with_docstring_summary(command):
    _, functions = COMMANDS[command]
    expected_rows = [
        f"| `{name}` | {inspect.getdoc(function).splitlines()[0]} |"
        for name, function in functions.items()
    ]
    assert [row for row in expected_rows if row not in CATALOG] == []


def test_catalog_lists_every_table(warehouse):
    assert [name for name in warehouse.tables() if f"| `{name}` |" not in CATALOG] == []
