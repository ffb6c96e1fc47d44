"""Tests that every query and CLI command is documented."""

import re
from pathlib import Path

import pytest

from skyledger.cli import main
from skyledger.registry import discover_queries

REPO_ROOT = Path(__file__).parent.parent


def extract_documented_names(markdown):
    return set(re.findall(r"^\| `(\w+)", markdown, re.MULTILINE))


def test_every_query_is_documented_under_its_package():
    sections = (
        (REPO_ROOT / "docs/queries.md").read_text(encoding="utf-8").split("\n## ")[1:]
    )
    documented = {
        name: f"skyledger.{section.split()[0]}.queries"
        for section in sections
        for name in extract_documented_names(section)
    }
    assert documented == {
        name: query.__module__ for name, query in discover_queries().items()
    }


def test_every_command_is_documented_in_readme(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    commands = set(re.findall(r"^ {4}(\w+)", capsys.readouterr().out, re.MULTILINE))
    assert "hourly" in commands and commands <= extract_documented_names(
        (REPO_ROOT / "README.md").read_text(encoding="utf-8")
    )
