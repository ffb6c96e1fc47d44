"""Query discovery and parsing of query parameters from strings."""

from __future__ import annotations

import importlib
import inspect
import json
from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

# The packages whose ``queries`` module runs on the weather tables.
_PACKAGES = (
    "cities",
    "ingest",
    "learning",
    "models",
    "monitoring",
    "payloads",
    "plans",
    "quality",
    "reports",
    "sources",
    "streaming",
    "warehouse",
)

# Parsers keyed by the type of a parameter's default. Durations are given in seconds, and dicts as JSON arrays.
_PARSERS: dict[type, Callable[[str], Any]] = {
    str: str,
    int: int,
    bool: lambda text: bool(json.loads(text)),
    datetime: datetime.fromisoformat,
    timedelta: lambda text: timedelta(seconds=float(text)),
    dict: lambda text: dict(enumerate(json.loads(text), 1)),
}


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each weather package's ``queries`` module, keyed by name."""
    queries = {}
    for package in _PACKAGES:
        module = importlib.import_module(f"skyledger.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def get_parameter_parsers(query: Query) -> dict[str, Callable[[str], Any]]:
    """Return the parser for each query parameter that can be set from a string."""
    default_types = {
        name: type(parameter.default)
        for name, parameter in inspect.signature(query).parameters.items()
    }
    return {
        name: _PARSERS[default_type]
        for name, default_type in default_types.items()
        if default_type in _PARSERS
    }


def parse_parameters(query: Query, raw_params: Mapping[str, str]) -> dict[str, Any]:
    """Parse strings into keyword arguments for a query. Raise ``ValueError`` for an unknown name or invalid value."""
    parsers = get_parameter_parsers(query)
    if unknown_names := sorted(set(raw_params) - set(parsers)):
        raise ValueError(
            f"{query.__name__} takes {', '.join(parsers) or 'no parameters'}, not {', '.join(unknown_names)}."
        )
    return {name: parsers[name](text) for name, text in raw_params.items()}
