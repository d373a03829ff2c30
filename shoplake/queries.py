"""Query discovery. A query is a function that takes a Spark session and a raw zone path and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from shoplake import models, plans, reports, streaming
from shoplake.defaults import utc

# String parsers, keyed by the type of a parameter's default value.
_PARSERS = {
    datetime: utc,
    date: date.fromisoformat,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
    int: int,
    float: float,
    str: str,
}


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "raw_dir"]


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions whose first parameters are ``spark`` and ``raw_dir``, keyed by name."""
    queries = {}
    for package in (plans, reports, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            queries.update(
                inspect.getmembers(importlib.import_module(module.name), _is_query)
            )
    return queries


def get_settable_parameters(query: Callable[..., DataFrame]) -> dict[str, object]:
    """Return the query parameters that can be parsed from strings, with their defaults."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
    }
    return {name: default for name, default in defaults.items() if _get_parser(default)}


def parse_parameters(
    query: Callable[..., DataFrame], assignments: Iterable[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments.

    Dates and timestamps use ISO format, durations are in seconds, and lists are comma-separated.
    """
    defaults = get_settable_parameters(query)
    kwargs = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{query.__name__} has no parameter {name!r}; it has: {', '.join(defaults) or 'none'}."
            )
        parser = _get_parser(defaults[name])
        kwargs[name] = (
            tuple(map(parser, text.split(",")))
            if isinstance(defaults[name], tuple)
            else parser(text)
        )
    return kwargs


def _get_parser(default: object) -> Callable[[str], object] | None:
    return _PARSERS.get(type(default[0] if isinstance(default, tuple) else default))
