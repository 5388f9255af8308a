"""Helpers for building column expressions."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str, frame_alias: str | None = None) -> Column:
    """Return a backtick-quoted column reference, since provider field names may contain dots or spaces."""
    quoted = "`" + name.replace("`", "``") + "`"
    return F.expr(f"{frame_alias}.{quoted}" if frame_alias else quoted)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions, F.lit(True))


def none_null(names: Iterable[str]) -> Column:
    """Return true where all the named columns are non-null."""
    return all_of(column(name).isNotNull() for name in names)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
