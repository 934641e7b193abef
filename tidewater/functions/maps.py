"""Expressions over ``map<string,string>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst inlines a projected expression into every place that refers to
    it (filters pushed through projections, collapsed projections), so an
    expensive value used several times would be computed several times per
    row.  Binding it through a one-element ``transform`` keeps one
    evaluation.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def dedupe_entries(entries: Column, keep: str = "last") -> Column:
    """Drop entries whose key repeats, keeping the ``first`` or ``last`` one.

    ``from_json`` keeps both entries of a repeated JSON key and
    ``map_from_entries`` refuses them, so maps are rebuilt from de-duplicated
    entry arrays.  The check is quadratic in the entry count of one record,
    which is small and bounded by the record itself.
    """
    keys = F.transform(entries, lambda e: e["key"])
    if keep == "last":
        return F.filter(
            entries,
            lambda e, i: ~F.array_contains(
                F.slice(keys, i + 2, F.greatest(F.size(keys) - i - 1, F.lit(0))), e["key"]
            ),
        )
    return F.filter(
        entries,
        lambda e, i: ~F.array_contains(F.slice(keys, 1, i), e["key"]),
    )


def unique_key_map(m: Column, keep: str = "last") -> Column:
    """``m`` with one entry per key; maps that already have unique keys pass
    through untouched."""
    def unique(v: Column) -> Column:
        keys = F.map_keys(v)
        return F.when(v.isNull(), F.lit(None)).when(
            F.size(F.array_distinct(keys)) == F.size(keys), v
        ).otherwise(F.map_from_entries(dedupe_entries(F.map_entries(v), keep)))

    return let(m, unique)


def json_object_map(text: Column) -> Column:
    """JSON object text as ``map<string,string>``; a repeated key keeps its
    last value; JSON ``null`` or non-object text gives NULL."""
    return unique_key_map(F.from_json(text, "map<string,string>"), keep="last")


#: JSON as the standard has it: double quotes only, no NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def one_json_value(text: Column, schema: str) -> Column:
    """``text`` parsed as ``schema`` if it holds exactly one JSON value of that
    kind; NULL for broken text and for text that goes on after the value."""
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>", STRICT_JSON)
    return let(values, lambda v: F.when(F.size(v) == 1, F.get(v, F.lit(0))))


#: A number outside strings, behind all that stands before it since the last one.
_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def strict_json_map(text: Column) -> Column:
    """A text that is one whole JSON object as ``map<string,string>``, else NULL.

    Numbers keep their text.  The JSON parser would write ``1e3`` as ``1000.0``,
    so where such numbers occur, they are read again as strings.
    """
    parse = lambda json: unique_key_map(one_json_value(json, "map<string,string>"), keep="last")

    def exact(parsed: Column) -> Column:
        quoted = parse(F.regexp_replace(text, _NUMBER, '$1"$2"'))
        return let(quoted, lambda q: F.transform_values(parsed, lambda k, v: F.when(v.rlike("^[{\\[]"), v).otherwise(q[k])))

    return let(parse(text), lambda parsed: F.when(parsed.isNotNull() & text.rlike("[0-9][.eE]|-0"), exact(parsed)).otherwise(parsed))


def label_or_empty(labels: Column, key: str) -> Column:
    """A label's value, with a missing label read as the empty string."""
    return F.coalesce(labels[key], F.lit(""))


def series_text(labels: Column) -> Column:
    """Canonical series name: non-empty labels as ``{k="v",...}``, keys sorted.

    It doubles as the series identity: two label sets that differ only by
    empty values name the same series.
    """
    entries = F.array_sort(
        F.filter(F.map_entries(labels), lambda e: (e["value"].isNotNull()) & (e["value"] != ""))
    )
    parts = F.transform(
        entries, lambda e: F.concat(e["key"], F.lit('="'), e["value"], F.lit('"'))
    )
    return F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}"))
