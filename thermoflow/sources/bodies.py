"""Reading well-formed provider bodies in bulk.

Nearly all landed bodies are sound. They are read here a batch at a time, which costs a
small part of checking every element by itself. Whatever is unusual in any way gives null,
and is left to the exact rules of :mod:`thermoflow.sources.feeds`.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from thermoflow import schemas

ELEMENT = pa.struct([("time_text", pa.string()), ("datetime", pa.timestamp("us")), ("temperature", pa.float64()), ("temp_ok", pa.bool_())])
RESULT = "struct<elements: array<struct<time_text: string, datetime: timestamp_ntz, temperature: double, temp_ok: boolean>>, zone: string>"

PLAIN_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2})?(Z|[+-][0-9]{2}:[0-9]{2})?$"


class Unusual(ValueError):
    """A body that the exact rules have to judge."""


def _object(pairs: list[tuple]) -> dict:
    found = dict(pairs)
    if len(found) != len(pairs):
        raise Unusual("a key occurs twice")
    return found


def _no_number(name: str):
    raise Unusual(name)


_DECODER = json.JSONDecoder(object_pairs_hook=_object, parse_constant=_no_number)


def _parts(source: str | None, body: str) -> tuple[list, list, str | None]:
    """Times, temperatures and zone of one body, as they stand there."""
    found = _DECODER.decode(body)
    if source == schemas.OPEN_METEO:
        hourly = found["hourly"]
        return hourly["time"], hourly["temperature_2m"], found.get("timezone")
    if source == schemas.WEATHERAPI:
        hours = found["forecast"]["forecastday"][0]["hour"]
        return [h["time"] for h in hours], [h["temp_c"] for h in hours], found["location"]["tz_id"]
    if source == schemas.TOMORROW:
        steps = found["data"]["timelines"][0]["intervals"]
        return [s["startTime"] for s in steps], [s["values"]["temperature"] for s in steps], None
    raise Unusual("source")


def _arrays(source: str | None, body: str | None) -> tuple[pa.Array, pa.Array, str | None] | None:
    try:
        times, temperatures, zone = _parts(source, body)
        if type(times) is not list or type(temperatures) is not list or not 0 < len(times) == len(temperatures) or not isinstance(zone, str | None):
            return None
        if not set(map(type, temperatures)) <= {float, int, type(None)}:  # true would become 1.0
            return None
        texts = pa.array(times, pa.string())
        return None if texts.null_count else (texts, pa.array(temperatures, pa.float64()), zone)
    except (ValueError, TypeError, LookupError, AttributeError, RecursionError, OverflowError):
        return None


def _clock(text: str) -> np.datetime64 | None:
    """The wall clock of a plainly spelled time without its zone, or None if there is no such time."""
    try:
        return np.datetime64(text[: 19 if text[16:17] == ":" else 16], "us")
    except ValueError:
        return None


def read_bodies(sources: pa.Array, bodies: pa.Array) -> pa.Array:
    """Elements and zone of each body; null elements where it isn't plainly sound."""
    found = [_arrays(s, b) for s, b in zip(sources.to_pylist(), bodies.to_pylist())]
    sizes = np.array([len(f[0]) if f else 0 for f in found], np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    texts = pa.concat_arrays([pa.array([], pa.string()), *(f[0] for f in found if f)])
    # Adding zero turns a negative zero into a plain one.
    temperatures = pc.add(pa.concat_arrays([pa.array([], pa.float64()), *(f[1] for f in found if f)]), 0.0)

    # Feeds repeat the same hours, so each spelling is read once.
    spelled = texts.dictionary_encode()
    plain = pc.match_substring_regex(spelled.dictionary, PLAIN_TIME).to_pylist()
    clocks = pa.array([_clock(t) if p else None for t, p in zip(spelled.dictionary.to_pylist(), plain)], pa.timestamp("us")).take(spelled.indices)

    odd = pc.or_(clocks.is_null(), pc.fill_null(pc.invert(pc.is_finite(temperatures)), False)).to_numpy(zero_copy_only=False)
    odd_before = np.concatenate([[0], np.cumsum(odd)])
    unusual = (sizes == 0) | (odd_before[offsets[1:]] > odd_before[offsets[:-1]])
    values = pa.StructArray.from_arrays([texts, clocks, temperatures, pa.array(np.ones(len(texts), bool))], fields=list(ELEMENT))
    elements = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=pa.array(unusual))
    zones = pa.array([f[2] if f else None for f in found], pa.string())
    return pa.StructArray.from_arrays([elements, zones], names=["elements", "zone"])


def sound_body(source: Column, body: Column) -> Column:
    """Struct of ``elements`` and ``zone`` of each body, as :func:`read_bodies` gives them."""
    # Marked as not deterministic, so that filters on the result don't repeat the reading.
    return F.arrow_udf(read_bodies, RESULT).asNondeterministic()(source, body)


# Beyond these, a body or a name in it may exceed what the exact reading accepts.
LONGEST_BODY, LONGEST_NAME, DEEPEST = 4_000_000, 10_000, 100
LONG_NUMBER = re.compile("[0-9.]{300}")


def _walk(value: dict | list, path: str, depth: int, found: set[str]) -> None:
    if depth > DEEPEST:
        raise Unusual("depth")
    if type(value) is dict:
        for key, child in value.items():
            below = f"{path}.{key}" if path else key
            found.add(below)
            if type(child) is dict or type(child) is list:
                _walk(child, below, depth + 1, found)
    elif value:
        below = path + "[]"
        found.add(below)
        for child in value:
            if type(child) is dict or type(child) is list:
                _walk(child, below, depth + 1, found)


def _paths(body: str | None) -> list[str] | None:
    if body is None:
        return []
    try:
        if len(body) > LONGEST_BODY or LONG_NUMBER.search(body):
            return None
        value, found = _DECODER.decode(body), set()
        if type(value) is not dict:
            return None
        _walk(value, "", 1, found)
        if any(len(p) > LONGEST_NAME for p in found):
            return None
        "".join(found).encode()  # fails on half a surrogate pair
        return sorted(found)
    except (ValueError, RecursionError):
        return None


def read_paths(bodies: pa.Array) -> pa.Array:
    """The distinct field paths of each body that is a JSON object; null where it isn't plainly one."""
    return pa.array([_paths(b.as_py()) for b in bodies], pa.list_(pa.string()))


def field_paths(body: Column) -> Column:
    """Field paths of each body, as :func:`read_paths` gives them."""
    return F.arrow_udf(read_paths, "array<string>").asNondeterministic()(body)
