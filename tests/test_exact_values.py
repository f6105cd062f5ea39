"""Stored values by their own text: equality of numbers, row history, references between fields, and mended values.

Each job is compared with a plain Python version over the small folder with odd rows.
"""

import collections
import datetime
import json
import re
from decimal import Decimal

import pytest
from polytab.plans import changes as change_jobs
from polytab.tables import Tables


def parse(text):
    """JSON with exact numbers, or None if it isn't JSON."""
    try:
        return json.loads(text, parse_float=Decimal, parse_int=Decimal)
    except (TypeError, ValueError):
        return None


def exact(x):
    """A value to compare: numbers by value, apart from strings and booleans."""
    if isinstance(x, list):
        return "list", tuple(map(exact, x))
    if isinstance(x, dict):
        return "dict", tuple(sorted((k, exact(v)) for k, v in x.items()))
    return type(x).__name__, x


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return Tables(spark, f"{data_dir}/odd")


def described(t):
    """Field names, types and key of each dataset, by id."""
    found = {}
    for d in t.datasets.collect():
        info = json.loads(d["info"])
        fields = info.get("schema", {}).get("fields") or []
        key = info.get("primaryKey") or info.get("schema", {}).get("primaryKey")
        found[d["dataset_id"]] = (d["jtd"], [f["name"] for f in fields], [f.get("type") or "string" for f in fields],
                                  [key] if isinstance(key, str) else key)
    return found


def keyed_states(t):
    """dataset -> load number -> key -> values at all declared fields."""
    about, states, places = described(t), collections.defaultdict(dict), {}
    for r in t.dataset_loads.orderBy("row_no", "load_row_id").collect():
        _, names, _, key = about.get(r["dataset_id"], (None, [], [], None))
        if not key or not set(key) <= set(names):
            continue
        state = states[r["dataset_id"]].setdefault(r["load_no"], {})
        row = parse(r["j"])
        if isinstance(row, list):
            row = (row + [None] * len(names))[:len(names)]
            state[exact([row[names.index(k)] for k in key])] = exact(row)
    return states


def test_history_gives_back_every_load(spark, odd):
    states = keyed_states(odd)
    want = set()
    for dataset, loads in states.items():
        numbers, open_since = sorted(loads), {}
        for n, after in zip(numbers, [*numbers[1:], None]):
            for key, row in loads[n].items():
                open_since.setdefault(key, n)
                if after is None or loads[after].get(key) != row:
                    want.add((dataset, key, open_since.pop(key), after, row))
    got = [(r["dataset_id"], exact(parse(r["key_value"])), r["valid_from"], r["valid_to"], exact(parse(r["row_value"])))
           for r in change_jobs.dataset_history(spark, odd.folder).collect()]
    assert len(got) == len(set(got)) > 1000 and set(got) == want


def test_small_and_large_changes_count(spark):
    # made-up loads: a tiny change, one number in two spellings, and a change in the last of many digits
    info = json.dumps({"primaryKey": "id", "schema": {"fields": [{"name": "id"}, {"name": "n", "type": "number"}]}})
    datasets = spark.createDataFrame([(1, "x", "y", "tab-1apr", info)], "dataset_id long, namespace string, name string, jtd string, info string")
    rows = [("a", "1e-19", "2e-19"), ("b", "1e25", "1" + "0" * 25), ("c", "1" * 40 + "1", "1" * 40 + "2")]
    loads = spark.createDataFrame([(i * 10 + n, 1, n, i, f'["{k}", {v}]') for i, (k, *vs) in enumerate(rows) for n, v in enumerate(vs)],
                                  "load_row_id long, dataset_id long, load_no long, row_no long, j string")
    got = change_jobs.changes.load_changes(loads, datasets).collect()
    assert {(r["key_value"], r["change"], *r["changed_fields"]) for r in got} == {('["a"]', "changed", "n"), ('["c"]', "changed", "n")}


def values_by_field(t):
    about, latest, held = described(t), {}, collections.defaultdict(collections.Counter)
    for r in t.records.collect():
        at = r["dataset_id"], r["part_id"], r["row_no"]
        if at not in latest or (r["loaded_at"], r["record_id"]) > latest[at][0]:
            latest[at] = (r["loaded_at"], r["record_id"]), r["j"]
    for (dataset, *_), (_, j) in latest.items():
        layout, names, _, _ = about[dataset]
        data = parse(j)
        rows = [] if not isinstance(data, list) else [data] if layout == "tab-1apr" else data
        for row in rows:
            if isinstance(row, dict) and layout == "tab-aoo":
                row = [row.get(n) for n in names]
            elif not isinstance(row, list) or layout == "tab-aoo":
                continue
            for pos, x in enumerate(row[:len(names)]):
                if isinstance(x, (str, Decimal)):
                    held[dataset, pos][exact(x)] += 1
    return held
