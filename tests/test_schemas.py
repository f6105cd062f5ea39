"""Field types over successive loads, against a plain Python version."""

import collections
import json
import re
from decimal import Decimal

from pyspark.sql import functions as F
from test_exact_values import described, parse
from test_query_values import is_day

from polytab.functions.packed import DATETIME_TEXT
from polytab.operators.schemas import evolve_types
from polytab.plans import changes
from polytab.tables import Tables


def fits(x, t):
    whole = isinstance(x, Decimal) and x == x.to_integral_value()
    return {"integer": whole, "year": whole, "number": isinstance(x, Decimal), "boolean": isinstance(x, bool),
            "date": isinstance(x, str) and is_day(x), "datetime": isinstance(x, str) and bool(re.match(DATETIME_TEXT, x)),
            "array": isinstance(x, list)}.get(t, True)


def walk(loads, about):
    """Take in the loads of each dataset one by one."""
    rows, want = collections.defaultdict(lambda: collections.defaultdict(list)), set()
    for dataset, load_no, j in loads:
        rows[dataset][load_no].append(parse(j))
    for dataset, by_load in rows.items():
        types = list(about[dataset][2])
        for load_no in sorted(by_load):
            for pos, t in enumerate(types):
                values = [r[pos] for r in by_load[load_no] if isinstance(r, list) and pos < len(r) and r[pos] is not None]
                bad = sum(not fits(x, t) for x in values)
                if bad:
                    types[pos] = "number" if t in ("integer", "year") and all(isinstance(x, Decimal) for x in values) else "string"
                want.add((dataset, load_no, pos, t, types[pos], bad))
    return want


def test_types_of_given_loads(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    want = walk([tuple(r) for r in t.dataset_loads.select("dataset_id", "load_no", "j").collect()], described(t))
    got = changes.schema_evolution(spark, t.folder).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want) and any(r["n_misfits"] for r in got)


def test_types_only_widen(spark):
    # made-up loads: an integer field that turns into a number, then into text, then holds integers again
    info = json.dumps({"schema": {"fields": [{"name": "a", "type": "integer"}, {"name": "b", "type": "boolean"}, {"name": "c"}]}})
    datasets = spark.createDataFrame([(1, "x", "y", "tab-1apr", info)],
                                     "dataset_id long, namespace string, name string, jtd string, info string")
    texts = {1: ["[1, true, 1]", "[12.0, null]"], 2: ["[1.5, true]", "not JSON"], 4: ["[2.5, 1]", "[1e3]"], 5: [None],
             7: ['["x", true]', "[2.5]"], 9: ["[3, false]"]}
    loads = [(1, n, j) for n, rows in texts.items() for j in rows]
    got = evolve_types(spark.createDataFrame(loads, "dataset_id long, load_no long, j string"), datasets)
    assert set(map(tuple, got.collect())) == walk(loads, {1: (None, None, ["integer", "boolean", "string"], None)})
    assert [r["type_after"] for r in got.where(F.col("pos") == 0).orderBy("load_no").collect()] == [
        "integer", "number", "number", "number", "string", "string"]
