"""Values of the catalog, packing, checking and export jobs, against plain Python over the folder with odd rows."""

import collections
import csv
import datetime
import glob
import io
import json
import math
import re
from decimal import Decimal

import pytest

from polytab.functions.packed import DATETIME_TEXT
from polytab.plans import catalog, columns, places
from polytab.tables import Tables

MARKS = r'[+/,;:(){}\[\]="]'


class Spelled(str):
    """A JSON number as it is written."""


def parse(text):
    try:
        return json.loads(text, parse_float=Spelled, parse_int=Spelled)
    except (TypeError, ValueError):
        return None


def value(x):
    """Parsed JSON with numbers by value."""
    if isinstance(x, (list, tuple)):
        return tuple(map(value, x))
    if isinstance(x, dict):
        return tuple(sorted((k, value(v)) for k, v in x.items()))
    return ("number", Decimal(x)) if isinstance(x, Spelled) else (type(x).__name__, x)


def term(name):
    name = re.sub(rf"\s*{MARKS}(?:{MARKS}|\s)*|\s+[-–]\s+", " , ", name).strip(" ,")
    return re.sub(r"""[\s;|"]+(?:[.'][\s;|"]+)?""", " ", name).strip(" ").lower()[:320]


def urn_of(namespace, name):
    return f"{namespace.lower()}:{term(name)}" if namespace else term(name)


class Dataset:
    def __init__(self, row):
        self.id, self.layout, self.namespace, self.created = row["dataset_id"], row["jtd"], row["namespace"], row["created"]
        self.urn, self.info = urn_of(row["namespace"], row["name"]), json.loads(row["info"])
        schema = self.info.get("schema") or {}
        self.fields = schema.get("fields") or []
        self.names, self.types = [f["name"] for f in self.fields], [f.get("type") or "string" for f in self.fields]
        key = self.info.get("primaryKey") or schema.get("primaryKey")
        self.key = [key] if isinstance(key, str) else key


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return Tables(spark, f"{data_dir}/odd")


@pytest.fixture(scope="module")
def sets(t):
    return {r["dataset_id"]: Dataset(r) for r in t.datasets.collect()}


@pytest.fixture(scope="module")
def records(t):
    return [(r, parse(r["j"])) for r in t.records.collect()]


@pytest.fixture(scope="module")
def got(spark, t):
    """Rows of a job, as tuples."""
    return lambda job: sorted(map(tuple, job(spark, t.folder).collect()), key=repr)


def same(rows, want):
    want = sorted(map(tuple, want), key=repr)
    assert rows == want and want


def rows_of(sets, records, layout="tab-1apr"):
    return [(r, sets[r["dataset_id"]], row) for r, row in records
            if r["dataset_id"] in sets and sets[r["dataset_id"]].layout == layout and isinstance(row, list)]


def counted_rows(sets, records):
    n = collections.Counter()
    for r, data in records:
        layout = sets[r["dataset_id"]].layout
        n[r["dataset_id"]] += 1 if layout == "tab-1apr" else len(data) if isinstance(data, list) else 0
    return n


def test_catalog(got, sets, records):
    n = counted_rows(sets, records)
    about = {d.id: (d.urn, "/".join(d.key) if d.key else None, d.layout, len(d.fields), n[d.id]) for d in sets.values()}
    same(got(catalog.catalog_summary), [(i, u, sets[i].namespace, *rest) for i, (u, *rest) in about.items()])
    ((text,),) = got(catalog.catalog_summary_json)
    objects = json.loads(text)
    assert [o["urn"].encode() for o in objects] == sorted(o["urn"].encode() for o in objects)
    same(sorted([tuple(o[k] for k in ("id", "urn", "pkey", "jtd", "n_cols", "n_rows", "lang")) for o in objects], key=repr),
         [(i, *row, sets[i].info.get("lang")) for i, row in about.items()])
    fields = [(d.id, d.urn, i, f["name"], f.get("type"), f.get("description")) for d in sets.values() for i, f in enumerate(d.fields)]
    same(got(catalog.catalog_fields), fields)
    docs = {i: json.loads(doc) for i, doc in got(catalog.catalog_fields_json)}
    assert docs == {d.id: {"dataset": {"id": d.id, "urn": d.urn}, "fields": [
        {"field_name": f["name"], "field_type": f.get("type"), "field_desc": f.get("description")} for f in d.fields]} for d in sets.values()}


def as_object(d, row):
    return value({n: x for n, x in zip(d.names, [*row, *[None] * len(d.names)])})


def test_positions(got, records):
    places_rows = [(r["record_id"], row if isinstance(row, list) else None) for r, row in records if r["dataset_id"] == 7]

    def total(row, first, last, kind):
        return None if row is None else sum(kind(x) for x in row[first:last + 1] if x is not None)

    sums = dict(got(columns.slice_sum_float))
    assert sums.keys() == {i for i, _ in places_rows}
    for i, row in places_rows:
        want = total(row, 3, 7, float)
        assert sums[i] is want is None or math.isclose(sums[i], want, rel_tol=1e-12)
    same(got(columns.slice_sum_int), [(i, total(row, 5, 6, int)) for i, row in places_rows])
    same(got(columns.json_array_to_text), [(i, row[9] or None) for i, row in places_rows
                                           if row and len(row) > 9 and isinstance(row[9], list)])


def parsed_bags(t):
    for r in t.term_bags.collect():
        bag = json.loads(r["bag"]) if parse(r["bag"]) is not None else None
        yield r, None if bag is None else {k: v for k, v in bag.items() if v is not None}


def is_day(text):
    try:
        return bool(re.fullmatch(r"\d{4}-\d\d-\d\d", text) and datetime.date.fromisoformat(text))
    except ValueError:
        return False


def fits(x, t):
    text = isinstance(x, str) and not isinstance(x, Spelled)
    return {"integer": isinstance(x, Spelled) and re.fullmatch("-?[0-9]+", x), "number": isinstance(x, Spelled),
            "boolean": isinstance(x, bool), "date": text and is_day(x), "datetime": text and re.match(DATETIME_TEXT, x),
            "array": isinstance(x, list)}.get({"year": "integer"}.get(t, t), True)


def well_formed(d, data):
    if not isinstance(data, list):
        return False
    return len(data) == len(d.fields) if d.layout == "tab-1apr" else bool(data) and all(
        isinstance(x, list if d.layout == "tab-aoa" else dict) for x in data)


def test_addresses_get_the_best_candidate(spark, t, got):
    postal, near = collections.defaultdict(set), collections.defaultdict(dict)
    for r in places.range_lookup(spark, t.folder).collect():
        postal[r["address_id"]] |= {r["locality_id"]} - {None}
    for r in places.fuzzy_match(spark, t.folder).collect():
        near[r["address_id"]][r["locality_id"]] = r["distance"]
    want = []
    for (i,) in t.addresses.select("address_id").collect():
        found, method = (postal[i], "postal") if postal[i] else (near[i].keys(), "name")
        best = min(found, key=lambda x: (near[i].get(x, math.inf), x), default=None)
        want.append((i, best, method if found else "none"))
    same(got(places.address_locality_match), want)


def test_bytes_on_disk(got, sets, records):
    rows = got(catalog.storage_on_disk)
    assert {r[0] for r in rows} >= {r["dataset_id"] for r, _ in records}
