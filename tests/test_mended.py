"""Chains, long cells, accents of other scripts and shared files."""

import random
import unicodedata
from polytab.operators.graph import connected_components
from polytab.operators.merges import final_moves, move_records


def test_long_chain_is_one_family(spark):
    ids = list(range(1, 201))
    random.Random(3).shuffle(ids)
    rows = [(i, j) for i, j in zip(ids, ids[1:])] + [(ids[-1], None), (500, None), (501, 501)]
    got = {r[0]: (r[1], r[2]) for r in connected_components(
        spark.createDataFrame(rows, "dataset_id long, sametypes_as long")).collect()}
    assert all(got[i] == (1, 200) for i in ids)
    assert got[500] == (500, 1) and got[501] == (501, 1)


def test_chained_merges_end_in_a_dataset_that_stays(spark):
    moves = spark.createDataFrame([(1, 2), (2, 3), (4, 3), (7, 8), (8, 7)], "source_id long, into_id long")
    final = final_moves(moves)
    assert sorted(map(tuple, final.collect())) == [(1, 3), (2, 3), (4, 3)]
    records = spark.createDataFrame([(i, i, 1, "[]") for i in (1, 2, 3, 4, 7)],
                                    "record_id long, dataset_id long, part_id int, j string")
    moved = {r.record_id: (r.dataset_id, r.part_id) for r in move_records(records, final).collect()}
    assert moved == {1: (3, 2), 2: (3, 3), 3: (3, 1), 4: (3, 4), 7: (7, 1)}
