"""Jobs compared with the SQL that states their result, over the raw tables."""

import pytest

from polytab.plans import catalog, columns, joins

CASES = [
    (joins.join_datasets, joins.JOIN_DATASETS_SQL),
    (columns.truncate_text, columns.TRUNCATE_TEXT_SQL),
    (columns.array_tail, columns.ARRAY_TAIL_SQL),
    (catalog.drop_dataset, catalog.DROP_DATASET_SQL),
    (catalog.records_dedupe_latest, catalog.RECORDS_DEDUPE_LATEST_SQL),
    (catalog.storage_by_namespace, catalog.STORAGE_BY_NAMESPACE_SQL),
]


def _norm(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, duck, job, sql):
    got = sorted((_norm(r) for r in job(spark, f"{data_dir}/odd").collect()), key=str)
    want = sorted((_norm(r) for r in duck("odd").sql(sql).fetchall()), key=str)
    assert got == want
