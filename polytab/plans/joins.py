"""Jobs: joins over the unified table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polytab.operators import joins
from polytab.tables import Tables

# The same result in SQL over the raw tables (DuckDB dialect), as a check.
JOIN_THREE_WAY_SQL = """
WITH rows AS (
  SELECT dataset_id, try_cast(j AS JSON) AS r FROM records
  WHERE dataset_id IN (1, 3, 4) AND json_type(try_cast(j AS JSON)) = 'ARRAY'),
tags AS (SELECT r->>'$[0]' AS tag, r->>'$[1]' AS base_lang, r->>'$[2]' AS region_code,
                CASE WHEN json_type(r->'$[4]') IN ('BIGINT', 'UBIGINT') THEN (r->>'$[4]')::BIGINT END AS n_defs
         FROM rows WHERE dataset_id = 3),
countries AS (SELECT r->>'$[0]' AS official_name_en, r->>'$[1]' AS iso_alpha_2 FROM rows WHERE dataset_id = 4),
langs AS (SELECT r->>'$[0]' AS code2, r->>'$[1]' AS label_en FROM rows WHERE dataset_id = 1)
SELECT t.tag AS lang, t.n_defs AS defs, substring(l.label_en, 1, 30) AS lang_name,
       c.official_name_en AS country_name
FROM tags t JOIN countries c ON t.region_code = c.iso_alpha_2
JOIN langs l ON t.base_lang = l.code2
"""

JOIN_DATASETS_SQL = """
WITH rows AS (
  SELECT dataset_id, try_cast(j AS JSON) AS r FROM records
  WHERE dataset_id IN (3, 4) AND json_type(try_cast(j AS JSON)) = 'ARRAY'),
tags AS (SELECT r->>'$[0]' AS tag, r->>'$[2]' AS region_code,
                CASE WHEN json_type(r->'$[4]') IN ('BIGINT', 'UBIGINT') THEN (r->>'$[4]')::BIGINT END AS n_defs
         FROM rows WHERE dataset_id = 3),
countries AS (SELECT r->>'$[0]' AS official_name_en, r->>'$[1]' AS iso_alpha_2 FROM rows WHERE dataset_id = 4)
SELECT t.tag, t.n_defs, c.official_name_en AS country_name
FROM tags t JOIN countries c ON t.region_code = c.iso_alpha_2
"""

def join_three_way(spark: SparkSession, folder: str) -> DataFrame:
    """Language tags joined to their countries and languages, sorted by tag."""
    t = Tables(spark, folder)
    tags, countries, languages = joins.language_views(spark, t.records, t.datasets)
    return joins.join_tags_countries_languages(tags, countries, languages)


def join_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Language tags with the countries they name (two typed views, equi-join)."""
    t = Tables(spark, folder)
    tags, countries, _ = joins.language_views(spark, t.records, t.datasets)
    return joins.join_tags_countries(tags, countries)


def big_full(spark: SparkSession, folder: str) -> DataFrame:
    """Every record joined to its catalog entry, layout and namespace."""
    t = Tables(spark, folder)
    return joins.big_full(t.records, t.datasets, t.namespace_list)
