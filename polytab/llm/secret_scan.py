"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

A candidate is a long run of token characters with a digit in it, or whatever stands after an assignment or a telling
name, however short. The forest sees its length, how often its characters change kind, how much of it dictionary words
cover, the path it was found under and the words around it. It is trained on findings that people have labelled.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polytab.llm.text import stored, words_of

MIN_CHARS, MIN_TOLD_CHARS = 16, 4
LONG = rf"[A-Za-z0-9+/_=\-]{{{MIN_CHARS},}}"
#: Parts of a word that can be a secret of their own.
RUN = rf"""[^\s"'`,;:=@<>()\[\]|]{{{MIN_TOLD_CHARS},}}=*"""
#: What ends right before a secret: an assignment, or a name that tells of one.
TOLD = r"""(?i)(?:[=:]|(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|auth|credentials?|bearer|senha|clave))["'`]*$"""
#: An assignment within a word, as in compact JSON or a URL with a password.
ASSIGNED = r"""[=:]["'`]*[^\s"'`=:/]"""
#: Labelled findings that the forest is fitted to, at most.
SAMPLE_ROWS = 20_000
WORDS_BEFORE, WORDS_AFTER = 3, 2
#: Words around a candidate that count as clues, from the nearest on.
CLUES_BEFORE, CLUES_AFTER = 2, 1
#: The forest learns from the most frequent clues, if so many findings have them.
MAX_CLUES, MIN_CLUE_ROWS = 1000, 10
MEASURES = ["length", "changes", "digits", "covered"]


def _is_long(run: Column) -> Column:
    return run.rlike(LONG) & run.rlike("[0-9]")


def find_candidates(docs: DataFrame, id_col: str, text_col: str, path_col: str) -> DataFrame:
    """``id, path, word_no, run_no, candidate, before, after``, one row per candidate.

    ``word_no`` counts words from 0, and ``run_no`` the candidates of one word. ``before`` and ``after`` are the
    text around the candidate.
    """
    def may_hold(word, i):
        return _is_long(word) | word.rlike(ASSIGNED) | F.coalesce(F.get("words", i - 1).rlike(TOLD), F.lit(False))

    found = (docs.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), words_of(F.col(text_col)).alias("words"))
             .withColumn("word_no", F.explode(F.array_compact(F.transform("words", lambda w, i: F.when(may_hold(w, i), i)))))
             .select("id", "path", "word_no", F.get("words", F.col("word_no")).alias("word"),
                     *[F.array_join(F.slice("words", start, size), " ").alias(name) for name, start, size in (
                         ("earlier", F.greatest(F.col("word_no") - WORDS_BEFORE, F.lit(0)) + 1, F.least("word_no", F.lit(WORDS_BEFORE))),
                         ("later", F.col("word_no") + 2, F.lit(WORDS_AFTER)))]))

    def start(run):
        return F.substring(F.col("word"), F.lit(1), F.call_function("locate", run, F.col("word")) - 1)

    def is_told(run):
        return F.when(start(run).rlike("""^["'`(]*$"""), F.concat("earlier", start(run))).otherwise(start(run)).rlike(TOLD)

    runs = F.filter(F.regexp_extract_all("word", F.lit(RUN), F.lit(0)), lambda run: _is_long(run) | is_told(run))
    found = found.select("*", F.posexplode(runs).alias("run_no", "candidate")).withColumn("start", start(F.col("candidate")))
    end = F.substring(F.col("word"), F.length("start") + F.length("candidate") + 1, F.length("word"))
    return found.select("id", "path", "word_no", "run_no", "candidate", F.concat_ws(" ", "earlier", "start").alias("before"),
                        F.concat_ws(" ", end, "later").alias("after"))


def _clues(text: Column, name: str, backwards: bool, size: int) -> Column:
    """The nearest words, and the sign next to the candidate."""
    found = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))
    nearest = F.slice(F.reverse(found) if backwards else found, 1, size)
    sign = F.regexp_extract(text, r"([^\p{L}\s])\s*$" if backwards else r"^\s*([^\p{L}\s])", 1)
    return F.concat(F.transform(nearest, lambda clue, i: F.concat(F.lit(name), i.cast("string"), F.lit(":"), clue)),
                    F.array(F.concat(F.lit(f"{name}:"), sign)))


def _measured(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the forest's inputs. ``dictionary`` has ``word``; its words count from three letters on."""
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(
        "candidate", "[a-z]+", "~"), "[A-Z]+", "^"), "[0-9]+", "#"), r"[^~^#]+", "!")
    parts = F.array_distinct(F.regexp_extract_all(F.lower("candidate"), F.lit("([a-z]{3,})")))
    listed = dictionary.select(F.lower("word").alias("part")).where(F.length("part") >= 3).distinct()
    known = (found.select("candidate", F.explode(parts).alias("part")).distinct().join(listed, "part")
             .groupBy("candidate").agg(F.sum(F.length("part")).alias("known")))
    length = F.length("candidate")
    path = F.transform(F.array_remove(F.split(F.coalesce("path", F.lit("")), r"[/\\.]+"), ""),
                       lambda p: F.concat(F.lit("path:"), F.lower(p)))
    return (found.join(known, "candidate", "left")
            .withColumn("length", length.cast("double"))
            .withColumn("changes", (F.length(kinds) - 1) / length)
            .withColumn("digits", F.length(F.regexp_replace("candidate", "[^0-9]", "")) / length)
            .withColumn("covered", F.coalesce(F.col("known") / length, F.lit(0.0)))
            .withColumn("clues", F.concat(_clues(F.col("before"), "before", True, CLUES_BEFORE),
                                          _clues(F.col("after"), "after", False, CLUES_AFTER), path)))


def train(findings: DataFrame, dictionary: DataFrame, text_col: str = "text", candidate_col: str = "candidate",
          path_col: str = "path", label_col: str = "is_secret") -> PipelineModel:
    """Forest fitted to up to ``SAMPLE_ROWS`` labelled findings: a candidate and the text that it stands in.

    Findings without a label are left out.
    """
    text, candidate = F.col("text"), F.col("candidate")
    chosen = (findings.select(F.col(text_col).alias("text"), F.col(candidate_col).alias("candidate"), F.col(path_col).alias("path"),
                              F.col(label_col).cast("double").alias("label"))
              .where("label IS NOT NULL AND candidate != ''").orderBy(F.xxhash64("text", "candidate"), "text").limit(SAMPLE_ROWS))
    place = F.call_function("locate", candidate, text)
    rows = (chosen.withColumn("before", F.substring(text, F.lit(1), place - 1))
            .withColumn("after", F.substring(text, place + F.length(candidate), F.length(text))))
    return Pipeline(stages=[
        CountVectorizer(inputCol="clues", outputCol="clue_vector", vocabSize=MAX_CLUES, minDF=MIN_CLUE_ROWS, binary=True),
        VectorAssembler(inputCols=[*MEASURES, "clue_vector"], outputCol="features"),
        RandomForestClassifier(numTrees=60, maxDepth=14, featureSubsetStrategy="0.3", seed=7, labelCol="label"),
    ]).fit(stored(_measured(rows, dictionary).select(*MEASURES, "clues", "label"), "secret-findings"))


def scan_secrets(docs: DataFrame, model: PipelineModel, dictionary: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", path_col: str = "source") -> DataFrame:
    """``id_col, word_no, run_no, candidate, score, is_secret`` for every candidate in every text.

    ``score`` is the forest's probability that the candidate is a secret, and ``is_secret`` tells whether it is at
    least one half. False positives stay in the result, so that they can be reviewed. Null and empty texts have no
    candidates; repeated rows give repeated results.
    """
    found = stored(find_candidates(docs, id_col, text_col, path_col), "secret-candidates")
    measured = _measured(found, dictionary)
    score = vector_to_array("probability")[1]
    return (model.transform(measured).select(F.col("id").alias(id_col), "word_no", "run_no", "candidate",
                                              score.alias("score"))
            .withColumn("is_secret", F.col("score") >= 0.5))
