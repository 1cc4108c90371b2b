"""Secret scanning: candidate strings by pattern, false positives removed by a random forest.

Everything runs as DataFrame expressions and Spark's own forest; no Python reaches the executors.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallypoint.llm.stored import stored

#: A candidate is a whole run of at least 16 key characters.
PATTERN = r"(?<![A-Za-z0-9_/+=-])[A-Za-z0-9_/+=-]{16,}"
#: Characters before a candidate that are looked at, within its line.
BEFORE = 40
#: Words that stand near real credentials.
NEAR = r"(?i)(token|secret|passw|pwd|api.?key|credential|auth|private)[^A-Za-z]*$"
#: Syllable-like letter runs that natural words are made of: consonants, a vowel, and so on.
SYLLABLES = r"(?i)(?:[bcdfghjklmnpqrstvwxyz]{0,3}[aeiouy]{1,2}){2,}[bcdfghjklmnpqrstvwxyz]{0,2}"
#: Labelled findings that the forest is fitted on at most.
TRAINING_ROWS = 20_000
FEATURES = ["length", "transitions", "digits", "upper_case", "coverage", "in_path", "near_word", "quoted", "distinct"]


def candidates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """Every candidate string of every document: the id, ``number`` in the text, ``before``, ``candidate`` and ``path``."""
    # what stands between the candidates: part i comes before candidate i
    between = F.transform(F.split(text_col, PATTERN), lambda part: F.substring_index(F.right(part, F.lit(BEFORE)), "\n", -1))
    found = F.regexp_extract_all(text_col, F.lit(PATTERN), F.lit(0))
    path = F.col(path_col).cast("string") if path_col else F.lit(None).cast("string")
    rows = documents.select(F.col(id_col), path.alias("path"), between.alias("between"), F.posexplode(found).alias("number", "candidate"))
    return rows.select(id_col, "number", F.get("between", "number").alias("before"), "candidate", "path")


def features(findings: DataFrame) -> DataFrame:
    """Findings (before, candidate, path) with the columns of ``FEATURES``; nulls count as empty."""
    text, before = F.coalesce("candidate", F.lit("")), F.coalesce("before", F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))

    def share(pattern: str) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))) / length

    path = F.concat_ws(" ", "path", F.regexp_extract(before, r"(\S*)$", 1))
    columns = {
        "length": F.length(text).cast("double"),
        # places where letters and digits, or lower and upper case, meet
        "transitions": F.regexp_count(text, F.lit(r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])")) / length,
        "digits": share("[0-9]"),
        "upper_case": share("[A-Z]"),
        "coverage": share(SYLLABLES),
        "in_path": F.when(path.rlike(r"[\\/]|\.\w{1,5}$|://") | text.rlike("^/|/.*/"), 1.0).otherwise(0.0),
        "near_word": F.when(before.rlike(NEAR), 1.0).otherwise(0.0),
        "quoted": F.when(before.rlike(r"[=:]\s*[\"']?$"), 1.0).otherwise(0.0),
        "distinct": F.size(F.array_distinct(F.split(text, ""))) / length,
    }
    return findings.withColumns(columns)


def fit_forest(labelled: DataFrame) -> PipelineModel:
    """A random forest fitted on labelled findings (before, candidate, path, label 1 for a secret)."""
    rows = labelled.where("label IS NOT NULL").orderBy(F.xxhash64("candidate", "before"), "label").limit(TRAINING_ROWS)
    gather = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="label", numTrees=40, maxDepth=6, seed=7)
    rows = stored(features(rows).withColumn("label", F.col("label").cast("double")), "labelled-findings")
    return PipelineModel([gather, forest.fit(gather.transform(rows))])


def scan_secrets(documents: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """Every candidate with the forest's ``probability`` that it is a secret, and ``is_secret``.

    One row per candidate of each input row: the id, ``number`` (the candidate's place among those
    of its text), ``candidate``, ``probability`` and ``is_secret``. Null texts have none.
    """
    scored = fit_forest(labelled).transform(features(candidates(documents, id_col, text_col, path_col)))
    chance = F.get(vector_to_array("probability"), F.lit(1))
    return scored.select(id_col, "number", "candidate", chance.alias("chance")).select(
        id_col, "number", "candidate", F.col("chance").alias("probability"), (F.col("chance") >= 0.5).alias("is_secret")
    )
