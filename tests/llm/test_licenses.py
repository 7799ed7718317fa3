"""License notices in wordings and with licenses that the classifier has not learnt."""

from pyspark.sql import functions as F

from feedworks.llm import licenses
from feedworks.sources import tables

WORDINGS = (
    "The code is made available under the terms of {}.",
    "This package comes with the {}.",
    "Published under {}, see LICENSE.txt",
)


def test_unseen_wordings_and_licenses(spark, small_dir):
    made = licenses.notices(spark, WORDINGS, licenses.UNSEEN_NAMES).withColumn("doc_id", F.monotonically_increasing_id()).collect()
    plain = [(-1, "The stone in the river was old."), (-2, None), (-3, ""), (-4, "He lost his driving license.")]
    docs = spark.createDataFrame([(r.doc_id, r.passage) for r in made] + plain, "doc_id long, text string")
    prose = tables.load(spark, small_dir, "documents").select((-5 - F.col("doc_id")).alias("doc_id"), "text")
    docs = docs.union(prose.where(~F.lower("text").rlike(licenses.LICENSE_WORDS)))
    found = {r.doc_id: r.license for r in licenses.license_report(docs).collect()}
    names = [*licenses.FAMILIES, licenses.UNKNOWN]
    assert not [i for i in found if i < 0]
    named = [r for r in made if r.label < licenses.OTHER]
    missed = [r.passage for r in named if found.get(r.doc_id) != names[int(r.label)]]
    assert len(missed) <= 0.05 * len(named), missed
    # Whatever is found of a license is named right, others as unknown.
    assert all(found[r.doc_id] == names[int(r.label)] for r in made if r.doc_id in found)


def test_no_documents(spark):
    assert licenses.license_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
