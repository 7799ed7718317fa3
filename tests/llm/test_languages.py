"""The sample that language centroids are made of."""

from feedworks.llm import languages


def test_copies_do_not_crowd_the_sample(spark, monkeypatch):
    seen = "the stone in the river was old"
    rows = [("en", seen)] * 3_000 + [("en", f"they walked to garden {chr(97 + i)}{chr(98 + i)}") for i in range(20)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    model = languages.fit_languages(docs, sample=100, centroids=30)
    # A centroid for every different text: no copy was left out, and none was taken twice.
    assert len(model.centroids) == 21
