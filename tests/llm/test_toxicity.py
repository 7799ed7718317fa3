"""Words in disguise and short words in toxicity scores."""

from feedworks.llm import toxicity


def test_capitals_and_wide_letters_that_look_latin_are_folded():
    # Made up for the test: Cyrillic and Greek capitals, and full-width letters, inside Latin words.
    disguised = "\u0422RASH \u041cORON \u041c\u039fRO\u039d \uff29\uff44\uff49\uff4f\uff54 \u0442rash"
    assert toxicity.fold(disguised).split() == ["trash", "moron", "moron", "idiot", "trash"]


def test_short_words_count_only_as_whole_words(spark):
    texts = ["river stone garden walked " * 5 + ("zug" if i % 4 == 0 else "zugspitze") for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    new = spark.createDataFrame([(1, "river zug stone"), (2, "river zugspitze stone")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(new, model).collect()}
    assert scores[1] > 0.5 > scores[2]
