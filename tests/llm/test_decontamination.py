"""Large benchmarks are searched one block at a time."""

from feedworks.llm import decontamination


def test_blocks_are_searched_before_the_next_is_read(spark, monkeypatch):
    steps, build = [], decontamination.BenchmarkSuffixes.__init__

    def built(self, items, window):
        steps.append({item for item, _ in items})
        build(self, items, window)

    collect = type(spark.range(1)).collect

    def collected(df):
        if df.columns == ["item_id", "text"]:
            steps.append("read")
        return collect(df)

    monkeypatch.setattr(decontamination.BenchmarkSuffixes, "__init__", built)
    monkeypatch.setattr(type(spark.range(1)), "collect", collected)
    items = [(f"i{i}", f"stone{i} river garden") for i in range(6)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    docs = spark.createDataFrame([(1, " and ".join(t for _, t in items)), (2, "nothing here"), (3, None)], "doc_id long, text string")
    found = decontamination.find_matches(docs, benchmark, block_bytes=40)
    got = {r.doc_id: (r.found.n_words, {m.item_id for m in r.found.matches}) for r in found.collect()}
    assert got == {1: (23, {item for item, _ in items}), 2: (2, set()), 3: (0, set())}
    assert len(steps) > 2 and all(s == "read" for s in steps[::2]) and "read" not in steps[1::2]
