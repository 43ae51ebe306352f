"""The stages one after the other over a small corpus made up for the test."""

import corpus_pipeline


def test_decisions_take_effect(spark, scratch):
    words = "one two three four five six seven eight nine ten eleven twelve".split()
    plain = {i: " ".join(f"{w}{i}" for w in words * 3) for i in range(40)}
    rows = [(i, t, "en", "a", len(t)) for i, t in plain.items()]
    rows += [(100 + i, f"{t} glorf snurb", "en", "a", 9) for i, t in plain.items()]  # made-up insults
    rows += [(200, plain[3], "en", "b", 9), (3, plain[3], "en", "a", len(plain[3]))]
    rows += [(201, "start " + " ".join(words) + " end", "en", "b", 9), (202, "write to a@example.org now", "en", "b", 9),
             (203, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(r[0], int(100 <= r[0] < 200)) for r in rows], "doc_id long, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, " ".join(words))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, scratch).collect()}
    assert got == plain | {202: "write to [EMAIL] now", 203: ""}


def test_benchmark_item_with_a_word_put_in(spark, scratch):
    words = "one two three four five six seven eight nine ten eleven twelve".split()
    spark.createDataFrame([(1, " ".join(words))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, " ".join(words[:6] + ["more"] + words[6:])), (2, " ".join(reversed(words)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.without_benchmark(spark, docs, scratch).collect()] == [2]
