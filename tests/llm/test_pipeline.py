"""The corpus pipeline on a few rows made up for the test, labelled and not."""

import random

import corpus_pipeline

WORDS = "amber basin cedar delta ember fjord grove heron inlet jetty knoll ledge maple north ocean plain quarry ridge stone thorn".split()


def prose(seed, n=60):
    rnd = random.Random(seed)
    return " ".join(rnd.choices(WORDS, k=n))


def run(spark, folder, lang):
    item = prose(50, 30)
    texts = {1: prose(1), 2: prose(1).replace(" ", "  "), 3: prose(3), 4: prose(3) + " end", 5: prose(5) + " " + item,
             6: prose(6), 7: "123 456", 8: None}
    spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}


def test_each_stage_drops_what_it_should(spark, scratch):
    # Of the exact copies 1 and 2 the longer one stays, of the near copies 3 and 4 the first.
    assert run(spark, f"{scratch}/labelled", "en") == {2, 3, 6}


def test_without_labels_every_language_stays(spark, scratch):
    assert run(spark, f"{scratch}/unlabelled", None) == {2, 3, 6, 7, 8}
