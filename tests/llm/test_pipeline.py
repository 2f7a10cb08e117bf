"""Every stage of the corpus pipeline on odd rows made up for these tests."""

import random

import pytest

import corpus_pipeline

#: Extra columns with names that stages use for their own columns.
CLASHING = ["n_words", "rate", "copies", "cell", "domains", "shard", "component_id", "kept", "a", "key"]
COLUMNS = "doc_id long, text string, " + ", ".join(f"{name} string" for name in CLASHING)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    draw = random.Random(6)
    words = [f"{a}{i}" for a in "abcdef" for i in range(300)]
    texts = [" ".join(draw.choices(words, k=90)) for _ in range(60)]
    bad = [" ".join(f"{w}###" for w in draw.choices(words, k=90)) for _ in range(30)]
    item = " ".join(draw.choices(words, k=30))
    rows = list(enumerate([*texts, *bad, texts[0], f"{texts[1]} {item}", None, "", "word", "long " * 200_000]))
    rows += [(2, texts[2]), (None, texts[3]), (None, None), (4, texts[5] + " more")]
    docs = spark.createDataFrame([(i, text, *CLASHING[:-1], None) for i, text in rows], COLUMNS)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(90)] + [(None, None, None), (3, 1, None)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (None, "short")], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def test_stages_take_odd_rows_and_keep_columns(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        got = stage(spark, docs, root)
        rows = got.collect()
        if stage is not corpus_pipeline.STAGES[-1][1]:
            assert got.columns == docs.columns
            assert all(tuple(r)[2:] == (*CLASHING[:-1], None) for r in rows)
        assert stage(spark, docs.limit(0), root).count() == 0


def test_pipeline_keeps_good_text_once(spark, root):
    kept = [r.doc_id for r in corpus_pipeline.run(spark, root).collect()]
    assert not {*range(60, 91), 91} & set(kept)
    assert len(set(range(60)) & set(kept)) >= 57 and kept.count(2) == 1
