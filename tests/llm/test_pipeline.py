"""All stages of the corpus pipeline on documents made up for the test."""

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good, bad and toxic documents (toxic ones have made-up words), near copies and leaks of a benchmark item."""
    rnd, out = random.Random(8), tmp_path_factory.mktemp("corpus")

    def prose(n):
        return " ".join(" ".join(f"word{rnd.randrange(3000)}" for _ in range(12)).capitalize() + "." for _ in range(n))

    docs, labels = [], []
    for k in range(400):
        kind = ("good", "bad", "toxic", "good")[k % 4]
        text = prose(10)
        if kind == "bad":
            text = "!!! BUY $$$ | " * 60 + text[:40].upper()
        if kind == "toxic":
            text = text.replace(".", " grumblefish snarkwit.")
        docs.append((k, text))
        labels.append((k, int(kind != "bad"), int(kind == "toxic")))
    item = " ".join(f"leak{i}" for i in range(14))
    docs += [(1000, docs[0][1]), (1001, docs[0][1] + " end"), (1002, f"{prose(5)} {item}. {prose(5)}"), (1003, None), (1004, "")]
    spark.createDataFrame([(i, t, "en", "s", 1) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return str(out)


def test_each_stage_takes_out_its_own_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = [{r.doc_id for r in docs.collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        left.append({r.doc_id for r in docs.collect()})
    everything, good, civil, distinct, unseen = left
    assert not {k for k in good if k < 400 and k % 4 == 1} and {k for k in range(400) if k % 4 != 1} <= good
    assert not {k for k in civil if k < 400 and k % 4 == 2} and {k for k in range(400) if k % 4 in (0, 3)} <= civil
    assert civil - distinct == {1000, 1001} and distinct - unseen == {1002}


def test_the_whole_run_packs_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert {k for k in range(400) if k % 4 in (0, 3)} <= ids and not ids & {1000, 1001, 1002} and len(ids) < 210
