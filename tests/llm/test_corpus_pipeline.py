"""Made-up documents on their way through all stages of the pipeline."""

import os

import numpy as np
import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = np.random.default_rng(2)
    # Two made-up languages; every text and the address are made up as well.
    words = {
        lang: ["".join(rng.choice(list(letters), 6)) for _ in range(400)]
        for lang, letters in (("a", "abcdefg"), ("b", "mnopqrs"))
    }
    texts = [(" ".join(rng.choice(words[lang], 80)), lang) for lang in "ab" * 30]
    texts[4] = (texts[4][0] + " write to jo@mail.example.com", "a")
    texts += [(texts[7][0], "b"), (texts[8][0] + " more", "a"), ("12 34 " * 30, None), (None, "a"), ("", None)]
    rows = [(i, t, lang, "src", None if t is None else len(t)) for i, (t, lang) in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], COLUMNS).write.parquet(f"{path}/none/documents.parquet")
    return path


def test_stages_take_effect(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert set(kept["language"]) == set(range(62))  # no letters: no language
    assert set(kept["near_duplicates"]) == set(range(60))
    clean = kept["personal_data"]
    assert clean[4].text.endswith(" write to <EMAIL>") and clean[4].n_chars == len(clean[4].text)
    assert all(clean[i] == kept["near_duplicates"][i] for i in clean if i != 4)
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert set(packed["doc_id"]) == set(clean)
    assert (packed.groupby("doc_id")["length"].sum() == packed.groupby("doc_id")["doc_tokens"].first()).all()


def test_an_empty_table_gives_no_sequences(spark, folder):
    assert corpus_pipeline.run(spark, f"{folder}/none").count() == 0
