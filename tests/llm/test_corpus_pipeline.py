"""Each stage on made-up documents with null ids, repeated rows, and columns named like results."""

import pytest

import corpus_pipeline

CLASHING = ["lang_pred", "score", "n_words", "n_removed", "n_hit", "items", "matches", "row", "doc", "others", "id", "size", "source_size", "target", "taken"]
RESULTS = {"size", "source_size", "target", "taken"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([("a", "none of the documents holds this")], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_keeps_rows_and_columns(spark, folder, tmp_path, name, stage):
    text = lambda k: "\n".join(f"{word}{chr(97 + k)}" for word in ("some", "words", "of", "its", "own"))
    ids = [None, None, 3, 4, 4, 4]
    texts = [text(0), text(1), text(2), text(3), text(3), text(3)]
    rows = [(i, x, "en", "s", len(x), *["mine"] * len(CLASHING)) for i, x in zip(ids, texts, strict=True)]
    columns = ["doc_id long", "text string", "lang string", "source string", "n_chars long", *(f"{c} string" for c in CLASHING)]
    docs = spark.createDataFrame(rows, ", ".join(columns))
    stage(spark, docs, folder).write.parquet(f"{tmp_path}/out")
    out = spark.read.parquet(f"{tmp_path}/out")
    kept = rows[:4] if name == "near duplicates" else rows
    assert sorted(r.text for r in out.collect()) == sorted(r[1] for r in kept)
    assert sorted(str(r.doc_id) for r in out.collect()) == sorted(str(r[0]) for r in kept)
    given = set(CLASHING) - (RESULTS if name == "source mix" else set())
    assert all(r[c] == "mine" for r in out.collect() for c in given) and set(out.columns) == set(docs.columns)
