"""The corpus pipeline as a whole, on made-up documents with columns that clash with names used inside."""

import random
from collections import Counter

from sentencepiece import SentencePieceProcessor

from cityfeeds.llm.piece_encoding import default_model
from corpus_pipeline import STAGES, run

EXTRA = ["of", "found", "text_id", "text_of", "copies", "copy", "times", "chars", "kept", "stratum", "size", "target"]


def test_documents_pass_all_stages_with_any_columns(spark, tmp_path):
    chance = random.Random(12)
    words = lambda n: " ".join("".join(chance.choice(["ka", "lo", "mi", "ter", "an"]) for _ in range(3)) for _ in range(n))
    texts = [words(60) for _ in range(40)]
    texts[1] = texts[0]
    texts[2] = texts[2] + " write to someone@mail.example.com"
    texts += ["too short", "", None]
    rows = [(k, t, "aa", f"s{k % 2}", *([f"x{k}"] * len(EXTRA))) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in EXTRA))
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    for name, stage in STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder).persist()
        assert docs.schema.names == before.schema.names, name
        got = docs.collect()
        assert all(r[c] == f"x{r.doc_id}" for r in got for c in EXTRA), name
        ids = {r.doc_id for r in got}
        if name == "quality_rules":
            assert ids == set(range(40))
        if name == "near_duplicates":
            assert ids == set(range(40)) - {1} and len(got) == 39
        if name == "personal_data":
            assert next(r.text for r in got if r.doc_id == 2).endswith("write to <email>")
    encoded = run(spark, folder)
    assert encoded.count() == len(got) and {r.doc_id for r in encoded.collect()} <= ids
    library = SentencePieceProcessor(model_file=default_model())
    assert Counter((r.doc_id, tuple(r.ids)) for r in encoded.collect()) == Counter((r.doc_id, tuple(library.encode(r.text))) for r in got)
