"""The corpus pipeline from raw documents to packed sequences."""

import random
import time
from pathlib import Path

import corpus_pipeline
from rewardflow.llm.storage import Scratch


def test_stages_keep_columns_and_drop_rows(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scratch, columns, before = Scratch(spark, "t"), docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = scratch.save(stage(spark, docs, folder))
        assert docs.columns == columns, name
        assert docs.count() < before, name
        before = docs.count()
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == before


def test_near_copies_go_and_leave_no_scraps(spark, data_root):
    """Copies of whole documents with one word in a hundred changed, made up for the test."""
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").filter("length(text) > 1500 and doc_id < 400")
    rnd, rows = random.Random(8), docs.collect()
    copies = []
    for row in rnd.sample(rows, 40):
        words = row["text"].split(" ")
        for k in rnd.sample(range(len(words)), len(words) // 100 + 1):
            words[k] = "altered"
        copies.append({**row.asDict(), "doc_id": 10_000 + row["doc_id"], "text": " ".join(words)})
    before = docs.union(spark.createDataFrame(copies, docs.schema))
    scratch = Scratch(spark, "t")
    lines = scratch.save(corpus_pipeline.drop_shared_lines(spark, before, ""))
    kept = {r["doc_id"] for r in corpus_pipeline.keep_one_of_each_group(spark, lines, "").collect()}
    alone = {r["doc_id"] for r in corpus_pipeline.keep_one_of_each_group(spark, scratch.save(corpus_pipeline.drop_shared_lines(spark, docs, "")), "").collect()}
    assert len([k for k in kept if k >= 10_000]) <= 4
    assert len(alone - kept) <= 1  # the copies don't take their originals with them


def test_written_tables_leave_no_shuffle_files(spark):
    def files():
        return {p for p in Path(spark.sparkContext._temp_dir).parents[1].glob("blockmgr-*/*/shuffle_*.data")}

    before = files()
    kept = spark.range(1000).repartition(5, "id")
    assert kept.count() == 1000 and files() - before  # a plain job leaves them
    before = files()
    saved = Scratch(spark, "t").save(spark.range(1000).repartition(7, "id"))
    until = time.monotonic() + 20
    while files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not files() - before
    assert saved.count() == 1000


def test_equal_texts_lose_the_same_lines(spark):
    """Rows may share a ``doc_id``. All lines are made up for the test."""
    shared = "the harbour office opens at nine and closes before the evening ferry"
    own = [" ".join(f"{w}{k}x" for w in "abcdefghijklmnopqrstuvwxyz") for k in "mnop"]
    both = f"{own[1]}\n{shared}"
    rows = [(1, f"{own[0]}\n{shared}"), (2, both), (5, both), (5, both), (5, own[2]), (6, own[3]), (7, own[3]), (None, both), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted(map(tuple, corpus_pipeline.drop_shared_lines(spark, docs, "").collect()), key=str)
    left = [(1, rows[0][1]), (2, own[1]), (5, own[1]), (5, own[1]), (5, own[2]), *rows[5:]]
    assert got == sorted(left, key=str)


def test_run_over_an_empty_table(spark, data_root, workdir):
    spark.read.parquet(f"{data_root}/odd/documents.parquet").filter("doc_id < 0").write.parquet(f"{workdir}/documents.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0


def test_texts_in_no_learned_language_go(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    rnd = random.Random(5)
    # Made up for the test: sentences in languages that no document has, and random letters.
    strange = [
        "Вчера вечером мы долго гуляли по набережной и говорили о том, как быстро меняется город.",
        "Wczoraj wieczorem długo spacerowaliśmy nad rzeką i rozmawialiśmy o tym, jak zmienia się miasto.",
        "Eilen illalla kävelimme pitkään joen rannalla ja puhuimme siitä, kuinka nopeasti kaupunki muuttuu.",
        "昨天晚上我们在河边散步了很久,谈论城市变化得有多快。",
        *("".join(rnd.choices(letters, k=60)) for letters in ("abcdefghijklmnopqrstuvwxyz ", "абвгдежзиклмнопрсту ", "αβγδεζηθικλμνξοπρστυ ") for _ in range(50)),
    ]
    english = docs.filter("lang = 'en' and length(text) > 1000").first()["text"][:1000]
    added = [*strange, english + strange[0] * 5]  # the last is mostly in a learned language
    more = spark.createDataFrame([(-1 - k, text, None) for k, text in enumerate(added)], docs.schema)
    kept = [r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs.union(more), "").select("doc_id").collect()]
    assert [k for k in kept if k < 0] == [-len(added)]
    assert len(kept) - 1 >= 0.99 * docs.filter(r"text rlike '\\p{L}'").count()


def test_without_labels_all_documents_with_letters_stay(spark, documents):
    docs = documents(["some text", "日本語。", "12 + 3", "", None]).selectExpr("doc_id", "text", "cast(null as string) as lang")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 1]
