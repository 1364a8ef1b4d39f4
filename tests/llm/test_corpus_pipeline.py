"""All stages of the corpus pipeline in sequence, on texts made up here."""

import random

import corpus_pipeline
from roadlens.llm import byte_bpe
from roadlens.llm.queries import ranks_file

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, toxicity string, _no_text string"


def sentence(draw, words, n):
    return " ".join(draw.choice(words) for _ in range(n))


def test_stages_follow_each_other(spark, tmp_path):
    draw = random.Random(4)
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randrange(3, 8))) for _ in range(900)]
    texts, labels = {}, {}
    for i in range(400):  # "grumbold" stands for an insult
        insulting = i % 8 == 0
        texts[i] = sentence(draw, words, 60) + (" grumbold you are a grumbold" if insulting else "")
        labels[i] = int(insulting)
    copies = {1000 + i: texts[1] + f" end{i}" for i in range(30)}
    passage = sentence(draw, words, 70)
    shared = {2000 + i: f"{sentence(draw, words, 80)} {passage} {sentence(draw, words, 80)}" for i in range(5)}
    odd = {3000: None, 3001: None, 3002: "", 3003: " \n\t", 3004: "漢字 \x00 <|endoftext|>", 3005: sentence(draw, words, 30_000)}
    texts |= copies | shared | odd
    rows = [(k, t, None, None if k % 9 == 0 else f"s{k % 4}", len(t or ""), "clash", "clash") for k, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(labels.items()), "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    clean, single, cut, mix, encoded = left
    assert clean == {k for k in texts if not labels.get(k)}
    assert clean - single == set(copies)
    assert cut == single and mix <= cut and encoded == mix
    kept = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tmp_path}/repeated_text").collect()}
    assert all(passage not in kept[k] for k in shared) and kept[3000] is None and kept[3005] == texts[3005]
    encoder = byte_bpe.Encoder(byte_bpe.read_vocabulary(ranks_file()))
    for r in docs.collect():
        assert len(r["ids"]) == r["n_tokens"]
        assert encoder.decode(",".join(map(str, r["ids"]))).decode() == (kept[r["doc_id"]] or "")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()


def test_without_documents(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
