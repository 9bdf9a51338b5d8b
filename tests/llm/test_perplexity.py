"""The Kneser-Ney model, and what it tells apart."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from recordclean.llm.jobs import trusted_text_perplexity
from recordclean.llm.perplexity import judge_perplexity, kneser_ney


def test_probabilities_sum_to_one():
    counts = np.random.default_rng(1).poisson(0.4, (9, 9, 9))
    counts[2, 3] = 0
    model = kneser_ney(counts)
    assert np.allclose(model.sum(axis=-1), 1) and (model > 0).all()


def test_scores_match_the_plain_model(spark):
    # Each text stands twice, so every pair is in the model.
    random = np.random.default_rng(2)
    lines = [random.zipf(1.5, size) % 12 for size in random.integers(1, 30, 40)]
    docs = spark.createDataFrame([(i, " ".join(f"w{w}" for w in lines[i // 2]), "en") for i in range(80)], "doc_id long, text string, lang string")
    symbols = {w: i + 1 for i, w in enumerate(np.unique(np.concatenate(lines)).tolist())}
    rows = [[0, *(symbols[w] for w in line.tolist()), 0] for line in lines]
    counts = np.zeros((len(symbols) + 1,) * 2, int)
    for row in rows:
        np.add.at(counts, (row[:-1], row[1:]), 2)
    model = kneser_ney(counts)
    wanted = [np.exp(-np.log(model[row[:-1], row[1:]]).mean()) for row in rows]
    for common in (30, 1000):
        found = {r.doc_id: r.perplexity for r in judge_perplexity(docs, docs, common=common).collect()}
        assert np.allclose([found[2 * i] for i in range(40)], wanted, rtol=1e-5), common


def test_word_order_counts_in_every_script(spark):
    # Sentences made up for the test.
    clean = ["η γάτα κάθεται στο χαλί και κοιτάζει τη βροχή", "猫坐在垫子上看着外面的雨", "the cat sits on the mat and watches the rain"]
    mixed = [" ".join(reversed(clean[0].split())), clean[1][::-1], " ".join(reversed(clean[2].split()))]
    docs = spark.createDataFrame([*((i, clean[i % 3], "xx") for i in range(9)), *((10 + i, text, "xx") for i, text in enumerate(mixed))], "doc_id long, text string, lang string")
    found = {r.doc_id: r.perplexity for r in judge_perplexity(docs, docs.filter("doc_id < 9")).collect()}
    assert all(found[10 + i] > found[i] for i in range(3)), found


def test_labelled_junk_is_found(spark, data_root):
    # Documents labelled as junk take no part in the training.
    folder = f"{data_root}/sf0.1"
    judged = trusted_text_perplexity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    share = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.97 and share[0] < 0.5, share


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "plain words here", "en"), (2, None, "en"), (3, "", None), (None, "x", "xx"), (1, "plain words here", "en"), (4, "数字" * 4000, None)], "doc_id long, text string, lang string")
    rows = judge_perplexity(docs, docs.filter("doc_id = 1")).collect()
    assert len(rows) == 6 and sum(r.perplexity is None for r in rows) == 2 and sum(r.kept for r in rows) == 2
    assert judge_perplexity(docs.limit(0), docs).count() == 0
