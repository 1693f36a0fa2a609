"""Quality and language-model scores against plain versions, and the odd tables that every corpus operator must take."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sentinela.llm.language_model import WindowNetwork, score_documents
from sentinela.llm.quality_classifier import COUNTED, score_quality
from sentinela.llm.token_files import with_checksums, write_tokens

SCHEMA = "doc_id long, text string"


def made_up(seed, n, junk):
    rng = np.random.default_rng(seed)
    words = ["river", "The", "of,", "stone", "wald", "é", "7", "light.", "on\n"] if not junk else ["BUY", "now!!", "$$$", "buy", "99|", "#a", "now!!"]
    return " ".join(words[i] for i in rng.integers(0, len(words), n))


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    if not words:
        return [0.0] * (6 + len(COUNTED))
    size, n = [len(w.encode()) for w in words], len(words)
    after = sum(a == b for a, b in zip(words, words[1:]))
    share = lambda x: np.sqrt(x / n)
    counted = [np.sqrt(sum(text.count(c) for c in chars) / sum(size)) for chars in COUNTED.values()]
    return [np.log1p(n), np.log1p(np.mean(size)), np.log1p(np.var(size)), share(text.count("\n")), share(after), share(len(set(words))), *counted]


def test_quality_scores_equal_plain_densities(spark):
    """The discriminant written out with determinants and inverses; a fifth of the rows teaches nothing."""
    rows = [(i, made_up(i, 20 + i % 50, i % 3 == 0), int(i % 3 > 0)) for i in range(150)] + [(900, None, 1), (901, " \n", 0), (902, "x" * 3_000_000, 1)]
    docs = spark.createDataFrame(rows, SCHEMA + ", quality int")
    got = {r.doc_id: r.score for r in score_quality(docs.drop("quality"), docs.drop("text"), F.col("doc_id") % 5 != 0, shrinkage=0.02).collect()}
    x, y = np.array([plain_statistics(t) for _, t, _ in rows]), np.array([q for *_, q in rows])
    learnt, log = np.array([i % 5 != 0 for i, *_ in rows]), []
    for label in (0, 1):
        own = x[learnt & (y == label)]
        cov = np.cov(own.T, bias=True)
        cov = 0.98 * cov + 0.02 * (np.trace(cov) / len(cov) + 1e-9) * np.eye(len(cov))
        apart = x - own.mean(0)
        log.append(np.log(len(own) / learnt.sum()) - 0.5 * np.linalg.slogdet(cov)[1] - 0.5 * np.einsum("ij,jk,ik->i", apart, np.linalg.inv(cov), apart))
    expected = 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
    assert [got[i] for i, *_ in rows] == pytest.approx(expected.tolist(), abs=1e-6)


def test_network_gives_probabilities_and_their_gradients():
    rng = np.random.default_rng(6)
    network = WindowNetwork(rng.integers(1, 50, 30), hidden=4)
    network.weights = [w.astype(np.float64) for w in network.weights]
    left, right = np.full(30, 3), np.full(30, 17)
    assert np.exp(network.log_probabilities(left, right, np.arange(30))).sum() == pytest.approx(1, abs=1e-4)
    windows = rng.integers(0, 30, (3, 40))
    gradients = []
    network.log_probabilities(*windows, gradients)
    loss = lambda: -network.log_probabilities(*windows).mean()
    for w, g in zip(network.weights, gradients):
        for at in map(tuple, np.argwhere(np.abs(g) > 1e-3)[:5]):
            w[at] += 1e-5
            above = loss()
            w[at] -= 2e-5
            assert (above - loss()) / 2e-5 == pytest.approx(g[at], rel=1e-2, abs=1e-5)
            w[at] += 1e-5


def test_language_model_takes_long_and_repeated_rows(spark):
    long = made_up(1, 300_000, False)
    rows = score_documents(spark.createDataFrame([(1, long), (1, long), (None, "the river")], SCHEMA)).orderBy(F.desc("n_words")).collect()
    assert rows[0] == rows[1] and rows[0].n_words == len(long.split()) and rows[0].log_likelihood < 0


def test_scores_and_token_files_of_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert score_documents(none).count() == 0
    assert score_quality(none, labels, F.lit(True)).count() == 0
    assert with_checksums(write_tokens(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)).count() == 0


@pytest.mark.parametrize("texts", [[], [None, "", None], [made_up(k, 200, False) for k in (1, 1, 2, 3)]])
def test_pipeline_of_odd_tables(spark, tmp_path, texts):
    """No rows, only empty ones, and repeated texts without a source, of which one stays."""
    spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], SCHEMA + ", source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, None), (2, "a question that no document holds")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = corpus_pipeline.run(spark, str(tmp_path)).collect()
    passed = corpus_pipeline.drop_low_quality(spark, spark.read.parquet(str(tmp_path / "documents.parquet")), str(tmp_path)).collect()
    assert Counter(r.text for r in left) == Counter({r.text for r in passed})
