"""Quality, toxicity and url filters on made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from shelfprice.llm import perplexity, shared_tables, site_quality, toxicity, url_filter
from tests.llm.conftest import SCHEMA, words


def _labelled(spark, n=600):
    """Invented texts: every third holds a made-up insult, every fifth is shouted and full of symbols."""
    rng = random.Random(1)
    usual, rows, labels = words(rng, 400), [], []
    for i in range(n):
        text = rng.choices(usual, k=rng.randint(30, 120))
        toxic, good = int(i % 3 == 0), int(i % 5 != 0)
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(["zzgrob", "zzmean"])
        line = " ".join(text) if good else " ".join(w.upper() + "###" for w in text)
        rows.append((i, line, "en", "host0" if good else "host1", len(line), "own", 7))
        labels.append((i, good, toxic))
    labels += [(None, 1, 1), (0, 0, 1), (5, None, None)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxicity_of_held_out_texts(spark, docs, no_docs, texts):
    rows, labels = _labelled(spark)
    got = toxicity.score_toxicity(rows, labels).where("held_out").collect()
    assert len(got) > 80 and sum(r.predicted == (r.doc_id % 3 == 0) for r in got) > 0.95 * len(got)
    bare = toxicity.score_toxicity(docs, labels.limit(0)).collect()
    assert len(bare) == len(texts) and all(0 <= r.score <= 1 for r in bare)
    assert toxicity.score_toxicity(no_docs, labels).count() == 0


def test_rare_words_tell_toxic_texts(spark, docs):
    """Every telling word occurs in two texts only. The words, insults among them, are made up."""
    rng = random.Random(6)
    usual, telling = words(rng, 100), {}
    for toxic in (0, 1):
        telling[toxic] = [f"zz{toxic}x{i}" for i in range(1200)] * 2
        rng.shuffle(telling[toxic])
    rows = [(i, " ".join(rng.choices(usual, k=30) + telling[i % 2][i // 2 * 8:i // 2 * 8 + 8])) for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels).where("held_out").collect()
    assert len(got) > 80 and sum(r.predicted == r.doc_id % 2 for r in got) > 0.9 * len(got)


def test_site_quality(spark, docs, no_docs, texts):
    rows, labels = _labelled(spark)
    got = site_quality.judge_sites(rows, labels, F.col("source"), F.col("lang")).collect()
    assert all(r.kept == (r.doc_id % 5 != 0) for r in got) and len(got) == rows.count()
    kept = site_quality.keep_good(docs, labels.limit(0), F.col("source"), F.col("lang"))
    assert kept.columns == docs.columns and kept.count() == len(texts)
    assert site_quality.judge_sites(no_docs, labels, F.col("source"), F.col("lang")).count() == 0


def test_site_variances_are_estimated(spark, docs):
    """Hosts, paths and documents that differ by known amounts, in groups of uneven size."""
    rng, rows = np.random.default_rng(7), []
    for host in range(400):
        center = 0.5 + 0.2 * rng.standard_normal()
        for path in range(rng.integers(1, 6)):
            values = center + 0.1 * rng.standard_normal() + 0.3 * rng.standard_normal(rng.integers(1, 40))
            rows.append((f"h{host}", len(values), float(values.sum()), float((values ** 2).sum())))
    schema = "host string, n long, good double, squares double"
    mean, *spread = site_quality.variances(spark.createDataFrame(rows, schema))
    assert abs(mean - 0.5) < 0.05 and np.allclose(np.sqrt(spread), [0.2, 0.1, 0.3], rtol=0.15)
    alike = spark.createDataFrame([(f"h{i % 3}", 4, 2.0, 1.0) for i in range(9)], schema)
    assert np.allclose(site_quality.variances(alike), [0.5, 0, 0, 0])
    assert site_quality.variances(alike.limit(0)) == (0.5, 0, 0, 0)


def test_quality_rules(docs, texts, no_docs):
    got = perplexity.judge_quality(docs).collect()
    assert len(got) == len(texts) and not any(r.kept and r.base_failed for r in got)
    by_id = {r.doc_id: r for r in got}
    repeated = next(i for i, t in texts if t and t.startswith("same line"))
    assert tuple(by_id[repeated])[1:7] == (120, 480, 0, 39, 120, True)
    assert perplexity.judge_quality(no_docs).count() == 0


def _chance(levels, run):
    """Modified Kneser-Ney chance of a run's last byte, by its definition."""
    if not run:
        return 1 / 256
    counts = levels[len(run)]
    own = {r: n for r, n in counts.items() if r[:-1] == run[:-1]}
    lower = _chance(levels, run[1:])
    if not own:
        return lower
    cut = perplexity._discounts([sum(n == i for n in counts.values()) for i in (1, 2, 3, 4)])
    left = sum(cut[min(n, 3) - 1] for n in own.values())
    return (own[run] - cut[min(own[run], 3) - 1] if run in own else 0) / sum(own.values()) + left / sum(own.values()) * lower


def test_byte_model_is_a_distribution(docs, texts, no_docs):
    """Every run that occurs has its chance, and after any bytes, seen or not, the chances of all 256 next bytes add up to one."""
    seen = Counter(t.encode()[i:i + 5] for _, t in texts if t for i in range(len(t.encode()) - 4))
    assert {r.gram.to_bytes(5): r.n for r in perplexity.count_grams(docs).collect()} == seen
    levels = {5: seen}
    for order in (4, 3, 2, 1):
        levels[order] = Counter(r[1:] for r in levels[order + 1])
    got = {r.gram.to_bytes(5): r.chance for r in perplexity.run_chances(docs).collect()}
    assert got.keys() == seen.keys()
    for run in random.Random(2).sample(sorted(seen), 50):
        assert abs(got[run] / _chance(levels, run) - 1) < 1e-9
    for before in (b"same", b"line", b"zq\x00\xff", "é e".encode()):
        assert abs(sum(_chance(levels, before + bytes([i])) for i in range(256)) - 1) < 1e-9
    assert perplexity.run_chances(no_docs).count() == 0


def test_rare_runs_count_in_a_large_corpus(spark, docs):
    """A run that is one of millions keeps its own chance. The texts are made up."""
    usual, rare = "abcdefgh " * 2000, ["qvxzj", "qvxzk"]
    rows = spark.range(300).selectExpr("id as doc_id", "repeat('abcdefgh ', 2000) as text", "'en' as lang").union(
        spark.createDataFrame([(1000 + i, t, "en") for i, t in enumerate(rare)]))
    levels = {5: Counter(usual[i:i + 5].encode() for i in range(len(usual) - 4))}
    levels[5] = Counter({r: 300 * n for r, n in levels[5].items()} | {t.encode(): 1 for t in rare})
    for order in (4, 3, 2, 1):
        levels[order] = Counter(r[1:] for r in levels[order + 1])
    got = {r.doc_id: r.perplexity for r in perplexity.judge_quality(rows).where("doc_id >= 1000").collect()}
    for i, text in enumerate(rare):
        assert abs(got[1000 + i] * _chance(levels, text.encode()) - 1) < 1e-5


def test_band_is_as_wide_as_stated(spark, docs):
    """At every length the band spans four robust deviations of the texts of this length. All words are made up."""
    rng = random.Random(9)
    usual = words(rng, 300)
    rows = [(i, " ".join(rng.choices(usual, k=(40, 200)[i % 2])), "en") for i in range(600)]
    got = perplexity.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    for parity in (0, 1):
        own = [r for r in got if r.doc_id % 2 == parity]
        low, high = np.quantile(np.log([r.perplexity for r in own]), [0.25, 0.75])
        for r in own:
            assert abs(np.log(r.highest / r.lowest) / (8 * (high - low) / 1.349) - 1) < 0.1


def test_shared_table(spark, docs):
    keys = np.unique(np.random.default_rng(4).integers(-2**63, 2**63 - 1, 5000))
    table = shared_tables.share_table(spark.createDataFrame([(k, k % 97) for k in keys.tolist()], "key long, value int"))
    wanted = np.unique(np.concatenate([keys, keys[:-1] + 1, [-2**63, 2**63 - 1]]))
    got = shared_tables.look_up(table, wanted, -1)
    assert (got == np.where(np.isin(wanted, keys), wanted % 97, -1)).all()
    assert (shared_tables.look_up(shared_tables.share_table(spark.createDataFrame([], "k long, v int")), wanted, -1) == -1).all()


def test_url_rules(spark, docs):
    rules = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("a.net", "/en/", "allow"), ("com", "/x", "block"), (None, "/", "block")]
    urls = ["http://a.net/en/1?q", "https://B.A.NET/en/", "http://a.net", "http://a.net/de#x", "http://xnet/", "ftp://c.com/xyz", "a.net/en/", None, "", "://?/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.filter_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in sorted(got)] == [
        ("a.net", "/en/1", "a.net/en/", "allow"), ("b.a.net", "/en/", "a.net/en/", "allow"), ("a.net", "", None, "allow"),
        ("a.net", "/de", "net/", "block"), ("xnet", "/", None, "allow"), ("c.com", "/xyz", "com/x", "block"),
        *[("", "", None, "allow")] * 4]


def test_pipeline_runs_on_odd_rows(spark, docs, tmp_path):
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    _labelled(spark)[1].write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.where("doc_id = 4").count() > 0 and packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 4096
