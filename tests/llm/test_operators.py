"""Corpus operators against brute-force versions, on small made-up rows with odd ones among them."""

import hashlib
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sentinela.llm import decontaminate
from sentinela.llm.html_text import extract_main_text, main_text
from sentinela.llm.language_model import FREQUENT, SHARED, Vocabulary, WindowNetwork, read_vocabulary, score_documents
from sentinela.llm.mixing import count_words, mix_sources, source_targets, take
from sentinela.llm.quality_classifier import score_quality
from sentinela.llm.quality_rules import with_quality_rules
from sentinela.llm.repeated_text import remove_repeats
from sentinela.llm.shards import shard_by_bytes, text_bytes
from sentinela.llm.simhash import near_duplicate_groups
from sentinela.llm.token_files import SequenceFile, SequenceWriter, with_checksums, write_tokens

SCHEMA = "doc_id long, text string, source string, n_words string, shard string"
WORDS = np.random.default_rng(7).permutation([f"{a}{b}" for a in "abcdefgh" for b in ("ra", "lé", "Mo", "ti", "nu", "so", "ße")]).tolist()


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] + ("\n" if rng.random() < 0.05 else "") for i in rng.integers(0, len(WORDS), n))


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 300)
    return [
        None, "", " \n\t ", "one", "two words", long, long, long + " end", "x " + long[:900], prose(2, 20_000), "ab " * 400,
        "same line here\n" * 30, "a|b # $ 100% <x>", "éè 中文 \U0001f600", *(prose(s, 120) for s in range(3, 20)),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns n_words and shard clash with results; one id is null and one is repeated."""
    ids = [None, 5, 5, *range(7, 4 + len(texts))]
    rows = [(i, t, ["b", None, "a", "ä"][k % 4], "old", "old") for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(docs, texts):
    def expected(text):
        w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        runs = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        inside = {j for i in range(len(w) - 2) if runs[tuple(w[i : i + 3])] > 1 for j in range(i, i + 3)}
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)

    out = with_quality_rules(docs)
    assert out.columns.count("n_words") == 1
    got = out.select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(tuple, got)) == sorted(map(expected, texts))
    assert with_quality_rules(docs.limit(0)).count() == 0


def test_near_duplicate_groups(docs, texts):
    def fingerprint(text):
        w = words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = near_duplicate_groups(docs).collect()
    prints = [fingerprint(r.text) for r in rows]
    assert [r.fingerprint % (1 << 64) for r in rows] == prints
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    for k, r in enumerate(rows):
        ids = [x.doc_id for x, g in zip(rows, group) if g == group[k] and x.doc_id is not None]
        assert r.component_id == min(ids, default=None)
        assert sum(x["first"] for x, g in zip(rows, group) if g == group[k]) == 1
    assert near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block_bytes", [64 << 20, 2_000])
def test_contamination(spark, docs, texts, block_bytes):
    items = [(1, texts[5][:400]), (2, "two words"), (3, None), (4, ""), (None, "one"), (2, "two words"), (10, prose(9, 120))]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    low = lambda t: pattern.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
    windows = {}
    for i, t in items:
        w = low(t)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).update([str(i)] if i is not None else [])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for r in decontaminate.find_contamination(docs, benchmark, block_bytes=block_bytes).collect():
        w, hit, found = low(r.text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k : k + n])]
        assert (r.n_words, sorted(r.hit_words), r.item_ids) == (len(w), sorted(hit), sorted(found))
    assert decontaminate.find_contamination(docs, benchmark.limit(0)).where(F.size("hit_words") > 0).count() == 0


def test_spans_are_cut(spark):
    docs = spark.createDataFrame([("Keep this, two words! and that",), ("nothing",), (None,)], "text string")
    found = decontaminate.find_contamination(docs, spark.createDataFrame([(1, "TWO words")], "item_id long, text string"))
    assert [r.text for r in decontaminate.cut_spans(found).collect()] == ["Keep this, ! and that", "nothing", None]


def test_mix_meets_its_targets(docs):
    mixed = mix_sources(docs, count_words(F.col("text")))
    rows = mixed.collect()
    assert len(rows) == docs.count() and sorted(map(str, rows)) == sorted(map(str, mixed.collect()))
    total = sum(r.size for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(total)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(r.size for r in own)
        assert all(r.copies <= 3 for r in own)
    assert take(mixed).count() == sum(r.copies for r in rows)
    assert mix_sources(docs.limit(0), count_words(F.col("text"))).count() == 0


def test_targets_follow_weights_and_caps(spark):
    """Sources weigh 1, 2, 3 and again by code point, nulls last; what the capped ones leave goes to the others."""
    sizes = {"a": 10, "b": 5000, "c": 1, "ä": 400, "z": 700, None: 90, "0": 0}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table, (1, 2, 3), 3).collect()}
    order = [*sorted(s for s in sizes if s is not None), None]
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    capped = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        target = {s: 3 * sizes[s] if s in capped else rest * weight[s] / sum(weight[x] for x in order if x not in capped) for s in order}
        above = {s for s in order if target[s] > 3 * sizes[s]}
        if not above:
            break
        capped |= above
    assert got == pytest.approx(target) and {"0", "a", "c"} <= capped
    assert sum(got.values()) == pytest.approx(sum(sizes.values()))


def test_shards(docs):
    rows = shard_by_bytes(docs, 4, text_bytes(F.col("text"))).collect()
    size = lambda r: len((r.text or "").encode()) + 1
    by_shard = [sorted((r for r in rows if r.shard == s), key=lambda r: r.slot) for s in range(4)]
    assert [r.slot for own in by_shard for r in own] == [k for own in by_shard for k in range(len(own))]
    order = [-1 if r.doc_id is None else r.doc_id for own in by_shard for r in own]
    assert order == sorted(order) and len(rows) == docs.count()
    largest, share = max(map(size, rows)), sum(map(size, rows)) / 4
    assert all(abs(sum(map(size, own)) - share) <= largest for own in by_shard)
    assert shard_by_bytes(docs.limit(0), 4, text_bytes(F.col("text"))).count() == 0


def test_token_files_round_trip(docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    # Last letters that become a letter and a combining mark.
    marked = [(200, "YEN\u0130 PART\u0130S\u0130. Son", None, "", ""), (201, "\u0915\u0958, \u0915\u0958! \u05d0\u05e9\ufb2a.", None, "", "")]
    docs = docs.unionByName(docs.sparkSession.createDataFrame(marked, docs.schema))
    rows = with_checksums(write_tokens(docs, path, end_id=1)).orderBy("start").collect()
    encode = lambda t: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
    sums = Counter(zlib.crc32(np.array(encode(r.text), "<u4").tobytes()) for r in docs.collect())
    assert Counter(r.ids_crc32 for r in rows) == sums
    for r in rows:
        assert r.start == start
        start += r.n_tokens
    writer = SequenceWriter(str(tmp_path / "x.arrow"), np.dtype("<u2"), length=8, rows=2)
    writer.add(np.arange(37, dtype="<u2"))
    writer.close()
    file = SequenceFile(str(tmp_path / "x.arrow"))
    assert file.ids(3, 30).tolist() == list(range(3, 33))
    tokens, mask = file.sequence(4)
    assert tokens.tolist() == [32, 33, 34, 35, 36, 0, 0, 0] and mask.to_pylist() == [True] * 5 + [False] * 3


@pytest.mark.parametrize("crowd", [4096, 1])
def test_repeated_passages(docs, crowd):
    # A made-up notice, shorter and longer than the strings compared, between different text in many documents.
    notice = prose(50, 40)
    held = [(100 + k, f"{prose(60 + k, 30)} {notice[: 90 + 5 * k]} {prose(90 + k, 30)}", None, "", "") for k in range(20)]
    docs = docs.unionByName(docs.sparkSession.createDataFrame(held, docs.schema))
    rows = remove_repeats(docs, length=100, crowd=crowd).collect()
    texts = [(r.text or "").encode() for r in docs.collect()]
    seen = Counter(t[k : k + 100] for t in texts for k in range(len(t) - 99))
    expected = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 99):
            if seen[t[k : k + 100]] > 1:
                gone[k : k + 100] = True
        spans = int(np.sum(gone[1:] & ~gone[:-1]) + gone[:1].sum())
        expected.append((len(t), int(gone.sum()), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    assert sorted((r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rows) == sorted(expected)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_quality_scores_tell_held_out_junk(spark):
    good, junk = [(i, prose(i, 150), 1) for i in range(200)], [(i, prose(i, 150).upper().replace(" ", "!! "), 0) for i in range(200, 300)]
    rows = [*good, *junk, (300, None, None), (301, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs.drop("quality"), docs.drop("text"), F.col("doc_id") % 2 == 0).collect()}
    assert all((scores[i] > 0.5) == bool(q) for i, _, q in rows[:300]) and 0 <= scores[300] <= 1
    assert {r.score for r in score_quality(docs.drop("quality"), docs.drop("text").limit(0), F.lit(True)).collect()} == {0.5}


def test_language_model_prefers_word_order(spark):
    real = [" ".join(["the", "cat", "sat", "on", "a", "mat"] * 20)] * 50
    mixed = " ".join(np.random.default_rng(1).permutation(real[0].split()))
    docs = spark.createDataFrame(list(enumerate([*real, mixed, "", None])), "k long, text string")
    rows = score_documents(docs).orderBy("k").collect()
    assert rows[0].mean_log_likelihood > -0.2 > -1 > rows[50].mean_log_likelihood
    assert [(r.n_words, r.log_likelihood, r.mean_log_likelihood) for r in rows[51:]] == [(0, 0.0, None)] * 2


def test_language_model_charges_rare_words_more(spark):
    """Far more words than have a class of their own: those of shared classes are told apart in their blocks."""
    rng = np.random.default_rng(3)
    common = [f"c{k}" for k in range(FREQUENT)]
    often, seldom = [f"o{k}" for k in range(300)], [f"s{k}" for k in range(3000)]
    texts = [" ".join(rng.permutation(common * 40 + often * 20 + seldom)) for _ in range(2)]
    alone = [*common, *often, *seldom]
    docs = spark.createDataFrame(list(enumerate([*texts, *alone])), "k long, text string")
    rows = score_documents(docs).orderBy("k").collect()
    assert [r.n_words for r in rows] == [len(t.split()) for t in texts] + [1] * len(alone)
    log = np.array([r.log_likelihood for r in rows[2:]])
    assert np.exp(log).sum() == pytest.approx(1, abs=0.03)  # a few words share a place in their block
    assert log[FREQUENT:][: len(often)].mean() > log[FREQUENT + len(often) :].mean() + 1


def test_vocabulary_counts_every_word_once(spark):
    texts = [prose(1, 3000), " ".join(f"w{k} w{k % 7}" for k in range(9000)), None, ""]
    vocabulary = read_vocabulary(spark.createDataFrame([(t,) for t in texts], "text string"))
    n = Counter(w.lower() for t in texts for w in words(t))
    assert vocabulary.class_counts.sum() == n.total() and vocabulary.class_counts.min() >= 0
    assert sorted(vocabulary.class_counts)[-20:] == sorted([*n.values(), *vocabulary.class_counts[1 + FREQUENT :]])[-20:]


def test_main_text(spark):
    page = (
        "<body><nav><a href=/>Home</a></nav><article><h1>T &amp; U</h1><p>One\n two&nbsp;<a href=q>link</a>.<p>Three<script>x</script>"
        "<div class='comments'><p>A reader's made-up comment</div></article><aside>More</aside><footer>&copy;</footer>"
    )
    assert main_text(page) == "T & U\nOne two link.\nThree"
    out = extract_main_text(spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "<p", "x")], "page_id int, html string, text string"))
    assert [(r.page_id, r.n_chars) for r in out.collect()][:2] == [(1, 25), (2, 0)]


def test_main_text_of_plain_divs():
    part = lambda letter, n: f"<div>{f'<p>{letter * 500}</p>' * n}</div>"
    links = "<div><a href=1>More</a> <a href=2>Other</a></div>"
    page = f"<body><div><h1>Title</h1>{part('a', 3)}{links}<h2>Next</h2>{part('b', 2)}</div>{links}<div>Imprint</div>"
    assert main_text(page).split("\n") == ["Title", *["a" * 500] * 3, "Next", *["b" * 500] * 2]
    assert main_text(f"<body><div>{'x' * 800}{part('a', 3)}{'y' * 800}</div>{links}").count("\n") == 4


def test_main_text_keeps_what_holds_the_article():
    body = f"<div><p>{'a' * 500}</p><p>{'b' * 500}</p></div>"
    text = "a" * 500 + "\n" + "b" * 500
    assert main_text(f"<head><title>T</title><meta charset=utf-8><body>{body}") == text
    assert main_text(f"<head><title>T</title>{body}") == text
    # The comments are made up for the test.
    comments = f"<div class=comments><p>{'c' * 900}</p></div>"
    assert main_text(f"<body><form action=/>{body}{comments}</form>") == text
    assert main_text(f"<body><div class='content-with-sidebar'><article>{body}</article><div class=sidebar>Side</div></div>") == text
    assert main_text(f"<body><article>{body}</article><div class=related><article><p>{'d' * 3000}</p></article></div>") == text
    inside = "<h2 id=social-impact>Impact</h2><section id=related-work><p>Work</section><section id=comments><p>Comment</section>"
    assert main_text(f"<body><article>{body}{inside}</article>") == text + "\nImpact\nWork"


def test_main_text_judges_whole_names():
    """Names of surroundings count as a whole, and an id inside an article only if links prove it."""
    body = f"<p>{'a' * 500}</p><p>{'b' * 500}</p>"
    text = "a" * 500 + "\n" + "b" * 500
    for name in ("ad", "newsletter", "cookie-notice", "sidebar", "related", "ad-slot-2", "relatedPosts", "comment-list"):
        for tag in ("section", "div", "p"):
            assert main_text(f"<body><article>{body}<{tag} class={name}>More</{tag}></article>") == text, (tag, name)
    for names in ("notice-board", "content share-of-market", "social-impact", "adrift"):
        for page in ("<body><article>{}</article>", "<body><div>{}</div><footer>Imprint</footer>"):
            assert main_text(page.format(f'{body}<div class="{names}"><p>{"c" * 200}</p></div>')) == f"{text}\n{'c' * 200}", names
    assert main_text(f"<body><article>{body}<div id=related><p>Kin</div><div id=share><a href=1>X</a> <a href=2>Y</a></div></article>") == text + "\nKin"


@pytest.mark.parametrize("menu", [
    "<a href=1>Home</a> <a href=2>News</a>", "<div><a href=1>Home</a></div><div><a href=2>News</a></div>",
    "<ul><li><a href=1>Home</a><li><a href=2>News</a></ul>", "<nav><a href=1>Home</a></nav>",
])
def test_main_text_leaves_menus_of_short_pages(menu):
    assert main_text(f"<body>{menu}<p>A short story.</p>") == "A short story."
    assert main_text(f"<body>{menu}") == ""


@pytest.mark.parametrize("broken", [
    "<a ", "</b>", "<form>", "<font>", "<article>", "<div class=ad>", "<p><b>", "<td>", "<!", "<a '>", '<a ">', "<p", "</", "&", "<ul><li><font>", "<a href=1>x",
])
def test_main_text_of_long_broken_pages(broken):
    """Twice the page takes about twice the time."""
    took = []
    for size in (250_000, 500_000):
        start = time.process_time()
        main_text("<body><p>Text</p>" + broken * (size // len(broken)))
        took.append(time.process_time() - start)
    assert took[1] < 3.2 * took[0] + 0.2


def test_main_text_of_no_pages(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id int, html string, text string")).count() == 0


def test_language_model_tells_equally_frequent_words_apart():
    hashes = np.random.default_rng(5).integers(0, 1 << 63, 100_000, dtype=np.uint64) * np.uint64(2)
    hashes += np.arange(len(hashes), dtype=np.uint64) % np.uint64(2)
    blocks = lambda n: len(set(Vocabulary.of(hashes[:0], np.zeros(0, np.int64), np.full(SHARED, n)).block(hashes)))
    assert blocks(10**8) > 10 * blocks(10**6) > 500
    own = np.tile(np.arange(1, 301), 20)
    network = WindowNetwork(np.bincount(own))
    for _ in range(150):
        network.learn(own, own, own, 0.03)
    assert network.log_probabilities(own, own, own).mean() > -0.5 > -3 > network.log_probabilities(own, own, own % 300 + 1).mean()
