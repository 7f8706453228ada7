"""Document filters, source targets and whole corpus jobs against plain versions, on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from retail_panel.llm import ball_tree, byte_bpe, chat, jaccard_join, line_spread, mixing, quality, repeats, token_counts, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names the folder of vocabularies")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, source string, n_chars long"


def table(spark, texts, sources=(None,)):
    return spark.createDataFrame([(i, text, sources[i % len(sources)], len(text or "")) for i, text in enumerate(texts)], DOCUMENTS)


def line_texts(n, seed):
    pick = random.Random(seed)
    lines = [" ".join(pick.choices(["a", "b#", "cé", "$d", "e\x85f", "g h", "i|j"], k=pick.randrange(1, 9))) for _ in range(12)]
    seps = ["\n", "\n", " ", "\r\n", "\t", "\n\n \n"]
    return ["".join(pick.choice(lines) + pick.choice(seps) for _ in range(pick.randrange(12))) for _ in range(n)] + [None, "", " \n", "x " * 3000, "a b c d e f g h i " * 2]


def plain_counts(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {j for i, window in enumerate(windows) if times[window] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_quality_counts_equal_plain_ones(spark):
    texts = line_texts(150, 1)
    rows = quality.base_counts(table(spark, texts)).collect()
    for row in rows:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == plain_counts(texts[row.doc_id]), texts[row.doc_id]


def test_frequent_lines_equal_a_plain_count(spark):
    texts, hosts = line_texts(120, 2), ["h", "i", None]
    normal = lambda line: " ".join(WORD.findall(line)).lower()
    holders = defaultdict(dict)  # (host, line): text -> first document
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if normal(line):
                holders[hosts[i % 3], normal(line)].setdefault(text, i)
    for row in quality.quality_rules(table(spark, texts, hosts), max_documents=4).collect():
        text = texts[row.doc_id] or ""
        gone = [(p, len(WORD.findall(line))) for p, line in enumerate(text.split("\n")) if normal(line)
                and len(seen := holders[row.source, normal(line)]) > 4 and min(seen.values()) != row.doc_id]
        assert sorted(map(tuple, row.removed_lines or [])) == gone
        assert row.kept == (not row.base_failed and row.n_words - sum(n for _, n in gone) >= 0.3 * row.n_words)


def test_widespread_lines_equal_a_plain_count(spark):
    texts, sites = line_texts(150, 3), [f"s{i}" for i in range(17)]
    normal = lambda line: " ".join(WORD.findall(line)).lower()
    spread, home = defaultdict(set), {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if normal(line):
                spread[normal(line)].add(sites[i % 17])
                home.setdefault(normal(line), i)
    assert len({len(s) >= 13 for s in spread.values()}) == 2
    for row in line_spread.drop_widespread_lines(table(spark, texts, sites), min_sites=13).collect():
        text = texts[row.doc_id]
        want = text and "\n".join(line for line in text.split("\n") if not normal(line) or len(spread[normal(line)]) < 13 or home[normal(line)] == row.doc_id)
        assert row.text == want and row.n_chars == (None if want is None else len(want))


def test_targets_equal_a_plain_reshare(spark):
    pick = random.Random(4)
    for _ in range(4):
        sizes = {name: pick.choice([1, 10, 500, 4000]) for name in ["", "Z", "a", "é", "ž", None][pick.randrange(3):]}
        order = sorted(sizes, key=lambda s: (s is None, s or ""))
        weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(order)}
        total, full = sum(sizes.values()), {}
        while True:  # deal out what is left until no source gets more than it can give
            free = [s for s in order if s not in full]
            unit = (total - sum(full.values())) / max(1, sum(weight[s] for s in free))
            over = [s for s in free if unit * weight[s] > 3 * sizes[s]]
            if not over:
                break
            full |= {s: 3 * sizes[s] for s in over}
        want = {s: full.get(s, unit * weight[s]) for s in order}
        rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1), 1.0, 3).collect()
        assert {r.source: r.target for r in rows} == pytest.approx(want)


def test_survivors_of_near_duplicates(spark):
    base = " ".join(f"w{i}" for i in range(80))
    rows = [(5, base, "a", 0), (3, base + " more", "a", 0), (9, base, "b", 0), (3, "another text under the same id", "a", 0), (3, base + " more", "a", 0),
            (7, None, "a", 0), (8, "", "a", 0), (None, base, "a", 0), (None, base, "a", 0)]
    kept = jaccard_join.one_of_each(spark.createDataFrame(rows, DOCUMENTS))
    assert kept.columns == ["doc_id", "text", "source", "n_chars"]
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(3, base + " more"), (3, "another text under the same id"), (7, None), (8, ""), (None, base), (None, base)])


def test_almost_similar_texts_stay_apart(spark):
    """Texts that share much, but less than three quarters, meet in many groups and still do not link."""
    pick = random.Random(5)
    base = [f"w{i}" for i in range(400)]
    texts = []
    for i in range(30):
        words = list(base)
        for at in pick.sample(range(400), 22 if i else 0):
            words[at] = f"x{i}y{at}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(396)} for t in texts]
    label = list(range(30))
    for i in range(30):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    found = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(table(spark, texts)).collect()}
    assert [found[i] for i in range(30)] == label and len(set(label)) > 1


@needs_tokenizers
def test_jobs_give_what_the_libraries_give(spark):
    import sentencepiece
    import tiktoken
    texts = [*line_texts(40, 6), "word " * 20_000, "0123.\n日本語 ▁▁x"]
    pieces, ranks = (os.path.join(TOKENIZERS, name) for name in ("piece_bpe_32k.model", "byte_bpe_50k.tiktoken"))
    library = sentencepiece.SentencePieceProcessor(model_file=pieces)
    for row in token_counts.count_tokens(table(spark, texts), pieces).collect():
        n = len(library.encode(texts[row.doc_id] or ""))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((texts[row.doc_id] or "").encode()), n, n > 4096)
    with open(ranks, "rb") as file:
        known = byte_bpe.ByteBpe(file.read()).ranks
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})
    for row in byte_bpe.round_trip_digests(table(spark, texts), ranks).collect():
        text = texts[row.doc_id] or ""
        ids = encoding.encode_ordinary(text)
        data = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), hashlib.sha256(data).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def test_empty_tables_give_empty_results(spark):
    none = table(spark, [])
    assert quality.quality_rules(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert jaccard_join.near_duplicates(none).count() == 0 == jaccard_join.one_of_each(none).count()
    assert chat.chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    assert ball_tree.top_by_inner_product(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert toxicity.score_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0


@needs_tokenizers
def test_no_documents_have_no_tokens(spark):
    assert token_counts.count_tokens(table(spark, []), os.path.join(TOKENIZERS, "piece_bpe_32k.model")).count() == 0
