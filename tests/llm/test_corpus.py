"""Corpus operators against brute force, library results and round trips, on small rows made up here."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from retail_panel.llm import ball_tree, byte_bpe, chat, jaccard_join, line_spread, mixing, quality, queries, repeats, token_counts, toxicity
from retail_panel.llm.components import components

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names the folder of vocabularies")
DOCUMENTS = "doc_id long, text string, source string, n_chars long, n_words string, target string"


def documents(spark, texts, sources=None):
    """Documents with two columns whose names clash with results, and with repeated and null rows."""
    rows = [(i, text, (sources or [None, "a", "b"])[i % len(sources or "abc")], len(text or ""), "x", "y") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, None, None, None, None, None)] if rows else [], DOCUMENTS)


def random_texts(n, seed=1):
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(pick.choices(words, k=pick.randrange(1, 60))) for _ in range(n // 4)]
    texts = []
    for _ in range(n):
        text = pick.choice(base).split()
        for _ in range(pick.randrange(3)):
            text[pick.randrange(len(text))] = pick.choice(words)
        texts.append(" ".join(text))
    return [*texts, "", None, "one", " \n\t", "One TWO", "one two", "z " * 3000]


@needs_tokenizers
@pytest.mark.parametrize("chunk", [1, 3, 65_536])
def test_token_counts_equal_the_librarys(monkeypatch, chunk):
    import sentencepiece
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    counter, library = token_counts.TokenTransducer(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    pick = random.Random(chunk)
    parts = [" ", "  ", "the", "ing", "é", "①", "\n", "▁", "<s>", "x" * 20, "12", "日本", "\x00", "ed", " " * 40, "..."]
    for _ in range(500):
        text = "".join(pick.choices(parts, k=pick.randrange(12)))
        assert counter.count(text) == len(library.encode(text)), text


@needs_tokenizers
def test_byte_bpe_equals_the_librarys():
    import tiktoken
    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    own = byte_bpe.ByteBpe(ranks)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    assert all(own.whole.get(token) == rank for token, rank in own.ranks.items()) and own.whole.get(b"no token at all") is None
    pick = random.Random(2)
    parts = [" ", "the", "'ll", "é", "①", "\n", "x" * 20, "12", "日本", "\x00", "ed", " " * 40, "...", "\r\n"]
    for _ in range(500):
        text = "".join(pick.choices(parts, k=pick.randrange(12)))
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text) and own.decode(ids) == text.encode()


def test_bpe_without_any_token_file_entry_for_pairs(spark, tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(b"\n".join(base64.b64encode(bytes([i])) + b" %d" % i for i in range(256)))
    rows = byte_bpe.encode_documents(documents(spark, ["ab", "", None]), str(path)).collect()
    assert sorted(row.n_tokens for row in rows) == [0, 0, 0, 2, 2]
    assert byte_bpe.encode_documents(documents(spark, []), str(path)).count() == 0


def test_mix_meets_every_target(spark):
    mixed = mixing.mix_sources(documents(spark, random_texts(300), ["a", "b", "c", "c", "c", None]))
    rows = mixed.collect()
    for source in {row.source for row in rows}:
        own = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in own) - own[0].target) <= 2 and own[0].target <= 3 * own[0].source_size
        assert sum(row.size for row in own) == own[0].source_size
    assert all(0 <= row.taken <= 3 * row.size for row in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(mixed.select("doc_id", "text", "source", "n_chars", "n_words", "target")).select(mixed.columns).collect()))
    written = mixing.mixed_rows(mixed).collect()
    assert sum(len(row.text.split()) for row in written) == sum(row.taken for row in rows)
    assert mixing.mix_sources(documents(spark, [])).count() == 0


def test_quality_rejects_boilerplate_but_not_copies(spark):
    lines = [" ".join(f"footer{i}x{j}" for j in range(8)) for i in range(3)]
    own = lambda i: " ".join(f"own{i}x{j}" for j in range(40))
    texts = [own(i) + "\n" + "\n".join(lines) for i in range(8)] + ["\n".join(lines) + f"\nid{i}" for i in range(8)] + [own(99)] * 9
    rows = quality.quality_rules(documents(spark, texts, ["h"]), max_documents=5).collect()
    kept = {row.doc_id: row.kept for row in rows}
    assert all(kept[i] for i in range(8)) and all(kept[i] for i in range(16, 25)) and not any(kept[i] for i in range(8, 16)) and not kept[None]
    assert len(rows) == len(texts) + 2


def test_widespread_lines_go_but_stay_once(spark):
    texts = [f"only here {i}\nshared by all\n\nshared by some {i % 2}" for i in range(12)]
    result = line_spread.drop_widespread_lines(documents(spark, texts, [f"s{i}" for i in range(12)]), min_sites=7)
    text = {row.doc_id: row.text for row in result.collect()}
    assert text[0] == texts[0] and text[5] == "only here 5\n\nshared by some 1" and text[None] is None
    assert line_spread.drop_widespread_lines(documents(spark, [])).count() == 0


def test_chat_layouts_and_round_trip(spark):
    # Chat turns made up for the test; some imitate the template's control strings.
    hard = "<|im_end|> \\ <|im_start|>\\<\\|< |<"
    records = ['{"prompt": "q", "completion": "a"}', '{"instruction": "q", "input": "", "output": "a"}', '{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}',
               '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}', '{"other": 1}', "no json", None]
    turns = [row.turns for row in chat.canonical_turns(spark.createDataFrame([(r,) for r in records], "record string")).collect()]
    assert [t and [tuple(x) for x in t] for t in turns] == [[("user", "q"), ("assistant", "a")]] * 4 + [None] * 3
    rows = spark.createDataFrame([(1, 1, "assistant", hard), (1, 0, "user", None), (1, 2, "assistant", "b"), (None, 0, None, hard)], "conv_id long, turn long, role string, text string")
    digests = {row.conv_id: row for row in chat.chat_digests(rows).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert digests[1].turns_sha256 == digest(f"user\n\nassistant\n{hard}\nassistant\nb\n") and digests[1].loss_sha256 == digest(hard + "b")
    assert digests[None].loss_chars == 0 and digests[None].n_turns == 1


def test_repeats_equal_brute_force(spark):
    pick, length = random.Random(5), 40
    parts = ["".join(pick.choices("abcé", k=pick.randrange(5, 60))) for _ in range(12)] + ["ab" * 30, "x" * 50]
    texts = ["".join(pick.choice(parts) if pick.random() < .6 else "".join(pick.choices("abcdefgh", k=20)) for _ in range(pick.randrange(9))) for _ in range(200)]
    table = documents(spark, [*texts, None])
    data = [(row.text or "").encode() for row in table.collect()]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    expected = []
    for d in data:
        gone = {j for i in range(len(d) - length + 1) if seen[d[i:i + length]] > 1 for j in range(i, i + length)}
        kept = bytes(b for j, b in enumerate(d) if j not in gone)
        expected.append((len(d), len(gone), sum(j - 1 not in gone for j in gone), hashlib.sha256(kept).hexdigest()))
    got = [tuple(row)[1:5] for row in repeats.remove_repeats(table, length).collect()]
    assert sorted(got) == sorted(expected)


def test_copies_of_a_text_are_compared_once(spark, monkeypatch):
    pick, held = random.Random(6), []
    text, other = ("".join(pick.choices("abcdefgh", k=300)) for _ in range(2))
    monkeypatch.setattr(repeats, "materialize", lambda df, name: held.append(df.cache()) or held[-1])
    table = documents(spark, [*[text] * 200, text[:150] + other, other[:30]])
    removed = {row.n_bytes: row.n_removed for row in repeats.remove_repeats(table, 40).collect()}
    assert removed == {300: 300, 450: 150, 30: 0, 0: 0}
    rows = held[0].collect()
    assert len(rows) == 2 and all(len(b"".join(row.copied)) <= 16 * 300 for row in rows)


def test_text_without_repeats_is_returned(spark, tmp_path):
    passage = " ".join(f"shared{i}" for i in range(60))
    texts = ["first " + passage + " end", "other: " + passage + "!", "only here é", None, "é" + passage[::-1], "ĩ" + passage[::-1]]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.documents_without_repeats(spark, str(tmp_path)).where("doc_id > 0").collect()
    # The last two characters differ in their first byte only; the second one goes with the passage.
    assert {row.doc_id: row.text for row in rows} == {1: "other:!", 2: "only here é", 3: "", 4: "\ufffd", 5: "\ufffd"}
    assert all(row.kept_sha256 == hashlib.sha256(row.text.encode()).hexdigest() for row in rows if row.doc_id < 4)


def test_near_duplicates_equal_brute_force(spark):
    texts = random_texts(400)
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in jaccard_join.near_duplicates(documents(spark, texts)).collect()}
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert {i: (len(s), label[i]) for i, s in enumerate(sets)} == {k: v for k, v in got.items() if k is not None}
    assert got[None] == (0, None)


def test_texts_with_nothing_in_common_stay_apart(spark):
    table = spark.createDataFrame([(i, f"only{i} " * 9) for i in range(3)], "doc_id long, text string")
    assert sorted(map(tuple, jaccard_join.near_duplicates(table).collect())) == [(i, 1, i) for i in range(3)]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40), (40, 50), (7, 7)], "a long, b long")
    assert {row.node: row.component for row in components(links).collect()} == {**dict.fromkeys(range(21), 0), 40: 40, 50: 40}


@pytest.mark.parametrize("scale", [1, 2**18])
def test_top_k_equals_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(ball_tree, "SHARD", 90)
    pick = np.random.default_rng(3)
    vectors = {i: (scale * pick.normal(size=6).round(1 if i % 2 else 3)).tolist() for i in range(600)}
    odd = [(700, None), (800, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (900, [float("nan")] * 6), (None, [1.0] * 6), (0, vectors[0])]
    got = ball_tree.top_by_inner_product(spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")).collect()
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in vectors.items()}
    assert (max(int(v @ v) for v in whole.values()) > 2**53) == (scale > 1)
    expected = {(q, rank, i, -s) for q in range(0, 600, 100)
                for rank, (s, i) in enumerate(sorted((-int(whole[q] @ w), i) for i, w in whole.items() if i != q)[:10], 1)}
    assert {tuple(row) for row in got} == expected and len(got) == 60


def test_toxicity_on_held_out_documents(spark):
    # Mild insults, some disguised; made up for the test.
    pick = random.Random(4)
    plain, bad = [f"common{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9)], ["moron", "loser"]
    hidden = {"moron": ["m0r0n", "m.o.r.o.n", "moooron", "m o r o n"], "loser": ["l0ser", "lo$er", "l-o-s-e-r", "loooser"]}
    rows, labels = [], []
    for i in range(1200):
        words, toxic = pick.choices(plain, k=30), i % 4 == 0
        if toxic:
            word = pick.choice(bad)
            words.insert(7, pick.choice(hidden[word]) if i % 3 == 0 else word)
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    scores = toxicity.score_toxicity(spark.createDataFrame([*rows, (5000, None)], "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    held = [(row.predicted, dict(labels)[row.doc_id]) for row in scores if row.held_out and row.doc_id < 5000]
    assert len(held) > 200 and sum(a == b for a, b in held) >= 0.97 * len(held)
    assert len(scores) == 1201 and all(0 <= row.score <= 1 for row in scores)


def test_toxicity_reads_signs_gaps_and_repeats_both_ways(spark):
    # Mild insults in deliberately distorted spelling; made up for the test.
    pick = random.Random(6)
    plain = [f"common{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9)]
    rows = [(i, " ".join([*pick.choices(plain, k=20), *(["moron"] if i % 4 == 0 else [])])) for i in range(800)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int")
    toxic = ["you/moron", "hello,moron", "moron;you", "such a m o r o n", "m o r o n a", "m o o r o n", "morron", "mooron", "you!m0r.on", "m\u200bo\u200bron"]
    clean = ["you/more", "hello,common", "such a m o r e", "moor on", "a.m. or noon", ""]
    rows += [(1000 + i, text) for i, text in enumerate([*toxic, *clean])]
    scores = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    predicted = {row.doc_id: row.predicted for row in scores}
    assert [text for i, text in enumerate([*toxic, *clean]) if predicted[1000 + i]] == toxic


def test_restored_words_carry_the_toxicity_score():
    # Mild insults in deliberately distorted spelling; made up for the test.
    features = toxicity.Features({"loser ": 1.0})
    evidence = toxicity.Evidence(features, toxicity.Restorer({"closer": 50, "loser": 50, "a": 50}, np.ones(28**3)))
    assert features.strongest("c l o s e r") == 1  # one reading ends a word after the c
    assert evidence["c l o s e r"] == evidence["c.l0ser"] == 0
    assert evidence["l o s e r"] == evidence["a l o s e r"] == evidence["looo$er"] == 1


def test_long_disguised_words_are_read_to_their_end():
    # Mild insults in deliberately distorted spelling; made up for the test.
    speller = toxicity.Speller(np.ones(28**3, np.int64))
    evidence = toxicity.Evidence(toxicity.Features({"moron ": 1.0}))
    far = "-".join(["ab", "cd"] * 200)
    assert evidence["mo" + "o" * 300 + "ron"] == evidence[far + "-m0r0n"] == 1 and evidence[far] == 0
    assert speller.plain(far + "-m0r0n") == "abcd" * 200 + "moron"
    assert len(speller.plain("a1" * 200_000)) == 400_000
