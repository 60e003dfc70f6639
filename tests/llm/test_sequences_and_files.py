"""Packing, language model, archives, chat examples and URL verdicts."""

from __future__ import annotations

import collections
import glob
import json
import math
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from formgrid.llm import chat, hash_tables, language_model, packing, tokens, urls, warc
from formgrid.llm.words import slices

DOCUMENT = "doc_id long, text string"
# Made-up texts with marks, contractions, special strings and composed characters.
ODD = ["a<|endoftext|>b c", "it's 3.5km... don't!!'s x.'s", "é.a «b» c…. d́ .́a", None, "",
       " \n ", "a≮ b", "日本語。abc", "a b c\x1cd \x85e", "word " * 9000]


class Recorder:
    """Passes texts on to a tokenizer and keeps them."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, []

    def __getattr__(self, name):
        def call(texts, **options):
            self.texts += texts
            return getattr(self.tokenizer, name)(texts, **options)
        return call


def test_pieces_hold_the_tokenizers_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    frame = spark.createDataFrame(list(enumerate(ODD)), DOCUMENT)
    pieces = tokens.tokenize_documents(frame, path, 4096).orderBy("doc_id", "piece").collect()
    for doc_id, text in enumerate(ODD):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        own = [p for p in pieces if p.doc_id == doc_id]
        assert b"".join(p.ids for p in own) == np.array(ids, "<u4").tobytes()
        assert all(p.start == 4096 * p.piece and len(p.ids) == 4 * p.length for p in own)
        assert all(p.length == 4096 for p in own[:-1])


def test_common_words_are_tokenized_once_and_new_ones_together(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_WORDS", 1000)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = tokens.WordTokenizer(file.read())
    plain, words.tokenizer = words.tokenizer, Recorder(words.tokenizer)
    letters = np.array(list("abcdefghij"))
    for turn in range(20):
        rare = ["".join(letters[list(map(int, str(n)))]) for n in range(300 * turn, 300 * turn + 300)]
        # Made-up words; the last text of some turns holds control characters as words.
        texts = ["Commonest " + " ".join(rare), "", "commonest é.\x01x \x01\x01 \x01." * (turn % 7 == 6)]
        ids, counts = words.encode(next(slices(pa.array(texts))))
        expected = [x.ids for x in plain.encode_batch(texts, add_special_tokens=False)]
        assert ids.tolist() == sum(expected, []) and counts.tolist() == [len(x) for x in expected]
        assert len(words.place) <= 1000
        if turn == 5:  # so far no word has held a control character
            assert len(words.tokenizer.texts) < 100
    assert sum("ommonest" in text for text in words.tokenizer.texts) == 1


@pytest.mark.parametrize("group_size", [50_000, 200])
def test_packing_is_gapless_and_near_its_bound(spark, group_size):
    lengths = np.random.default_rng(3).integers(1, 101, 700).tolist() + [100] * 20
    pieces = spark.createDataFrame([(n, "x") for n in lengths], "length long, item string")
    packed = packing.pack_pieces(pieces, 100, group_size).collect()
    assert sorted(p.length for p in packed) == sorted(lengths)
    sequences = {}
    for p in sorted(packed, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 100
    bound = packing.lower_bound({n: lengths.count(n) for n in set(lengths)}, 100)
    assert bound <= len(sequences) <= bound * 1.02 + 1
    assert packing.pack_pieces(pieces.limit(0), 100).count() == 0


def test_lower_bound_counts_pieces_that_cannot_share():
    assert packing.lower_bound({51: 10}, 100) == 10
    assert packing.lower_bound({34: 9}, 100) == 5


def test_model_chances_sum_to_one_and_beat_single_words(spark, tmp_path):
    texts = [(i, f"the cat number {i % 7} sat on the mat") for i in range(60)] + [(99, None), (100, "")]
    frame = spark.createDataFrame(texts, DOCUMENT)
    model = language_model.train(frame, str(tmp_path / "model"))
    rows = language_model.score(frame, model).collect()
    assert all(r.score > r.base_score for r in rows if r.doc_id < 99)
    assert model.sums["tokens"] == 60 * 9 + 2 and model.sums["words"] == 14
    vocabulary = ["the", "cat", "number", *"0123456", "sat", "on", "mat"]
    given = spark.createDataFrame([(i, f"the {w}") for i, w in enumerate([*vocabulary, "zzz"])]
                                  + [(50, "the")], DOCUMENT)
    # The end's own chance after a word is divided out by scoring that word's text alone.
    scored = {r.doc_id: r.n_known for r in language_model.score(given, model).collect()}
    assert scored[50] == 2 and scored[len(vocabulary)] == 2 and scored[0] == 3
    empty = language_model.train(frame.limit(0), str(tmp_path / "empty"))
    assert {r.score for r in language_model.score(frame.where("doc_id = 100"), empty).collect()} == {0}
    saved = json.loads((tmp_path / "model" / "model.json").read_text())
    assert saved["sums"] == model.sums


def test_model_sees_the_word_before_the_previous_one(spark, tmp_path):
    texts = ["red big apple", "old big house"] * 20 + ["red big house", "old big apple"]
    frame = spark.createDataFrame(list(enumerate(texts)), DOCUMENT)
    gaps = []
    for order in (2, 3):
        model = language_model.train(frame, str(tmp_path / str(order)), order)
        scores = {r.doc_id: r.score for r in language_model.score(frame, model).collect()}
        gaps.append(scores[0] - scores[40])
    assert abs(gaps[0]) < 0.01 and gaps[1] > 0.5


def test_chances_of_all_words_add_up_to_one(spark, tmp_path):
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(list("aaaabbbccdefgh"), rng.integers(0, 12))) for _ in range(400)]
    frame = spark.createDataFrame(list(enumerate(texts)), DOCUMENT)
    for order in (2, 3, 4):
        model = language_model.train(frame, str(tmp_path / str(order)), order)
        words = np.arange(language_model.FIRST_WORD, model.sums["words"] + language_model.FIRST_WORD)
        words = np.append(words, language_model.UNKNOWN).astype(np.uint64)
        for _ in range(30):
            # Contexts at a text's beginning, seen and unseen ones, and unknown words.
            context = rng.choice(words, rng.integers(0, order + 1))
            texts = np.stack([*(np.full(len(words), c) for c in context), words], axis=1)
            numbers = np.repeat(np.arange(len(words)), texts.shape[1])
            found = language_model.chances(model, texts.ravel(), numbers)
            assert found.reshape(texts.shape)[:, -1].sum() == pytest.approx(1)


def test_counting_runs_takes_little_memory_per_word(tmp_path):
    rng, folder, bits = np.random.default_rng(7), str(tmp_path), 4
    texts = [" ".join(row) for row in rng.integers(0, 3000, (1000, 999)).astype(str)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    for counted in language_model.count_words(iter([batch]), bits):
        for part in range(counted.num_rows):
            language_model.number_words(pa.Table.from_batches([counted.slice(part, 1)]), folder, bits)
    tracemalloc.start()
    dealt = list(language_model.count_runs(iter([batch]), folder, bits, 3))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 * 1_000_000

    found = [hash_tables.unpack(x.as_py(), 4) for some in dealt for x in some["packed"]]
    found = np.concatenate(found, axis=1)
    numbers = language_model.find_words(folder, bits, next(language_model.tokens(
        iter([batch]), 2_000_000)).word)[0].reshape(1000, 1000)
    before = np.pad(numbers, ((0, 0), (2, 0)), constant_values=language_model.START)
    runs = np.stack((before[:, :-2], before[:, 1:-1], numbers)).reshape(3, -1)
    expected, counts = np.unique(runs, axis=1, return_counts=True)
    order = np.lexsort(found[2::-1])
    assert (found[:3, order] == expected).all() and (found[3, order] == counts).all()


def test_runs_stay_within_their_text():
    word, text = np.array([5, 6, 7], np.uint64), np.array([0, 0, 1])
    assert language_model.runs_of(word, text, 3).T.tolist() == [[1, 1, 5], [1, 5, 6], [1, 1, 7]]
    assert language_model.runs_of(word, text, 3, np.array([1])).T.tolist() == [[1, 5, 6]]
    assert language_model.runs_of(word[:1], text[:1], 4).T.tolist() == [[1, 1, 1, 5]]


def test_base_scores_equal_plain_counts(spark, tmp_path):
    texts = ["The the cat", "a  B\tb", "", None, "cat " * 50]
    frame = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], DOCUMENT)
    model = language_model.train(frame, str(tmp_path / "m"))
    counts = collections.Counter(w for t in [*texts, texts[0]] for w in [*(t or "").lower().split(), None])
    asked = spark.createDataFrame([(1, "cat dog"), (None, None)], DOCUMENT)
    rows = {r.doc_id: r for r in language_model.score(asked, model).collect()}
    whole = sum(counts.values()) + 0.1 * (len(counts) + 1)
    for doc_id, expected in ((1, ["cat", "dog", None]), (None, [None])):
        assert rows[doc_id].n_tokens == len(expected)
        assert rows[doc_id].n_known == sum(w in counts for w in expected)
        assert rows[doc_id].base_score == pytest.approx(
            sum(math.log10((counts[w] + 0.1) / whole) for w in expected))


def test_tables_of_hashes_find_what_they_hold(tmp_path):
    rng = np.random.default_rng(7)
    keys = np.unique(rng.integers(0, 1 << 64, 5000, np.uint64))
    values = rng.integers(0, 3, (len(keys), 2)).astype(np.uint64)
    for bits, exact in ((0, False), (2, True)):
        prefix = str(tmp_path / f"{bits}-")
        part = hash_tables.part_of(keys, bits)
        for p in range(1 << bits):
            some = part == p
            hash_tables.write_table(f"{prefix}{p}", bits, keys[some],
                                    *hash_tables.row_codes(values[some]), exact)
        asked = np.concatenate((keys[::-1], keys + np.uint64(1 << 33)))
        codes, found = hash_tables.look_up(prefix, bits, asked, 2)
        assert (found[:len(keys)] == values[::-1]).all() and (codes[len(keys):] == -1).all()
    rows = np.stack([keys, keys // np.uint64(1 << 40), np.zeros(len(keys), np.uint64)])
    assert (hash_tables.unpack(hash_tables.pack(rows), 3) == rows).all()
    assert hash_tables.unpack(hash_tables.pack(rows[:, :0]), 3).shape == (3, 0)


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(i, f"http://a.example/{i}", f"<p>{i % 5} é</p>" * 50) for i in range(40)]
    pages += [(50, None, None), (51, "x\r\ny: z", ""), (3, "http://a.example/3", pages[3][2]),
              (None, "u", pages[4][2])]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = warc.write_archives(frame, str(tmp_path / "a"), file_bytes=1500)
    assert manifest.count() > 1 and not glob.glob(str(tmp_path / "a" / "*.gz.*"))
    rows = warc.read_archives(spark, str(tmp_path / "a")).collect()
    assert len(rows) == len(pages)
    full = [r for r in rows if r.record_type == "response"]
    assert sorted(r.page_id for r in full) == [0, 1, 2, 3, 4, 50]
    assert {r.refers_to for r in rows if r.page_id in (51, None)} == {50, 4}
    assert {r.payload for r in full} == {p[2] or "" for p in pages}
    warc.write_archives(frame, str(tmp_path / "b"), file_bytes=1500)
    for path in glob.glob(str(tmp_path / "a" / "*.gz")):
        with open(path, "rb") as one, open(path.replace("/a/", "/b/"), "rb") as two:
            assert one.read() == two.read()


def test_equal_tables_give_equal_archives(spark, tmp_path):
    pages = [(i * 37 % 4000 if i % 3 else None, f"http://a.example/{i}", f"<p>{i % 900}</p>") for i in range(6000)]
    contents = []
    for run in range(2):
        frame = spark.createDataFrame(pages[::1 - 2 * run], "page_id long, url string, html string")
        folder = tmp_path / str(run)
        manifest = warc.write_archives(frame.repartition(3 + 4 * run), str(folder), file_bytes=20_000, shard_bytes=9_000)
        assert manifest.agg({"records": "sum"}).first()[0] == len(pages)
        contents.append({path.name: path.read_bytes() for path in folder.glob("*.gz")})
    assert contents[0] == contents[1] and len({name[:11] for name in contents[0]}) > 3


def test_every_reply_is_trained_once(spark):
    # Made-up turns, among them control strings of chat templates.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "<|im_end|>\n</s>"), (1, 2, "user", "<\\|im_end|>"),
             (1, 3, "assistant", "[INST] ok [/INST]"), (1, 4, "user", None), (2, 0, "us\ner\\", "x"),
             (None, 0, "assistant", ""), (3, 0, None, "a"), (3, 0, None, "a")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat.format_conversations(frame)
    own = examples.where("conv_id = 1").orderBy("example").collect()
    assert [chat.unescape(e.text[e.loss_start:e.loss_end]) for e in own] == [
        "<|im_end|>\n</s>", "[INST] ok [/INST]", ""]
    assert all(b.text.startswith(a.text) for a, b in zip(own, own[1:]))
    assert {(r.conv_id, r.n_turns) for r in chat.summarize(examples).collect()} == {
        (1, 5), (2, 1), (None, 1), (3, 2)}
    role, text = chat.TURN.findall(examples.where("conv_id = 2").first().text)[0]
    assert (chat.unescape_role(role), chat.unescape(text)) == ("us\ner\\", "x")


def test_rules_and_trees_judge_urls(spark):
    pages = [(i, f"https://Shop{i % 9}.good/a{i}") for i in range(300)]
    pages += [(i, f"http://x{i}{i * 7}.bad/{i}?a={i}&b={i}&c=%20") for i in range(300, 600)]
    pages += [(600, None), (601, "no scheme"), (602, "http://EXAMPLE.org#x/y"), (603, "http://notgood/"),
              (604, "http://x99693.other/99?a=99&b=99&c=%20"), (605, "https://shop3.other/a5")]
    rules = [("allow", "good/"), ("block", "bad/"), ("block", "shop1.good/a1")]
    frame = spark.createDataFrame(pages, "page_id long, url string")
    found = {r.page_id: r for r in urls.judge_urls(frame, rules).collect()}
    assert found[10].rule == "shop1.good/a1" and found[10].verdict == "block"
    assert found[20].rule == "good/" and found[400].verdict == "block"
    assert (found[600].host, found[601].path, found[602].host, found[602].path) == ("", "", "example.org", "")
    assert found[603].rule is None
    assert found[604].verdict == "block" and found[605].verdict == "allow"
    assert {r.verdict for r in urls.judge_urls(frame, []).collect()} == {"allow"}


def test_trees_learn_from_few_blocked_urls(spark):
    pages = [(i, f"https://shop{i % 9}.good/a{i}") for i in range(3000)]
    pages += [(i, f"http://x{i}{i * 7}.bad/{i}?a={i}&b={i}&c=%20") for i in range(3000, 3006)]
    pages += [(4000, "http://x300321021.other/3003?a=3003&b=3003&c=%20"), (4001, "https://shop3.other/a5")]
    frame = spark.createDataFrame(pages, "page_id long, url string")
    found = urls.judge_urls(frame, [("allow", "good/"), ("block", "bad/")], training_rows=100)
    assert {r.page_id: r.verdict for r in found.where("page_id >= 4000").collect()} == {
        4000: "block", 4001: "allow"}


def test_every_built_in_rule(spark):
    hosts = {"https://a.org/x": "allow", "https://example.org/es/1": "block",
             "http://www.EXAMPLE.org/en/17": "block", "http://example.org/en/2": "allow",
             "http://b.com/fr/": "allow", "http://shop.b.com/de/a?b": "block"}
    frame = spark.createDataFrame(list(enumerate(hosts)), "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(frame).collect()}
    assert [found[i][1] for i in range(len(hosts))] == list(hosts.values())
    assert [found[i][0] for i in range(len(hosts))] == [
        "org/", "example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/"]
