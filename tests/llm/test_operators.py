"""The corpus operators on small documents made up for these tests, compared with plain Python."""

import hashlib
import itertools
import os
import random
import re
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import decontamination, exact_dedup, language, near_dedup, packing, repeated_text, sharding, tool_calls, url_filter, warc
from sluice.llm.components import components
from sluice.session import fresh_location

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, position string, name string"
WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "so") for b in ("ra", "te", "vi", "zo", "n", "st", "")]


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(WORDS) for _ in range(words)]


def changed(words: list[str], *at: int) -> list[str]:
    return [f"changed{i}" if i in at else w for i, w in enumerate(words)]


BASE = prose(1, 120)
TEXTS = [
    " ".join(BASE),
    " ".join(BASE),
    "\n".join(BASE),
    " ".join(changed(BASE, 60)).upper(),
    " ".join(changed(BASE, 5, 25, 45, 65, 85, 105)),
    None,
    "",
    " \t\n",
    "one",
    "One ",
    "two words",
    "ß" * 3000,
    " ".join(prose(2, 4000)),
    " ".join(prose(2, 4000)) + " end",
    " ".join(prose(3, 30) + BASE[20:60] + prose(4, 30)),
    "12345 678",
]
ROWS = [(i, t, ["de", "en", None][i % 3], "s" * (i % 2), len(t or ""), "x", None) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_equal_texts_have_one_name(docs, none):
    same = [re.sub("[ \t-\r]+", " ", t or "") for t in TEXTS]
    got = {r.doc_id: r for r in exact_dedup.duplicate_groups(docs.union(docs.where("doc_id = 3"))).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(same):
        first = same.index(text)
        want = (first, same.count(text), i == first, hashlib.sha256(text.encode()).hexdigest())
        assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == want
    assert exact_dedup.duplicate_groups(none).count() == 0


def test_exact_stage_keeps_one_row_of_each_text(spark, docs):
    kept = exact_dedup.stage(spark, docs.union(docs.where("doc_id IN (0, 1, 12)")), "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 7, 8, 9, 10, 11, 12, 13, 14, 15]


def _shingles(text):
    words = tuple(re.findall(r"[^ \t-\r]+", (text or "").translate({c: c + 32 for c in range(65, 91)})))
    return {words[i : i + 5] for i in range(len(words) - 4)} or ({words} if words else set())


def test_near_duplicates_match_all_pairs(docs, none):
    sets = [_shingles(t) for t in TEXTS]
    label = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        common = len(sets[a] & sets[b])
        if common and 4 * common >= 3 * len(sets[a] | sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert near_dedup.near_duplicates(none).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 90), (5, 5)], "a bigint, b bigint")
    got = {r.id: r.component for r in components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 91: 90}


def _without_repeats(texts):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        own = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, bool)
        for k, passage in enumerate(own):
            if passage in seen:
                gone[k : k + 50] = True
        seen.update(own)
        spans = int((gone[:-1] & ~np.r_[False, gone[:-1]][:-1]).sum()) if data else 0
        out.append((bytes(c for c, g in zip(data, gone) if not g), int(gone.sum()), spans))
    return out


@pytest.mark.parametrize("crowded", [20_000, 1])
def test_repeated_passages_match_a_search(docs, none, monkeypatch, crowded):
    monkeypatch.setattr(repeated_text, "CROWDED", crowded)
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in repeated_text.without_repeats(docs).collect()}
    assert got == dict(enumerate(_without_repeats(TEXTS)))
    assert repeated_text.without_repeats(none).count() == 0


def test_passages_are_ordered_like_their_bytes():
    rng = random.Random(5)
    # Common beginnings longer than the shallow depth lead into the tries.
    rows = [b"a" * rng.choice([0, 35, 40]) + bytes(rng.choice(b"ab") for _ in range(60)) for _ in range(300)]
    data, starts = np.frombuffer(b"".join(r[:50] for r in rows), np.uint8), np.arange(300) * 50
    classes = repeated_text.passage_classes(data, starts)
    passages = [data[s : s + 50].tobytes() for s in starts]
    rank = {p: i for i, p in enumerate(sorted(set(passages)))}
    order = {c: i for i, c in enumerate(sorted(set(classes.tolist())))}
    assert [order[c] for c in classes.tolist()] == [rank[p] for p in passages]


def test_leaks_are_found_in_spite_of_changes(spark, none):
    item, long_item = prose(7, 25), prose(8, 80)
    texts = {
        1: prose(20, 50) + item + prose(21, 50),
        2: prose(22, 50) + changed(item, 6, 17) + prose(23, 9),
        3: prose(24, 40) + item[:12] + ["inserted"] + item[12:],
        4: prose(25, 40) + item[:6] + prose(26, 60),
        5: prose(27, 30) + long_item[10:60],
        6: prose(28, 300),
    }
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()] + [(7, None), (8, "")], "doc_id int, text string")
    bench = [(1, " ".join(item).upper()), (2, " ".join(long_item)), (3, "ba"), (4, None), (1, " ".join(item).upper())]
    bench = spark.createDataFrame(bench, "item_id int, text string")
    got = sorted((r.doc_id, r.item_id) for r in decontamination.leaks(docs, bench).collect())
    # The third item is a single word: it is in every text that has this word.
    with_word = [(i, 3) for i, t in texts.items() if "ba" in t]
    assert got == sorted([(1, 1), (2, 1), (3, 1), (5, 2), *with_word])
    assert decontamination.leaks(none, bench).count() == 0
    assert decontamination.leaks(docs, bench.limit(0)).count() == 0


def test_benchmark_items_of_any_length_are_found(spark):
    """Of items of 1 to 12 words, each whole one is found, and each of 8 or more words with any
    one word changed; nothing else is."""
    items = {n: [f"w{n}x{k}" for k in range(n)] for n in range(1, 13)}
    texts = {(n, None): prose(n, 20) + item + prose(50 + n, 20) for n, item in items.items()}
    texts |= {(n, k): prose(n, k) + changed(item, k) + prose(60 + n, 20) for n, item in items.items() for k in range(n)}
    names = dict(enumerate(texts))
    docs = spark.createDataFrame([(i, " ".join(texts[name])) for i, name in names.items()], "doc_id int, text string")
    bench = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id int, text string")
    got = sorted((r.doc_id, r.item_id) for r in decontamination.leaks(docs, bench).collect())
    assert got == [(i, n) for i, (n, k) in names.items() if k is None or n >= 8]


def test_documents_with_a_common_short_item_are_kept(spark, tmp_path):
    bench = [(1, "yes"), (2, "five words make an item")]
    spark.createDataFrame(bench, "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, "well yes of course"), (2, "here five  words make an Item")], "doc_id int, text string")
    assert [r.doc_id for r in decontamination.stage(spark, docs, str(tmp_path)).collect()] == [1]


def test_pieces_hold_the_tokenizer_s_ids(docs, none):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    packed = packing.pack(packing.token_pieces(docs.select("doc_id", "text"), path, 1, 500), 500).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted((r for r in packed if r.doc_id == i), key=lambda r: r.piece)
        assert b"".join(bytes(r.ids) for r in own) == struct.pack(f"<{len(ids)}I", *ids)
        assert [r.start for r in own] == list(range(0, len(ids), 500))
    sequences = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 500 and len(sequences) <= -(-sum(sequences.values()) // 500) + 1
    assert packing.pack(packing.token_pieces(none.select("doc_id", "text"), path, 1)).count() == 0


@pytest.mark.parametrize("text", ["Don't STOP. it's 3.5%,", "É é İstanbul ΣΑΣ", "a<|endoftext|>b", "x.. ,;y 12ab ć ́"])
def test_words_have_the_ids_of_whole_texts(text):
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder(text) == struct.pack(f"<{len(ids)}I", *ids)


def test_crossover_keeps_every_piece_once():
    rng = random.Random(3)
    lengths = [rng.randint(1, 60) for _ in range(200)]
    parents = []
    for seed in (1, 2):
        parents.append(packing.Packing(lengths, 100))
        parents[-1].best_fit(random.Random(seed).sample(range(200), 200))
    child = packing.crossover(*parents, rng)
    assert sorted(itertools.chain(*child.sequences)) == list(range(200))
    assert [100 - sum(lengths[i] for i in s) for s in child.sequences] == child.free


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 3), (4, 2)])
def test_neighbours_on_the_curve_are_one_step_apart(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    places = sharding.hilbert_index(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_readable(spark, docs, none):
    placed = sharding.shards(docs.union(docs), 5)
    rows = placed.collect()
    slots = {k: sorted(r.slot for r in rows if r.shard == k) for k in range(5)}
    assert {len(s) for s in slots.values()} <= {6, 7} and all(s == list(range(len(s))) for s in slots.values())
    assert {r.doc_id: r.text_crc32 for r in rows} == {i: zlib.crc32((t or "").encode()) for i, t in enumerate(TEXTS)}
    location = fresh_location(spark, "shards")
    sharding.write_shards(placed, location)
    assert spark.read.parquet(location).groupBy("shard").count().count() == 5
    assert sharding.shards(none, 5).count() == 0


def test_archives_read_back_what_was_written(spark, monkeypatch):
    html = ["<p>ä</p>", None, "", "<p>ä</p>", "x\r\n\r\ny" * 500, "<p>ä</p>"]
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://a.org/{i} b", h, 1) for i, h in enumerate(html)], "page_id int, url string, html string, offset int")
    location = os.path.abspath(fresh_location(spark, "warc").removeprefix("file:"))
    index = warc.write_archives(pages, location)
    got = {r.page_id: r for r in warc.read_records(index, location).collect()}
    assert [got[i].refers_to for i in range(6)] == [None, None, 1, 0, None, 0]
    for i, h in enumerate(html):
        payload = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), warc.digest(payload))
        assert got[i].payload == (payload if got[i].refers_to is None else None)
    # Archives are read by more tasks the more bytes they have.
    monkeypatch.setattr(warc, "TASK_BYTES", sum(r.length for r in index.collect()) // 3)
    assert warc.read_records(index, location).rdd.getNumPartitions() == 4
    chosen = warc.read_records(index.where("page_id = 4"), location).collect()
    assert [(r.page_id, r.url) for r in chosen] == [(4, None)]
    assert warc.write_archives(pages.limit(0), location + "-none").count() == 0


def test_languages_are_told_apart(spark, none):
    german = ["der hund und die katze schlafen nicht", "wir gehen heute nach hause", "das ist ein schönes haus"]
    english = ["the dog and the cat are not asleep", "we are going home today", "this is a beautiful house"]
    rows = [(t, "de") for t in german] + [(t, "en") for t in english] + [(None, "en"), ("123", "fr"), ("the", None)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["de", "en"]
    tests = spark.createDataFrame([("The house and the dog",), ("Die Katze und das Haus",), ("42 !",), (None,), ("",)], "text string").withColumn("score", F.lit("x"))
    got = {r.text: (r.lang_pred, 0 <= r.score <= 1) for r in language.predict(tests, model).collect()}
    assert got == {"The house and the dog": ("en", True), "Die Katze und das Haus": ("de", True), "42 !": ("und", True), None: ("und", True), "": ("und", True)}
    empty = language.train(none)
    assert {r.lang_pred for r in language.predict(tests, empty).collect()} == {"und"}


def test_rules_and_links_judge_pages(spark):
    urls = {
        "http://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
        "http://x.example.com/de/1#f": ("x.example.com", "/de/1", "example.com/de/", "block"),
        "http://b.org?x=/fr/": ("b.org", "", None, "allow"),
        "http://friend.com/": ("friend.com", "/", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, '<a href="http://example.net/de/">' if u == "http://friend.com/" else None) for i, u in enumerate(urls)], "page_id int, url string, html string")
    got = url_filter.judge(pages, url_filter.page_links(pages)).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == list(urls.values())


def test_trust_spreads_until_it_has_settled(spark):
    # A chain of links that ends at a blocked host, and two hosts that link to each other.
    links = [(f"http://h{k + 1}.com/", f"http://h{k}.com/") for k in range(20)] + [("http://a.org/", "http://b.org/"), ("http://b.org/", "http://a.org/")]
    seeds = spark.createDataFrame([("h0.com", "block"), ("a.org", "allow")], "host string, kind string")
    got = {r.host: (r.trust, r.distrust) for r in url_filter.host_scores(seeds, spark.createDataFrame(links, "url string, target string")).collect()}
    want = {f"h{k}.com": (0, 0.15 * 0.85**k) for k in range(21)} | {"a.org": (0.15 / (1 - 0.85**2), 0), "b.org": (0.15 * 0.85 / (1 - 0.85**2), 0)}
    assert got.keys() == want.keys()
    for name, scores in want.items():
        assert got[name] == pytest.approx(scores, rel=1e-4)


def test_calls_follow_what_they_need(spark):
    # The chat turns are made up for this test.
    messages = spark.createDataFrame([(1, 0, "user", "hi"), (1, 9, "assistant", None), (2, 0, "user", "ho")], "conv_id int, turn int, role string, text string")
    calls = [
        (1, 1, "late", "add", '{"b": 2, "a": 1}', ["early", "missing"]),
        (1, 3, "early", "add", '{"a": "x"}', []),
        (1, 4, "loop1", "add", '{"a": 1}', ["loop2"]),
        (1, 4, "loop2", "add", '{"a": 1}', ["loop1"]),
        (1, 5, "odd", "none", "{", None),
        (2, 1, None, "add", '{"a": 1}', None),
    ]
    calls = spark.createDataFrame(calls, "conv_id int, turn int, call_id string, name string, arguments string, uses array<string>")
    results = spark.createDataFrame([(1, 2, "late", "3"), (1, 6, "late", "4"), (1, 7, "nobody", "5")], "conv_id int, turn int, call_id string, content string")
    schemas = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}}}
    rows = tool_calls.format_chats(messages, calls, results, schemas).orderBy("conv_id", "position").collect()
    got = [(r.position, r.role, r.call_id, r.status) for r in rows if r.conv_id == 1]
    assert [g[0] for g in got] == list(range(10))
    assert [g[1:] for g in got if g[2] in ("early", "late")] == [
        ("call", "early", "invalid_arguments"), ("call", "late", "ok"), ("result", "late", "ok"), ("result", "late", "repeated_result"),
    ]
    status = {g[2]: g[3] for g in got if g[1] == "call"} | {g[2]: g[3] for g in got if g[2] == "nobody"}
    assert status == {"early": "invalid_arguments", "late": "ok", "loop1": "cycle", "loop2": "cycle", "odd": "unknown_tool", "nobody": "orphan_result"}
    assert next(r.json for r in rows if r.call_id == "late") == '{"arguments":{"a":1,"b":2},"id":"late","name":"add","role":"call"}'
    assert tool_calls.format_chats(messages.limit(0), calls.limit(0), results.limit(0), schemas).count() == 0


def test_calls_that_share_an_identifier_are_all_kept(spark):
    # The chat turns are made up for this test.
    calls = [
        (1, 1, "call_0", "add", '{"a": 1}', ["call_1"]),
        (1, 1, "call_0", "add", '{"a": 1}', ["call_1"]),
        (1, 1, "call_0", "add", '{"a": 2}', None),
        (1, 2, "call_0", "add", '{"a": 3}', ["call_2"]),
        (1, 3, "call_1", "add", '{"a": 4}', []),
        (1, 6, "call_2", "add", '{"a": 5}', ["call_0"]),
        (None, 1, "call_0", "add", '{"a": 6}', []),
        (None, 2, "call_0", "add", '{"a": 7}', []),
    ]
    calls = spark.createDataFrame(calls, "conv_id int, turn int, call_id string, name string, arguments string, uses array<string>")
    results = spark.createDataFrame([(1, 4, "call_0", "x")], "conv_id int, turn int, call_id string, content string")
    messages = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    rows = tool_calls.format_chats(messages, calls, results, {"add": {}}).orderBy("conv_id", "position").collect()
    number = lambda r: int(re.search(r'"a":(\d)', r.json)[1]) if r.role == "call" else r.role
    assert [(r.call_id, number(r), r.status) for r in rows if r.conv_id == 1] == [
        ("call_1", 4, "no_result"), ("call_0", 1, "ok"), ("call_0", "result", "ok"),
        ("call_0", 1, "repeated_call"), ("call_0", 2, "repeated_call"),
        ("call_2", 5, "no_result"), ("call_0", 3, "repeated_call"),
    ]
    assert [(number(r), r.status == "repeated_call") for r in rows if r.conv_id is None] == [(6, False), (7, True)]


def test_near_copies_link_whatever_integer_the_id_is(spark):
    rows = [(i, " ".join(changed(BASE, *at))) for i, at in enumerate([(), (60,), (90,)])]
    for kind in ("int", "bigint"):
        got = near_dedup.near_duplicates(spark.createDataFrame(rows, f"doc_id {kind}, text string")).collect()
        assert {(r.doc_id, r.component_id) for r in got} == {(0, 0), (1, 0), (2, 0)}


def test_stages_drop_by_text_where_ids_are_null_or_shared(spark, tmp_path):
    stage = lambda f, rows: sorted(map(tuple, f(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), str(tmp_path)).collect()), key=str)
    assert stage(exact_dedup.stage, [(None, "x y"), (None, "x y"), (2, "x  y"), (None, "z"), (None, "z")]) == [(2, "x  y"), (None, "z")]
    base, near, other, more = " ".join(BASE), " ".join(changed(BASE, 60)), " ".join(prose(5, 50)), " ".join(prose(6, 50))
    assert stage(near_dedup.stage, [(None, base), (1, near), (1, other), (None, more)]) == sorted([(1, near), (1, other), (None, more)], key=str)
    spark.createDataFrame([(1, other)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert stage(decontamination.stage, [(None, other), (3, other), (3, more), (None, base)]) == sorted([(3, more), (None, base)], key=str)


def test_texts_stay_when_none_is_labelled(spark):
    docs = spark.createDataFrame([(1, "the dog", None), (2, "42", "en"), (3, None, "en")], "doc_id int, text string, lang string")
    assert [r.doc_id for r in language.stage(spark, docs, "").collect()] == [1]


def test_a_large_group_of_near_copies_makes_few_pairs(spark):
    # Copies of one text, each with words of its own changed, so that many pairs among them are not similar.
    base, rng = prose(8, 200), random.Random(8)
    texts = [" ".join(changed(base, *rng.sample(range(200), rng.choice([2, 4, 6])))) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    seen = []
    similar = near_dedup._similar

    def counted(pairs, *rest):
        seen.append(pairs.count())
        return similar(pairs, *rest)

    near_dedup._similar = counted
    try:
        got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    finally:
        near_dedup._similar = similar
    assert sum(seen) < 60 * len(texts)  # all pairs would be 300 for each text
    sets = [{tuple(t.split()[i : i + 5]) for i in range(196)} for t in texts]
    root = list(range(len(texts)))
    for i, j in itertools.combinations(root[:], 2):
        if 4 * len(sets[i] & sets[j]) >= 3 * len(sets[i] | sets[j]):
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    assert [got[i] for i in range(len(texts))] == root


def test_token_ids_equal_the_tokenizer(spark):
    path = packing.default_tokenizer()
    with open(path, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    rng = random.Random(9)
    letters = ["TAKSİ", "İ", "i̇", "ß", "é", "A", "b", "7", ".", ",", "!?", "'", " ", "\n", "日", "ǅ", "ﬁ"]
    texts = ["TAKSİ. TAKSİ, taksi.", *("".join(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(3000))]
    for text in texts:
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder(text), "<u4").tolist() == want, text


def test_packed_pieces_keep_columns_of_any_name(spark):
    kind = "doc_id bigint, piece int, length bigint, position string, total string, own int, mix string"
    rows = [(i, 0, 1 + i % 7, f"p{i}", None, i, "m") for i in range(50)]
    got = packing.pack(spark.createDataFrame(rows, kind), capacity=10).collect()
    assert sorted(tuple(r)[:7] for r in got) == rows


def test_odd_arguments_do_not_stop_the_job(spark):
    # Tool calls made up for this test.
    deep = "[" * 200_000 + "]" * 200_000
    texts = ['{"n": 1.0}', '{"n": "\\ud800"}', '{"n": NaN}', '{"n": 1e999}', deep, None, '{"n": 1.5}', '{"m": "\\ud83d\\ude00"}']
    calls = [(1, i, f"c{i}", "count", text, []) for i, text in enumerate(texts)]
    schema = {"count": {"type": "object", "properties": {"n": {"type": "integer"}}}}
    got = tool_calls.format_chats(
        spark.createDataFrame([], "conv_id bigint, turn int, role string, text string"),
        spark.createDataFrame(calls, "conv_id bigint, turn int, call_id string, name string, arguments string, uses array<string>"),
        spark.createDataFrame([], "conv_id bigint, turn int, call_id string, content string"),
        schema,
    ).collect()
    assert got
    assert tool_calls.canonical(tool_calls.parsed(texts[1])) == '{"n":"\\ud800"}'
    assert tool_calls.canonical(tool_calls.parsed(texts[7])) == '{"m":"\U0001f600"}'
    assert tool_calls.fits_schema(1.0, {"type": "integer"}) and not tool_calls.fits_schema(1.5, {"type": "integer"})


def test_language_stage_keeps_columns_named_like_a_prediction(spark):
    rows = [(i, "the house and the garden " * 5 if i % 2 else "das haus und der garten " * 5, "en" if i % 2 else "de", "mine", i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, lang_pred string, score int")
    kept = language.stage(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == rows


def test_sets_that_differ_much_are_told_apart_by_their_outlines(spark, monkeypatch):
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 1 << 64, 90_000, dtype=np.uint64)
    for one, other in [(pool[:400], pool[40:440]), (pool[:5], pool[5:9]), (pool, pool[70_000:]), (pool[:0], pool[:300])]:
        least = near_dedup._least_difference([near_dedup._outline(one)], [near_dedup._outline(other)])[0]
        assert 0 <= least <= len(np.setxor1d(one, other))
    # All share a rare passage, and nothing else.
    passage = [f"rare{i}" for i in range(40)]
    texts = [" ".join(prose(900 + i, 60) + passage) for i in range(12)]
    built, whole_sets = [], near_dedup._whole_sets

    def counted(docs, members):
        built.append(members.count())
        return whole_sets(docs, members)

    monkeypatch.setattr(near_dedup, "_whole_sets", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert all(r.doc_id == r.component_id for r in near_dedup.near_duplicates(docs).collect())
    assert sum(built) == 0


def test_lists_are_shuffled_in_parts(spark, monkeypatch):
    written, stage = [], near_dedup.staged

    def noted(df, name):
        out = stage(df, name)
        if name == "entries":
            written.append(out.count())
        return out

    monkeypatch.setattr(near_dedup, "staged", noted)
    texts = [" ".join(changed(prose(77, 2000), i)) for i in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.component_id for r in near_dedup.near_duplicates(docs).collect()} == {0}
    assert len(written) > 1 and max(written) < 0.5 * sum(written)


def test_near_duplicates_keep_executors_memory_low(spark, monkeypatch):
    docs = spark.createDataFrame([(i, " ".join(changed(prose(78, 300), i))) for i in range(3)], "doc_id bigint, text string")

    def refused(*args, **kwargs):
        raise AssertionError("rows made in Python start workers of their own in every executor")

    monkeypatch.setattr(type(spark), "createDataFrame", refused)
    spark.conf.unset("spark.sql.parquet.columnarReaderBatchSize")
    assert {r.component_id for r in near_dedup.near_duplicates(docs).collect()} == {0}
    assert int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")) <= 512


def test_lists_of_the_same_sets_are_kept_once(spark):
    # Sets 1, 2 and 3 share a passage, shingles 10 to 29; 1 and 2 also share shingle 30.
    rows = [(shingle, k, 100, shingle - 10) for shingle in range(10, 30) for k in (1, 2, 3)] + [(30, 1, 100, 20), (30, 2, 100, 20)]
    entries = spark.createDataFrame(rows, "shingle bigint, set_id bigint, size bigint, position bigint")
    known, standing = near_dedup.no_rows(spark, "id", "component"), near_dedup.no_rows(spark, "set_id", "standing")
    lists = near_dedup._open_lists(entries, known, standing)
    assert sorted((r.shingle, r.set_id) for r in lists.collect()) == [(10, 1), (10, 2), (10, 3), (30, 1), (30, 2)]
    assert sorted(map(tuple, near_dedup._open_pairs(lists).collect())) == [(1, 2), (1, 3), (2, 3)]
