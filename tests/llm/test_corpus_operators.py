"""Corpus operators against plain Python versions of the same questions, on
small made-up texts that include NULL, empty, repeated and very long ones."""

import gzip
import hashlib
import io
import json
import os
import re
import zipfile
import zlib

import numpy as np
import pytest

from revsight.llm import (benchmark_overlap, line_spread, page_language, quality_rules, quality_trees, repeated_text,
                          sequence_packing, similarity_join, toxicity, web_archive)

DOCS = "doc_id long, text string, source string, lang string, score double, n long"


def made_up_texts(seed=3, n=60):
    """Invented texts that share passages, lines and near copies."""
    r = np.random.RandomState(seed)
    words = ["".join(chr(97 + c) for c in r.randint(0, 26, r.randint(2, 8))) for _ in range(400)] + ["é", "Ünder,", "l'été"]
    line = lambda k: " ".join(words[i] for i in r.randint(0, len(words), k))
    passages = [line(30) for _ in range(4)]
    texts = ["\n".join([line(r.randint(1, 40)), passages[r.randint(4)], line(r.randint(1, 20))][:r.randint(1, 4)]) for _ in range(n)]
    long = line(400)
    changed = long.split()
    changed[200] = "changed"
    return texts + [None, "", "   \n ", "one", "one", long, " ".join(changed), long, "ha " * 5000, line(12) + "\n" + line(9) * 30]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 13 == 0 else f"site{i % 12}", "en", 0.5, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_statistics_match_plain_counting(docs, texts):
    found = {r["doc_id"]: r for r in quality_rules.judge_documents(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        w, lines = words_of(text), [x for x in (text or "").split("\n") if words_of(x)]
        windows = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
        covered = {p for k, x in enumerate(windows) if windows.count(x) > 1 for p in range(k, k + 8)} if len(w) < 1000 else range(len(w))
        assert found[i]["n_words"] == len(w)
        assert found[i]["word_chars"] == sum(map(len, w))
        assert found[i]["n_dup_lines"] == len(lines) - len(set(lines))
        assert found[i]["n_repeat_words"] == len(covered)
        assert found[i]["base_failed"] == (len(w) < 20 or 100 * len(covered) > 30 * len(w))


def test_hosts_that_mostly_fail_lose_all_documents(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, good if i < 60 or i % 10 == 0 else "junk", "junk.example" if i >= 60 else f"h{i % 6}") for i in range(160)]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(kept[i] for i in range(60)) and not any(kept[i] for i in range(60, 160))


@pytest.mark.parametrize("crowd", [1, repeated_text.CROWD])  # with 1, every edge is compared window by window
def test_repeated_bytes_match_plain_search(docs, texts, crowd):
    size, seen = 32, set()
    found = {r["doc_id"]: r for r in repeated_text.remove_repeats(docs, size=32, crowd=crowd).collect()}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - size + 1):
            gone[p:p + size] |= data[p:p + size] in seen
            seen.add(data[p:p + size])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (found[i]["n_bytes"], found[i]["n_removed"]) == (len(data), int(gone.sum()))
        assert found[i]["n_spans"] == int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        assert found[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_a_repeated_row_is_not_its_own_copy(spark):
    text = " ".join(f"unique{i}" for i in range(40))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert [r["n_removed"] for r in repeated_text.remove_repeats(rows).collect()] == [0, 0, 0]
    # Other text around the shared part: the edges are compared, and the repeated row isn't its own copy there either.
    shared = " ".join(f"shared{i}" for i in range(40))
    rows = spark.createDataFrame([(1, "before " + shared + " after"), (1, "before " + shared + " after"), (2, "other " + shared)],
                                 "doc_id long, text string")
    for crowd in (1, repeated_text.CROWD):
        found = {(r["doc_id"], r["n_removed"]) for r in repeated_text.remove_repeats(rows, crowd=crowd).collect()}
        assert found == {(1, 0), (2, len(shared) + 1)}


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, text in enumerate(texts):
        w = words_of(text)
        sets[i] = frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else None
    first = {}
    for i, s in sets.items():
        first.setdefault(s, i)
    root, links = {i: first[s] if s else i for i, s in sets.items()}, dict.fromkeys(sets, 0)
    for a in sets:
        for b in {i for s, i in first.items() if s and i != first[sets[a]]} if sets[a] else ():
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    for options in ({}, {"bucket_size": 1, "block_size": 1}):  # the latter splits every bucket
        found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similarity_join.near_duplicates(docs, **options).collect()}
        assert found == {i: (root[i], links[i]) for i in sets}


def test_near_duplicates_of_common_passages_survive_every_split(spark):
    # Invented texts made up of a few passages that many of them share, each with a partner near the threshold.
    r = np.random.RandomState(5)
    passages = [" ".join(f"p{p}w{k}" for k in range(24)) for p in range(60)]
    rows = []
    for _ in range(1500):
        own = list(r.choice(60, 11, replace=False))
        rows += [own[:10], own[:9] + own[10:]]
    texts = [" ".join(passages[p] for p in row) + f" end{i}" for i, row in enumerate(rows)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r["class_id"] for r in similarity_join.near_duplicates(docs, bucket_size=16).collect()}
    assert [i for i in range(0, len(rows), 2) if found[i] != found[i + 1]] == []



def test_benchmark_items_are_found_in_any_order(spark):
    item = " ".join(f"w{i}" for i in range(40))
    halves = item.split()
    moved = "Before. " + " ".join(halves[20:]) + " between, " + " ".join(halves[:20]).upper() + "!"
    docs = spark.createDataFrame([(1, item), (2, moved), (3, " ".join(halves[:15])), (4, None), (5, ""), (6, "w1 w2")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "w1 w2"), (10, "...")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["tiles"] for r in benchmark_overlap.benchmark_leaks(docs, items, block_bytes=60).collect()}
    assert found == {(1, 7): 1, (2, 7): 2, (6, 9): 1, (1, 9): 1, (2, 9): 1, (3, 9): 1}
    assert benchmark_overlap.benchmark_leaks(docs, items.limit(0)).count() == 0


def test_benchmark_leaks_equal_plain_tiling(spark):
    # Invented items with a common preamble, short ones among them, and texts that hold parts of them in any order.
    r = np.random.RandomState(9)
    preamble = [f"read{k}" for k in range(12)]
    items = [preamble + [f"i{i}w{k}" for k in range(r.randint(3, 30))] for i in range(300)] + [["two", "words"], ["a", "b", "a"], ["i1w0", "i1w1"]]
    texts = [preamble * 3, [], ["words", "two"], ["x"] * 50 + ["two", "words"] + ["x"] * 50, ["a", "b"] * 9]
    for i in range(60):
        own, cut = items[r.randint(len(items))], r.randint(1, 14)
        texts.append(["x"] * r.randint(9) + own[cut:] + ["y"] + own[:cut] + (own * r.randint(3))[:r.randint(40)])

    def marked(item, text):
        size, free_item, free_text, total = min(5, len(item)), set(range(len(item))), set(range(len(text))), 0
        while True:
            best = (0, 0, 0)
            for a in range(len(item)):
                for b in range(len(text)):
                    n = 0
                    while a + n in free_item and b + n in free_text and item[a + n] == text[b + n]:
                        n += 1
                    best = max(best, (n, -a, -b))
            n, a, b = best[0], -best[1], -best[2]
            if n < size:
                return total
            free_item -= set(range(a, a + n))
            free_text -= set(range(b, b + n))
            total += n

    expected = {(t, i): n for t, text in enumerate(texts) for i, item in enumerate(items)
                if len(set(item) & set(text)) >= 0.6 * len(set(item)) and (n := marked(item, text)) >= 0.6 * len(item)}
    docs = spark.createDataFrame([(t, " ".join(text)) for t, text in enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["marked_words"] for r in benchmark_overlap.benchmark_leaks(docs, table).collect()}
    assert found == expected and (3, 300) in found and (2, 300) not in found and len(found) > 40


def test_tiles_never_overlap():
    # Words 0-9 of the item stand at 5-14, words 6-15 at 20-29: the second match loses its first four.
    a = [(i, 5 + i) for i in range(8)] + [(6 + i, 20 + i) for i in range(8)]
    tiles = benchmark_overlap.tile(*(np.array(x) for x in zip(*a)), 3)
    assert tiles == [(0, 5, 10), (10, 24, 6)]


def test_packing_keeps_every_token(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = sequence_packing.pack_documents(docs, path, length=64, max_open=4).collect()
    encode, pieces, sequences = Tokenizer.from_file(path).encode, {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids, found = encode(text or "", add_special_tokens=False).ids + [1], sorted(pieces[i], key=lambda r: r["piece"])
        assert [r["start"] for r in found] == list(range(0, len(ids), 64))
        assert [r["ids_crc32"] for r in found] == [
            zlib.crc32(np.array(ids[k:k + 64], "<u4").tobytes()) for k in range(0, len(ids), 64)]
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1].tolist()]
        assert sum(n for _, n in places) <= 64


def test_odd_words_get_the_tokenizer_s_ids():
    # Made-up strings with case, accents, controls and special tokens that are easy to get wrong.
    odd = ["İstanbul ΣΑΣ it's DON'T éa x y", "a\x1cb c", "<|endoftext|> a", "№5 ½ ﬁ 𝒳 ...!? a.b,c 12ab", "Ÿ Ĳ ß é", "á, ́b"]
    coder = sequence_packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), max_words=5)
    assert list(coder.encode(odd)) == coder._whole(odd)


def test_each_character_gets_the_tokenizer_s_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    characters = [chr(c) for c in range(1 << 16) if not 0xD800 <= c < 0xE000]
    texts = characters + [f"Ab{c}cd" for c in characters]
    plain = Tokenizer.from_file(path).encode_batch_fast(texts, add_special_tokens=False)
    for text, ids, expected in zip(texts, sequence_packing.WordEncoder(path).encode(texts), plain):
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids, repr(text)


def test_lines_on_many_sites_stay_in_one_document_only(spark):
    rows = [(i, f"own line {i}\nshared by all\n\nshared by few" if i < 5 else f"own line {i}\nshared by all", f"s{i}", "x") for i in range(12)]
    rows += [(20, None, "s1", "x"), (21, "", "s1", "x"), (None, "shared by all", "s1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lines_removed string")
    found = {r["doc_id"]: r for r in line_spread.drop_shared_lines(docs, min_sites=10).collect()}
    assert len(found) == 15 and found[0]["text"] == rows[0][1] and found[20]["text"] is None
    assert found[1]["text"] == "own line 1\n\nshared by few" and found[11]["text"] == "own line 11"
    assert found[None]["text"] == "shared by all" and found[11]["lines_removed"] == 1


def test_archived_pages_come_back(spark, workdir):
    page = "<p>same</p>"
    rows = [(1, "http://a.example/", page), (2, None, page), (3, "http://b.example/ x", None), (4, "u", ""), (5, "u", "é" * 9000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    packages = web_archive.write_packages(pages, f"file://{workdir}/archives", package_bytes=5000)
    read = web_archive.read_packages(packages, range_bytes=100)
    assert read.rdd.getNumPartitions() > 1  # several tasks read, although the index rows are few
    found = {r["record_id"]: r for r in read.collect()}
    urn = "urn:page:"
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items()} == {
        urn + "1": ("revisit", urn + "2"), urn + "2": ("response", None), urn + "3": ("revisit", urn + "4"),
        urn + "4": ("response", None), urn + "5": ("response", None)}
    assert bytes(found[urn + "5"]["payload"]).decode() == "é" * 9000 and found[urn + "1"]["payload_bytes"] == len(page)
    assert web_archive.read_packages(packages.limit(0)).collect() == []


def test_packages_of_other_tools_are_read(spark, workdir):
    """Two archives, numbers as text, an index in order of addresses and records without digest or page number."""
    def record(name, body):
        block = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + body
        head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nContent-Length: {len(block)}\r\n\r\n"
        return head.encode() + block + b"\r\n\r\n"

    packed, plain = [gzip.compress(record(n, b"<p>" + n.encode())) for n in ("a1", "a2")], record("b1", b"")
    lines = ["!meta {}"]
    lines += [f'com,example)/{k} 2020 {json.dumps({"filename": f, "offset": str(at), "length": str(n)})}' for k, f, at, n in (
        (1, "b.warc", 0, len(plain)), (2, "a.warc.gz", len(packed[0]), len(packed[1])), (3, "a.warc.gz", 0, len(packed[0])))]
    with zipfile.ZipFile(f"{workdir}/other.wacz", "w") as package:
        package.writestr("archive/a.warc.gz", b"".join(packed))
        package.writestr("archive/b.warc", plain)
        package.writestr("indexes/index.cdx.gz", gzip.compress("\n".join(lines).encode()))
    found = web_archive.read_packages(spark.createDataFrame([(f"file://{workdir}/other.wacz",)], "package string")).collect()
    assert {(r["record_id"], bytes(r["payload"])) for r in found} == {
        ("urn:uuid:a1", b"<p>a1"), ("urn:uuid:a2", b"<p>a2"), ("urn:uuid:b1", b"")}


def test_large_zip_directories_are_read():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        for i in range(65_540):  # more members than a plain end record can count
            package.writestr(zipfile.ZipInfo(f"m{i}"), b"x" if i % 2 else b"")
    data = out.getvalue()
    members = web_archive.package_members(lambda at, n: data[at:at + n], len(data))
    at, n = members["m65539"]
    assert len(members) == 65_540 and data[at:at + n] == b"x"


def test_segments_match_repeated_best_search():
    def best(scores, base=0):
        if not len(scores) or scores.max() <= 0:
            return []
        sums = np.concatenate([[0], np.cumsum(scores)])
        _, s, e = max((sums[e] - sums[s], s, e) for s in range(len(scores)) for e in range(s + 1, len(scores) + 1))
        return best(scores[:s], base) + [(base + s, base + e)] + best(scores[e:], base + e)

    for seed in range(40):
        scores = np.random.RandomState(seed).normal(-0.3, 1, 30)
        assert [(s, e) for s, e, _ in toxicity.maximal_segments(scores)] == best(scores)


def test_toxic_passages_are_learned_and_found(spark):
    # "grobian" and "lout" stand for insults in this made-up corpus.
    r = np.random.RandomState(1)
    text = lambda bad: " ".join(["lout" if bad and k % 9 == 4 else "grobians" if bad and k % 9 == 5 else f"w{r.randint(300)}" for k in range(60)])
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)] + [(600, None, 0), (601, "", 0)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(data, data)
    found = toxicity.score_toxicity(data, model).join(data, "doc_id").collect()
    assert len(found) == 602
    assert np.mean([(r["score"] >= 0.5) == bool(r["toxic"]) for r in found if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0]) > 0.98
    assert all(r["passages"] for r in found if r["toxic"])
    none = toxicity.fit_toxicity(data, data.where("toxic = 0"))
    assert max(r["score"] for r in toxicity.score_toxicity(data, none).collect()) < 0.5


def test_trees_learn_what_marks_poor_texts(spark, texts):
    r = np.random.RandomState(2)
    rows = [(i, " ".join(f"w{r.randint(999)}" + ("###" if i % 3 == 0 and k % 4 == 0 else "") for k in range(r.randint(5, 90))), int(i % 3 > 0)) for i in range(500)]
    data = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    found = quality_trees.score_quality(data, quality_trees.fit_quality(data, data)).join(data, "doc_id").collect()
    held = [r for r in found if r["quality"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0]
    assert len(found) == 502 and np.mean([(r["score"] >= 0.5) == bool(r["quality"]) for r in held]) > 0.97
    assert {r["score"] for r in quality_trees.score_quality(data, quality_trees.fit_quality(data, data.limit(0))).collect()} == {0.5}


def test_page_language_weighs_text_markup_and_host(spark):
    en, de = "the house and the garden with this thing ", "das haus und der garten mit diesem ding "
    docs = spark.createDataFrame([(en * 3, "en"), (de * 3, "de")] * 15, "text string, lang string")
    rows = [(i, f"http://www.haus.example/{i}", f'<html lang="de"><p>{de * 4}') for i in range(8)]
    rows += [(10, "http://www.haus.example/x", "<p>"), (11, "http://b.example/", f'<html lang="de"><p>{en * 9}'), (12, None, None)]
    found = {r["page_id"]: r["lang"] for r in page_language.identify_languages(
        spark.createDataFrame(rows, "page_id long, url string, html string"), *page_language.fit_text_model(docs)).collect()}
    assert [found[i] for i in (0, 10, 11)] == ["de", "de", "en"] and found[12] in ("de", "en")


def test_page_language_knows_rare_and_only_declared_languages(spark):
    en, fr = "the house and the garden with this thing ", "la maison et le jardin avec cette chose "
    pl = "dom i ogród oraz wszystko, co się w nich znajduje, żółty źrebak "
    docs = spark.createDataFrame([(en * 30, "en")] * 30 + [(fr * 3, "fr")], "text string, lang string")
    rows = [(i, "http://dom.example/", f'<html lang="pl"><p>{pl * 9}') for i in range(4)]
    rows += [(4, "http://dom.example/x", f"<p>{pl * 9}"), (5, "http://b.test/", f'<html lang="fr"><p>{fr * 9}'),
             (6, "http://c.test/", f'<html lang="pl"><p>{en * 9}'), (7, "http://c.test/", f"<p>{en * 9}")]
    found = page_language.identify_languages(spark.createDataFrame(rows, "page_id long, url string, html string"),
                                             *page_language.fit_text_model(docs)).orderBy("page_id").collect()
    assert [r["lang"] for r in found] == ["pl"] * 5 + ["fr", "en", "en"]


def test_page_language_of_long_pages_and_without_a_text_model(spark):
    r = np.random.RandomState(4)
    first = np.array([0, 0, 3, 3, 2_500_000, 2_500_007])  # texts of no, few and very many trigrams
    table, keys = r.rand(50, 3), r.randint(0, 50, first[-1])
    sums = page_language.summed_rows(table, keys, first)
    assert np.allclose(sums, [np.bincount(keys[a:b], minlength=50) @ table for a, b in zip(first, first[1:])])
    none = page_language.fit_text_model(spark.createDataFrame([], "text string, lang string"))
    rows = [(1, "http://a.test/", '<html lang="pl"><p>dom'), (2, "http://a.test/2", "<p>dom"), (3, "http://b.test/", "<p>dom"), (4, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["lang"] for r in page_language.identify_languages(pages, *none).collect()}
    assert found == {1: "pl", 2: "pl", 3: None, 4: None}
    assert page_language.identify_languages(pages.limit(0), *none).collect() == []


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for found in (quality_rules.judge_documents(none), repeated_text.remove_repeats(none), similarity_join.near_duplicates(none),
                  sequence_packing.pack_documents(none, path), line_spread.drop_shared_lines(none)):
        assert found.count() == 0
