"""The text operators against plain versions of what they compute, on small made-up rows."""

from __future__ import annotations

import io
import os
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riskloom.llm import (
    clusters, decontaminate, embeddings, licenses, minhash, packing, quality, token_counts, token_files, toxicity,
    url_rules,
)
from riskloom.llm.token_ids import TextEncoder, read_definition
from riskloom.operators import components

WORDS = [f"w{i}" for i in range(400)]
TEXTS = "doc_id long, text string, score string, words string"  # the last two clash with columns of the operators


def words(seed: int, n: int) -> list[str]:
    return [WORDS[i] for i in np.random.default_rng(seed).integers(0, len(WORDS), n)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], TEXTS)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


ODD = ["", None, "  \n\t ", "a", "A a  b\n c", "it's <|endoftext|> 'S x y 　z", "É, é é. —, İI", "x" * 5000]


def components_of(nodes, links):
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_of_chain_star_and_loop(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(200, 260)] + [(300, 300), (None, 5)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(61)} | {100: 100} | {
        i: 100 for i in range(200, 260)}


def test_near_duplicates_equal_all_pairs(spark):
    texts = list(ODD)
    for seed in range(25):
        base = words(seed, 40 + 10 * seed)
        texts.append(" ".join(base))
        for change in range(4):
            copy = list(base)
            for at in range(0, len(copy), 12 * (change + 1)):
                copy[at] = "changed"
            texts.append(" ".join(copy).upper())
    sets = [{tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if (w := re.findall(r"[^ \t\n]+", (t or "").lower()))
            else set() for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if sets[a] and len(sets[a] & sets[b]) * 10 >= 8 * len(sets[a] | sets[b])]
    found = minhash.near_duplicates(table(spark, texts), 2, 0.8).collect()
    assert {r.doc_id: r.component_id for r in found} == components_of(range(len(texts)), links)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_hidden_similarity_is_estimated_from_low_bits():
    a, b = np.arange(1000, dtype=np.uint64), np.arange(200, 1200, dtype=np.uint64)
    from riskloom.llm.words import mix

    one, two = (minhash.packed_bits(minhash.minima(mix(x))) for x in (a, b))
    assert abs(minhash.estimated_similarity(one, two[None])[0] - 800 / 1200) < 0.2


def test_signatures_of_very_short_texts_pass_at_the_similarity_asked_for():
    least = minhash.lowest_estimate(0.8)
    for shingles in np.random.default_rng(6).integers(0, 1 << 63, (10_000, 5), np.uint64):
        one, two = (minhash.packed_bits(minhash.minima(x)) for x in (shingles, shingles[:4]))
        assert minhash.estimated_similarity(one, two[None])[0] >= least


SPECIAL = ["one <|endoftext|> two", "a<|endoftext|><|endoftext|>b  <|endoftext|>\n", "*<|endoftext|>* <|endoftext |> <|endof", "text|>",
           "<|startoftext|> x<|ENDOFTEXT|>", "<|endoftext|>"]


@pytest.mark.parametrize("as_text", [False, True])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_tokenizer(name, as_text):
    texts = [*ODD, *SPECIAL, " ".join(words(1, 300)) + "\n\nEnd. ", "(a.b) .'s don't 3.5 1a"]
    plain = Tokenizer.from_file(tokenizer(name))
    if as_text:
        plain.encode_special_tokens = True
    found = TextEncoder(read_definition(tokenizer(name)), as_text).texts(pa.array(texts))
    assert [f.tolist() for f in found] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_packing_is_whole_and_full(spark):
    texts = [*ODD, *(" ".join(words(i, 5 + 7 * i)) for i in range(60))]
    rows = packing.pack_documents(table(spark, texts), read_definition(tokenizer("word_bpe_49k.json")), 1, 64).collect()
    sequences: dict = {}
    ids: dict = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
        ids.setdefault(r.doc_id, {})[r.piece] = np.frombuffer(r.token_ids, "<u4").tolist()
    total = sum(sequences.values())
    assert max(sequences.values()) <= 64 and len(sequences) <= 1 + -(-total // 64)
    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    for i, text in enumerate(texts):
        whole = [n for k in sorted(ids[i]) for n in ids[i][k]]
        assert whole == plain.encode(text or "", add_special_tokens=False).ids + [1]


def test_fullest_combination_equals_trying_all():
    rng = np.random.default_rng(3)
    for _ in range(60):
        lengths, room = rng.integers(1, 30, 8), int(rng.integers(1, 90))
        counts = np.bincount(lengths, minlength=100)
        best = max(s for k in range(9) for c in combinations(lengths.tolist(), k) if (s := sum(c)) <= room)
        chosen = packing.fullest_combination(counts, room)
        assert sum(chosen) == best and (np.bincount(chosen or [0], minlength=100)[1:] <= counts[1:]).all()


def test_token_files_round_trip_and_damage(spark):
    docs = table(spark, ODD)
    manifest = token_files.write_token_files(docs, read_definition(tokenizer("byte_bpe_50k.json")), 0)
    start = 0
    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for r in sorted(token_files.read_token_files(spark, manifest).collect(), key=lambda r: r.doc_id):
        ids = plain.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, np.frombuffer(r.token_ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    shuffled = {r.doc_id: bytes(r.token_ids) for r in token_files.read_shuffled(spark, manifest, 7).collect()}
    assert shuffled == {r.doc_id: bytes(r.token_ids) for r in token_files.read_token_files(spark, manifest).collect()}
    record = bytearray(token_files.frame(b"payload"))
    record[14] ^= 1
    with pytest.raises(token_files.DamagedRecord):
        list(token_files.read_frames(io.BytesIO(record)))


def test_benchmark_hits_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 30)  # several blocks
    items = [" ".join(words(100 + i, n)) for i, n in enumerate((20, 30, 13, 5, 1))] + [None, "..."]
    docs = [*ODD, items[0], f"x {items[1]} y {items[3]}", " ".join(items[2].split()[:12]), items[4] * 2 + " " + items[4]]
    found = decontaminate.benchmark_hits(table(spark, docs), spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string")).collect()
    for r in found:
        text = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (docs[r.doc_id] or "").lower())
        hit, names = set(), set()
        for k, item in enumerate(items[:5]):
            w = item.split()
            size = min(13, len(w))
            for i in range(len(w) - size + 1):
                for at in range(len(text) - size + 1):
                    if text[at:at + size] == w[i:i + size]:
                        hit |= set(range(at, at + size))
                        names.add(str(k))
        assert (r.n_hit, r["items"]) == (len(hit), sorted(names))


def test_maximal_segments_equal_the_definition():
    def split(scores, at):  # the best segment, then those to its left and right
        best = max(((sum(scores[a:b]), -(b - a), -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)),
                   default=(0,))
        if best[0] <= 0:
            return []
        a, b = -best[2], -best[2] - best[1]
        return split(scores[:a], at) + [(at + a, at + b)] + split(scores[b:], at + b)

    rng = np.random.default_rng(5)
    for _ in range(100):
        scores = rng.normal(-0.2, 1, 12)
        assert [(a, b) for a, b, _ in toxicity.maximal_segments(scores)] == split(scores.tolist(), 0)


def test_toxicity_finds_inserted_words(spark):
    texts, labels = [], []
    for i in range(400):  # made-up insults stand for toxic words
        text = words(i, 60)
        if i % 4 == 0:
            text[20:20] = ["grobnik", "grobnikal", "snarfel"]
        texts.append(" ".join(text))
        labels.append((i, int(i % 4 == 0)))
    docs = table(spark, [*texts, "", None, "grobnikest snarfel grobnik"])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels[:300], "doc_id long, toxic int"))
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((found[i].score >= 0.7) == bool(y) for i, y in labels[300:])
    assert found[402].score >= 0.7 > found[400].score == found[401].score
    assert found[304].passages[0].start == 20


def test_quality_learns_without_labels(spark):
    good = [" ".join(words(i, 80)).capitalize() + "." for i in range(300)]
    poor = [" ".join(w + "$$$" for w in words(i, 80)) for i in range(40)] + ["Buy " * 100] * 20
    docs = table(spark, [*good, *poor, "", None])
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs)).collect()}
    assert all(scores[i] >= 0.5 for i in range(300)) and all(scores[i] < 0.5 for i in range(300, 360))
    assert scores[360] == scores[361]


def test_longest_match_counts():
    vocabulary = [b"ab", b"abcd", b"bc", b"cde", b"bcdef", b"a", b"d"]
    automaton, rng = token_counts.LongestMatch(vocabulary), np.random.default_rng(2)
    known = {*vocabulary, *(bytes([b]) for b in range(256))}
    for _ in range(200):
        text = bytes(rng.choice(list(b"abcdefg"), rng.integers(1, 15)).tolist())
        at = n = 0
        while at < len(text):
            at += next(k for k in range(5, 0, -1) if text[at:at + k] in known and at + k <= len(text))
            n += 1
        assert automaton.counts(np.frombuffer(text, np.uint8), np.array([0]), np.array([len(text)]))[0] == n


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 32))
    vectors = [(b + rng.normal(size=32) * s).tolist() for b in base for s in (0, 0, 0.1, 0.3, 0.45)]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [], [1.0] * 8]
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors + odd)],
                                 "vec_id long, embedding array<double>, node int")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    links = [(a, b) for a, b in combinations(range(len(unit)), 2) if unit[a] @ unit[b] >= 0.9]
    count = np.bincount(np.array(links).ravel(), minlength=len(vectors + odd))
    found = embeddings.near_embeddings(rows, 0.9).collect()
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate(count.tolist()))
    assert {r.vec_id: r.component_id for r in found} == components_of(range(len(vectors + odd)), links)


def test_clusters_of_embeddings_do_not_grow_with_the_table(spark):
    """Random vectors are no near-duplicates, so none may be gathered with many others to be compared."""
    vectors = np.random.default_rng(5).normal(size=(20_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    rows = spark.createDataFrame([(i, v.tobytes()) for i, v in enumerate(vectors)], "node long, vector binary")
    found = embeddings.vector_clusters(rows, 0.9)
    largest = found.groupBy("component").count().agg({"count": "max"}).first()[0]
    assert (largest or 0) < 300


def test_keys_over_several_batches_lose_no_candidate(spark, monkeypatch):
    monkeypatch.setattr(clusters, "KEY_ROWS", 30)
    rng = np.random.default_rng(6)
    rows = [(int(key), node, int(node % 7).to_bytes(8, "little"))
            for node in range(600) for key in set(rng.choice([1, 2, *range(3, 300)], 3, p=[.2, .1, *[.7 / 297] * 297]))]
    table = spark.createDataFrame(rows, "key long, node long, signature binary")
    found = {r.node: r.component for r in clusters.candidate_clusters(table, lambda one, many: (one == many).all(axis=-1)).collect()}
    for (k, a, s), (l, b, t) in combinations(rows, 2):
        assert k != l or s != t or a == b or found[a] == found[b]


def test_block_decisions_reach_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [(0, "http://bad.example.com/x", None), (1, "https://other.example.org/y", link.format("http://BAD.example.com/x#a")),
             (2, "http://c.example.org/", ""), (3, None, None), (4, "no url", "x"), (5, "http://d.example.org/ok/1", link.format("/z")),
             (6, "http://d.example.org/z?utm_source=a", ""), (7, "http://bad.example.com/q", link.format("//d.example.org/z"))]
    rules = [url_rules.Rule("block", "bad.example.com", "/"), url_rules.Rule("allow", "example.org", "/ok/")]
    found = {r.page_id: r for r in url_rules.judge_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert [found[i].verdict for i in range(8)] == ["block", "block", "allow", "allow", "allow", "allow", "allow", "block"]
    assert found[1].alias_of == 0 and found[6].alias_of == 5 and (found[3].host, found[3].path) == ("", "")


@pytest.mark.parametrize("html", [
    '<meta content="0; url=http://bad.example.com/a/b?x=1&amp;y=2" http-equiv="refresh">',
    "<META HTTP-EQUIV=refresh CONTENT='5;URL=//bad.example.com/a/b?x=1&y=2'>",
    "<link href='http://bad.example.com/a/b?x=1&amp;y=2' rel=\"canonical\">"])
def test_block_reaches_pages_that_link_to_it(spark, html):
    pages = [(0, "http://bad.example.com/a/b?x=1&y=2", ""), (1, "http://good.example.com/", html)]
    rules = [url_rules.Rule("block", "bad.example.com", "/")]
    found = url_rules.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    assert {r.verdict for r in found.collect()} == {"block"}


def test_relative_links_start_from_the_page(spark):
    cases = {"b": "h.org/x/b", "../b?q=1": "h.org/b?q=1", "./b": "h.org/x/b", "/b": "h.org/b", "?q": "h.org/x/y?q",
             "../../../b": "h.org/b", "https://o.org/b": "o.org/b", "": None}
    pages = spark.createDataFrame([(t, f"<link rel=canonical href='{t}'>", "http://h.org/x/y?z=1") for t in cases],
                                  "target string, html string, url string")
    found = pages.select("target", url_rules.linked_addresses(pages.html, pages.url).alias("to")).collect()
    assert {r.target: (r.to or [None])[0] for r in found} == cases


def test_licence_places(spark):
    texts = [*ODD, "Released under the MIT License. mit-license", "GNU General Public License", "cc by by cc by", "mit  licenses"]
    found = {r.doc_id: r for r in licenses.summarised(licenses.license_notices(table(spark, texts))).collect()}
    n = len(ODD)
    assert [(found[i].n_base, found[i].first_word, found[i].last_word, found[i].base_labels) for i in range(n, n + 4)] == [
        (2, 3, 5, "mit"), (1, 0, 0, "gpl"), (2, 0, 3, "cc-by"), (0, None, None, "")]
    assert found[n].score == 1.0 and found[0].n_words == found[1].n_words == 0


def test_empty_tables(spark):
    docs, none = table(spark, []), spark.createDataFrame([], "item_id long, text string")
    definition = read_definition(tokenizer("word_bpe_49k.json"))
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    for result in (minhash.near_duplicates(docs), toxicity.score_toxicity(docs, model),
                   quality.score_quality(docs, quality.fit_quality(docs)), decontaminate.benchmark_hits(docs, none),
                   packing.pack_documents(docs, definition, 1, 64), licenses.license_notices(docs),
                   token_files.read_token_files(spark, token_files.write_token_files(docs, definition, 1)),
                   url_rules.judge_pages(spark.createDataFrame([], "page_id long, url string, html string"), []),
                   embeddings.near_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert result.count() == 0
