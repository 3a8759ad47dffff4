"""Text operators against brute force, exact round trips and held-out accuracy, on small rows made up here."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starling.llm import bpe, langid, packing, passages, simhash, sitelines, sketches, suffixes, topk, webtext
from starling.llm.components import connected_components
from starling.llm.tokens import SpacedEncoder, spaced_encoder, tokenizer_file

DOCS = "doc_id bigint, text string"


def words(seed: int, n: int) -> str:
    """Invented words, for texts that repeat only where a test says so."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghilmnoprstu") for _ in range(pick.randint(2, 8))) for _ in range(n))


def by_id(df) -> dict:
    return {row[0]: row for row in df.collect()}


ODD = [(1, None), (2, ""), (3, "  \n\t "), (4, "One."), (4, "One."), (None, "Without an id."), (5, words(1, 30_000))]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, repeated and very long rows, with columns named like the operators' own."""
    return spark.createDataFrame(ODD, DOCS).withColumns(
        {n: F.lit("x") for n in ("id", "fingerprint", "digest", "host", "source", "salt", "found", "line", "doc", "core")})


def test_components_of_chain_and_star(spark):
    edges = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 140)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {n: 0 for n in range(41)} | {n: 100 for n in range(100, 140)}


def test_fingerprint_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TASK_SIZE", 16)
    pick = random.Random(3)
    values = {0, (1 << 64) - 1}
    for _ in range(60):
        centre = pick.getrandbits(64)
        values |= {centre ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 5))) for _ in range(12)}
    values = sorted(values)
    classes = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v, n) for n, v in enumerate(values)], "fingerprint long, first_id long")
    links = simhash.fingerprint_links(classes).collect()
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    def groups(pairs):
        root.update({v: v for v in values})
        for a, b in pairs:
            root[find(a)] = find(b)
        return Counter(frozenset(v for v in values if find(v) == top) for top in {find(v) for v in values})

    brute = groups([(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3])
    assert groups([(r["src"] % (1 << 64), r["dst"] % (1 << 64)) for r in links]) == brute


def test_near_duplicates_of_odd_rows(odd):
    found = sorted(map(tuple, simhash.near_duplicates(odd).select("id", "component").collect()), key=repr)
    assert found == [(1, 1), (2, 1), (3, 1), (4, 4), (4, 4), (5, 5), (None, None)]


def test_simhash_bits_are_majorities():
    import xxhash
    text = "A b\tc d"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c d")]
    assert simhash.simhash(text.encode()) == hashes[0] & hashes[1]
    assert simhash.simhash(b"A b") == xxhash.xxh64_intdigest("a b", 42)


def test_sketches_estimate_sets_and_merge(spark):
    base = words(5, 3000)
    texts = [(3, base), (2, " ".join(base.split()[:1500]) + " " + words(6, 1500)), (1, None)]
    made = by_id(sketches.compare_edited(spark.createDataFrame(texts, DOCS)))
    assert made[3]["edited"] == base[:len(base) - len(base) // 3] + texts[1][1][:len(base) // 3]
    assert abs(made[3]["near_next"] - 1 / 3) < 0.12
    assert made[1]["edited"] == "" and made[1]["near_edited"] == 1.0
    half = lambda a, b: sketches.sketch(F.lit(" ".join(base.split()[a:b])))
    row = spark.range(1).select(
        (sketches.merge(half(0, 1000), half(996, 3000)) == sketches.sketch(F.lit(base))).alias("merged"),
        sketches.distinct_shingles(sketches.sketch(F.lit(base))).alias("n"),
        sketches.containment(half(0, 1000), sketches.sketch(F.lit(base))).alias("inside")).first()
    assert row["merged"] and abs(row["n"] - 2996) < 600 and row["inside"] > 0.75


def test_next_text_over_many_ranges(spark, odd):
    rows = [(n * n, f"t{n}") for n in range(100)]
    found = by_id(sketches.with_next(spark.createDataFrame(rows, DOCS), ranges=9))
    assert all(found[n * n]["next_text"] == f"t{(n - 1) % 100}" for n in range(100))
    assert sketches.compare_edited(odd).count() == len(ODD)
    assert sketches.compare_edited(odd.limit(0)).count() == 0


def test_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "TASK_VECTORS", 150)
    monkeypatch.setattr(topk, "SEEDS", 40)
    monkeypatch.setattr(topk, "GROUP", 32)
    random_ = np.random.default_rng(2)
    centres = random_.normal(size=(8, 6))
    given = (centres[random_.integers(8, size=400)] + 0.05 * random_.normal(size=(400, 6))) * random_.choice([0.2, 1, 3], (400, 1))
    given[17] = given[18] = given[20]
    rows = [(n, v.tolist()) for n, v in enumerate(given)] + [(900, None), (901, [float("nan")] * 6), (902, [0.0] * 6)]
    vectors = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = sorted(map(tuple, topk.search(vectors, topk.every_nth(vectors, 10), 5).collect()))
    whole = {n: np.floor(256 * np.array(v)).astype(int) for n, v in rows if v and not np.isnan(v[0])}
    brute = [(q, rank, n, -score) for q in whole if q % 10 == 0 for rank, (score, n) in
             enumerate(sorted((-int(whole[q] @ v), n) for n, v in whole.items() if n != q)[:5], 1)]
    assert found == sorted(brute)


def test_repeated_passages_go_but_for_the_first(spark, odd):
    shared = ". ".join(words(n, 12) for n in range(5)) + "."
    texts = [(n, f"{words(50 + n, 40)}. {shared} {words(80 + n, 40)}.\nShort line.") for n in range(4)]
    found = by_id(passages.remove_repeats(spark.createDataFrame(texts, DOCS)))
    assert found[0]["text"] == texts[0][1]
    for n in (1, 2, 3):
        (span,) = found[n]["removed"]
        text = texts[n][1]
        assert shared in text[span["start"]:span["end"]] and text[:span["start"]] + text[span["end"]:] == found[n]["text"]
    assert all(not r["removed"] for r in passages.remove_repeats(odd).collect())


def test_passages_pasted_into_sentences_are_found(spark):
    shared = [words(200 + n, 50 + 3 * n) for n in range(11)]
    texts = [(n, f"{words(300 + n, 30)} {s} {words(320 + n, 30)}.") for n, s in enumerate(shared)]
    texts += [(100 + n, f"{words(340 + n, 33)} {s} {words(360 + n, 27)}.") for n, s in enumerate(shared)]
    echo = " ".join(["again and"] * 40)
    found = by_id(passages.remove_repeats(spark.createDataFrame([*texts, (200, echo)], DOCS)))
    for n, s in enumerate(shared):
        assert found[n]["text"] == texts[n][1]
        kept = found[100 + n]["text"]
        assert kept.startswith(words(340 + n, 33)) and kept.endswith(f"{words(360 + n, 27)}.")
        assert len(kept.split()) - 60 <= 2 * (passages.GAP_WORDS - 1)
    assert len(found[200]["text"].split()) >= passages.WINDOW_WORDS


def test_boilerplate_is_relative_to_the_host(spark, odd):
    rows = [(n, "a", f"Menu \n{words(n, 9)}") for n in range(20)] + [(100 + n, "b", f"{words(n, 9)}{'\nmenu' * (n < 3)}") for n in range(60)]
    rows += [(200 + n, "a", "Copied page\nof one text") for n in range(30)] + [(300, None, None)]
    found = by_id(sitelines.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")))
    assert all(found[n]["text"] == words(n, 9) and found[n]["dropped"] == 1 for n in range(20))
    assert found[100]["dropped"] == 0 and found[200]["text"] == "Copied page\nof one text" and found[300]["text"] is None
    assert sitelines.drop_boilerplate(odd).count() == len(ODD)


def test_lines_of_edited_copies_stay(spark):
    article = "\n".join(words(n, 60) for n in range(20))
    rows = [(n, "a", f"Menu\n{words(50 + n, 40)}") for n in range(30)] + [(100 + n, "a", f"{article}\nEdition {n}") for n in range(8)]
    found = by_id(sitelines.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")))
    assert all(found[100 + n]["dropped"] == 0 for n in range(8)) and all(found[n]["dropped"] == 1 for n in range(30))


def test_lines_on_few_of_many_pages_are_boilerplate(spark):
    rows = [(n, "a", words(n, 40) + "\nRead our guide" * (n < 12) + "\nTo be or not to be" * (n < 4)) for n in range(200)]
    found = by_id(sitelines.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")))
    assert [found[n]["dropped"] for n in range(200)] == [1] * 12 + [0] * 188


@pytest.mark.parametrize("large", [20_000, 1])
def test_long_repeats_equal_brute_force(spark, monkeypatch, large):
    monkeypatch.setattr(suffixes, "LARGE", large)
    pick, base = random.Random(4), words(9, 350)
    texts = [base, base, None, "", "é" * 900, base[100:700] + words(10, 20) + base[650:1400], base[:399], base[-401:],
             *["".join(c if pick.random() > 0.002 else "?" for c in base) for _ in range(6)]]
    octets, seen = [(t or "").encode() for t in texts], Counter()
    for b in octets:
        seen.update(b[i:i + 400] for i in range(len(b) - 399))
    found = by_id(suffixes.remove_long_repeats(spark.createDataFrame(list(enumerate(texts)), DOCS)))
    for n, b in enumerate(octets):
        gone = {place for i in range(len(b) - 399) if seen[b[i:i + 400]] > 1 for place in range(i, i + 400)}
        assert bytes(found[n]["kept"]) == bytes(c for place, c in enumerate(b) if place not in gone)


def test_cells_of_many_cores_are_compared_at_once():
    pick, reach = random.Random(5), suffixes.CELL - 1
    flank = lambda size: bytes(pick.choices(b"\0a", [300, 1], k=size))  # often equal, and ends in zero bytes
    cells = [(n // 7, n, 1000, flank(pick.choice([reach, 120])), flank(pick.choice([reach, 90])), n % 5 > 0) for n in range(210)]
    strings = {(n, 1000 - back): (core, back, before[len(before) - back:], after[:reach - back])
               for core, n, _, before, after, _ in cells for back in range(reach + 1) if back <= len(before) and reach - back <= len(after)}
    seen = Counter(strings.values())
    found = [(n, start) for n, low, high in suffixes._repeated_in(cells) for start in range(low, high + 1)]
    assert sorted(found) == sorted(key for key, string in strings.items() if seen[string] > 1 and key[0] % 5 > 0)


def test_index_levels_merge_geometrically(spark):
    index = suffixes.SuffixIndex()
    for n in range(4):
        index.add(spark.createDataFrame([(n, words(n, 2000).encode())], "doc long, text binary"))
    assert len(index.levels) == 1 and index.repeated().count() == 0


def test_packing_covers_every_id_once(spark, odd):
    definition = tokenizer_file("word_bpe_49k.json")
    made = packing.pack(odd, definition, 2, length=256).collect()
    per_sequence, per_text = {}, {}
    for r in made:
        per_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        per_text.setdefault(r["id"], []).append((r["start"], bytes(r["ids"])))
    for pieces in per_sequence.values():
        pieces.sort()
        total = sum(length for _, length in pieces)
        assert [o for o, _ in pieces] == np.cumsum([0, *[length for _, length in pieces]])[:-1].tolist()
        assert total == 256 or total & (total - 1) == 0
    text = b"".join(ids for _, ids in sorted(per_text[5]))
    assert text == spaced_encoder(definition).encode(ODD[-1][1]) + (2).to_bytes(4, "little")
    assert per_text[1] == [(0, (2).to_bytes(4, "little"))] and sum(len(ids) for _, ids in per_text[4]) == 2 * 12  # cut or not


def test_a_word_is_remembered_once_whatever_its_case_and_marks():
    encoder = SpacedEncoder(tokenizer_file("word_bpe_49k.json"))
    texts = ["Word, word.\nWORD! ", "", "word; 12, other"]
    assert list(encoder.encode_all(texts)) == [encoder.encode(text) for text in texts]
    assert set(encoder._ids) == {"word", "other", "12,", "", ",", ".", "!", ";"}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_equal_the_library(name):
    from tokenizers import Tokenizer
    definition = tokenizer_file(name)
    library, own = Tokenizer.from_str(definition), bpe.automaton(definition) if name[0] == "b" else spaced_encoder(definition)
    parts = ["a", "aa", "The ", "  ", "\n", "é", "1", "23", "!", "<|endoftext|>", "日本", "'s", "\t", " x", "ation,", "Σ", "́", "İ!", "\x1c", "\U0001f600"]
    pick = random.Random(8)
    for _ in range(3000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 12))) + words(pick.random(), 2)
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), np.uint32).tolist() == ids, repr(text)
        if name[0] == "b":
            assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_round_trip_of_odd_rows(odd):
    definition = tokenizer_file("byte_bpe_50k.json")
    made = bpe.decode(bpe.encode(odd, definition), definition).collect()
    assert sorted(map(tuple, bpe.round_trip(odd, definition).collect()), key=repr) == sorted(map(tuple, made), key=repr)
    assert sorted(r["text"] for r in made) == sorted(t or "" for _, t in ODD)


def test_languages_are_told_apart(spark, odd):
    """Two invented languages that differ only in how letters follow each other."""
    pick = random.Random(1)
    speak = lambda parts, n: " ".join("".join(pick.choice(parts) for _ in range(3)) for _ in range(n))
    spoken = {"xa": ["ka", "lo", "mi"], "xb": ["ak", "ol", "im"]}
    rows = [(n, speak(spoken[lang], 40), lang) for n, lang in enumerate(["xa", "xb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = langid.train(langid.labelled_samples(docs.filter("doc_id < 80")), rounds=120)
    found = by_id(langid.identify(docs.filter("doc_id >= 80"), model))
    assert np.mean([found[n]["language"] == lang for n, _, lang in rows[80:]]) > 0.95
    unknown = {r["id"]: (r["language"], r["score"]) for r in langid.identify(odd, model).collect()}
    assert unknown[1] == unknown[2] == unknown[3] == ("und", 0.0) and 0 < unknown[5][1] <= 1
    assert {r["language"] for r in langid.identify(odd, None).collect()} == {"und"}


def test_articles_without_furniture(spark):
    page = ("<head><title>T</title></head><body><nav><a>Menu</a></nav><div class='cookie-notice'>Cookies</div><article><h1>A &amp; B</h1>"
            "<p><b>First<br>line<p>Second <i>part</i><div class=comments><p>Reader</div></article><aside>Side</aside><footer>End</footer>")
    assert webtext.article(page) == "A & B\n\nFirst line\n\nSecond part"
    plain = [(n, "http://h.example/x", f"<div class=top>Welcome to us</div><div class=text><p>{words(n, 9)}</p></div>") for n in range(12)]
    odd = [(20, None, None), (21, "no url", "<"), (22, "http://h.example/", "")]
    found = by_id(webtext.main_text(spark.createDataFrame(plain + odd, "page_id long, url string, html string")))
    assert all(found[n]["text"] == words(n, 9) for n in range(12))
    assert found[20]["text"] == found[22]["text"] == "" and found[21]["text"] == "<"


def test_repeated_boxes_inside_articles_go(spark):
    pages = [(n, "http://h.example/x", f"<article><p>{words(n, 9)}</p><div><p>Follow us</p></div></article>") for n in range(12)]
    pages += [(20 + n, "http://same.example/", f"<main><p>One text</p></main><p>{n}</p>") for n in range(12)]
    found = by_id(webtext.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")))
    assert all(found[n]["text"] == words(n, 9) and found[20 + n]["text"] == "One text" for n in range(12))


@pytest.mark.parametrize("wrapper", ["form", "div class='page with-sidebar'", "div class=elementor-widget", "div class=widget"])
def test_wrappers_around_the_page_are_not_furniture(wrapper):
    end = wrapper.split()[0]
    text = words(1, 40)
    for body in (f"<p>{text}</p>", f"<article><p>{text}</p></article>"):
        page = f"<body><div class=site-footer>Imprint</div><{wrapper}>{body}<div class=comment-body>{words(2, 90)}</div></{end}></body>"
        assert webtext.article(page) == text
    assert webtext.article(f"<{wrapper}><article>Short</article></{end}><p>{text}</p>") == "Short"


def test_rare_templates_of_large_hosts_are_cleaned(spark):
    plain = spark.range(100, 9100).selectExpr("id page_id", "'http://h.example/' url", "concat('<p>Page ', id, '</p>') html")
    rare = [(n, "http://h.example/", f"<div class=old><p>{words(n, 9)}</p><div>Join us</div></div>") for n in range(8)]
    found = webtext.main_text(plain.unionByName(spark.createDataFrame(rare, plain.schema))).filter("id < 100")
    assert {n: row["text"] for n, row in by_id(found).items()} == {n: words(n, 9) for n in range(8)}


@pytest.mark.parametrize("lang", [None, "en"])
def test_documents_without_language_or_id_stay(spark, lang):
    rows = [(n or None, f"The house stands near the river, and the {words(n, 3)} is old.", lang, "a", 60) for n in range(40)]
    docs = spark.createDataFrame([*rows, (99, "12 + 3", lang, "a", 6)], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted(r["text"] for r in kept) == sorted(r[1] for r in rows) and all(r["doc_id"] for r in kept)
