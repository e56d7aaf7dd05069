"""The training-data operators against brute force and exact round trips, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
from array import array

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from cellpulse.llm import (fingerprints, languages, mixing, near_copies, packing, perspectives, shards, toxicity,
                           url_filter, vectors)
from cellpulse.llm.components import components
from cellpulse.llm.staging import tokenizer_file
from cellpulse.sources.lake import new_run_root

# Made-up texts, some of them deliberately odd.
TEXTS = ["A short note.", None, "", "  two  spaces\n\nand lines ", "don't <|endoftext|> É ß 12 a\x1c. b,\x1d! \x1e\n.\x1f'", "word " * 3000, "A short note."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 2}" if i else None, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, start string").repartition(3)


def expected_ids(name, end):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return {i: array("I", tokenizer.encode(t or "", add_special_tokens=False).ids + [end]) for i, t in enumerate(TEXTS)}


def test_packing_covers_every_token_once(docs):
    wanted = expected_ids("word_bpe_49k.json", 1)
    pieces = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), sequence_tokens=64)
    found: dict[int, bytes] = {i: b"" for i in wanted}
    for r in pieces.orderBy("doc_id", "start").collect():
        assert r["start"] * 4 == len(found[r["doc_id"]]) and r["length"] * 4 == len(r["ids"])
        found[r["doc_id"]] += bytes(r["ids"])
    assert found == {i: x.tobytes() for i, x in wanted.items()}
    lengths = [len(r["ids"]) // 4 for r in packing.sequences(pieces).orderBy("sequence_id").collect()]
    assert set(lengths[:-1]) == {64} and sum(lengths) == sum(map(len, wanted.values()))
    assert packing.pack(docs.limit(0), tokenizer_file("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize("shard_tokens", [shards.SHARD_TOKENS, 8])
def test_shards_give_back_each_document(spark, docs, shard_tokens):
    wanted, root = expected_ids("byte_bpe_50k.json", 0), new_run_root(spark, "shards")
    manifest = shards.write_shards(docs.unionByName(docs).coalesce(1), root, tokenizer_file("byte_bpe_50k.json"), shard_tokens=shard_tokens)
    assert manifest.count() > 2 or shard_tokens > 8
    keys = spark.createDataFrame([(i,) for i in [*wanted, 99, None]], "doc_id long")
    got = {r["doc_id"]: r for r in shards.read_documents(keys, root, manifest).collect()}
    assert {i: bytes(r["ids"]) for i, r in got.items()} == {i: x.tobytes() for i, x in wanted.items()}
    assert [got[i]["start"] for i in sorted(got)] == [sum(len(wanted[j]) for j in range(i)) for i in sorted(got)]


def test_perfect_hash_is_minimal_and_complete():
    keys = np.random.default_rng(1).permutation(10**6)[:5000].astype(np.int64)
    assert sorted(shards.PerfectHash.build(keys).slots(keys)) == list(range(5000))


def test_languages_of_odd_texts(spark):
    rows = [("the cat and the dog", "en"), ("der hund und die katze", "de"), ("x", None), (None, "en")]
    model = languages.fit(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([("the dogs",), ("die hunde",), (None,), ("12 !",), ("½ ² 12 ①",)], "text string")
    found = [r[0] for r in asked.select(model.predictor()("text").alias("p")).collect()]
    assert [p["lang_pred"] for p in found] == ["en", "de", "und", "und", "und"] and found[3]["score"] == 0
    assert languages.fit(asked.selectExpr("text", "string(null) lang")).languages == []


def test_toxicity_learns_a_marked_word():
    rng = random.Random(3)
    words = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    labels = np.array([i % 4 == 0 for i in range(400)], int)
    # "vileword" is made up and marks the toxic texts.
    texts = [" ".join(rng.choices(words, k=60) + ["vileword"] * int(y)) for y in labels]
    model = toxicity.train(texts[:300], labels[:300], ["en"] * 300)
    scorer = toxicity._Responses(model)
    assert [scorer.score(t) >= 0.5 for t in texts[300:]] == [bool(y) for y in labels[300:]]
    assert scorer.score(None) < 0.5 and toxicity.train([], np.array([]), []).offset < 0


def test_toxicity_holds_few_texts_at_a_time(spark):
    def sizes(batches):
        for rows in batches:
            yield pd.DataFrame({"lang": "", "place": [len(rows)], "n": [1]})

    seen = toxicity._Spread(spark.range(3000).coalesce(1)).total(sizes)
    assert seen["place"].max() <= toxicity.HELD_TEXTS and (seen["place"] * seen["n"]).sum() == 3000


def test_toxicity_learns_from_every_marked_text(spark):
    # "vileword" is made up. It stands at the end of very long texts only, which are all that is marked toxic.
    rows = [(i, f"plain words {chr(97 + i % 26)}{chr(97 + i // 26)}" + (" " * 100_000 + "vileword") * (i % 4 == 0), "en", int(i % 4 == 0))
            for i in range(120)]
    marked = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit(marked.drop("toxic"), marked.select("doc_id", "toxic"))
    scored = marked.select("toxic", model.scorer()("text").alias("score")).collect()
    assert [r["score"] >= 0.5 for r in scored] == [r["toxic"] == 1 for r in scored]


def test_long_texts_score_as_in_one_piece():
    rng = np.random.default_rng(8)
    width = toxicity.FILTERS * len(toxicity.WIDTHS)
    model = toxicity.ToxicityModel(rng.normal(size=(toxicity.BUCKETS, toxicity.DIMENSIONS)).astype(np.float32),
                                   [rng.normal(size=(w, toxicity.DIMENSIONS, toxicity.FILTERS)).astype(np.float32) for w in toxicity.WIDTHS],
                                   np.zeros(width, np.float32), np.full(width, 1 / width / 100, np.float32), 0.0)
    whole, cut = toxicity._Responses(model), toxicity._Responses(model)
    cut.BLOCK = 5
    for n in range(1, 300):
        text = " ".join(f"w{chr(97 + a)}{chr(97 + b)}" for a, b in rng.integers(0, 26, (1 + n % 12, 2)))
        assert cut.score(text) == pytest.approx(whole.score(text), abs=1e-6)


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, "word " * (1 + i % 7), ["a", "b", None][i % 3]) for i in range(900)] + [(1000, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs).toPandas()
    assert sorted(mixed.doc_id) == sorted(r[0] for r in rows)
    assert (mixed.taken <= 3 * mixed["size"]).all()
    sources = mixed.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "size": "sum"})
    assert ((sources.taken - sources.target).abs() <= 7).all()
    share = sources.target / sources.target.sum()
    assert np.allclose(share, [5 / 8, 2 / 8, 1 / 8])
    assert mixing.take(docs).count() == mixed.copies.sum()


def test_winnowing_keeps_rightmost_minima():
    rng = random.Random(5)
    for text in ["", "ab", "x" * 300, "".join(rng.choices("abc", k=2000))]:
        hashes, places = fingerprints.winnow(text)
        if not text:
            assert len(hashes) == 0
            continue
        grams = fingerprints._gram_hashes(np.frombuffer(text.encode("utf-32-le"), "<u4"), min(32, len(text)))
        kept = []
        for i in range(max(1, len(grams) - 31)):
            window = grams[i:i + 32].tolist()
            kept.append(i + max(j for j, h in enumerate(window) if h == min(window)))
        assert places.tolist() == sorted(set(kept))


def test_neighbours_follow_ids_around_the_table(spark, docs):
    rows = fingerprints.compare_neighbours(docs).orderBy("doc_id").collect()
    assert [r["n_chars"] for r in rows] == [len(t or "") for t in TEXTS]
    assert rows[0]["fingerprint"] == rows[6]["fingerprint"] and rows[6]["near_next"] == 1.0
    marked = {r["doc_id"]: r for r in fingerprints.fingerprint(docs).collect()}
    for r, after in zip(rows, rows[1:] + rows[:1]):
        text, follower = TEXTS[r["doc_id"]] or "", TEXTS[after["doc_id"]] or ""
        edited = text[:len(text) - len(text) // 2] + follower[:len(text) // 2]
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert r["near_edited"] == fingerprints.likeness(fingerprints.winnow(text)[0], fingerprints.winnow(edited)[0])
        assert r["positions"] == marked[r["doc_id"]]["positions"] and 8 * len(r["positions"]) == len(r["fingerprint"])


def test_urls(spark):
    urls = ["HTTP://A.Example.NET/en/x?q", "http://b.net", "http://b.net/", "https://x.org/fr/1#a", "no url", None]
    got = url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r["rule"] for r in got] == ["example.net/en/", None, "net/", "org/fr/", None, None]
    assert [(r["host"], r["path"]) for r in got][:2] + [(got[5]["host"], got[5]["path"])] == [
        ("a.example.net", "/en/x"), ("b.net", ""), ("", "")]
    assert all(r["verdict"] in ("allow", "block") for r in got)


def test_windows_of_many_urls_are_not_broadcast(spark):
    spark.conf.set("spark.sql.maxBroadcastTableSize", "8m")
    try:
        pages = spark.range(6000).selectExpr("id AS page_id", "concat('https://shop.example.net/en/articles/', id) AS url")
        assert url_filter.judge(pages).filter("verdict = 'allow'").count() == 6000
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 16))
    points = [(centres[i % 6] + rng.normal(size=16) * rng.choice([0.03, 0.12])).tolist() for i in range(90)]
    rows = list(enumerate(points + [points[0], None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], []]))
    got = {r["vec_id"]: r for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    x = np.array(points + [points[0]])
    x /= np.linalg.norm(x, axis=1)[:, None]
    assert [got[i]["n_links"] for i in range(91)] == ((x @ x.T >= 0.95).sum(axis=1) - 1).tolist()
    assert all(got[i]["kept"] and got[i]["n_links"] == 0 for i in range(91, 97)) and len(got) == 97


def test_lone_pairs_are_found_inside_a_dense_topic(spark):
    rng = np.random.default_rng(7)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    # Members of one topic are about 0.85 alike; every tenth has a partner at cosine 0.955.
    members = unit(unit(rng.normal(size=64)) + 0.42 * unit(rng.normal(size=(6000, 64))))
    aside = rng.normal(size=(600, 64))
    aside = unit(aside - (aside * members[:600]).sum(axis=1, keepdims=True) * members[:600])
    x = np.concatenate([members, 0.955 * members[:600] + np.sqrt(1 - 0.955**2) * aside])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in vectors.link_vectors(rows).collect()}
    assert [got[i]["n_links"] for i in range(len(x))] == ((x @ x.T >= 0.95).sum(axis=1) - 1).tolist()
    assert all(got[i]["component_id"] == got[6000 + i]["component_id"] for i in range(600))


def test_components_of_hubs_and_chains(spark):
    rng = random.Random(6)
    # A hub with 3,000 links, a chain and random pairs.
    links = [(5000, i) for i in range(3000)] + [(i, i + 1) for i in range(6000, 6050)] + [(7000 + rng.randrange(900), 7000 + rng.randrange(900)) for _ in range(400)]
    least = {node: node for link in links for node in link}
    for _ in range(60):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == least


def test_many_short_runs_find_the_same_links(spark, monkeypatch):
    rng = np.random.default_rng(9)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    # Half of the groups lie close together in one topic; members of a group are about 0.96 alike.
    centres = np.concatenate([rng.normal(size=(300, 32)), unit(rng.normal(size=32)) * 9 + rng.normal(size=(300, 32))])
    x = unit(np.repeat(unit(centres), 5, axis=0) + 0.2 * unit(rng.normal(size=(3000, 32))))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    wanted = (x @ x.T >= 0.95).sum(axis=1) - 1
    assert wanted.sum() > 3000
    monkeypatch.setattr(vectors, "RUN_VECTORS", 64)
    assert vectors.passes(3000, 0.95, vectors.MISSED)[1] == 6 and vectors.passes(3000, 0.95, 0) == (1, 0)
    for missed, least in ((vectors.MISSED, 0.999), (0, 1)):
        found = {r["vec_id"]: r["n_links"] for r in vectors.link_vectors(rows, missed=missed).collect()}
        found = np.array([found[i] for i in range(3000)])
        assert (found <= wanted).all() and found.sum() >= least * wanted.sum()


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for base in (rng.choices(words, k=120) for _ in range(12)):
        for changes in (0, 0, 1, 2, 4, 9):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", "one two", "one two"]
    got = {r["doc_id"]: r["group_id"] for r in near_copies.near_copies(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    known = near_copies._WordHashes()
    sets = [set(near_copies.cells(t, known).tolist()) for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert [got[i] for i in range(len(texts))] == group


def test_every_speaker_has_a_side(spark):
    # A made-up conversation of three speakers.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, "cy", "Hey all"), (1, 3, "cy", "Hey all"),
            (1, None, None, "?")]
    got = {r["side"]: r for r in perspectives.render_sides(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {"ann", "bob", "cy"}
    assert got["cy"]["text"] == "<user someone>\n?\n<system>\nBe kind.\n<user ann>\nHi\n<user bob>\n\n<assistant>\nHey all\n"
    assert [got["cy"]["text"][s["start"]:s["end"]] for s in got["cy"]["spans"]] == ["Hey all"]


def test_short_dialogues_stay_whole_whatever_their_turn_numbers(spark):
    # Made-up conversations around a multiple of the part's length, and with times as turn numbers.
    rows = [(c, start + i * step, "ann" if i % 2 else "bob", f"t{i}") for c, start, step in ((1, 127, 1), (2, 1741000000, 3600)) for i in range(3)]
    got = perspectives.render_sides(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(got) == 4 and all(all(f"t{i}\n" in r["text"] for i in range(3)) for r in got)


def test_crowded_dialogues_are_cut_by_order(spark):
    # Made-up conversations: one has a single tied turn number, the others only turns of one or no number.
    tied = [("a", i, "ann" if i % 2 else "bob", f"t{i:03}") for i in range(8)] + [("a", 3, "cy", "t003")]
    rows = tied + [(c, n, "ann", f"t{i:03}") for c, n in (("b", 5), (None, None)) for i in range(50)]
    turns = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string").repartition(5)
    parts = perspectives.render_sides(turns, part_turns=8).filter("side = 'ann'").orderBy("conv_id", "part").collect()
    for conv in ("a", "b", None):
        texts = [[t for t in r["text"].split("\n") if t.startswith("t0")] for r in parts if r["conv_id"] == conv]
        assert sum(texts, []) == sorted(r[3] for r in rows if r[0] == conv)
        assert {len(t) for t in texts[:-1]} == {8}
