"""Operators on documents against plain versions of the same rules."""

import collections
import hashlib
import random
import re
import unicodedata

import numpy as np
import pytest
import xxhash

from rewardflow.llm import components, language, line_templates, quality, sharding, simhash, syncmers
from rewardflow.llm.storage import Scratch
from tests.llm.texts import ODD, prose, random_texts


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_a_search_over_all_pairs(spark, documents):
    base = prose(400, 1)
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 400, 10)]
    texts = ODD + random_texts(60) + near + [" ".join(prose(200, s)) for s in range(20)]
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        new = [min(g for g, q in zip(group, prints) if (p ^ q).bit_count() <= 4) for p in prints]
        if new == group:
            break
        group = new
    docs = documents(texts)
    got = simhash.near_duplicates(docs, Scratch(spark, "t")).collect()
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in got} == dict(enumerate(zip(prints, group)))
    kept = simhash.keep_one(docs, spark.createDataFrame(got))
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(group)


def test_similar_fingerprints_meet_once(spark):
    start = 0x0123456789ABCDEF
    bits = sorted({start, *(start ^ (1 << a) ^ (1 << b) ^ (1 << c) for a in (0, 20, 41) for b in (21, 60) for c in (42, 62))})
    frame = spark.createDataFrame([(b,) for b in bits], "bits long")
    want = {(a, b) for a in bits for b in bits if a < b and (a ^ b).bit_count() <= 4}
    got = [tuple(r) for r in simhash.similar_fingerprints(frame).collect()]
    assert len(got) == len(set(got)) and set(got) == want


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 4, 5])
def test_every_link_is_found_at_any_distance(spark, max_bits):
    rnd = random.Random(max_bits)
    bits = {rnd.getrandbits(64) for _ in range(20)} | {0, 2**64 - 1, 1 << 63}
    for start in list(bits):
        bits |= {start ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 6))) for _ in range(20)} | {start ^ 1 << 63}
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= max_bits}
    got = [tuple(r) for r in simhash.similar_fingerprints(spark.createDataFrame([(b,) for b in signed], "bits long"), max_bits).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_variants_of_fingerprints_are_never_broadcast(spark, capsys):
    simhash.similar_fingerprints(spark.createDataFrame([(1,), (3,)], "bits long")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_chains_stars_and_rings(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    got = dict(components.connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "t")).collect())
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), **dict.fromkeys(range(200, 203), 200)}


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    windows = collections.Counter(zip(words, words[1:], words[2:]))
    repeated = {k + i for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for i in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_and_verdicts(spark, documents):
    good = [" ".join(prose(120, s, 5000)) for s in range(60)]
    bad = [" ".join(w + "***" for w in prose(120, s, 5000)) for s in range(100, 108)]
    texts = good + bad + ODD + random_texts(60) + ["a b c\nx y\na b c\nx y " * 9]
    judged = quality.judge(documents(texts), Scratch(spark, "t"))
    assert judged.columns == [*documents([""]).columns, "quality"]
    for row in judged.collect():
        text, q = texts[row["doc_id"]], row["quality"]
        assert (q["n_words"], q["word_chars"], q["n_symbols"], q["n_dup_lines"], q["n_repeat_words"]) == plain_measures(text)
        assert q["base_failed"] == (q["n_words"] < 50 or 100 * q["n_repeat_words"] > 50 * q["n_words"])
        assert not (q["base_failed"] and q["kept"])
        if row["doc_id"] < len(good) + len(bad):
            assert q["kept"] == (row["doc_id"] < len(good))
    assert quality.judge(documents(["x"]).filter("doc_id < 0"), Scratch(spark, "t")).count() == 0


def test_edited_texts_and_likeness(documents):
    texts = ODD + random_texts(40) + [" ".join(prose(300, s)) for s in range(8)]
    got = {r["doc_id"]: r for r in syncmers.edit_likeness(documents(texts)).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        own, following = text or "", texts[k - 1] or ""
        cut = len(own) // 3
        edited = own[: len(own) - cut] + following[:cut]
        assert got[k]["n_chars"] == len(own)
        assert got[k]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        if edited == own:
            assert got[k]["near_edited"] == 1 and got[k]["fingerprint"] == got[k]["edited_fingerprint"]
        if k > len(texts) - 8:
            assert 0.3 < got[k]["near_edited"] < 0.7 and got[k]["near_next"] < 0.1


def test_anchors_depend_on_their_own_words_only(documents):
    passage = " ".join(prose(60, 1))
    rows = syncmers.fingerprints(documents([passage, "other words before it " + passage])).collect()
    first, second = (set(r["anchors"]) for r in sorted(rows))
    assert first and first <= second


def test_shared_lines_stay_in_the_first_document(spark, documents):
    notice = "Version 1.2 of this made up notice was written on day 3"
    again = "Version 7.9 of this made up notice was written on day 4"
    texts = [f"first text\n{notice}", f"{again}\nsecond text here\nok", "short\nline", "short\nline", None, "", f"x\n{notice}\n{notice}"]
    docs = documents(texts)
    got = {r["doc_id"]: r for r in line_templates.drop_shared_lines(docs, Scratch(spark, "t")).collect()}
    assert {k: r["text"] for k, r in got.items()} == {
        0: texts[0], 1: "second text here\nok", 2: texts[2], 3: texts[3], 4: None, 5: "", 6: "x"
    }
    assert [got[k]["lines_dropped"] for k in range(7)] == [0, 1, 0, 0, 0, 0, 2]


def test_shared_passages_go_from_the_middle_of_paragraphs(spark, documents):
    words = prose(60, 3)
    sentences = [" ".join(words[k : k + 12]) + "." for k in range(0, 60, 12)]
    own = [" ".join(prose(15, seed)) + "." for seed in range(10, 16)]
    texts = [
        f"{own[0]} {' '.join(sentences)} {own[1]}",
        f"{own[2]} {' '.join(sentences)} {own[3]}",
        f"{own[4]}\n{' '.join(sentences).replace(words[30], words[30] + chr(10), 1)} {own[5]}",
        f"{own[0][:-1]} and more. {sentences[0]} {own[1][:-1]} and more.",  # one short sentence is no passage
    ]
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_shared_lines(documents(texts), Scratch(spark, "t")).collect()}
    assert got[0] == texts[0] and got[3] == texts[3]
    assert got[1] == f"{own[2]} {own[3]}"
    assert got[2].split() == f"{own[4]} {own[5]}".split()


def test_different_lines_with_the_same_opening_stay(spark, documents):
    opening, rest = " ".join(prose(8, 1)), prose(30, 2)
    tables = ["\n".join(" ".join(str(doc * 1000 + row * 10 + k) for k in range(6)) for row in range(5)) for doc in (1, 2)]
    changed = " ".join(["changed", *rest[1:]])
    texts = [f"{opening} {' '.join(rest)}", f"{opening} {' '.join(prose(30, 4))}", *tables, f"{opening} {changed}", tables[0]]
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_shared_lines(documents(texts), Scratch(spark, "t")).collect()}
    assert got == {0: texts[0], 1: texts[1], 2: texts[2], 3: texts[3], 4: "", 5: ""}


def test_lines_that_only_begin_alike_stay(spark, documents):
    opening = "Please contact our office for further information about"
    texts = [f"{opening} flights to Rome", f"{opening} visas for Ghana", f"{opening} flights to Rome"]
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_shared_lines(documents(texts), Scratch(spark, "t")).collect()}
    assert got == {0: texts[0], 1: texts[1], 2: ""}


def test_variants_of_many_templates_in_one_leaf(spark, documents):
    """Against a comparison of all pairs: nothing else goes, and nine of ten variants do."""
    rnd, opening = random.Random(4), prose(8, 1)
    templates = [prose(20, seed) for seed in range(50, 62)]
    lines = []
    for _ in range(150):
        words = list(rnd.choice(templates))
        for k in rnd.sample(range(20), rnd.choice([0, 1, 3, 6, 9])):
            words[k] = f"other{rnd.choice('abcdefgh')}"
        lines.append(words)
    got = line_templates.drop_shared_lines(documents([" ".join(opening + w) for w in lines]), Scratch(spark, "t")).collect()
    gone = {r["doc_id"] for r in got if not r["text"]}
    alike = {k for k, own in enumerate(lines) if any(sum(a == b for a, b in zip(own, w)) >= 14 for w in lines[:k])}
    assert gone <= alike and len(gone) >= 0.9 * len(alike) and len(alike) < 140


def test_columns_that_operators_add_replace_those_of_the_same_name(spark, documents):
    docs = documents(["a b c d e f", None]).selectExpr("doc_id AS slot", "doc_id", "text", "1 AS quality", "2 AS lines_dropped")
    assert sharding.assign_shards(docs, ["slot"], ["a", "b"], 11).count() == 2
    for found in (quality.judge(docs, Scratch(spark, "t")), line_templates.drop_shared_lines(docs, Scratch(spark, "t"))):
        assert sorted(found.columns) == sorted(docs.columns) and found.count() == 2


def test_fingerprints_of_texts_without_blanks(documents):
    rnd = random.Random(6)
    text = "".join(chr(0x4E00 + rnd.randrange(3000)) for _ in range(600))
    edited = text[:300] + "変" + text[301:]
    rows = dict(syncmers.fingerprints(documents([text, edited, text])).select("doc_id", "anchors").collect())
    letters = [ord(c) for c in text]
    assert rows[0] == rows[2] != rows[1] and 100 < len(rows[0]) < len(letters)
    shared = set(rows[0]) & set(rows[1])
    assert len(shared) >= len(set(rows[0]) | set(rows[1])) - 10


def test_signs_and_numbers_are_no_letters():
    model = language.LanguageModel(["xx"], np.zeros((language.CLASSES, 1)), np.ones(1))
    for text in ("½ ²", "①", "Ⅷ", "12 + 3", "_", "", None):
        assert model.mixture(text) == ({}, 0.0)
    for text in ("a", "ß", "字", "ª"):
        assert model.mixture(text)[0] == {"xx": 1.0}


def test_shards_are_even_and_stay_when_one_joins(documents):
    names = [f"s{k}" for k in range(10)]
    table, wider = sharding.lookup_table(names, 1009), sharding.lookup_table([*names, "new"], 1009)
    assert {table.count(k) for k in range(10)} <= {100, 101}
    assert sum(a != b for a, b in zip(table, wider)) < 2 * 1009 / 11
    docs = documents([str(k) for k in range(300)])
    rows = sharding.assign_shards(docs, ["doc_id"], names, 1009).collect()
    assert len(rows) == 300 and all(r["shard"] == names[table[r["slot"]]] for r in rows)
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 1000)


def test_languages_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").selectExpr("*", "doc_id % 4 = 1 AS unseen")
    model = language.train(docs.filter("not unseen"), sample=100)
    found = language.detect_languages(docs.filter("unseen"), model).join(docs, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.97 * len(found)
    english, german = (next(r["text"] for r in found if r["lang"] == lang and len(r["text"]) > 2000) for lang in ("en", "de"))
    shares, _ = model.mixture(english[:2000] + " " + german[:1000])
    assert set(shares) == {"en", "de"} and 0.55 < shares["en"] < 0.8


def test_languages_are_learned_from_every_labelled_document(spark):
    """Made-up texts: one in thirty is in letters that the others lack."""
    rows = [(k, "xx", f"{'жщфыэ' if k % 30 == 7 else 'plain'} words {k}") for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(3)
    model = language.train(docs)
    assert model.sizes[0] == language.CLASSES / 2 + sum(len(text) for _, _, text in rows)
    known = language.learn_limits(docs, model)
    counts = np.exp(model.weights[:, 0].astype(float)) * model.sizes[0]
    surprises = []
    for _, _, text in rows:
        grams = language._grams(text)
        met = grams[grams != language._BLANK]
        others = np.maximum(counts[met] - np.bincount(grams, minlength=language.CLASSES)[met], 0.5)
        likely = np.log(others / (model.sizes[0] - len(grams)))
        surprises.append((known.usual[0] - likely).sum() / np.sqrt(len(met)))  # each text is one stretch
    assert abs(known.limits[0] - np.percentile(surprises, 99)) < 0.002


def test_texts_without_a_language(spark, documents):
    docs = documents(ODD).selectExpr("*", "cast(null as string) as lang")
    model = language.train(docs)
    assert {r["lang_pred"] for r in language.detect_languages(docs, model).collect()} == {"und"}
    known = language.train(docs.selectExpr("doc_id", "text", "'xx' as lang"))
    got = {r["doc_id"]: r["lang_pred"] for r in language.detect_languages(docs, known).collect()}
    assert all(got[k] == ("xx" if any(unicodedata.category(c)[0] == "L" for c in t or "") else "und") for k, t in enumerate(ODD))
