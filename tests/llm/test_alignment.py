import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from texts import ODD, prose, random_texts
from tokenizers import Tokenizer

from rewardflow.llm.alignment import Fragment, align_documents, aligner, alignment_strength, byte_ranges
from rewardflow.llm.prefixes import byte_letters
from rewardflow.llm.storage import Scratch


@pytest.fixture(scope="module")
def files(vocabularies):
    return os.path.join(vocabularies, "byte_bpe_50k.json"), os.path.join(vocabularies, "piece_bpe_32k.model")


def groups_of_whole_texts(texts, files):
    """For each text its groups as lists of ids, from one encoding of the whole text."""
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    letters = byte_letters()
    for text in texts:
        if not text:
            yield None
            continue
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        bytes_a = ["".join(letters[c] for c in a.id_to_token(k)).encode("latin-1") for k in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode() for k in ids_b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            yield None
            continue
        found, own_a, own_b, at_a, at_b = [], [], [], 0, 0
        ids_a, ids_b = list(zip(ids_a, bytes_a)), list(zip(ids_b, bytes_b))
        while ids_a or ids_b:
            side, own = (ids_a, own_a) if at_a <= at_b else (ids_b, own_b)
            token, spelled = side.pop(0)
            own.append(token)
            at_a, at_b = (at_a + len(spelled), at_b) if own is own_a else (at_a, at_b + len(spelled))
            if at_a == at_b:
                found.append((own_a, own_b))
                own_a, own_b = [], []
        yield found


def expected_rows(texts, files):
    all_groups = list(groups_of_whole_texts(texts, files))
    counts = Counter((a[-1], b[-1]) for groups in all_groups for a, b in groups or [])
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for k, groups in enumerate(all_groups):
        links = [(a[-1], b[-1]) for a, b in groups or []]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups or [])
        yield (
            k, sum(len(a) for a, _ in groups or []), sum(len(b) for _, b in groups or []), len(links),
            sum(counts[x] for x in links), sum(counts[x] == highest[x[1]] for x in links),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        )


TEXTS = [
    *ODD, *random_texts(300), " ".join(prose(900, 5)), "▁a b", "café naïve " * 40, "日本語の文章です。" * 60,
    "one two  three \n four\t five" * 30, "x" * 500 + " y", "½ ﬁ Ⅷ", "trailing blank ", "a　b   c", "𝔘𝔫𝔦 " * 50,
]


@pytest.mark.parametrize("size, fan_in", [(1 << 15, 16), (40, 2)])
def test_equals_alignment_of_whole_texts(spark, documents, files, size, fan_in):
    aligned, links = align_documents(documents(TEXTS), Scratch(spark, "t"), *files, size=size, fan_in=fan_in)
    rows = alignment_strength(aligned, links).select("doc_id", "n_a", "n_b", "n_groups", "count_sum", "n_best", "groups_sha256")
    assert sorted(map(tuple, rows.collect())) == list(expected_rows(TEXTS, files))


def test_borders_inside_words_leave_open_ends(files):
    own = aligner(*files)
    text = "unbelievable misunderstandings internationally " * 4
    parts = [own.byte_range(*part)[0] for part in byte_ranges(text, 20)]
    assert len(parts) > 5 and any(part.tail_a or part.tail_b for part in parts)
    (whole,), _, _ = own.whole([text])
    rnd = random.Random(3)
    while len(parts) > 1:  # joined in any order of neighbours
        k = rnd.randrange(len(parts) - 1)
        parts[k : k + 2] = [parts[k] + parts[k + 1]]
    assert parts[0].groups() == whole


def test_empty_fragment_changes_nothing():
    some = Fragment(True, "1,2", "3", "4|5;6|7", "8", "")
    assert Fragment() + some == some == some + Fragment()


def test_repeated_ids_nulls_and_empty_table(spark, documents, files):
    same = [(7, "a long text of words " * 9), (7, "a long text of words " * 9), (None, "other words"), (8, None)]
    aligned, links = align_documents(documents(same), Scratch(spark, "t"), *files, size=50)
    rows = alignment_strength(aligned, links).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == [None, 7, 7, 8]
    assert rows[1]["groups_sha256"] == rows[2]["groups_sha256"] != "" and rows[3]["n_a"] == 0
    aligned, links = align_documents(documents(same).limit(0), Scratch(spark, "t"), *files)
    assert alignment_strength(aligned, links).count() == links.count() == 0
