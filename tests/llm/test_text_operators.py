"""Operators on texts against brute-force versions, on small rows made up for these tests."""

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import one_of_each_class
from tidemark.llm import packing, perfect_hash
from tidemark.llm.decontamination import SeedIndex, contaminated, remove_contaminated
from tidemark.llm.line_dedup import drop_repeated_lines
from tidemark.llm.near_duplicates import near_duplicates, prefix_length
from tidemark.llm.pii import find_personal_data, redact
from tidemark.llm.quality import quality, train
from tidemark.llm.words import buffers, hash_word, hash_words

random.seed(5)
VOCABULARY = ["".join(random.choices("abcdefghij", k=random.randint(1, 7))) for _ in range(400)]


def _prose(n, rng):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null and empty texts and ids, repeated rows, ties, a long text, and columns named like results."""
    rng = random.Random(1)
    shared = "A line that several documents share"
    texts = [None, "", " \n ", shared, f"  {shared.upper()}\t\n{_prose(30, rng)}", f"{_prose(5, rng)}\n{shared}", _prose(30_000, rng), "short\nshort"]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)] + [(None, shared, "y", 0), (3, shared, "x", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, class_id string, n_lines long").repartition(3)


def test_words_are_hashed_alike_wherever_they_stand():
    texts = ["A b  c\n", "", None, "x", "Zé zé a"]
    words, offsets = hash_words(*buffers(pa.array(texts)))
    expected = [w for t in texts for w in (t or "").encode().lower().split()]
    assert offsets.tolist() == [0, 3, 3, 3, 4, 7]
    assert words.tolist() == [hash_word(w) for w in expected]


def test_perfect_hash_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64))
    levels = perfect_hash.unpack(*perfect_hash.pack(perfect_hash.build(keys)))
    assert sorted(perfect_hash.lookup(levels, keys)) == list(range(len(keys)))


def test_repeated_lines_stay_in_the_first_document_only(odd_docs):
    out = {(r.doc_id, r.text): r for r in drop_repeated_lines(odd_docs).collect()}
    assert odd_docs.count() == drop_repeated_lines(odd_docs).count()
    kept = {doc: text for doc, text in out}
    assert kept[3] == "A line that several documents share"
    assert kept[None] == "A line that several documents share"
    assert "share" not in kept[4].lower() and "share" not in kept[5]
    assert kept[7] == "short\nshort" and kept[0] is None and out[(0, None)].n_lines == 1
    assert out[(4, kept[4])].n_dropped == 1 and out[(4, kept[4])]["class_id"] == "x"


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    base = [_prose(rng.randint(3, 120), rng).split() for _ in range(12)]
    texts = []
    for words in base:
        for _ in range(rng.randint(1, 6)):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(VOCABULARY)
            texts.append(" ".join(copy))
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for w in (t.split() for t in texts)]
    linked = [[i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min([root[i]] + [root[j] for j, x in enumerate(linked[i]) if x]) for i in range(len(texts))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs).collect()}
    assert found == {i: (root[i], sum(linked[i])) for i in range(len(texts))}
    assert prefix_length(0.8, 0.999) < prefix_length(0.95, 0.999)


def test_no_pair_at_the_threshold_is_missed_whatever_the_banding_finds(spark):
    rng = random.Random(6)
    # 80 shingles and the first 64 of them; every fifth pair ends in a line that all of these share.
    line, rows = _prose(30, rng), []
    for k in range(300):
        words = _prose(84, rng).split() if k % 5 else f"{_prose(54, rng)} {line}".split()
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words[16:]))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), recall=0.5).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {doc: (doc - doc % 2, 1) for doc, _ in rows}


def test_near_duplicates_of_odd_rows(odd_docs):
    found = near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {(r.class_id, r.n_links) for r in found if r.doc_id in (0, 1, 2)} == {(0, 0), (1, 0), (2, 0)}
    assert [(r.class_id, r.n_links) for r in found if r.doc_id == 3] == [(3, 1)] * 2
    assert [(r.class_id, r.n_links) for r in found if r.doc_id is None] == [(None, 0)]


def test_one_text_without_words_stays(spark):
    texts = ["a b c", "", None, " \n", "a b c", "d"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "")], "doc_id long, text string")
    assert {r.doc_id for r in one_of_each_class(spark, docs, "").collect()} == {0, 1, 5, None}


def test_benchmark_passages_are_found_despite_substitutions(spark):
    rng = random.Random(4)
    items = [_prose(40, rng) for _ in range(5)] + [None, "", "a b"]
    changed = items[2].split()
    for k in range(5, 40, 9):
        changed[k] = "other"
    texts = [_prose(200, rng), f"{_prose(50, rng)} {items[1].upper()} {_prose(9, rng)}", f"{_prose(7, rng)}\n{' '.join(changed)}", None, "", items[3][:60]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, value int")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.first_word for r in contaminated(docs, benchmark).collect()}
    assert {k: found[k] for k in ((1, 1), (2, 2))} == {(1, 1): 50, (2, 2): 7}
    assert {doc for doc, _ in found} <= {1, 2, 5}
    clean = remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} >= {0, 3, 4}
    assert remove_contaminated(docs, benchmark.where("false")).count() == docs.count()


def test_overlap_has_the_most_agreeing_words_of_all_stretches():
    rng = random.Random(12)
    for n, changed in [(59, range(4, 59, 5)), (16, [3]), (16, [11]), (16, [12]), *((40, rng.sample(range(40), k)) for k in range(0, 40, 2))]:
        index = SeedIndex([(1, " ".join(f"w{k}" for k in range(n)))])
        text = index.words.copy()
        text[list(changed)] = 0
        same = text == index.words
        most = max(int(same[a:b].sum()) for a in range(n) for b in range(a + 1, n + 1) if 5 * same[a:b].sum() >= 4 * (b - a))
        first, length, matched = index.overlap(text, 0, 0)
        assert matched == most == same[first : first + length].sum() and 5 * matched >= 4 * length


def test_packing_round_trip_and_capacities(spark, odd_docs):
    folder = os.environ["TOKENIZER_DIR"]
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    placed = packing.pack(docs, folder, length=256).cache()
    rows = placed.collect()
    texts = {r.doc_id: packing.token_ids(r.text, folder).tolist() for r in docs.collect()}
    packed = {r.sequence_id: r.ids for r in packing.sequences(docs, placed, folder).collect()}
    for r in rows:
        assert packed[r.sequence_id][r.offset : r.offset + r.length] == texts[r.doc_id][r.start : r.start + r.length]
    assert sum(map(len, packed.values())) == sum(map(len, texts.values())) and max(map(len, packed.values())) <= 256
    assert len(packed) == -(-sum(map(len, texts.values())) // 256)
    few = packing.pack(docs, folder, length=256, most_documents=2).groupBy("sequence_id").count()
    assert few.agg(F.max("count")).first()[0] <= 2


def test_best_fit_keeps_every_capacity():
    lengths = np.array(random.Random(2).choices(range(1, 60), k=300))
    sequence, offset = packing.best_fit(lengths, (64.0, 5.0, 2500.0), packing.WEIGHTS)
    for k in set(sequence):
        own = sequence == k
        assert lengths[own].sum() <= 64 and own.sum() <= 5 and ((lengths[own] ** 2).sum() <= 2500 or own.sum() == 1)
        assert sorted(offset[own]) == [0, *itertools.accumulate(lengths[own][np.argsort(offset[own])])][:-1]


def test_both_tokenizer_libraries_agree():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    other = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    parts = [" ", "\n", "a", "B", "é", "12", "'s", "<|endoftext|>", "漢", " ", "😀", "!!"]
    rng = random.Random(8)
    for _ in range(300):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert packing.token_ids(text, folder).tolist() == [*other.encode(text, add_special_tokens=False).ids, 0]


#: Made-up addresses, numbers and credentials; the card number is a well-known test number.
PERSONAL = [
    ("Mail a.b@mail.example.com, not a@b.", ["email:5:25"]),
    ("from 10.0.0.255 or 10.0.0.256", ["ip:5:15"]),
    ("é 4111 1111 1111 1111 and 4111111111111112", ["card:2:21"]),
    ("call +1 (202) 555-0100 now", ["phone:5:22"]),
    ('so token = "0f3a9bc1d2e4f5a6b7c8" stays', ["secret:12:32"]),
    ("version 2.0, 1234 of them", []),
    (None, []),
    ("", []),
]


def test_personal_data_and_redaction(spark):
    rows = [(i, t) for i, (t, _) in enumerate(PERSONAL)] + [(None, "x@y.org"), (3, PERSONAL[3][0])]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    out = [(r.doc_id, [f"{s.kind}:{s.start}:{s.end}" for s in r.spans]) for r in found.collect()]
    assert len(out) == len(rows)
    assert {i: s for i, s in out if i is not None} == {i: s for i, (_, s) in enumerate(PERSONAL)}
    texts = spark.createDataFrame(rows[:8], "doc_id long, text string").join(found.dropDuplicates(["doc_id"]), "doc_id")
    hidden = {r.doc_id: r.t for r in texts.select("doc_id", redact(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert hidden[0] == "Mail [email], not a@b." and hidden[3] == "call [phone] now" and hidden[5] == PERSONAL[5][0]


def test_personal_data_places_match_plain_regular_expressions(spark):
    rng = random.Random(6)
    parts = ["a", "12", "@", ".", " ", "-", "+", "(", "é", "😀", "4111111111111111", "1.2.3.4", "a@b.c", "+1 (202) 555-0100"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(200)] + ["a@b.c " * 700]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for row in found:
        expected = [m.span() for m in pattern.finditer(texts[row.doc_id])]
        assert [(s.start, s.end) for s in row.spans if s.kind == "email"] == expected


def test_quality_learns_from_positives_and_unlabelled(spark):
    rng = random.Random(9)
    good = [_prose(rng.randint(20, 60), rng).capitalize() + "." for _ in range(1200)]
    bad = [" ".join(w + "***" for w in _prose(30, rng).split()) for _ in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)] + [(9000, None), (9001, "")], "doc_id long, text string")
    model = train(docs, docs.where("doc_id < 450"))
    score = {r.doc_id: r.s for r in docs.select("doc_id", quality(model, F.col("text")).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in score.values()) and len(score) == 1502
    assert np.mean([score[i] >= 0.5 for i in range(450, 1200)]) > 0.97
    assert np.mean([score[i] < 0.5 for i in range(1200, 1500)]) > 0.97
    assert train(docs.where("false"), docs).hidden.shape == model.hidden.shape


@pytest.mark.parametrize("text", ["a" + " " * 2_000_000 + "b", "\n" * 2_000_000], ids=["blanks", "line ends"])
def test_tokens_of_very_long_white_space(text):
    import tokenizers

    folder = os.environ["TOKENIZER_DIR"]
    other = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    assert packing.token_ids(text, folder).tolist() == [*other.encode(text, add_special_tokens=False).ids, 0]
