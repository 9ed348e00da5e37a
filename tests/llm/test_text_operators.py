"""Text operators on small made-up rows, against plain Python versions of the same rules."""

import hashlib
import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tokenizers import Tokenizer

from cellforge.llm import checked_bpe, decontaminate, line_chunks, masked_lm, personal_data, quality, repeated_units, shingle_join, token_files
from cellforge.llm.common import tokenizer_text, work_folder
from cellforge.llm.digest_index import DigestIndex

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "Re", "sö") for b in ("ta", "ve", "xi", "zo", "den", "der")]
SCHEMA = "doc_id bigint, text string, keep_id string, removed string, n_chars bigint"


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "x", None, None) for k, t in enumerate(texts)], SCHEMA)


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


ODD = [None, "", " \n ", "one", "Two words", prose(1, 5000), prose(2, 40), prose(2, 40), prose(2, 40).upper()]


def test_equal_texts_keep_the_largest_id_and_batches_keep_the_first(spark):
    index = DigestIndex(spark, work_folder(spark, "index"), 4)
    rows = by_id(index.add(table(spark, ["Aé", "aé", "AÉ", None, ""])))
    assert [rows[k]["keep_id"] for k in range(5)] == [1, 1, 2, 4, 4]
    assert [rows[k]["group_size"] for k in range(5)] == [2, 2, 1, 2, 2]
    assert rows[0]["text_sha256"] == hashlib.sha256("aé".encode()).hexdigest()
    later = by_id(index.add(spark.createDataFrame([(9, "AÉ"), (10, "new")], "doc_id bigint, text string")))
    assert (later[9]["keep_id"], later[9]["kept"], later[10]["kept"]) == (2, False, True)
    assert index.table().count() == 4


def test_repeated_line_chunks_stay_once(spark):
    block = [prose(k, 6) for k in range(20)]
    first, second = "\n".join(block), "\n".join(["own start", *block, "own end"])
    rows = by_id(line_chunks.drop_repeated_chunks(table(spark, [first, second, None, "", "single"])))
    assert rows[0]["text"] == first and rows[0]["n_removed"] == 0
    assert rows[1]["n_removed"] == 20 and rows[1]["text"] == "own start\nown end"
    assert (rows[2]["text"], rows[3]["text"], rows[4]["text"]) == (None, "", "single")


def test_short_chunks_and_two_line_copies_go_whole(spark):
    chunks = [[prose(200 + 9 * k + i, 6) for i in range(2 + k % 4)] for k in range(24)]
    texts = ["\n".join(chunk) for chunk in chunks] + ["\n".join([f"start {k}", *chunk, f"end {k}"]) for k, chunk in enumerate(chunks)]
    texts += ["\n".join(chunk) for chunk in chunks] + ["a\n\n\nb", "c\n\n\nd", "x\ny\nz\nx\ny", "same\nsame\nsame"]
    rows = by_id(line_chunks.drop_repeated_chunks(table(spark, texts)))
    assert [rows[k]["text"] for k in range(24)] == texts[:24]
    assert [rows[24 + k]["text"] for k in range(24)] == [f"start {k}\nend {k}" for k in range(24)]
    assert [(rows[48 + k]["text"], rows[48 + k]["n_removed"]) for k in range(24)] == [("", len(chunk)) for chunk in chunks]
    assert [rows[k]["text"] for k in range(72, 76)] == ["a\n\n\nb", "c\n\n\nd", "x\ny\nz", "same\nsame\nsame"]


def test_near_duplicates_match_all_pairs(spark):
    texts = list(ODD)
    for seed in range(12):  # chains of copies with more and more words changed
        words = prose(100 + seed, 60).split()
        for step in range(6):
            words[(7 * step + seed) % 60] = f"new{step}"
            texts.append(" ".join(words))
    texts += [prose(7, 30) + f" tail{k}" for k in range(30)]

    def own(text):
        words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [own(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    rows = by_id(shingle_join.similar_documents(table(spark, texts)))
    assert [rows[k]["n_shingles"] for k in range(len(texts))] == [len(s) for s in sets]
    assert [rows[k]["component_id"] for k in range(len(texts))] == root


def test_signature_trees_lose_no_similar_pair():
    draw = np.random.default_rng(3)
    sets = [np.sort(draw.choice(400, draw.integers(5, 90), replace=False)).astype(np.uint64) << np.uint64(8) for _ in range(150)]
    sets += [np.delete(s, 0) for s in sets[:50]]
    bits = [shingle_join._bitmap(s) for s in sets]
    size = np.array([len(s) for s in sets])
    extra = size - np.array([int(np.bitwise_count(b).sum()) for b in bits])
    found = {frozenset(p) for p in zip(*(x.tolist() for x in shingle_join.SignatureTree([b.tobytes() for b in bits], extra, size, np.arange(200)).pairs(75)))}
    for a, b in itertools.combinations(range(200), 2):
        common = len(np.intersect1d(sets[a], sets[b]))
        assert 100 * common < 75 * (size[a] + size[b] - common) or frozenset((a, b)) in found


def test_pairs_that_meet_in_many_groups_are_found_in_one():
    draw = np.random.default_rng(5)
    sets = []
    for _ in range(12):  # families whose members lie on both sides of the threshold
        base = draw.integers(0, 2**64, 80, np.uint64)
        for changed in draw.integers(2, 22, 9):
            sets.append(np.unique(np.concatenate([base[draw.permutation(80)[changed:]], draw.integers(0, 2**64, changed, np.uint64)])))
    groups, member = {}, [[] for _ in sets]
    for k, own in enumerate(sets):
        for token in own[: len(own) - -(-75 * len(own) // 100) + 1].view(np.int64).tolist():
            groups.setdefault(token, []).append(k)
    groups = {t: g for t, g in groups.items() if len(g) > 1}
    for token, texts in groups.items():
        for k in texts:
            member[k].append(token)

    def joined(links):
        part = list(range(len(sets)))
        for a, b in links:
            part = [part[a] if p == part[b] else p for p in part]
        return {(a, b) for a in range(len(sets)) for b in range(a) if part[a] == part[b]}

    found, left = [], 0
    for token, texts in groups.items():
        for low, high in [(0, 0), (0, 1), (1, 1)]:
            rows = []
            for k in texts:
                if k % 2 in (low, high):
                    bits = shingle_join._bitmap(sets[k])
                    rows.append({"token": token, "low": low, "high": high, "text": k, "part": k, "slot": k % 2, "groups": member[k], "size": len(sets[k]), "tokens": sets[k].tobytes(), "bits": bits.tobytes(), "extra": len(sets[k]) - int(np.bitwise_count(bits).sum())})
            if rows:
                table = pa.Table.from_pylist(rows)
                near = shingle_join._close(75)(table).column("text").to_pylist()
                left += len(near)
                if near:
                    links = shingle_join._link(75)(table.filter(pa.array([r["text"] in near for r in rows])))
                    found += zip(links.column("a").to_pylist(), links.column("b").to_pylist())
    common = lambda a, b: len(np.intersect1d(sets[a], sets[b]))
    similar = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * common(a, b) >= 75 * (len(sets[a]) + len(sets[b]) - common(a, b))]
    assert len(similar) > 20 and joined(found) == joined(similar)
    assert left < sum(map(len, groups.values())) / 2


def test_personal_data_spans(spark):
    # Addresses, numbers and tokens are made up for the test.
    texts = ["é a.b@c.example.com_x@d.org", "1.2.3.4.5.6.7.300 and 10.0.0.1", "4539 1488 0343 6467, 4539148803436468 and 1 4539 1488 0343 6467", "+1 (212) 555-0100. +1 2", None]
    texts += [f'the word token = "{hashlib.sha1(bytes([k])).hexdigest()}" here' for k in range(20)] + ["plain words only " + "n" * 30] * 20
    rows = by_id(personal_data.find_personal_data(table(spark, texts)))
    spans = lambda k, kind: [tuple(s) for s in rows[k][kind]]
    assert spans(0, "email") == [(2, 19), (19, 27)]
    assert spans(1, "ip") == [(0, 7), (22, 30)]
    assert spans(2, "card") == [(0, 19)]
    assert spans(3, "phone") == [(0, 17)]
    assert spans(5, "secret") == [(18, 58)] and not spans(30, "secret") and not spans(4, "email")


def test_ids_and_files_match_the_library(spark):
    texts = [*ODD, "it's <|endoftext|>x. <|ENDOFTEXT|> don't!! 12ab é́ ÀÇ 漢字🎉 ***a_b***", "a\x1cb\x85c d"]
    library = Tokenizer.from_str(tokenizer_text())
    want = [np.array(e.ids, np.uint32) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    rows = by_id(checked_bpe.decode(checked_bpe.encode(table(spark, texts), tokenizer_text()), tokenizer_text()))
    for k, ids in enumerate(want):
        assert bytes(rows[k]["ids"]) == ids.tobytes()
        assert rows[k]["text"] == library.decode(ids.tolist(), skip_special_tokens=False)
    assert by_id(checked_bpe.encode_and_decode(table(spark, texts), tokenizer_text())) == rows
    path = work_folder(spark, "tokens")
    token_files.write_token_files(table(spark, texts), path, tokenizer_text(), 2)
    stored, start = by_id(token_files.read_token_files(spark, path)), 0
    for k, ids in enumerate(want):
        ids = np.append(ids, np.uint32(2))
        assert stored[k]["start"] == start and zlib.crc32(bytes(stored[k]["ids"])) == zlib.crc32(ids.tobytes())
        start += len(ids)


@pytest.mark.parametrize("limit", [4, 8])
def test_code_is_complete_and_limited(limit):
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 0, 55])
    lengths = token_files.code_lengths(counts, limit)
    assert lengths[9] == 0 and lengths.max() <= limit and sum(2.0 ** -lengths[lengths > 0]) == 1


def test_benchmark_items_are_found_with_edits(spark):
    items = [(k, prose(500 + k, 30)) for k in range(20)]
    texts, want = [], set()
    for k, (item, text) in enumerate(items):
        words = text.split()
        for at in range(3, 3 + 7 * (k % 4), 7):
            words[at] = "other"
        texts.append(prose(k, 50) + " " + " ".join(words) + " " + prose(k + 1, 50))
        want.add((k, item))
    found = decontaminate.find_benchmark_passages(table(spark, texts + ODD), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want


@pytest.mark.parametrize("rate", [0, 0.1, 0.2])
def test_edited_items_are_found_again(spark, rate):
    """Of made-up items of many lengths with random word edits, nearly all are found, and nothing else."""
    draw = random.Random(int(rate * 10))
    vocabulary = [f"w{k}" for k in range(3000)]
    items = [draw.choices(vocabulary, k=draw.choice([3, 7, 8, 20, 60, 400])) for _ in range(300)]
    texts = []
    for item in items:
        words = list(item)
        for _ in range(int(rate * len(item)) if len(item) >= 8 else 0):
            at = draw.randrange(len(words))
            words[at : at + draw.choice([1, 1, 0])] = draw.choices(vocabulary, k=draw.choice([0, 1]))
        texts.append(" ".join(draw.choices(vocabulary, k=30) + words + draw.choices(vocabulary, k=30)))
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_benchmark_passages(table(spark, texts), benchmark).collect()}
    right = {(k, k) for k in range(300)}
    assert found <= right and len(found) >= (300 if rate == 0 else 285)


def test_short_items_and_large_benchmarks(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "MOST_ITEM_WORDS", 4)  # several passes
    benchmark = spark.createDataFrame([(1, "who is it"), (2, "Paris"), (3, "two words"), (4, None), (5, "")], "item_id bigint, text string")
    texts = ["so who is it then", "who was it", "paris!", "in Paris", "Two words.", "two other words", ""]
    found = decontaminate.find_benchmark_passages(table(spark, texts), benchmark).collect()
    assert {tuple(r) for r in found} == {(0, 1, 0), (2, 2, 0), (4, 3, 0)}
    assert not decontaminate.find_benchmark_passages(table(spark, texts), benchmark.where("item_id > 9")).collect()


def test_many_spans_take_time_in_proportion(spark):
    texts = ["".join(f"+1 555 010 {k % 10_000:04d}, " for k in range(n)) for n in (1, 127, 128, 129, 20_000)]
    rows = by_id(personal_data.find_personal_data(table(spark, texts)))
    for k, n in enumerate((1, 127, 128, 129, 20_000)):
        assert [tuple(s) for s in rows[k]["phone"]] == [(17 * j, 17 * j + 15) for j in range(n)]


def test_quality_is_learnt_and_held_out_rows_are_right(spark):
    texts = [prose(k, 40) if k % 2 else " ".join(w + "***" for w in prose(k, 40).split()) for k in range(200)]
    docs = table(spark, texts + [None, ""])
    labels = spark.createDataFrame([(k, k % 2) for k in range(120)], "doc_id bigint, quality int")
    scores = by_id(quality.score_quality(docs, quality.fit_quality(docs, labels)))
    assert all((scores[k]["score"] >= 0.5) == bool(k % 2) for k in range(120, 200))
    assert 0 <= scores[200]["score"] <= 1 and len(scores) == 202


def test_masked_model_prefers_the_order_it_saw(spark):
    cycle = "a b c d e f g h".split()
    docs = table(spark, [" ".join(cycle * 200) for _ in range(20)])
    network = masked_lm.train(docs, rounds=2)
    random.Random(1).shuffle(mixed := cycle * 20)
    scores = by_id(masked_lm.score_texts(table(spark, [" ".join(cycle * 20), " ".join(mixed), None, ""]), network))
    assert scores[0]["per_word"] > scores[1]["per_word"] + 0.5
    assert (scores[2]["n_words"], scores[2]["log_likelihood"], scores[2]["per_word"]) == (0, 0, None)


@pytest.mark.parametrize("frequent", [2, masked_lm.FREQUENT])
def test_rare_words_score_less_than_frequent_ones_of_their_class(spark, frequent):
    names = pa.array(["often", *(f"rare{k}" for k in range(20_000))])
    classes = masked_lm.hashed_words(names)[0] % np.uint64(masked_lm.CLASSES)
    rare = names[1 + int(np.flatnonzero(classes[1:] == classes[0])[0])].as_py()
    docs = table(spark, [" ".join(["often"] * 999), "often", rare])
    scores = by_id(masked_lm.score_texts(docs, masked_lm.WindowNetwork.new(), frequent=frequent))
    assert scores[1]["log_likelihood"] - scores[2]["log_likelihood"] == pytest.approx(np.log(1000))


def test_repeated_sentences_stay_at_their_first_place(spark):
    shared = "One sentence with rather more than eight words in it. To an."
    texts = ["Start here. " + shared, "Another start. " + shared + " The end of this text.", None, ""]
    rows = by_id(repeated_units.drop_repeated_units(table(spark, texts)))
    assert rows[0]["text"] == texts[0] and not rows[0]["removed"]
    assert "".join(texts[1][r["start"] : r["end"]] for r in rows[1]["removed"]) == shared.replace(". To", ".To")
    assert "sentence with" not in rows[1]["text"] and (rows[2]["text"], rows[3]["text"]) == (None, "")


def test_repeated_passages_go_wherever_they_begin(spark):
    passage, lines = prose(50, 60), "\n".join(prose(60 + k, 3) for k in range(6))
    texts = [f"{prose(51, 9)} {passage} {prose(52, 9)}.\n{lines}", f"{prose(53, 7)} {passage.upper()} {prose(54, 7)}.", f"Own line\n{lines}\nend"]
    texts += [f"{prose(55, 5)} {prose(56, 70)} {prose(57, 5)} {prose(56, 70)}", " ".join(["same"] * 60)]
    rows = by_id(repeated_units.drop_repeated_units(table(spark, texts)))
    assert rows[0]["text"] == texts[0] and rows[4]["text"] == texts[4]
    assert rows[1]["text"] == f"{prose(53, 7)}  {prose(54, 7)}."
    assert rows[2]["text"].split() == ["Own", "line", "end"]
    assert rows[3]["text"] == f"{prose(55, 5)} {prose(56, 70)} {prose(57, 5)} "


def test_empty_tables_give_no_rows(spark):
    none = table(spark, [])
    assert shingle_join.similar_documents(none).count() == line_chunks.drop_repeated_chunks(none).count() == 0
    assert personal_data.find_personal_data(none).count() == repeated_units.drop_repeated_units(none).count() == 0
    assert masked_lm.score_texts(none, masked_lm.train(none)).count() == 0
    path = work_folder(spark, "tokens")
    token_files.write_token_files(none, path, tokenizer_text(), 2)
    assert token_files.read_token_files(spark, path).count() == 0


def test_shared_shingles_are_packed_by_bucket():
    """200 made-up texts that share sentences: a bucket hands on one row for each bucket that gathers texts, not one for each text."""
    texts = [" ".join(f"w{k % 20}x{j}" for j in range(30)) + f" own{k}" for k in range(200)]
    batches = [pa.record_batch({"doc_id": pa.array(range(at, at + 50), pa.int64()), "text": texts[at : at + 50]}) for at in range(0, 200, 50)]
    dealt = pa.Table.from_batches(shingle_join._deal(5, 4)(iter(batches)))
    found = [shingle_join._shared(dealt.filter(pc.equal(dealt["bucket"], b)), 4) for b in range(4)]
    packed = [t.filter(pc.is_valid(t["home"])) for t in found]
    assert all(t.num_rows <= 4 for t in packed) and sum(t.num_rows for t in found) <= 200 + 16
    packed = pa.concat_tables(packed)
    gathered = [shingle_join._gathered(packed.filter(pc.equal(packed["home"], b))) for b in range(4)]
    assert sum(t.num_rows for t in gathered) == 200
    assert {len(s) // 8 for t in gathered for s in t["shared"].to_pylist()} == {26}


def test_class_probabilities_follow_each_group():
    """The classes around a word share out a probability of 1, and each class has its own group's weights."""
    network, classes = masked_lm.WindowNetwork.new(), np.arange(masked_lm.CLASSES)[::-1]
    context = np.tile(np.array([[3], [5], [7], [masked_lm.CLASSES]]), (1, len(classes)))
    assert np.isclose(np.exp(network.log_probability(context, classes)).sum(), 1, atol=1e-4)
    hidden = network.hidden(context)
    order, found = masked_lm._by_group(classes // masked_lm.IN_GROUP)
    expected = np.stack([hidden[row] @ network.member[classes[row] // masked_lm.IN_GROUP] for row in order])
    assert np.allclose(network._members(hidden[order], found), expected, atol=1e-5)
