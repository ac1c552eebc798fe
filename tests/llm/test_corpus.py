"""Duplicates, leaks, mixing, sharding and files: brute force, exact round trips and odd rows."""

import json
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from ontoloom.llm import decontamination, mixing, near_dedup, rans, sharding, token_files, warc
from ontoloom.session import scratch_path

DOCUMENT = "doc_id long, text string, source string, size string, shard string"


VOCABULARY = ["".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=2 + i % 7)) for i in range(4000)]


def prose(rng, n):
    """Made-up words, some far more common than others."""
    return [VOCABULARY[int(rng.paretovariate(0.6)) % len(VOCABULARY)] for _ in range(n)]


def documents(spark, rows):
    """Documents with columns named like those the operators add."""
    return spark.createDataFrame([(i, t, s, "x", "y") for i, t, s in rows], DOCUMENT)


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(6)
    rows = [(i, " ".join(prose(rng, rng.choice([1, 5, 80, 400]))), rng.choice(["a", "b", "c", "ü", None])) for i in range(200)]
    return [*rows, *rows[:20], (5, "another text", "a"), (None, "no id", "b"), (None, None, None), (300, "", "a"), (301, None, "a")]


def test_near_duplicate_classes(spark):
    rng = random.Random(7)
    rows, group = [], {}
    for g in range(25):
        words = prose(rng, 150)
        for k in range(rng.randrange(1, 20)):
            copy = list(words)
            if k % 3:
                copy[rng.randrange(150)] = f"new{g}x{k}"
            group[len(rows)] = g
            rows.append((len(rows), " ".join(copy), None))
    rows += [(900, "two words", None), (901, "two words", None), (902, None, None), (903, None, None), (904, "", None), (None, "alone", None)]
    frame = documents(spark, rows)
    out = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(frame).collect()}
    smallest = defaultdict(lambda: 10**9)
    for i, g in group.items():
        smallest[g] = min(smallest[g], i)
    assert {i: out[i] for i in group} == {i: smallest[g] for i, g in group.items()}
    assert (out[900], out[901], out[902], out[903], out[904], out[None]) == (900, 900, 902, 903, 904, None)
    kept = near_dedup.without_near_duplicates(frame.unionByName(frame.limit(3)))
    assert kept.columns == frame.columns
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == sorted([*smallest.values(), 900, 902, 903, 904, -1])
    assert near_dedup.near_duplicate_classes(frame.limit(0)).count() == 0


def test_large_groups_lose_no_link(spark):
    """Edited copies of one text, most of them similar to a few others only, against all pairs."""
    rng = random.Random(21)
    base, rows = prose(rng, 100), []
    for i in range(150):
        copy = list(base)
        for k in rng.sample(range(100), rng.randrange(1, 5)):
            copy[k] = f"edit{rng.randrange(4)}at{k}"
        rows.append((i, " ".join(copy), None))
    frame = documents(spark, rows)
    rarity, texts = near_dedup.word_rarity(frame), [r[1] for r in rows]
    label = list(range(len(rows)))
    pairs = [(i, j) for i in range(len(rows)) for j in range(i)]
    similar = near_dedup.similarities(pa.array([texts[i] for i, _ in pairs]), pa.array([texts[j] for _, j in pairs]), rarity) >= 0.8
    for (i, j), same in zip(pairs, similar):
        if same:
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    assert len(set(label)) > 1
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(frame).collect()} == dict(enumerate(label))


def classes_by_all_pairs(texts, rarity):
    left, right = np.tril_indices(len(texts), -1)
    column, label = pa.array(texts), list(range(len(texts)))
    similar = near_dedup.similarities(column.take(pa.array(left)), column.take(pa.array(right)), rarity) >= 0.8
    for i, j in zip(left[similar].tolist(), right[similar].tolist()):
        low, high = sorted((label[i], label[j]))
        label = [low if x == high else x for x in label]
    return label


def test_small_classes_within_one_large_group_lose_no_link(spark, monkeypatch):
    """Many small classes of drafts of one text share buckets, which are compared in several blocks."""
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 50, raising=False)
    rng, texts = random.Random(4), []
    base = prose(rng, 100)
    for i in range(200):
        draft = list(base)
        for k in rng.sample(range(100), 4):
            draft[k] = f"draft{i}at{k}"
        for j in range(3):
            copy = list(draft)
            copy[rng.randrange(100)] = f"copy{i}x{j}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    frame = documents(spark, [(i, t, None) for i, t in enumerate(texts)])
    label = classes_by_all_pairs(texts, near_dedup.word_rarity(frame))
    assert len(set(label)) > 100
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(frame).collect()} == dict(enumerate(label))


def test_comparisons_grow_with_the_texts_not_their_square(spark, monkeypatch):
    """Unlike pages that share a header and some paragraphs: each is compared with a few others in a round, however many there are."""
    rng, sizes, stored = random.Random(5), [], near_dedup.stored

    def count(rows, name):
        out = stored(rows, name)
        if name == "pairs":
            sizes[-1].append(out.count())
        return out

    monkeypatch.setattr(near_dedup, "stored", count)
    header, shared = prose(rng, 60), [prose(rng, 40) for _ in range(12)]
    pages = [(i, " ".join(sum([header, *rng.sample(shared, 4), prose(rng, 20)], [])), None) for i in range(600)]
    for n in (300, 600):
        sizes.append([])
        near_dedup.near_duplicate_classes(documents(spark, pages[:n])).count()
        assert max(sizes[-1]) <= near_dedup.COMPARED * n, sizes


def test_kept_documents_may_have_columns_of_any_name(spark):
    frame = documents(spark, [(1, "a b c", None), (2, "a b c", None), (3, None, None)])
    for name in ("_rows", "_id", "_node", "node", "grp", "rows", "id", "document", "c"):
        frame = frame.withColumn(name, F.lit("x"))
    kept = near_dedup.without_near_duplicates(frame)
    assert kept.columns == frame.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3]
    mixed = mixing.mixed_documents(frame.withColumn("_copies", F.lit(1)).withColumn("_copy", F.lit(1)))
    assert mixed.columns == [*frame.columns, "_copies", "_copy"] and mixed.count()


def test_similarity_is_weighted_jaccard():
    rng = random.Random(8)
    rarity = np.ones(1 << near_dedup.IDF_BITS, np.float32)
    left = [" ".join(rng.choices("abc", k=rng.randrange(30))) for _ in range(200)]
    right = [" ".join(rng.choices("abc", k=rng.randrange(30))) if i % 2 else t + " c" for i, t in enumerate(left)]

    def shingles(text):
        w = text.split()
        return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4)) if w)

    def weight(counts):
        return sum(n * len(s) for s, n in counts.items())

    expected = [weight(shingles(a) & shingles(b)) / max(1, weight(shingles(a) | shingles(b))) for a, b in zip(left, right)]
    assert np.allclose(near_dedup.similarities(pa.array(left), pa.array(right), rarity), expected)


def test_edit_distance_to_the_best_passage():
    rng = random.Random(9)
    for _ in range(500):
        item, passage = (bytes(rng.choices(b"abc", k=rng.randrange(low, 10))) for low in (1, 0))
        row, best = list(range(len(item) + 1)), len(item)
        for c in passage:
            new = [0]
            for i, x in enumerate(item):
                new.append(min(row[i + 1] + 1, new[i] + 1, row[i] + (x != c)))
            row, best = new, min(best, new[-1])
        assert decontamination.edits_within(item, passage) == best


def test_edited_benchmark_items_are_found_and_clean_text_is_not(spark):
    rng = random.Random(10)
    items = [(i, " ".join(prose(rng, rng.randrange(9, 70)))) for i in range(60)]
    rows, planted = [], set()
    for i in range(300):
        words = prose(rng, 120)
        if i % 2:
            item, text = items[i % 60]
            copy = text.split()
            for _ in range(len(copy) // 15):
                copy[rng.randrange(len(copy))] = "changed"
            at = rng.randrange(121)
            words[at:at] = copy
            planted.add((i, item))
        rows.append((i, " ".join(words), None))
    frame = documents(spark, [*rows, (400, None, None), (401, "", None)])
    benchmark = spark.createDataFrame([*items, (None, "x"), (70, None), (71, "too short")], "item_id long, text string")
    matches = decontamination.benchmark_matches(frame, benchmark)
    found = {(r.doc_id, r.m.item_id) for r in frame.select("doc_id", F.explode(matches).alias("m")).collect()}
    assert found <= planted and len(found) >= 0.95 * len(planted)
    assert frame.where(F.size(decontamination.benchmark_matches(frame, benchmark.limit(0))) == 0).count() == frame.count()


def test_short_benchmark_items_are_found_word_for_word(spark, caplog):
    # Made-up questions.
    items = [(1, "Who wrote the green book?"), (2, "who wrote the GREEN book"), (3, "How many moons has Zorp?"),
             (4, "Name the seven lakes of old Zorp."), (5, "Why?"), (6, "..."), (7, "What is Zorp?")]
    texts = ["Quiz: who wrote the green book? Nobody. Who wrote the green book?", "who wrote the green books", "Who wrote the", "green book",
             "how many moons has zorp", "name the seven lakes of old zorp", "why? what is zorp?", None]
    frame = documents(spark, [(i, t, None) for i, t in enumerate(texts)])
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def found(**options):
        matches = decontamination.benchmark_matches(frame, benchmark, **options)
        return {(r.doc_id, *r.m) for r in frame.select("doc_id", F.explode(matches).alias("m")).collect()}

    leaks = {(0, 1, 0, 1, 5), (0, 2, 0, 1, 5), (4, 3, 0, 0, 4), (5, 4, 0, 0, 6)}
    assert found() == leaks
    assert caplog.messages == ["benchmark items of fewer than 4 words, not searched: 3"]
    assert found(shortest=1) == leaks | {(6, 5, 0, 0, 0), (6, 7, 0, 1, 3)}


def test_shards_are_contiguous_and_balanced(spark, odd_rows):
    frame = documents(spark, odd_rows)
    rows = sharding.document_shards(frame, 7).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _, _ in odd_rows)
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    total, largest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    for part in shards.values():
        assert sorted(r.slot for r in part) == list(range(len(part)))
        assert abs(sum(r["size"] for r in part) - total / 7) <= largest
    in_order = [r.doc_id if r.doc_id is not None else -1 for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
    assert in_order == sorted(in_order)
    whole = sharding.with_shards(frame, 7)
    assert whole.columns == frame.columns and whole.count() == len(odd_rows)
    assert sharding.document_shards(frame.limit(0), 7).count() == sharding.with_shards(frame.limit(0), 7).count() == 0


def test_mix_meets_its_targets(spark, odd_rows):
    frame = documents(spark, odd_rows)
    rows = mixing.mixed_words(frame).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _, _ in odd_rows)
    taken, targets = defaultdict(int), {}
    for r in rows:
        assert r["size"] == 0 == r.taken or r.taken % r["size"] == 0 and r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
    largest = 2 * max(r["size"] for r in rows)  # repeated rows are taken together
    assert all(abs(taken[s] - targets[s]) <= 2 * largest for s in targets)
    assert abs(sum(targets.values()) - sum(r["size"] for r in rows)) < 1e-6 * len(rows)
    mixed = mixing.mixed_documents(frame.repartition(3))
    assert mixed.columns == frame.columns
    words = sum(len((r.text or "").split()) for r in mixed.collect())
    assert words == sum(taken.values())
    assert mixing.mixed_words(frame.limit(0)).count() == 0


def test_targets_reshare_what_full_sources_cannot_take():
    sizes, weights = {"a": 10, "b": 100, "c": 1000, "d": 0}, {"a": 5, "b": 2, "c": 1, "d": 5}
    targets = mixing.mix_targets(sizes, weights, 1110, 3)
    assert targets == {"a": 30.0, "b": 300.0, "c": 780.0, "d": 0.0}


@pytest.mark.parametrize("n", [0, 1, 63, 64, 65, 5000, 300_001])
def test_coded_blocks_decode_to_the_same_values(n):
    values = np.minimum(np.random.default_rng(n).zipf(1.3, n), 60_000).astype(np.uint32)
    table = rans.scaled_table(values)
    assert np.array_equal(rans.decode(rans.encode(values, table), n, table), values)


@pytest.fixture(scope="module")
def tokenizer():
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    vocabulary = {c: i for i, c in enumerate([*letters, "th", "Ġth", "12"])}
    made = Tokenizer(models.BPE(vocabulary, [("t", "h"), ("Ġ", "th"), ("1", "2")]))
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    made.add_special_tokens(["<end>"])
    return made


def test_token_files_hold_the_tokenizers_ids(spark, odd_rows, tokenizer):
    extra = [(i, t, None) for i, t in enumerate([" the  th\n th", "a<end>b 12", "\n", " ", "it's 12é, ", "th the", "a \t b"], 500)]
    rows = odd_rows + extra
    folder = scratch_path(spark, "token-test")
    manifest = token_files.write_tokens(documents(spark, rows), tokenizer.to_str(), folder, file_tokens=20_000, block_tokens=3000)
    out = token_files.read_tokens(manifest, folder).orderBy("start").collect()
    expected = Counter((i, *tokenizer.encode(t or "", add_special_tokens=False).ids, 0) for i, t, _ in rows)
    assert manifest.count() > 3 and Counter((r.doc_id, *r.ids) for r in out) == expected
    assert [r.start for r in out] == np.cumsum([0, *(r.n_tokens for r in out)])[:-1].tolist()
    ids = [r.doc_id if r.doc_id is not None else -1 for r in out]
    assert ids == sorted(ids)


def test_damaged_token_file_is_noticed(tmp_path):
    token_files.write_file(str(tmp_path), "t.bin", [1], [np.arange(5000, dtype=np.uint32) % 7], 1000)
    data = bytearray((tmp_path / "t.bin").read_bytes())
    data[60] ^= 1
    (tmp_path / "t.bin").write_bytes(data)
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.read_documents(str(tmp_path), "t.bin"))


def test_archives_repeat_exactly_and_read_back(spark):
    rng = random.Random(11)
    html = ["<p>" + "ü" * rng.choice([10, 48, 49, 300]) + "</p>" for _ in range(12)]
    pages = [(i - 40, f"http://x.example/{i}?q=a b\n", rng.choice(html)) for i in range(120)]
    pages += [(200, None, None), (201, "http://x.example/", ""), (None, "http://y.example/", html[0]), pages[0]]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    names = []
    for parts in (1, 5):
        folder = scratch_path(spark, "warc-test")
        manifest = warc.write_archives(frame.repartition(parts), folder, shard_bytes=20_000, file_bytes=1500)
        names.append(sorted((r.name, r.sha256, r.records) for r in manifest.collect()))
    assert names[0] == names[1] and len(names[0]) > 4
    first = {}
    for i, _, h in pages:
        if i is not None and len((h or "").encode()) >= 100:
            first[h] = min(i, first.get(h, i))
    out = warc.read_archives(manifest, folder).collect()
    expected = Counter(
        (i, len((h or "").encode()), *(("revisit", first[h], None) if first.get(h, i) != i else ("response", None, (h or "").encode())))
        for i, _, h in pages)
    assert Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to, r.payload and bytes(r.payload) or (None if r.record_type == "revisit" else b"")) for r in out) == expected
    assert warc.read_archives(warc.write_archives(frame.limit(0), scratch_path(spark, "none")), "unused").count() == 0
