"""Operators with one right answer, against brute force."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pytest
from corpus import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F

from marten.llm import decontamination, ngram_join, personal_data, sharding, tokens, topk
from marten.llm.components import connected_components


def jump_by_hand(key: int, shards: int) -> int:
    shard, jump = -1, 0
    while jump < shards:
        shard, key = jump, (key * 2862933555777941757 + 1) % 2**64
        jump = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_moves_rows_only_into_the_new_shard():
    keys = np.random.default_rng(1).integers(0, 2**63, 3000).astype(np.uint64)
    for shards in (1, 2, 16, 17):
        assert sharding.jump_hash(keys, shards).tolist() == [jump_by_hand(int(k), shards) for k in keys]
    old, new = sharding.jump_hash(keys, 16), sharding.jump_hash(keys, 17)
    moved = old != new
    assert set(new[moved]) == {16} and 100 < moved.sum() < 260


def test_slots_are_gapless_and_odd_rows_have_a_shard(spark):
    df = documents(spark, ODD_TEXTS * 20, clash="shard")
    df = df.unionByName(df.limit(5)).unionByName(df.limit(2).selectExpr("cast(null as long) doc_id", "text", "lang", "source", "shard"))
    rows = sharding.number_slots(sharding.assign_shards(df, ["doc_id"], 4), ["doc_id"], parts=3).collect()
    assert len(rows) == 167
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len({r["shard"] for r in rows if r["doc_id"] is None}) == 1
    assert sharding.assign_shards(df.limit(0), ["doc_id"], 4).count() == 0


def test_shards_written_to_folders_read_back_whole(spark, scratch):
    df = sharding.assign_shards(documents(spark, ODD_TEXTS), ["doc_id"], 3)
    sharding.write_shards(df, os.path.join(scratch, "shards"))
    back = spark.read.parquet(os.path.join(scratch, "shards"))
    assert sorted(map(str, back.select(df.columns).collect())) == sorted(map(str, df.collect()))


@pytest.mark.parametrize("blocks", [(2048, 16384), (7, 11)])
def test_top_k_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(topk, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(topk, "ROW_BLOCK", blocks[1])
    pick = random.Random(5)
    vectors = {i: [round(pick.uniform(-1, 1), 2) for _ in range(6)] for i in range(60)}
    vectors.update({i: vectors[3] for i in range(60, 80)})  # ties
    vectors.update({80: [0.1, None, 0.0, 0.0, 0.0, 0.0], 81: None, 82: [float("nan")] * 6, 83: [float("inf")] * 6, 84: [1.0], 85: []})
    df = spark.createDataFrame([(i, v, "extra") for i, v in vectors.items()], "vec_id long, embedding array<double>, score string")
    scaled = topk.scaled_vectors(df, "vec_id", "embedding")
    got = {(r[0], r[1]): (r[2], r[3]) for r in topk.top_k(scaled, scaled.where("id % 10 = 0"), 4).collect()}
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v in vectors.items() if i < 80}
    want = {}
    for q in range(0, 80, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want.update({(q, n + 1): (i, -s) for n, (s, i) in enumerate(scores[:4])})
    assert got == want


def test_top_k_of_fewer_rows_than_asked_for(spark):
    df = spark.createDataFrame([(0, [1, 2]), (1, [3, -4]), (2, [-5, 0]), (2, [-5, 0])], "id long, vector array<long>")
    got = [tuple(r) for r in topk.top_k(df, df.where("id = 0"), 10).collect()]
    assert sorted(got) == [(0, 1, 1, -5), (0, 2, 2, -5)]
    assert topk.top_k(df.limit(0), df.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_spliced_counts_equal_whole_texts(tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = [prose(1, 400), "x" * 900 + " " + "y1!" * 300, "é🙂 " * 200, "á ́b " * 150, "<|endoftext|> it's " * 90, "word  word\n\n" * 80, "   " * 300]
    for text, (chunk, overlap) in itertools.product(texts, [(40, 3), (100, 10), (333, 50)]):
        assert tokens.count_spliced(tokenizer, text, chunk, overlap) == len(tokenizer.encode(text, add_special_tokens=False)), (text[:20], chunk)


def test_token_counts_equal_the_library(spark, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = ODD_TEXTS + [prose(2, 9000), "a\x1cb c\x0bd", "<|startoftext|>Hi there's 123", "Ⅷ ﬁ İ ẞ"]
    df = documents(spark, texts, clash="n_tokens")
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in tokens.count_tokens(df, tokenizer_file).collect()}
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        assert got[i] == (len((text or "").encode()), n, n > 2048)
    assert tokens.count_tokens(df.limit(0), tokenizer_file).count() == 0


def test_components_equal_union_find(spark):
    pick = random.Random(3)
    edges = [(pick.randrange(300), pick.randrange(300)) for _ in range(150)] + [(400 + i, 401 + i) for i in range(12)] + [(7, 7), (999, 999)]
    root: dict[int, int] = {}

    def find(x):
        root.setdefault(x, x)
        return x if root[x] == x else find(root[x])

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    df = spark.createDataFrame(edges + [(None, 3)], "a long, b long")
    assert {r["node"]: r["component"] for r in connected_components(df).collect()} == {x: find(x) for x in root}


def near_copies() -> list:
    """Made-up groups of exact and near copies around the limit of 0.75, a passage that many texts share, and odd texts."""
    pick, texts = random.Random(11), list(ODD_TEXTS)
    passage = prose(99, 60)
    for group in range(12):
        words = prose(group, pick.choice([3, 6, 12, 40, 200])).split()
        for _ in range(pick.choice([2, 5, 60 if group == 4 else 3])):
            copy = list(words)
            for _ in range(pick.randrange(0, 1 + len(words) // 25)):
                copy[pick.randrange(len(copy))] = "changed" + str(pick.randrange(10**6))
            texts.append(" ".join(copy).upper() if pick.random() < 0.2 else "\n ".join(copy))
        texts.append(texts[-1])
    texts += [prose(1000 + i, 25) + " " + passage for i in range(50)]
    return texts


@pytest.mark.parametrize("paired, rows, leaders", [(32, 512, 16), (2, 8, 2), (2, 8, 0)])
def test_similar_documents_equal_brute_force(spark, monkeypatch, paired, rows, leaders):
    monkeypatch.setattr(ngram_join, "LEADERS", leaders)
    monkeypatch.setattr(ngram_join, "PAIRED_ROWS", paired)
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", rows)
    texts = near_copies()
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    got = ngram_join.similar_documents(documents(spark, texts, clash="component_id").repartition(3)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), component[i]) for i, s in enumerate(sets)}


def test_near_copies_of_a_large_group_do_not_all_meet(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 20)
    rows, leaders = 2000, ngram_join.LEADERS
    groups = spark.range(rows).select(F.lit(0).cast("long").alias("group"), F.col("id").alias("node"), F.lit(9).alias("size"))
    placed = ngram_join._first_round(groups).agg(F.sum(F.col("last") - F.col("first") + 1)).first()[0]
    assert rows < placed < rows + 3 * leaders * rows / 20
    # All but 30 texts are connected: only these meet the others.
    found = groups.select("node", F.when(F.col("node") < rows - 30, 0).otherwise(F.col("node")).alias("component"))
    second = ngram_join._second_round(groups, found).withColumn("n", F.col("last") - F.col("first") + 1)
    assert second.where(F.col("node") < rows - 30).agg(F.max("n")).first()[0] == 2
    assert second.count() == rows
    assert ngram_join._second_round(groups, groups.select("node", F.lit(0).alias("component"))).isEmpty()


@pytest.mark.parametrize("bare", [0, 1])
def test_pages_that_share_too_much_template_or_too_little(spark, monkeypatch, bare):
    """Pages below the limit never meet; a page of the template alone connects those that are similar to it."""
    placed = []
    first = ngram_join._first_round
    monkeypatch.setattr(ngram_join, "_first_round", lambda groups: placed.append(groups.count()) or first(groups))
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 50)
    template = prose(5, 160)
    texts = [template] * bare + [template + " " + " ".join(f"own{i}_{k}" for k in range(30 + i % 30)) for i in range(400)]
    got = ngram_join.similar_documents(documents(spark, texts)).collect()
    # All 156 shingles of the template are in every page.
    similar = {r["doc_id"] for r in got if bare and 100 * 156 >= 75 * r["n_shingles"]}
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: 0 if i in similar else i for i in range(len(texts))}
    assert sum(placed) == len(similar)


def test_similar_documents_of_an_empty_table(spark):
    assert ngram_join.similar_documents(documents(spark, ODD_TEXTS).limit(0)).count() == 0


STRICT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def strict_spans(text: str) -> list:
    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        if kind == "ip":
            return all(int(p) <= 255 for p in value.split("."))
        if kind == "card":
            doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
            return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    found = [(m.start(), n, kind, m.end()) for n, (kind, p) in enumerate(STRICT.items()) for m in re.finditer(p, text) if valid(kind, m[0])]
    return sorted(found)


def test_strict_personal_data_equals_plain_patterns(spark):
    pick = random.Random(8)
    # Made-up fragments, valid and broken, joined in many ways.
    parts = ["a@b.c", "x.y+z@mail.example.com", "_q", "@", "1.2.3.4", "300.1.1.1", ".5.6.7.8", "4539578763621486", "4539 5787 6362 1486", "+1 (282) 555-7176", "+49", "0", "-", " ", "é🙂", "123456789", "00.0.0.007"]
    texts = ODD_TEXTS + ["".join(pick.choice(parts) for _ in range(pick.randrange(1, 9))) for _ in range(400)] + ["7" * 5000, "a." * 4000, "1.1.1.1 " * 300]
    found = personal_data.find_personal_data(documents(spark, texts, clash="found"))
    got = {r["doc_id"]: r["digest"] for r in found.withColumn("digest", personal_data.span_list("strict")).collect()}
    assert got == {i: ",".join(f"{k}:{a}:{b}" for a, _, k, b in strict_spans(t or "")) for i, t in enumerate(texts)}


def test_document_digest_covers_strict_spans_only(spark, scratch):
    texts = ["mail a@b.com or 1.2.3.4", None]
    documents(spark, texts).write.parquet(os.path.join(scratch, "documents.parquet"))
    rows = {r["doc_id"]: r for r in personal_data.document_personal_data(spark, scratch).collect()}
    assert rows[0]["base_sha256"] == hashlib.sha256(b"email:5:12,ip:16:23").hexdigest()
    assert (rows[0]["n_email"], rows[0]["n_ip"], rows[1]["n_email"], rows[1]["spans"]) == (1, 1, 0, "")


def test_loose_candidates_need_supporting_votes(spark):
    # Made-up contact lines; the last text has a number without any sign of a phone.
    texts = [f"call +1 (282) 555-{7000 + i}" for i in range(30)] + [f"phone (800) 555-{1000 + i} now" for i in range(10)] + ["part 123 456-7890 x"]
    rows = {r["doc_id"]: [s["kind"] for s in r["found"]] for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert rows[35] == ["local_phone"] and rows[40] == [] and rows[0] == ["phone"]


def test_other_personal_data_changes_no_decision_on_phone_numbers(spark):
    # Made-up contact lines, and many addresses and card numbers beside them.
    texts = [f"call (212) 555-{7000 + i}" for i in range(9)] + [f"id 212 345 {1000 + i}" for i in range(9)] + [f"see 212-345-{1000 + i}" for i in range(9)]
    more = [f"host 10.0.{i % 250}.7 paid with 4539578763621486" for i in range(3000)]
    alone, beside = (
        {r["doc_id"]: len(r["found"]) for r in personal_data.find_personal_data(documents(spark, t)).where("doc_id < 27").collect()}
        for t in (texts, texts + more)
    )
    assert alone == beside and 0 < sum(alone.values()) < 27


def test_spans_of_a_long_log_take_linear_time(spark):
    def seconds(addresses: int) -> float:
        df = documents(spark, ["10.20.30.40 \n" * addresses]).select("text")
        started = time.monotonic()
        assert df.select(F.size(personal_data._spans("text", "ip"))).first()[0] == addresses
        return time.monotonic() - started

    seconds(100)
    short = seconds(10_000)
    assert seconds(100_000) < 25 * short + 3


def edits(item: str, text: str) -> int:
    """Fewest edits between ``item`` and any part of ``text``."""
    last = [0] * (len(text) + 1)
    for n, a in enumerate(item, 1):
        row = [n]
        for i, b in enumerate(text):
            row.append(min(last[i] + (a != b), last[i + 1] + 1, row[i] + 1))
        last = row
    return min(last)


def test_alignment_equals_full_edit_distance():
    pick = random.Random(1)
    for _ in range(200):
        item, region = ("".join(pick.choice("abc") for _ in range(n)) for n in (pick.randint(3, 20), pick.randint(0, 30)))
        found = decontamination.align(decontamination._codes(item), decontamination._codes(region), -len(item), len(region), 99)
        assert found[0] == edits(item, region)


def found_at(items: list, texts: list) -> list:
    return [hit for hit in decontamination.ItemIndex(items).search(texts)]


def test_items_of_any_length_keep_the_edit_rate():
    pick = random.Random(12)
    for size in [*range(10, 64), 99, 100, 101, 240]:
        item = "".join(pick.choice("abcdefgh ") for _ in range(size - 2)).replace("  ", " x").strip() + "yz"
        budget = int(len(item) * decontamination.EDIT_RATE)
        for edits in range(budget + 2):
            changed = list(item)
            for at in pick.sample(range(1, len(item) - 1), edits):
                changed[at] = "Q"
            hits = found_at([(5, item)], ["no", "before it " + "".join(changed) + " after it"])
            assert [h[4] for h in hits] == ([edits] if edits <= budget else []), (item, edits)


def test_short_items_stand_as_whole_words():
    items = [(1, "中国的首都是哪里"), (2, "Is it?"), (3, "tiny"), (4, " ")]
    texts = ["问题。中国的首都是哪里？北京", "so is  IT? yes", "a tiny, TINY test", "destiny tinyx", "tiny"]
    hits = {(t, i, s) for t, i, s, _, _ in found_at(items, texts)}
    assert hits == {(0, 1, 3), (1, 2, 3), (2, 3, 2), (2, 3, 8), (4, 3, 0)}


def test_every_occurrence_is_found_also_across_slices(monkeypatch):
    monkeypatch.setattr(decontamination, "SLICE_CHARS", 300)
    monkeypatch.setattr(decontamination, "PAIRS", 7)
    item = prose(41, 12)
    changed = item[:30] + "#" + item[31:]
    text = " ".join(prose(n, 9) + " " + (item, changed)[n % 2] for n in range(40))
    hits = found_at([(1, item)], [text, None, item])
    assert len(hits) == 41 and [text[s:e] for t, _, s, e, d in sorted(hits, key=lambda h: h[:3]) if t == 0] == [(item, changed)[n % 2] for n in range(40)]


def test_items_with_one_opening_stay_within_bounds():
    opening = "which of the following statements is true? "
    items = [(i, opening + prose(i, 9)) for i in range(10_000)]
    index = decontamination.ItemIndex(items)
    text = " ".join(opening + prose(20_000 + i, 9) for i in range(300)) + " " + items[77][1]
    tracemalloc.start()
    assert [(h[1], h[4]) for h in index.search([text])] == [(77, 0)]
    assert tracemalloc.get_traced_memory()[1] < 100e6
    tracemalloc.stop()


def test_passages_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PASS_CHARS", 500)
    items = [(i, prose(i, 10)) for i in range(20)]
    df = documents(spark, [None, *[prose(99, 5) + " " + text for _, text in items[:9]], prose(98, 40)])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in decontamination.find_passages(df, benchmark).collect()) == [(i + 1, i) for i in range(9)]
    assert sorted(r["doc_id"] for r in decontamination.remove_contaminated(df, benchmark).collect()) == [0, 10]


def test_passages_equal_brute_force(spark):
    pick = random.Random(2)
    items = [(i, prose(500 + i, 14)) for i in range(12)] + [(12, None), (13, ""), (14, "tiny")]
    texts = list(ODD_TEXTS)
    for n in range(60):
        passage = list(pick.choice(items[:12])[1])
        for _ in range(pick.randrange(0, 9)):
            passage[pick.randrange(len(passage))] = pick.choice("zq ")
        texts.append(prose(n, 20) + "\n" + "".join(passage).upper() + " " + prose(n + 1, 9))
    benchmark = spark.createDataFrame(items + items[:2], "item_id long, text string")
    df = documents(spark, texts, clash="edits")
    got = {(r["doc_id"], r["item_id"], r["edits"]) for r in decontamination.find_passages(df, benchmark).collect()}
    want = set()
    for (doc, text), (item, passage) in itertools.product(enumerate(texts), items[:12]):
        text, passage = decontamination.normalised(text), decontamination.normalised(passage)
        if text and len(text) < 2000 and (n := edits(passage, text)) <= int(len(passage) * decontamination.EDIT_RATE):
            want.add((doc, item, n))
    assert got == want and len(want) > 20
    clean = decontamination.remove_contaminated(df, benchmark)
    assert clean.columns == df.columns
    assert {r["doc_id"] for r in clean.collect()} == set(range(len(texts))) - {d for d, _, _ in want}
    assert decontamination.remove_contaminated(df, benchmark.limit(0)).count() == len(texts)
    assert decontamination.find_passages(df.limit(0), benchmark).count() == 0
