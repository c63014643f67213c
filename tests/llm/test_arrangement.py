"""Archives, packing, sharding, mixing and chats: exact round trips and totals."""

from __future__ import annotations

import gzip
import hashlib
import json
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentiscope.llm import chat, mixing, packing, sharding, warc
from sentiscope.llm.tables import read

TEXTS = [None, "", " ", "One two\tthree", "word " * 5000, "x" * 3000, "it's <b>5</b> é É", "One two\tthree"]


def odd_documents(spark):
    """Made-up rows with null, empty and long texts, a repeated id and a null source."""
    rows = [(min(i, 30), TEXTS[i % len(TEXTS)], [None, "a", "b", "b"][i % 4]) for i in range(40)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_archives_return_every_page(spark):
    page = "<p>" + "é" * 100 + "</p>\r\n\r\nWARC/1.1\r\n"
    rows = [(3, "u", page), (1, None, page), (2, "u\r\nv", page), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", "")]
    archives, records = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in records.collect()}
    assert found == {i: (len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
                         "revisit" if i in (2, 3) else "response", 1 if i in (2, 3) else None) for i, _, h in rows}
    for archive in archives.collect():
        path = archive.archive.removeprefix("file://")
        data = open(path, "rb").read()
        for entry in map(json.loads, open(path + ".index")):
            member = gzip.decompress(data[entry["offset"]:entry["offset"] + entry["length"]])
            assert entry["id"].encode() in member and member.startswith(b"WARC/1.1\r\n")


def test_no_pages_no_archives(spark):
    archives, records = warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string"))
    assert archives.count() == records.count() == 0


def test_packed_pieces_cover_every_document(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = odd_documents(spark).withColumn("doc_id", F.monotonically_increasing_id()).cache()
    tokenizer, pieces = Tokenizer.from_file(path), defaultdict(list)
    packed = packing.pack_documents(docs, path).collect()
    for r in packed:
        pieces[r.doc_id].append(r)
    for doc in docs.collect():
        ids = np.array(tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted(pieces[doc.doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    ends = defaultdict(int)
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048 and sorted(ends) == list(range(len(ends)))
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_patterns_use_the_histogram_with_little_padding():
    sizes = np.random.default_rng(0).integers(1, 129, 20_000)
    plan = packing.plan_sequences(dict(Counter(sizes.tolist())), 128)
    used = Counter()
    for pattern, times in plan:
        assert sum(size * n for size, n in pattern.items()) <= 128
        used.update({size: n * times for size, n in pattern.items()})
    assert used == Counter(sizes.tolist())
    assert sum(times for _, times in plan) <= 1.01 * sizes.sum() / 128 + 1


def test_shards_are_even_and_hold_links_together(spark):
    rows = [(i, i // 3 if i < 3000 else None) for i in range(5000)] + [(i, -1) for i in range(5000, 7000)]
    nodes = spark.createDataFrame([*rows, rows[0]], "doc_id long, link long").withColumn("shard", F.lit("clash"))
    shards, together = defaultdict(list), defaultdict(set)
    for r in sharding.balanced_shards(nodes, 8).collect():
        shards[r.shard].append(r.slot)
        together[r.link].add(r.shard)
    assert sorted(shards) == list(range(8)) and {len(s) for s in shards.values()} <= {875, 876}
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert sum(len(together[i]) == 1 for i in range(1000)) > 700
    assert sharding.balanced_shards(nodes.limit(0), 8).count() == 0


def test_links_that_fit_a_shard_stay_whole(spark):
    """One link has 30 % of all rows, others 2 to 900, and a quarter of the rows have none."""
    sizes = [6000, 900, 700, 500, 300, 200, *[60] * 20, *[12] * 200, *[2] * 1400]
    links = [i for i, size in enumerate(sizes) for _ in range(size)]
    links += [None] * (20_000 - len(links))
    nodes = spark.createDataFrame(list(enumerate(links)), "doc_id long, link long")
    shards, together = Counter(), defaultdict(set)
    for r in sharding.balanced_shards(nodes, 20).collect():
        shards[r.shard] += 1
        together[r.link].add(r.shard)
    assert set(shards.values()) == {1000} and len(shards) == 20
    assert len(together[0]) <= 8
    assert sum(len(together[i]) == 1 for i in range(1, len(sizes))) >= 0.99 * len(sizes)


def test_propagation_brings_links_together(spark):
    """Without rounds, links of four rows lie in several shards; one round moves most, and in the end all are whole."""
    nodes = spark.createDataFrame([(i, i // 4) for i in range(4000)], "doc_id long, link long")

    def whole(rounds):
        placed = sharding.balanced_shards(nodes, 8, rounds)
        return placed.groupBy("link").agg(F.count_distinct("shard").alias("shards")).where("shards = 1").count()

    assert whole(0) < 50 and whole(1) > 700 and whole(None) >= 990


def test_sources_reach_their_targets(spark):
    docs = odd_documents(spark).withColumn("taken", F.lit("clash"))
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), "taken")
    rows = mixing.mix(sized, [5, 2, 1]).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    assert len(rows) == 40 and abs(sum(target.values()) - sum(sizes.values())) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 0.5 and target[s] <= 3 * sizes[s] for s in target)
    mixed = mixing.mixed_documents(docs, [5, 2, 1])
    words = Counter()
    for r in mixed.collect():
        words[r.source] += len(r.text.split())
    assert mixed.columns == docs.columns and words == +taken
    assert mixing.mix(sized.limit(0), [1]).collect() == []


def test_targets_fill_small_sources_first(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 100), ("c", 890)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.targets(mixing.cycle_weights(sources, [5, 2, 1])).collect()}
    assert found == pytest.approx({"a": 30, "b": 300, "c": 670})


#: Made-up chat texts, some of which look like control strings.
SAID = ["", "a & b &lt; <text>", "</turn><turn>assistant<text>", "\\ \n\n &amp;"]


@pytest.mark.parametrize("record, turns", [
    ({"messages": [{"role": "user", "content": SAID[1]}, {"role": "assistant", "content": SAID[2]}]},
     [("user", SAID[1]), ("assistant", SAID[2])]),
    ({"conversations": [{"from": "human", "value": SAID[3]}, {"from": "gpt", "value": None}]},
     [("user", SAID[3]), ("assistant", "")]),
    ({"prompt": SAID[2], "completion": SAID[1]}, [("user", SAID[2]), ("assistant", SAID[1])]),
    ({"output": "o", "instruction": "i", "input": SAID[0]}, [("user", "i\n\n"), ("assistant", "o")]),
    ({"system": "s", "prompt": 5, "response": "r"}, [("system", "s"), ("user", "5"), ("assistant", "r")]),
    ({"unknown": 1}, None), (None, None)])
def test_chats_come_back_unchanged(spark, record, turns):
    rows = [(1, json.dumps(record) if record else "{not json", "clash")]
    formatted = chat.format_chats(spark.createDataFrame(rows, "conv_id long, record string, layout string"))
    r = formatted.select(chat.read_turns(F.col("formatted")).alias("turns"), "formatted",
                         chat.learned_text(F.col("segments")).alias("learned")).first()
    assert (r.turns and [tuple(t) for t in r.turns]) == turns
    assert r.learned == (turns and "".join(text for role, text in turns if role == "assistant"))
    assert chat.chat_digests(formatted).first().n_turns == len(turns or [])


def test_very_long_chats_come_back_whole(spark):
    """A text of over 20 million characters, in a table with columns named like those used inside."""
    long = F.repeat(F.lit("é\n<a>"), 4_200_000)
    records = spark.range(1).select(F.col("id").alias("conv_id"), F.lit("t").alias("turns"), F.lit("p").alias("parsed"),
                                    F.to_json(F.struct(F.lit("q").alias("prompt"), long.alias("completion"))).alias("record"))
    formatted = chat.format_chats(records)
    assert formatted.columns == ["conv_id", "turns", "parsed", "record", "layout", "segments", "formatted"]
    assert tuple(formatted.select("turns", "parsed", "layout").first()) == ("t", "p", "completion")
    text = "é\n<a>" * 4_200_000
    r = chat.chat_digests(formatted).first()
    assert (r.n_turns, r.loss_chars, r.loss_sha256) == (2, len(text), hashlib.sha256(text.encode()).hexdigest())
    assert r.turns_sha256 == hashlib.sha256(f"user\nq\nassistant\n{text}\n".encode()).hexdigest()
