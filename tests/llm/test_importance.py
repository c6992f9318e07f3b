"""Importance resampling against a plain calculation."""

import hashlib
import math
import re
import zlib
from collections import Counter

from stakelens.llm import importance

NORMAL = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, longest):
    words = NORMAL.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return len(words), [" ".join(words[at:at + size]) for size in range(1, longest + 1) for at in range(len(words) - size + 1)]


def plain(texts, target, longest, buckets, percent):
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    s = Counter(bucket(run) for text in texts.values() for run in runs(text, longest)[1])
    t = Counter(bucket(run) for text in target for run in runs(text, longest)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    out, enough = {}, []
    for i, text in texts.items():
        words, found = runs(text, longest)
        head = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(run)] for run in found)
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((head + 0.5) / 4294967296))), None]
        if words >= 20:
            enough.append(i)
    for rank, i in enumerate(sorted(enough, key=lambda i: (-out[i][2], i))[:len(enough) * percent // 100], 1):
        out[i][3] = rank
    return out


def test_weights_and_ranks(spark, documents, texts, no_documents):
    target = [texts[5], None, "", "Émile walks"]
    table = spark.createDataFrame([(text, "x") for text in target], "text string, key string")
    for longest, buckets, percent in ((1, 10_000, 50), (3, 97, 100)):
        rows = importance.rank_by_target(documents, table, longest=longest, buckets=buckets, percent=percent).collect()
        assert {row.doc_id: list(row)[1:] for row in rows} == plain(texts, target, longest, buckets, percent)
        assert sum(row.rank is not None for row in rows) > 2
    drawn = importance.draw_documents(documents, table, percent=50)
    assert drawn.columns == documents.columns and drawn.count() == sum(value[3] is not None for value in plain(texts, target, 1, 10_000, 50).values())
    assert importance.rank_by_target(no_documents, table).collect() == []
    assert {row.weight for row in importance.rank_by_target(documents.limit(1), table.limit(0)).collect()} == {0}


def test_numbers_follow_the_order_of_all_rows(spark):
    rows = spark.range(5000).selectExpr("id", "id % 7 as of").repartition(9)
    numbers = importance.numbered(rows, rows["of"].desc(), rows["id"].asc()).collect()
    assert [row.id for row in sorted(numbers, key=lambda row: row.number)] == sorted(range(5000), key=lambda i: (-(i % 7), i))
    assert {row.number for row in numbers} == set(range(1, 5001))


def test_rows_without_a_key_and_repeated_rows(spark):
    text = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text), (None, text), (1, text), (1, text), (2, None)], "doc_id long, text string")
    ranks = [row["rank"] for row in importance.rank_by_target(docs, docs, percent=100).collect()]
    assert sorted(ranks, key=str) == [1, 2, 3, 4, None]
