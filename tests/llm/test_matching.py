"""Matching operators against brute force over small documents."""

import re
from collections import defaultdict

import numpy as np

from prose import prose
from stakelens.llm import decontamination, fingerprints, near_duplicates, repeated_passages
from stakelens.llm.components import components
from stakelens.llm.word_hashes import BYTE_VALUES, range_hashes

UNSPACED = re.compile(r"[^\x20\x09-\x0D]+")
NORMAL = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def test_repeats_go_but_for_the_first(documents, texts, no_documents):
    seen, want = set(), {}
    for i, text in texts.items():
        words, gone = UNSPACED.findall(text or ""), set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        want[i] = (len(words), len(gone), " ".join(word for at, word in enumerate(words) if at not in gone))
    rows = repeated_passages.remove_repeats(documents).collect()
    assert {row.doc_id: (row.n_words, row.n_removed, row.kept_words) for row in rows} == want
    assert any(removed for _, removed, _ in want.values())
    assert all(row.kept_text == (texts[row.doc_id] or "") for row in rows if not row.n_removed)
    assert repeated_passages.remove_repeats(no_documents).collect() == []


def test_repeats_in_different_texts_of_one_key(spark):
    """Places of a long text must not reach a short one of the same key, nor of another row without a key."""
    passage = prose(30, 40)
    for key in (None, 7):
        texts = [prose(31, 900) + " " + passage, passage + " " + prose(32, 30), "short", prose(33, 25)]
        docs = spark.createDataFrame([(key, text) for text in texts], "doc_id long, text string").coalesce(1)
        rows = repeated_passages.remove_repeats(docs).collect()
        assert sorted(row.n_removed for row in rows) == [0, 0, 0, 40]


def test_repeats_that_the_first_place_of_a_seed_does_not_have(spark):
    """The first document shares only the middle of a passage, so the others must be matched with each other."""
    words = prose(70, 60).split(" ")
    middle = " ".join(words[20:36])
    docs = [(1, f"{prose(71, 30)} {middle} {prose(72, 30)}"), (2, f"{prose(73, 9)} {' '.join(words)}"), (3, f"{' '.join(words[:45])} {prose(74, 9)}"),
            (4, f"{' '.join(words[10:])} {middle} {' '.join(words[10:40])}")]
    rows = repeated_passages.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {row.doc_id: row.n_removed for row in rows} == {1: 0, 2: 0, 3: 45, 4: 80}


def test_benchmark_windows(spark, documents, texts, no_documents):
    words = NORMAL.findall(lower(texts[5]))
    items = [(1, " ".join(words[40:70])), (2, "One!"), (3, None), (4, ""), (5, " ".join(words[60:65]) + " elsewhere"), (10, " ".join(words[60:64]))]
    table = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for name, text in items:
        parts = NORMAL.findall(lower(text))
        size = min(13, len(parts))
        for at in range(len(parts) - size + 1 if size else 0):
            windows[tuple(parts[at:at + size])].add(str(name))
    want = {}
    for i, text in texts.items():
        parts, hit, found = NORMAL.findall(lower(text)), set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(parts) - size + 1):
                if names := windows.get(tuple(parts[at:at + size])):
                    hit.update(range(at, at + size))
                    found |= names
        want[i] = (len(parts), len(hit), sorted(found))
    rows = decontamination.find_items(documents, table).collect()
    assert {row.doc_id: (row.n_words, row.n_hit, row["items"]) for row in rows} == want
    freed = {row.doc_id: row.text for row in decontamination.remove_items(documents, table).collect()}
    assert " ".join(words[40:53]) not in lower(freed[5]) and freed[16] == texts[16]
    assert freed[0] is None
    unnamed = table.union(spark.createDataFrame([(None, texts[5]), (None, "one")], table.schema))
    rows = {row.doc_id: row["items"] for row in decontamination.find_items(documents, unnamed).collect()}
    assert rows[5] == ["1", "10", None] and rows[3] == ["2", None]
    assert {row.n_hit for row in decontamination.find_items(documents, table.limit(0)).collect()} == {0}
    assert decontamination.find_items(no_documents, table).collect() == []


def test_similar_documents_are_grouped(documents, texts, no_documents):
    sets = {}
    for i, text in texts.items():
        words = UNSPACED.findall(lower(text))
        sets[i] = {tuple(words[at:at + 2]) for at in range(max(len(words) - 1, min(len(words), 1)))}
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates.group_similar(documents, shingle=2).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in rows} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in texts}
    assert len(set(group.values())) < len(group)
    assert near_duplicates.group_similar(no_documents).collect() == []


def test_a_large_node_hands_on_few_links_but_stays_connected():
    rng = np.random.default_rng(5)
    tokens = np.tile(rng.integers(0, 65536, near_duplicates.TOKENS, dtype=np.uint16), (200, 1))
    for row in tokens[1:]:
        row[rng.choice(near_duplicates.TOKENS, 20, replace=False)] = rng.integers(0, 65536, 20)
    links = near_duplicates.node_links(tokens)
    assert len(links) <= 2 * near_duplicates.FORESTS * 200
    reached = {0}
    for _ in range(200):
        reached |= {b for a, b in links if a in reached} | {a for a, b in links if b in reached}
    assert len(reached) == 200


def edited(seed, changes):
    """200 different words, some of them replaced by words that only this seed has."""
    words = [f"w{i}" for i in range(200)]
    for at, change in zip(np.random.default_rng(seed).permutation(200).tolist(), changes):
        words[at] = f"c{seed}x{change}"
    return words


def test_large_nodes_branch_on(spark, monkeypatch):
    """Half of all tokens are common to all documents, which keeps them together near the root; pairs share more."""
    rng = np.random.default_rng(6)
    tokens = rng.integers(0, 65536, (2000, near_duplicates.TOKENS), dtype=np.uint16)
    tokens[:, ::2] = 7
    tokens[1::2, :115] = tokens[::2, :115]
    sketches = spark.createDataFrame([(i, row.tobytes()) for i, row in enumerate(tokens)], "id long, tokens binary")
    monkeypatch.setattr(near_duplicates, "NODE", 20)
    sizes, met = {}, {}
    for further in (0, 6):
        monkeypatch.setattr(near_duplicates, "FURTHER", further)
        nodes = {}
        for row in near_duplicates.plant_trees(sketches).collect():
            nodes.setdefault(row.node, set()).add(row.id)
        sizes[further] = sum(len(node) * (len(node) - 1) // 2 for node in nodes.values())
        met[further] = len({i for node in nodes.values() for i in node if i % 2 == 0 and i + 1 in node})
    assert sizes[6] < sizes[0] / 5 and met[6] > 995, (sizes, met)


def test_copies_in_a_large_node_all_meet_their_original(spark, monkeypatch):
    """Copies are 0.85 like the original, but only about 0.73 like each other."""
    monkeypatch.setattr(near_duplicates, "NODE", 5)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 6000, raising=False)
    docs = spark.createDataFrame([(0, " ".join(edited(0, []))), *((i, " ".join(edited(i, range(16)))) for i in range(1, 151))], "doc_id long, text string")
    found = near_duplicates.group_similar(docs, shingle=1).collect()
    assert [row.doc_id for row in found if row.kept] == [0]


def test_similar_pairs_are_found_among_many_that_nearly_are(spark):
    """All documents are about 0.76 alike; ten pairs share three more words and so reach 0.8."""
    docs = {i: edited(i, range(14)) for i in range(200)}
    for i in range(0, 20, 2):
        places = [at for at, word in enumerate(docs[i]) if word[0] == "c"]
        free = [at for at, word in enumerate(edited(i + 1, range(40))) if word[0] == "c" and at not in places][:11]
        docs[i + 1] = [docs[i][at] if at in places[:3] else f"c{i + 1}x{at}" if at in free else f"w{at}" for at in range(200)]
    sets = {i: set(words) for i, words in docs.items()}
    group = {i: i for i in docs}
    for a in docs:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if 100 * common >= 80 * (400 - common):
                group = {i: min(group[a], group[b]) if name in (group[a], group[b]) else name for i, name in group.items()}
    rows = near_duplicates.group_similar(spark.createDataFrame([(i, " ".join(words)) for i, words in docs.items()], "doc_id long, text string"), shingle=1)
    assert {row.doc_id: row.component_id for row in rows.collect()} == group
    assert 10 <= len(docs) - len(set(group.values())) < 100


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(30, 40), (40, 30), (35, 40), (50, 50)] + [(100, i) for i in range(101, 140)]
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row.node: row.component for row in rows if row.node != row.component} == {
        **{i: 1 for i in range(2, 21)}, 35: 30, 40: 30, **{i: 100 for i in range(101, 140)}}


def test_fingerprints(spark, documents, texts, no_documents):
    rows = {row.doc_id: row for row in fingerprints.fingerprint_texts(documents).collect()}
    assert len(rows) == len(texts)
    assert rows[5].fingerprint == rows[6].fingerprint and rows[6].near_next == 1
    assert rows[17].fingerprint == rows[18].fingerprint != rows[16].fingerprint
    assert rows[0].fingerprint == rows[1].fingerprint == "" and rows[16].near_edited > 0.3 > rows[16].near_next
    from hashlib import sha256
    for i, text in texts.items():
        text, following = text or "", texts[(i - 1) % len(texts)] or ""
        want = fingerprints.edited_text(text, following)
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), sha256(want.encode()).hexdigest())
    one = fingerprints.anchors([prose(9, 400).encode(), ("Something before. " + prose(9, 400)).encode()])
    assert fingerprints.likeness(*one) > 0.9
    assert fingerprints.fingerprint_texts(no_documents).collect() == []


def closed_syncmers(text):
    """Places of stretches whose smallest inner hash is at an edge, one by one."""
    value = lambda at, size: int(range_hashes(BYTE_VALUES[np.frombuffer(text, np.uint8)], np.array([at]), np.array([at + size]))[0])
    length, inner = fingerprints.LENGTH, fingerprints.INNER
    found = {}
    for at in range(len(text) - length + 1):
        hashes = [value(at + i, inner) for i in range(length - inner + 1)]
        if min(hashes) in (hashes[0], hashes[-1]):
            found.setdefault(value(at, length) >> 32, at)
    return sorted(found.items())


def test_anchors_grow_with_the_text_and_short_texts_have_some():
    small = prose(50, 40).encode()
    assert [tuple(map(int, mark)) for mark in fingerprints.anchors([b"before", small, b"behind"])[1]] == closed_syncmers(small)[:fingerprints.KEPT]
    shared = 0
    for i in range(20):
        passage, long = prose(60 + i, 120)[:500], [prose(100 + 2 * i + k, 6000)[:16_000] for k in (0, 1)]
        one, other = (set(mark["hash"]) for mark in fingerprints.anchors([(text[:9000] + passage + text[9000:]).encode() for text in long]))
        shared += len(one & other & {mark for mark, _ in closed_syncmers(passage.encode())}) > 0
        short = prose(200 + i, 12)[:30]
        assert fingerprints.likeness(*fingerprints.anchors([short.encode(), fingerprints.edited_text(short, "0123456789" * 2).encode()])) > 0
    assert shared == 20


def test_fingerprints_of_rows_without_a_key(spark):
    docs = spark.createDataFrame([(None, "one text"), (None, "one text"), (2, "other"), (None, None)], "doc_id long, text string")
    assert sorted((str(row.doc_id), row.n_chars) for row in fingerprints.fingerprint_texts(docs).collect()) == [("2", 5), ("None", 0), ("None", 8), ("None", 8)]
