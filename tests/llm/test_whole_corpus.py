"""Operators that account for every row of a corpus, against plain versions over
invented rows."""

from __future__ import annotations

import hashlib
import json
import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from logpulse.llm import filter_audit, merkle_manifest, packing
from logpulse.llm.queries import document_proofs, filter_interactions, packed_sequences

# Rows made up for the tests, with nulls, repeated texts and repeated rows.
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The root and every leaf's (left, right) siblings."""
    proofs, below = [[] for _ in nodes], [[n] for n in range(len(nodes))]
    while len(nodes) > 1:
        parents, leaves = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for n in range(len(run)):
                for leaf in below[start + n]:
                    proofs[leaf].append(("".join(run[:n]), "".join(run[n + 1 :])))
            parents.append(sha("".join(run)))
            leaves.append(sum(below[start : start + 16], []))
        nodes, below = parents, leaves
    return nodes[0], proofs


@pytest.mark.parametrize("digits", [1, 3])
def test_proofs_match_plain_trees(spark, monkeypatch, digits):
    monkeypatch.setattr(merkle_manifest, "DIGITS", digits)
    groups = {None: 1, "": 16, "b": 17, "é": 300, "B": 2, **{f"g{n}": 1 for n in range(14)}}
    rows = [(n * 7 % 1009, name, sha(f"{name}{n}")) for name, size in groups.items() for n in range(size)]
    rows += [rows[5], (None, "b", sha("no id"))]
    df = spark.createDataFrame(rows, "doc_id long, name string, leaf string").withColumnRenamed("doc_id", "root")
    df = df.select("root", df["root"].alias("rank"), "name", "leaf")
    got = merkle_manifest.build(df, "name", ["rank"]).collect()
    expected = Counter()
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {}
    for name in names:
        own = sorted((row for row in rows if row[1] == name), key=lambda r: (r[0] is not None, r[0], r[2]))
        trees[name] = own, *plain_tree([leaf for *_, leaf in own])
    root, upper = plain_tree([trees[name][1] for name in names])
    for name, above in zip(names, upper):
        for (number, _, leaf), proof in zip(trees[name][0], trees[name][2]):
            expected[number, name, leaf, trees[name][1], root, tuple(proof + above)] += 1
    assert expected == Counter((r["rank"], r.name, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got)


def test_changed_rows_fail_their_proof(spark, tmp_path):
    rows = [(n, "UPPER" if n % 2 else "lower", None, f"s{n % 3}", 5) for n in range(50)] + [(50, None, "en", None, None)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_proofs(spark, str(tmp_path)).collect()}
    from zlib import crc32

    for number, text, *_ in rows:
        changed = crc32(str(number).encode()) % 5 == 0 and text == "UPPER"
        assert got[number].verified is not changed
        assert got[number].leaf == sha(merkle_text(rows[number]))


def merkle_text(row) -> str:
    number, text, lang, source, size = row
    values = (number, source, lang, size, text)
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def test_unions_and_differences_of_postings():
    rng = random.Random(3)
    for _ in range(300):
        top = rng.choice((5, 40, 4000))
        lists = [sorted(rng.sample(range(-top, top), rng.randint(0, min(top, 60)))) for _ in range(rng.randint(0, 5))]
        merged = filter_audit.union(lists)
        assert merged == sorted(set().union(*lists))
        for own in lists:
            others = filter_audit.union([ids for ids in lists if ids is not own])
            assert filter_audit.difference_size(own, others) == len(set(own) - set(others))


def test_audit_matches_filters_applied_in_turn(spark, tmp_path):
    rng = random.Random(4)
    texts = [None, "", "A" * 40, "word " * 250, " ".join(map(str, range(250))), " ".join(f"w{n}" for n in range(220)) + " $"]
    rows = [(n, rng.choice(texts), rng.choice((None, "", "de", "en")), "s", 1) for n in range(90)]
    labels = [(n, n % 2, n % 3 % 2) for n in range(0, 90, 4)] + [(1, None, None)]
    spark.createDataFrame(rows, DOCUMENTS).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {(r.part, r.filter_order, r.step): r for r in filter_interactions(spark, str(tmp_path)).collect()}
    label, seen, parts = {n: (q == 1, t == 1) for n, q, t in labels}, set(), defaultdict(list)
    for number, text, lang, *_ in rows:
        words, text = (text or "").split(), text or ""
        fails = {
            "A": len(words) < 200,
            "B": len(set(words)) < len(words) / 2,
            "C": sum("A" <= c <= "Z" for c in text) > 0.03 * len(text),
            "D": "$" in text,
            "E": text in seen,
        }
        seen.add(text)
        parts[lang or ""].append((fails, *label.get(number, (False, False))))
    assert len(got) == 600 * len(parts)
    for part, documents in parts.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = documents
            for step, name in enumerate(order, 1):
                gone = [d for d in left if d[0][name]]
                left = [d for d in left if not d[0][name]]
                shapley[name] += len(gone)
                row = got[part, "".join(order), step]
                assert (row.kept, row.removed) == (len(left), len(gone))
                assert row.redundant == sum(d[0][name] for d in documents) - len(gone)
                assert row.unique_fails == sum(d[0][name] and sum(d[0].values()) == 1 for d in documents)
                assert (row.good_lost, row.toxic_lost) == (sum(d[1] for d in gone), sum(d[2] for d in gone))
        assert all(row.shapley == shapley[o[k - 1]] for (p, o, k), row in got.items() if p == part)


def test_repeated_ids_count_once(spark):
    rows = [(1, "a", "en"), (1, "$ b", "en"), (None, "a", "en"), (None, "a", None), (2, "a", "en")]
    found = filter_audit.find_failures(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    got = {(r.part, r.doc_id): r.fails for r in found.collect()}
    none = filter_audit.NO_ID
    assert got == {("en", 1): 1 | 8 | 16, ("en", none): 1, ("", none): 1, ("en", 2): 1 | 16}


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory):
    """A tiny byte-level vocabulary made up for the tests: all bytes and a few merges."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = [chr(byte) for byte in visible] + [chr(256 + n) for n in range(256 - len(visible))]
    merges = [["a", "b"], ["Ġ", "ab"], ["Ġ", "Ġ"], ["ĠĠ", "ĠĠ"]]
    words = letters + ["".join(pair) for pair in merges]
    model = {"type": "BPE", "vocab": {word: n for n, word in enumerate(words)}, "merges": merges}
    level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    path = tmp_path_factory.mktemp("vocabulary") / "tiny.json"
    path.write_text(json.dumps({"version": "1.0", "added_tokens": [], "pre_tokenizer": level, "decoder": level, "model": model}))
    return str(path)


def test_ids_are_those_of_the_tokenizers_library(vocabulary):
    from tokenizers import Tokenizer

    known, encode, rng = Tokenizer.from_file(vocabulary), packing.Encoder(packing.read_vocabulary(vocabulary)), random.Random(5)
    texts = ["".join(rng.choices("ab  \n\t\xa0 'sél1٣,$\x1c東", k=rng.randint(0, 80))) for _ in range(300)]
    runs = [" " * 7000 + "ab", "ab" + "\n 　" * 4000, "a" + "\t" * 6000 + "\x1c b", " " * 2_000_000 + "x", "x" * 50_000]
    for text in texts + runs:
        assert encode(text) == known.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("weights", [None, {"hot": 1, "small": 3}])
def test_packing_keeps_every_token_and_the_mixture(spark, vocabulary, weights):
    rng = random.Random(6)
    sources = ["hot"] * 8 + ["small", None]
    rows = [(n, "ab cd " * rng.choice((0, 1, 30, 200)), rng.choice(sources), "x") for n in range(400)]
    rows += [(400, None, "hot", "x"), (401, "long " * 5000, "small", "x"), rows[7]]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, ids string").repartition(7)
    pieces = packing.pack(documents, vocabulary, weights, length=128)
    placed, done = defaultdict(list), defaultdict(list)
    for r in pieces.collect():
        assert len(r.ids) == 4 * r.length > 0
        placed[r.sequence_id].append((r.offset, r.source, r.length, bytes(r.ids)))
        done[r.doc_id].append((r.start, r.doc_tokens, bytes(r.ids)))
    encode = packing.Encoder(packing.read_vocabulary(vocabulary))
    for number, text, *_ in rows[:-1]:
        ids = np.array([*encode(text or ""), 1], "<u4").tobytes()
        copies = 2 if number == rows[7][0] else 1
        assert sum(len(own) for *_, own in done[number]) == copies * len(ids)
        if copies == 1:
            assert b"".join(own for *_, own in sorted(done[number])) == ids
        assert {size for _, size, _ in done[number]} == {len(ids) // 4}
    sizes = [sum(size for _, _, size, _ in placed[n]) for n in range(len(placed))]
    full = sizes.index(next((size for size in sizes if size != 128), None)) if sizes[-1] != 128 else len(sizes)
    assert all(size.bit_count() == 1 for size in sizes) and sum(sizes[full:]) < 128
    for own in placed.values():
        own.sort(key=lambda piece: piece[0])
        assert [piece[0] for piece in own] == [sum(p[2] for p in own[:n]) for n in range(len(own))]
    held = Counter(source for own in placed.values() for _, source, size, _ in own for _ in range(size))
    wanted = held if weights is None else {"hot": 1, "small": 3, None: 1}
    for n in range(full if weights is None else 20):
        share = Counter(source for _, source, size, _ in placed[n] for _ in range(size))
        assert all(abs(share[name] - 128 * wanted[name] / sum(wanted.values())) <= 4 for name in held)
    whole = {r.sequence_id: bytes(r.ids) for r in packing.sequences(pieces).collect()}
    assert whole == {n: b"".join(piece[3] for piece in own) for n, own in placed.items()}


def test_empty_tables_give_empty_results(spark, tmp_path, vocabulary):
    empty = spark.createDataFrame([], DOCUMENTS)
    empty.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for query in (filter_interactions, packed_sequences, document_proofs):
        assert query(spark, str(tmp_path)).collect() == []
    assert packing.pack(empty, vocabulary, {}).count() == 0
