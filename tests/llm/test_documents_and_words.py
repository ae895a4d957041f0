"""Fingerprints, spelling variants and the dataset manifest against plain-Python versions, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
import xxhash
from pyspark.sql import functions as F

from recallflow.llm import fingerprints, manifest, spellings

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, word string, place int, root string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_rows() -> list[tuple]:
    rng = random.Random(3)
    syllables = ["ba", "Lor", "mié", "nu", "ster", "ö", "ka"]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(60)]
    long = "ba" * 70
    words += [long, long[:100] + "x" + long[101:], "x" + long, long[:-1], "aaaaaaaaa", "aaaaaaaa", "aaaaaaaaaa"]
    texts: list[str | None] = [None, "", " \n", "one", "x" * 3000, "字を書く。" * 9, "don't stop", "é"]
    texts += [" ".join(rng.choices(words, k=rng.randint(5, 400))) for _ in range(60)]
    rows = [(i, rng.choice(["s1", "s2", "S2", "é", None]), None if i % 7 == 0 else "en", i, t) for i, t in enumerate(texts)]
    rows += [(1000 + i, "big", "en", 1, f"Row {i}") for i in range(300)]
    rows += [rows[20], (21, "other", None, None, "another text of an id"), (None, None, None, None, None), (2000, "lone", "en", 1, "x")]
    return [(*r, "clash", 7, "clash") for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA)


# Fingerprints


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def hashed(*values: str | int) -> int:
    seed = 42
    for value in values:
        data = value.encode() if isinstance(value, str) else value.to_bytes(8, "little", signed=True)
        seed = xxhash.xxh64_intdigest(data, seed)
    return signed(seed)


def plain_fingerprint(text: str) -> str:
    pieces = [""] * 5 + re.findall(r"[!-෿]{1,4}|[^ \t-\r]", text) + [""] * 5
    ranks = [hashed(*pieces[i : i + 2]) for i in range(len(pieces) - 1)]
    anchors: dict[int, int] = {}
    for i in range(len(ranks) - 4):
        if min(ranks[i : i + 5]) in (ranks[i], ranks[i + 4]):
            anchors.setdefault(hashed(*ranks[i : i + 5 : 2]) & (1 << 40) - 1, i // 16)
    return "".join(f"{h:010x}{anchors[h]:04x}" for h in sorted(anchors)[:64])


def test_fingerprints_equal_the_plain_version(docs):
    order = sorted({(-(1 << 63) if r[0] is None else r[0], r[4] or "") for r in made_up_rows()}, key=lambda d: (d[0], hashed(d[1])))
    want = Counter()
    rows = Counter((-(1 << 63) if r[0] is None else r[0], r[4] or "") for r in made_up_rows())
    for i, (doc_id, text) in enumerate(order):
        third = len(text) // 3
        edited = text[: len(text) - third] + order[i - 1][1][:third]
        known = None if doc_id == -(1 << 63) else doc_id
        digest = sha256(edited.encode()).hexdigest()
        want[known, len(text), digest, plain_fingerprint(text), plain_fingerprint(edited)] += rows[doc_id, text]
    got = fingerprints.compare_with_next(docs).collect()
    assert Counter(tuple(r)[:5] for r in got) == want
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    assert all(r.near_edited == 1 for r in got if r.fingerprint == r.edited_fingerprint)


def test_likeness_follows_the_shared_part(spark):
    rng = random.Random(8)
    words = lambda n: " ".join(str(rng.randint(0, 10**6)) for _ in range(n))
    whole, other = words(2000), words(2000)
    moved = words(300) + " " + whole
    rows = [(whole, whole), (whole, moved), (whole, whole[: len(whole) // 2]), (whole, other), (None, " "), (whole, None)]
    pairs = spark.createDataFrame(rows, "a string, b string")
    same, shifted, half, apart, empty, one = (
        r[0] for r in pairs.select(fingerprints.likeness(*[fingerprints.fingerprint(F.col(c)) for c in "ab"])).collect()
    )
    assert (same, apart, empty, one) == (1, 0, 1, 0)
    assert shifted > 0.7 and 0.3 < half < 0.7


def test_very_long_text_is_read_in_slices(spark):
    rng = random.Random(2)
    text = " ".join(str(rng.randint(0, 10**9)) for _ in range(250_000))
    rows = spark.createDataFrame([(text, text[: 9 * len(text) // 10])], "a string, b string")
    assert rows.select(fingerprints.likeness(*[fingerprints.fingerprint(F.col(c)) for c in "ab"])).first()[0] > 0.7


# Spelling variants


def plain_counts(rows: list[tuple]) -> dict[str, int]:
    counts = Counter()
    for doc_id, *_, text in (r[:5] for r in rows):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            check = crc32(f"{'null' if doc_id is None else doc_id}:{run}".encode())
            if check % 31 == 0:
                run = run[: check % len(run)] + run[check % len(run) + 1 :]
            counts[run] += len(run) >= 7
    return {w: n for w, n in counts.items() if n >= 2}


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_forms(counts: dict[str, int], times: int) -> set[tuple]:
    near = defaultdict(list)
    for a in counts:
        near[a] = sorted((x for x in counts if one_edit(a, x)), key=lambda x: (-counts[x], x))
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= times * n else None for w, n in counts.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_word_counts_leave_letters_out_where_told(docs):
    got = {r.word: r.n for r in spellings.word_counts(docs).collect()}
    assert got == plain_counts(made_up_rows())


def test_forms_equal_the_plain_version(spark):
    rng = random.Random(6)
    counts = {"".join(rng.choices("abé", k=rng.randint(1, 7))): rng.randint(2, 3000) for _ in range(900)}
    base = "".join(rng.choices("ab", k=90))
    for cut in (0, 1, 20, 44, 45, 46, 70, 89):
        counts[base[:cut] + base[cut + 1 :]] = 2 + cut
        counts[base[:cut] + "é" + base[cut + 1 :]] = 200 + cut
    counts |= {base: 9000, "a" * 30: 5, "a" * 31: 70, "a" * 32: 800, "a" * 33: 9000}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = [tuple(r) for r in spellings.common_forms(words, times=5).collect()]
    assert len(got) == len(counts)
    assert set(got) == plain_forms(counts, 5)


# Manifest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_leaf(row: tuple, text: str | None) -> str:
    doc_id, source, lang, n_chars = row[:4]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    paths: list[list[tuple[str, str]]] = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(places):
            first = place - place % 16
            paths[leaf].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 16])))
        places = [p // 16 for p in places]
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def test_manifest_equals_the_plain_version(docs):
    groups = defaultdict(list)
    for row in made_up_rows():
        groups[row[1]].append((row[0] is not None, row[0] or 0, plain_leaf(row, row[4]), row))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for *_, leaf, _ in sorted(groups[s], key=lambda x: x[:3])]) for s in names]
    root, tops = plain_tree([top for top, _ in trees])
    want = Counter()
    for name, (subroot, paths), above in zip(names, trees, tops, strict=True):
        for (*_, leaf, row), path in zip(sorted(groups[name], key=lambda x: x[:3]), paths, strict=True):
            text = row[4]
            if row[0] is not None and crc32(str(row[0]).encode()) % 5 == 0 and text:
                text = text.translate(LOWER)
            up = plain_leaf(row, text)
            for before, after in path + above:
                up = digest(before + up + after)
            proof = digest("".join(b + a for b, a in path + above))
            want[row[0], leaf, subroot, root, proof, up, up == root] += 1
    assert Counter(tuple(r) for r in manifest.tamper_proofs(docs).collect()) == want


def test_empty_tables_and_a_lone_row(spark, docs):
    none = docs.where("false")
    assert fingerprints.compare_with_next(none).collect() == []
    assert manifest.tamper_proofs(none).collect() == []
    assert spellings.common_forms(spellings.word_counts(none)).collect() == []
    lone = docs.where("doc_id = 2000")
    (row,) = manifest.tamper_proofs(lone).collect()
    assert row.leaf == row.subroot == row.root and row.verified
    assert fingerprints.compare_with_next(lone).first().near_next == 1
