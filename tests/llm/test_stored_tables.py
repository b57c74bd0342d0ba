"""What the operators say about stored tables, digests and checksums included, against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cinder.llm import class_model, embeddings, packing, private, quality, reputation, sharding
from cinder.sources.tables import load_table
from tests.conftest import data_folder

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def stored_texts(spark, folder: str) -> list[tuple]:
    return [(r.doc_id, r.text or "") for r in load_table(spark, folder, "documents").select("doc_id", "text").toLocalIterator()]


def remainder(doc_id, modulus: int) -> int:
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % modulus


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def plain_finds(text: str) -> list[tuple]:
    """``start, rank of the kind, kind, end`` of all personal data that the fixed patterns find."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)}
    return sorted((m.start(), rank, kind, m.end()) for rank, (kind, (pattern, passes)) in enumerate(rules.items())
                  for m in re.finditer(pattern, text) if passes(m.group()))


@SCALES
def test_personal_data(spark, scale):
    folder = data_folder(scale)
    expected = []
    for doc_id, text in stored_texts(spark, folder):
        finds = plain_finds(text)
        counts = Counter(kind for _, _, kind, _ in finds)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in finds)
        expected.append((doc_id, *(counts[kind] for kind in private.KINDS), hashlib.sha256(listed.encode()).hexdigest()))
    found = private.private_documents(spark, folder).collect()
    assert sorted((tuple(r)[:6] for r in found), key=str) == sorted(expected, key=str)
    # Learned finds are added to those of the patterns and take none away.
    assert all(r.spans.count(":") >= 2 * (r.n_email + r.n_ip + r.n_card + r.n_phone) for r in found)


@SCALES
def test_token_scores(spark, scale):
    folder = data_folder(scale)
    texts = [(doc_id, [*re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER)), None]) for doc_id, text in stored_texts(spark, folder)]
    counts = Counter(token for doc_id, tokens in texts if remainder(doc_id, 7) != 2 for token in tokens)
    total = sum(counts.values())
    score = lambda tokens: sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
    expected = sorted(((doc_id, remainder(doc_id, 7) == 2, len(tokens), sum(counts[t] > 0 for t in tokens), total, score(tokens))
                       for doc_id, tokens in texts), key=str)
    found = sorted((tuple(r) for r in class_model.scored_documents(spark, folder).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score").collect()), key=str)
    assert [row[:5] for row in found] == [row[:5] for row in expected]
    assert np.allclose([row[5] for row in found], [row[5] for row in expected], rtol=1e-9)


@SCALES
def test_vector_links(spark, scale):
    folder = data_folder(scale)
    rows = load_table(spark, folder, "embeddings").select("vec_id", "embedding", "label").collect()
    usable = [i for i, r in enumerate(rows) if r.label is not None and r.embedding and None not in r.embedding
              and np.isfinite(r.embedding).all() and np.any(r.embedding)]
    links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
    unit = {i: np.array(rows[i].embedding, float) / np.linalg.norm(np.array(rows[i].embedding, float)) for i in usable}
    for label in {rows[i].label for i in usable}:
        own = np.array([i for i in usable if rows[i].label == label])
        vectors = np.stack([unit[i] for i in own])
        for left, right in np.argwhere(np.triu(vectors @ vectors.T >= 0.93, 1)):
            links[[own[left], own[right]]] += 1
            root[root == root[own[right]]] = root[own[left]]
    least = {r: min(rows[i].vec_id for i in np.flatnonzero(root == r)) for r in set(root)}
    expected = [(r.vec_id, links[i], least[root[i]], r.vec_id == least[root[i]]) for i, r in enumerate(rows)]
    assert sorted(map(tuple, embeddings.linked_embeddings(spark, folder).collect())) == sorted(expected)


@SCALES
def test_shards(spark, scale):
    folder = data_folder(scale)
    found = sharding.sharded_documents(spark, folder).collect()
    expected = [(doc_id, len(text.encode()) + 8, zlib.crc32(text.encode())) for doc_id, text in stored_texts(spark, folder)]
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in found), key=str) == sorted(expected, key=str)
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
    counts = [len(slots[shard]) for shard in range(24)]
    assert sum(counts) == len(expected) and max(counts) - min(counts) <= 1
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert {(r.law, r.grown_shard) for r in found} == {("rows", None)}


@SCALES
def test_url_rules(spark, scale):
    folder = data_folder(scale)
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    expected = []
    for row in load_table(spark, folder, "pages").select("page_id", "url").collect():
        rest = (row.url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest).group()
        path = re.match("[^?#]*", rest[len(host):]).group()
        host = host.translate(LOWER)
        fits = [rule for rule in rules if ("." + host).endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        expected.append((row.page_id, host, path, rule, rules.get(rule)))
    found = reputation.judged_pages(spark, folder).collect()
    assert {r.verdict for r in found} <= {"allow", "block"}
    assert sorted(((r.page_id, r.host, r.path, r.rule, r.verdict if r.rule else None) for r in found), key=str) == sorted(expected, key=str)


@SCALES
def test_packed_ids(spark, scale):
    from tokenizers import Tokenizer

    folder = data_folder(scale)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE))
    texts = stored_texts(spark, folder)
    ids = [np.array([*own.ids, 1], "<u4") for own in tokenizer.encode_batch([text for _, text in texts], add_special_tokens=False)]
    possible = defaultdict(list)
    for (doc_id, _), own in zip(texts, ids, strict=True):
        possible[doc_id].append(own)
    sequences, covered = defaultdict(list), Counter()
    for piece in packing.packed_documents(spark, folder).collect():
        assert any(len(own) == piece.doc_tokens and zlib.crc32(own[piece.start:piece.start + piece.length].tobytes()) == piece.ids_crc32
                   for own in possible[piece.doc_id])
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        covered[piece.doc_id] += piece.length
    assert covered == {doc_id: sum(map(len, own)) for doc_id, own in possible.items()}
    for own in sequences.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 2048


@SCALES
def test_quality_scores(spark, scale):
    folder = data_folder(scale)
    found = quality.scored_documents(spark, folder).collect()
    assert sorted(((r.doc_id, r.held_out) for r in found), key=str) == sorted(
        ((doc_id, remainder(doc_id, 5) == 0) for doc_id, _ in stored_texts(spark, folder)), key=str)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
