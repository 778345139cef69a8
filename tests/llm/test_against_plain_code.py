"""Corpus jobs give what short, slow code gives on whole tables, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash

from lakecart.llm import jobs
from lakecart.llm.byte_bpe import PATTERN

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root) -> str:
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def docs(spark, folder) -> list[tuple]:
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return [(row["doc_id"], row["text"] or "") for row in rows]


def check(result, columns: list[str], expected: list[tuple]) -> None:
    got = Counter(tuple(row) for row in result.select(columns).collect())
    assert got == Counter(expected)


def test_secrets(spark, folder, docs):
    assign = re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    )
    expected = []
    for doc_id, text in docs:
        found = [
            [m.span() for m in assign.finditer(text) if len(m[2]) >= 12],
            [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
            [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
        ]
        spans = sorted((a, kind, b) for kind, some in enumerate(found) for a, b in some)
        text = ",".join(f"{('assign', 'access', 'hex')[kind]}:{a}:{b}" for a, kind, b in spans)
        expected.append((doc_id, *map(len, found), sha(text)))
    check(jobs.secrets_job(spark, folder), ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"], expected)


def test_token_ids(spark, folder, docs):
    lines = [line.split() for line in jobs.rank_file().splitlines()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    plain = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = []
    for doc_id, text in docs:
        ids = plain.encode_ordinary(text)
        expected.append((doc_id, len(ids), sha(" ".join(map(str, ids))), sha(text)))
    check(jobs.token_ids_job(spark, folder), ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"], expected)


def test_repeated_passages(spark, folder, docs):
    parts = [WORD.findall(text) for _, text in docs]
    windows = Counter(tuple(words[i : i + 35]) for words in parts for i in range(len(words) - 34))
    expected = []
    for (doc_id, _), words in zip(docs, parts, strict=True):
        cut: set[int] = set()
        for i in range(len(words) - 34):
            if windows[tuple(words[i : i + 35])] > 1:
                cut.update(range(i, i + 35))
        kept = " ".join(word for i, word in enumerate(words) if i not in cut)
        expected.append((doc_id, len(words), len(cut), sha(kept)))
    assert any(n for _, _, n, _ in expected)
    check(jobs.repeated_passages_job(spark, folder), ["doc_id", "n_words", "n_removed", "kept_sha256"], expected)


def test_repetition(spark, folder, docs):
    expected = []
    for doc_id, text in docs:
        words = WORD.findall(text)
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated: set[int] = set()
        for i in range(len(words) - 4):
            if runs[tuple(words[i : i + 5])] > 1:
                repeated.update(range(i, i + 5))
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        again = sum(lines.values()) - len(lines)
        expected.append((doc_id, len(words), sum(map(len, words)), symbols, again, len(repeated), failed))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    result = jobs.repetition_job(spark, folder)
    assert not result.where("kept AND base_failed").count()
    check(result, columns, expected)


def test_benchmark_leaks(spark, folder, docs):
    def words_of(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows: dict[tuple, set] = {}
    for row in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect():
        words = words_of(row["text"])
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(row["item_id"])
    sizes = {len(window) for window in windows}
    expected = []
    for doc_id, text in docs:
        words, hit, items = words_of(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (found := windows.get(tuple(words[i : i + size]))) is not None:
                    hit.update(range(i, i + size))
                    items |= found
        names = sorted(str(item) for item in items if item is not None)
        expected.append((doc_id, len(words), len(hit), len(names), sha(",".join(names)), bool(hit)))
    assert any(row[-1] for row in expected)
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    check(jobs.benchmark_leaks_job(spark, folder), columns, expected)


def test_near_duplicates(spark, folder, docs):
    prints = []
    for _, text in docs:
        words = WORD.findall(text.translate(LOWER))
        runs = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
        hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
        prints.append(sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes)))
    points = np.array(prints, dtype=np.uint64)
    ids = np.array([doc_id for doc_id, _ in docs])
    least = ids.copy()
    near = [np.flatnonzero(np.bitwise_count(points ^ point) <= 3) for point in points]
    while True:
        after = np.array([least[some].min() for some in near])
        if (after == least).all():
            break
        least = after
    expected = [(int(i), f"{p:016x}", int(c)) for i, p, c in zip(ids, prints, least, strict=True)]
    check(jobs.near_duplicates_job(spark, folder), ["doc_id", "fingerprint", "component_id"], expected)
