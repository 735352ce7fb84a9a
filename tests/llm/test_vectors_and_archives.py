"""Vector groups against brute force, and web archives through a round trip."""

from __future__ import annotations

import gzip
import hashlib
import os

import numpy as np

from roadflow.llm import archives, near_vectors


def test_vector_links_equal_brute_force(spark):
    r = np.random.default_rng(1)
    centres = r.standard_normal((30, 16))
    vectors = [c + s * r.standard_normal(16) for c, n, s in zip(centres, [1] * 20 + [2, 3, 4, 5, 8, 20, 40, 80, 60, 60], [0.0] * 20 + [0.05, 0.1, 0.1, 0.05, 0.1, 0.15, 0.1, 0.02, 0.2, 0.25]) for _ in range(n)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    n = len(rows)
    odd = [(n, None, 1), (n + 1, [0.0] * 16, 1), (n + 2, [float("nan")] + [1.0] * 15, 1), (n + 3, [float("inf")] * 16, 0), (n + 4, [None] + [1.0] * 15, 0),
           (n + 5, vectors[0].tolist(), None), (n + 6, [1.0], 0), (n + 7, [], 0), (n + 8, (vectors[0] * 1e200).tolist(), 0)]
    unit = np.array([v / np.sqrt(v @ v) for v in [*vectors, vectors[0]]])
    ids, label = np.r_[np.arange(n), n + 8], np.r_[np.arange(n) % 2, 0]
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(near, False)
    root = np.arange(n + 1)
    while True:
        least = np.minimum(root, np.where(near, root[None, :], n + 9).min(1))
        if (least == root).all():
            break
        root = least
    want = {int(i): (int(k), int(ids[c])) for i, k, c in zip(ids, near.sum(1), root)} | {i: (0, i) for i, *_ in odd[:-1]}
    found = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def arc(version, records):
    """An ARC file; the payloads are made up for the test."""
    fields = " ".join(archives.FIELDS[version])
    head = f"{version} 0 test\n{fields}\n".encode()
    out = b"filedesc://t.arc 0.0.0.0 20260301000000 text/plain %d\n" % len(head) + head + b"\n"
    for key, url, payload in records:
        block = b"HTTP/1.1 200 OK\r\nX-Record-Key: %d\r\n\r\n" % key + payload
        more = b" 200 - - 0 t.arc" if version == "2" else b""
        out += b"%s 192.0.2.1 20260302081500 text/html%s %d\n" % (url.encode(), more, len(block)) + block + b"\n"
    return out


def test_arc_files_become_warc(spark, scratch):
    copy, tricky = b"c" * 1500, "é\r\n\r\nWARC/1.0\r\nhttp://x 1 2 3 4\n".encode()
    payloads = {1: copy, 2: b"", 3: tricky, 4: copy, 5: b"small", 6: b"small", 7: copy, 8: b"\xff\x00\xfe" * 400}
    os.makedirs(os.path.join(scratch, "arc"))
    for name, version, keys, opener in (("part-1", "1", (1, 2, 3), open), ("part-2.gz", "2", (4, 5, 6, 7, 8), gzip.open)):
        with opener(os.path.join(scratch, "arc", name), "wb") as file:
            file.write(arc(version, [(k, f"http://example.com/{k}", payloads[k]) for k in keys]))
    rows = {r.key: r for r in archives.convert(spark, os.path.join(scratch, "arc"), os.path.join(scratch, "warc")).collect()}
    assert set(rows) == set(payloads)
    for k, r in rows.items():
        revisit = k in (1, 4)
        assert (r.payload_bytes, r.payload_digest) == (len(payloads[k]), hashlib.sha1(payloads[k]).hexdigest())
        assert (r.record_type, r.refers_to_key) == (("revisit", 7) if revisit else ("response", None))
        assert r.date == "2026-03-02T08:15:00Z" and r.uri == f"http://example.com/{k}"


def test_links_in_a_narrow_cone(spark):
    r = np.random.default_rng(2)
    cone = np.sqrt(0.7) * np.eye(32)[0] + np.sqrt(0.3) * (lambda x: x / np.linalg.norm(x, axis=1, keepdims=True))(r.standard_normal((3000, 32)))
    near = cone[:400] + 0.045 * r.standard_normal((400, 32))
    v = np.vstack([cone, near])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    links = (v @ v.T >= 0.93).sum(1) - 1
    rows = spark.createDataFrame([(i, x.tolist(), 0) for i, x in enumerate(v)], "vec_id long, embedding array<double>, label int")
    found = {x.vec_id: x.n_links for x in near_vectors.near_duplicate_vectors(rows).collect()}
    assert links.sum() > 500 and sum(found.values()) >= 0.99 * links.sum() and all(found[i] <= n for i, n in enumerate(links))


def test_archives_without_records_or_keys(spark, scratch):
    os.makedirs(os.path.join(scratch, "none"))
    with open(os.path.join(scratch, "none", "part-1"), "wb") as file:
        file.write(arc("1", []))
    assert archives.convert(spark, os.path.join(scratch, "none"), os.path.join(scratch, "none-warc")).collect() == []
    copy = b"d" * 1200
    os.makedirs(os.path.join(scratch, "arc"))
    with open(os.path.join(scratch, "arc", "part-1"), "wb") as file:
        file.write(arc("2", [(9, "http://example.com/a", copy), (9, "http://example.com/b", copy), (4, "-", copy)]).replace(b"X-Record-Key: 4\r", b"X-Other-Name: 4\r"))
    rows = sorted(archives.convert(spark, os.path.join(scratch, "arc"), os.path.join(scratch, "warc")).collect(), key=lambda r: r.uri)
    assert [(r.key, r.record_type, r.payload_bytes) for r in rows] == [(None, "response", 1200), (9, "response", 1200), (9, "response", 1200)]
