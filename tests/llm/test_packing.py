"""Packed sequences: documents put together again, and placement against a linear search."""

import numpy as np

from kestrel.llm.packing import END, FIRST_BYTE, best_fit_decreasing, pack_documents


def test_same_placement_as_a_linear_search():
    lengths = np.random.default_rng(3).integers(1, 65, 500)
    rooms, packs = [], []
    for piece in np.argsort(-lengths, kind="stable"):
        fits = [room for room in rooms if room >= lengths[piece]]
        if fits:
            rooms[rooms.index(min(fits))] -= lengths[piece]
        else:
            rooms.append(64 - lengths[piece])
    packs = best_fit_decreasing(lengths, 64)
    assert sorted(64 - int(lengths[p].sum()) for p in packs) == sorted(rooms)
    assert sorted(i for p in packs for i in p) == list(range(500))


def test_documents_come_back_whole(spark):
    texts = {1: "é" * 100, 2: "", 3: None, 4: "abc", 5: "x" * 63, 6: "y" * 64, 7: "word " * 300}
    df = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id bigint, text string, length int").repartition(2)
    pieces = {}
    for r in pack_documents(df, sequence_length=64).collect():
        ids, positions = np.frombuffer(r.input_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == 64 and r.cu_seqlens[-1] == r.length and not ids[r.length :].any()
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, r.cu_seqlens, r.cu_seqlens[1:], strict=False):
            assert positions[a:b].tolist() == list(range(b - a))
            pieces.setdefault(doc, []).append((start, ids[a:b].tolist()))
    for doc, text in texts.items():
        ids = [i for _, part in sorted(pieces[doc]) for i in part]
        assert ids.pop() == END and bytes(i - FIRST_BYTE for i in ids) == (text or "").encode()


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
