"""Sharding, mixing, near-duplicates and fingerprints against plain Python."""

import hashlib
from collections import defaultdict
from pathlib import Path

import pytest
from corpus import DOCUMENTS, odd_rows, prose, row

from epiclime.llm import components, fingerprints, mixing, near_duplicates, sharding
from epiclime.sources.storage import shared_dir


def test_shards_hold_every_row_once_and_differ_by_one(spark):
    rows = odd_rows() + [row(i, prose(i, 30)) for i in range(10, 60)] + [row(6, prose(6, 80))]
    out = sharding.shuffle_into_shards(spark.createDataFrame(rows, DOCUMENTS), 4, bucket_bytes=2000)
    placed = out.collect()
    assert sorted((r.doc_id, r.text or "") for r in placed) == sorted((r[0], r[1] or "") for r in rows)
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert [r.doc_id for r in placed] != sorted(r.doc_id for r in placed)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    rows = odd_rows() + [row(i, prose(i, 30)) for i in range(10, 60)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    shared = Path(shared_dir(spark).removeprefix("file:"), "llm")
    before = set(shared.glob("shards-*"))
    got = {r.doc_id: (r.shard, r.slot) for r in sharding.sharded_documents(spark, str(tmp_path)).collect()}
    [path] = set(shared.glob("shards-*")) - before
    texts = {}
    for shard in range(sharding.SHARDS):
        slots = []
        for file in Path(f"{path}/shard={shard}").glob("*.parquet"):
            written = spark.read.parquet(str(file)).coalesce(1).collect()
            assert [r.slot for r in written] == sorted(r.slot for r in written)
            slots += [r.slot for r in written]
            texts |= {r.doc_id: r.text for r in written}
            assert all(got[r.doc_id] == (shard, r.slot) for r in written)
        assert sorted(slots) == list(range(len(slots)))
    assert texts == {r[0]: r[1] for r in rows}


def test_shards_do_not_depend_on_the_order_of_rows(spark):
    docs = spark.createDataFrame([row(i, prose(i, 30)) for i in range(200)], DOCUMENTS)

    def placed(rows):
        return {r.doc_id: (r.shard, r.slot)
                for r in sharding.shuffle_into_shards(rows, 4, bucket_bytes=5000).collect()}

    assert placed(docs) == placed(docs.orderBy("text").repartition(7))


def test_targets_share_out_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 1000)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (5.0, 2.0, 1.0), 1.5, 2.0).collect()}
    assert got == pytest.approx({"a": 200.0, "b": 2950 * 2 / 3, None: 2950 / 3})


def test_mix_comes_near_its_targets(spark):
    rows = odd_rows() + [row(i, prose(i, 40 + i % 50), source="abc"[i % 3]) for i in range(100, 500)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    plan = {r.source: r for r in mixing.mixing_plan(mixing.measure(docs, 17)).collect()}
    taken = defaultdict(int)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        taken[r.source] += len((r.text or "").split())
    for source in "abc":
        assert taken[source] == pytest.approx(plan[source].target, abs=90)


def shingles(text, width):
    words = (text or "").split()
    if not words:
        return set()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))}


def test_near_duplicates_equal_all_pairs(spark):
    rows = odd_rows()
    for group in range(6):
        base = prose(1000 + group, 120).split()
        for copy in range(12):
            words = list(base)
            for at in range(copy):
                words[(at * 9 + copy) % 120] = f"edit{copy}x{at}"
            rows.append(row(100 + group * 20 + copy, " ".join(words)))
    sets = {r[0]: shingles(r[1], 2) for r in rows}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in sets):
            break
    docs = spark.createDataFrame(rows, DOCUMENTS)
    got = near_duplicates.near_duplicates(docs, width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(sets[i]), component[i]) for i in sets}


def test_rows_without_an_id_of_their_own_are_deduplicated(spark):
    rows = [row(None, prose(1, 80)), row(None, prose(2, 80)), row(3, prose(2, 80)), row(4, prose(4, 80)),
            row(4, prose(4, 80)), row(4, prose(5, 80)), row(None, None)]
    got = near_duplicates.deduplicated(spark.createDataFrame(rows, DOCUMENTS))
    assert got.columns == [c.split()[0] for c in DOCUMENTS.split(", ")]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [rows[i] for i in (0, 2, 3, 5, 6)]))


def test_components_of_a_chain_and_of_nothing(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 50), (None, 3)], "u long, v long")
    assert {tuple(r) for r in components.connected_components(chain).collect()} == {(i, 0) for i in range(21)}
    assert components.connected_components(chain.where("u > 90")).count() == 0


def test_fingerprints_use_the_next_document(spark):
    rows = odd_rows() + [row(i * 7, prose(i, 200)) for i in range(20, 40)]
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(
        spark.createDataFrame(rows, DOCUMENTS).select("doc_id", "text"), 3).collect()}
    ordered = sorted(rows)
    assert len(got) == len(rows)
    for this, following in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        text, part = this[1] or "", len(this[1] or "") // 4
        edited = text[:len(text) - part] + (following[1] or "")[:part]
        assert got[this[0]].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[6].fingerprint == got[7].fingerprint and got[6].near_next == 1.0
    assert got[140].near_edited > 0.4 > got[140].near_next


@pytest.mark.parametrize("job", [
    lambda d: sharding.shuffle_into_shards(d, 3), lambda d: mixing.mix(d), near_duplicates.deduplicated,
    lambda d: fingerprints.edited_fingerprints(d.select("doc_id", "text"), 2)])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], DOCUMENTS)).count() == 0
