import numpy as np
import xxhash

from sigframe.llm.components import connected_components
from sigframe.llm.simhash import fingerprint, fingerprint_links, near_duplicate_groups


def test_fingerprint_is_the_majority_of_shingle_hashes():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("one two three", "two three four", "three four é")]
    wanted = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 3)
    assert fingerprint("One  two\tTHREE four é".encode(), 3) % 2 ** 64 == wanted
    assert fingerprint(b"Short", 3) % 2 ** 64 == xxhash.xxh64_intdigest("short", 42)
    assert fingerprint(None, 3) == fingerprint(b" \n", 3) == 0


def test_links_hold_together_all_close_fingerprints(spark):
    rng = np.random.default_rng(3)
    seeds = rng.integers(-2 ** 63, 2 ** 63, 60)
    values = {int(s) for s in seeds}
    for seed in seeds:
        for _ in range(12):
            flips = rng.choice(64, rng.integers(1, 6), replace=False)
            values.add(int(np.int64(seed) ^ np.bitwise_or.reduce(np.int64(1) << flips.astype(np.int64))))
    values = np.array(sorted(values), np.int64)
    close = np.bitwise_count(values.view(np.uint64)[:, None] ^ values.view(np.uint64)[None, :]) <= 3
    label = np.arange(len(values))
    while True:
        lower = np.where(close, label[None, :], len(values)).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    df = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    found = {r.node: r.component for r in connected_components(fingerprint_links(df, 3)).collect()}
    assert {int(v): found.get(int(v), int(v)) for v in values} == {int(v): int(values[i]) for v, i in zip(values, label)}


def test_visits_to_anchors_are_not_broadcast(spark):
    """There are sixty times as many as fingerprints, more than one machine should hold."""
    plan = fingerprint_links(spark.range(50).selectExpr("id AS fingerprint"), 3)._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (None, 3)], "a long, b long")
    assert {r.component for r in connected_components(links).collect()} == {0, 500}


def test_odd_documents(odd_documents):
    rows = near_duplicate_groups(odd_documents).collect()
    groups = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == odd_documents.count()
    assert groups[0] == groups[1] == groups[2] == 0 and groups[6] == 5
    assert near_duplicate_groups(odd_documents.limit(0)).count() == 0
