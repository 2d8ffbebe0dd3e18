"""Operators that compare, group or mix documents, against plain versions of them."""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adledger.llm import repeated_passages, sharding, similar_documents, source_mix, version_sketch
from adledger.llm.components import connected_components
from adledger.llm.large_groups import join_group_values
from adledger.llm.text_arrays import send_to_fragments


def _corpus(spark, n=60, seed=3):
    """Random texts, each followed by copies with some words changed."""
    pick, rows = random.Random(seed), []
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"word{i}" for i in range(400)]
    shared = " ".join(pick.choices(vocabulary, k=70))
    for i in range(n):
        if i % 3 == 0:
            base = pick.choices(vocabulary, k=pick.randint(3, 120))
        words = [w if pick.random() > 0.02 * (i % 3) else pick.choice(vocabulary) for w in base]
        text = " ".join(words) + ("\n" + shared if i % 5 == 0 else "")
        rows.append((i * 3 + 1, text.replace(" word1", "\nword1")))
    return spark.createDataFrame([*rows, (90_000, rows[0][1]), (90_001, None), (90_002, "")], "doc_id long, text string")


def _components(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == _components(edges)


def test_group_values_reach_every_row_of_a_large_group(spark):
    rows = spark.range(3000).selectExpr("id", "CASE WHEN id % 3 > 0 THEN -1 ELSE id END AS key")
    found = join_group_values(rows, ["key"], "id", [F.min("id").alias("low"), F.count("*").alias("n")], F.col("n") > 1).collect()
    assert {(r.id, r.low, r.n) for r in found} == {(i, 1, 2000) for i in range(3000) if i % 3} and len(found) == 2000


def test_fragments_get_all_packed_values():
    sent = [(i % 7, (bytes([i]), b"" if i % 2 else bytes([i, i]))) for i in range(200)] + [(9, (b"", b""))]
    batches = list(send_to_fragments(iter(sent), ["x", "y"], limit=50))
    for column, name in enumerate("xy"):
        for f in range(10):
            got = b"".join(r[name] for b in batches for r in b.to_pylist() if r["fragment"] == f)
            assert got == b"".join(packed[column] for g, packed in sent if g == f)
    assert len(batches) > 3 and all(r["fragment"] != 9 for b in batches for r in b.to_pylist())


@pytest.mark.parametrize("percent", [75, 60])
def test_similar_documents_equal_a_comparison_of_all_pairs(spark, percent):
    docs, sets = _corpus(spark), {}
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets[r.doc_id] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    links = [(a, b) for a, b in itertools.combinations(sorted(sets), 2) if sets[a] | sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = _components(links)
    found = similar_documents.match_similar(docs, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), expected.get(i, i)) for i, s in sets.items()}
    assert len(links) > 20


def test_similar_documents_with_odd_rows(odd_documents, no_documents):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.match_similar(odd_documents).collect()}
    assert found == {0: (0, 0), 1: (0, 1), 2: (0, 2), 3: (3, 3), 4: (3, 3), 5: (1, 5), 6: (1, 6), 7: (1, 7)}
    assert similar_documents.match_similar(no_documents).collect() == []


@pytest.mark.parametrize("crowd", [1, 3, repeated_passages.CROWD])
@pytest.mark.parametrize("keep", repeated_passages.KEEP)
def test_repeated_passages_equal_a_search_of_all_windows(spark, monkeypatch, keep, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    docs, length = _corpus(spark).unionAll(spark.createDataFrame([(600, "tick tock " * 40), (601, "ab" * 60)], "doc_id long, text string")), 50
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    places = defaultdict(list)
    for i in sorted(texts):
        for at in range(len(texts[i]) - length + 1):
            places[texts[i][at : at + length]].append((i, at))
    covered = defaultdict(set)
    for found in places.values():
        for i, at in found[1:] if keep == "first" else found if len(found) > 1 else []:
            covered[i].update(range(at, at + length))
    for r in repeated_passages.cut_repeated(docs, length, keep).select("doc_id", "cut.*").collect():
        own, raw = covered[r.doc_id], texts[r.doc_id]
        kept = bytes(b for k, b in enumerate(raw) if k not in own)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(raw), len(own), sum(k - 1 not in own for k in own))
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest() and r.kept_text == kept.decode(errors="ignore")


def test_repeated_passages_with_odd_rows(odd_documents, no_documents):
    found = repeated_passages.cut_repeated(odd_documents, 20)
    assert found.columns == [*odd_documents.columns, "cut"]
    removed = Counter((r.doc_id, r.cut.n_removed) for r in found.collect())
    assert removed == {(0, 0): 1, (1, 0): 1, (2, 0): 1, (3, 33): 2, (4, 33): 1, (5, 0): 1, (6, 20_000): 1, (7, 0): 1}
    assert repeated_passages.cut_repeated(no_documents).collect() == []


@pytest.mark.parametrize("crowd", [1, repeated_passages.CROWD])
@pytest.mark.parametrize("keep", repeated_passages.KEEP)
def test_repeated_words_equal_a_search_of_all_windows(spark, monkeypatch, keep, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    docs, length = _corpus(spark).unionAll(spark.createDataFrame([(600, " a b" * 40), (601, "ab " * 9), (602, "ab " * 9)], "doc_id long, text string")), 12
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    places, whole = defaultdict(list), set()
    for i in sorted(texts):
        found = [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", texts[i])]
        for (a, _), (_, b) in zip(found, found[length - 1 :]):
            places[texts[i][a:b]].append((i, a, b))
        if len(found) >= length and any(texts[i] == t for j, t in texts.items() if j < i or keep == "none" and j != i):
            whole.add(i)
    covered = defaultdict(set, {i: set(range(len(texts[i]))) for i in whole})
    for found in places.values():
        for i, a, b in found[1:] if keep == "first" else found if len(found) > 1 else []:
            covered[i].update(range(a, b))
    for r in repeated_passages.cut_repeated(docs, length, keep, unit="words").select("doc_id", "cut.*").collect():
        kept = bytes(b for k, b in enumerate(texts[r.doc_id]) if k not in covered[r.doc_id])
        assert (r.n_removed, r.kept_sha256) == (len(covered[r.doc_id]), hashlib.sha256(kept).hexdigest())
    assert covered[600] and not covered[602]


@pytest.mark.parametrize("crowd", [1, repeated_passages.CROWD])
def test_a_repeated_row_does_not_match_itself(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    text = " ".join(f"word{i}" for i in range(90))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "other " + text[:300])], "doc_id long, text string")
    removed = Counter((r.doc_id, r.cut.n_removed) for r in repeated_passages.cut_repeated(docs, 100, keep="first").collect())
    assert removed == {(1, 0): 2, (2, 300): 1}


def test_versions_differ_by_the_paragraphs_recovered(spark):
    pick = random.Random(9)
    pairs = []
    for i in range(40):
        common = [pick.getrandbits(62) for _ in range(pick.randint(0, 30))]
        left, right = ([pick.getrandbits(62) for _ in range(pick.choice([0, 1, 5, 150]))] for _ in range(2))
        pairs.append((i, common + left, right + common, sorted(left), sorted(right)))
    df = spark.createDataFrame(pairs, "pair long, left array<long>, right array<long>, a array<long>, b array<long>")
    found = {r["pair"]: (r.only_left, r.only_right) for r in version_sketch.differing_paragraphs(df.select("pair", "left", "right")).collect()}
    assert found == {i: (a, b) for i, _, _, a, b in pairs if a or b}


def test_edited_versions_and_their_likeness(spark):
    docs = _corpus(spark)
    texts = sorted((r.doc_id, r.text or "") for r in docs.collect())
    found = {r.doc_id: r for r in version_sketch.fingerprint_versions(docs).collect()}
    for (i, text), (_, following) in zip(texts, [*texts[1:], texts[0]]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        own, other, after = ({x for x in t.split("\n") if x} for t in (text, edited, following))
        near = [1.0 if not own and not x else 1 - len(own ^ x) / (len(own) + len(x)) for x in (other, after)]
        r = found[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert [r.near_edited, r.near_next] == pytest.approx(near)
        assert (r.fingerprint == r.edited_fingerprint) == (text == edited)
    assert found[1].fingerprint == found[90_000].fingerprint


def test_versions_of_a_single_long_line_are_alike(spark):
    pick = random.Random(4)
    plain = [" ".join(f"w{pick.randrange(10**6)}" for _ in range(300)) for _ in range(4)]
    sentences = [". ".join(" ".join(f"w{pick.randrange(10**6)}" for _ in range(6)) for _ in range(8)) for _ in range(4)]
    docs = spark.createDataFrame(list(enumerate(plain + sentences)), "doc_id long, text string")
    for r in version_sketch.fingerprint_versions(docs).collect():
        assert r.near_edited > 0.3 and r.near_next == 0


def test_versions_with_odd_rows(odd_documents, no_documents):
    assert version_sketch.fingerprint_versions(odd_documents).count() == odd_documents.count()
    assert version_sketch.fingerprint_versions(odd_documents.limit(1)).first().near_next == 1.0
    assert version_sketch.fingerprint_versions(no_documents).collect() == []


def test_shards_keep_groups_and_are_nearly_equal(spark, odd_documents, no_documents):
    docs = _corpus(spark, 300)
    rows = sharding.assign_shards(docs, 4).collect()
    texts, loads, homes = {r.doc_id: r.text or "" for r in docs.collect()}, Counter(), defaultdict(set)
    for r in rows:
        assert r["size"] == len(texts[r.doc_id].encode()) + 1
        loads[r.shard] += r["size"]
        homes[texts[r.doc_id]].add(r.shard)
    assert all(len(shards) == 1 for shards in homes.values())
    # the fullest shard was the least loaded one when it took its last and smallest group
    fullest, copies = max(loads, key=loads.get), Counter(texts.values())
    smallest = min((len(t.encode()) + 1) * n for t, n in copies.items() if homes[t] == {fullest})
    assert loads[fullest] - min(loads.values()) <= smallest
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    bundled = sharding.assign_shards(docs, 4, bundles_per_shard=16).groupBy("shard").sum("size").collect()
    assert max(r[1] for r in bundled) < 1.2 * min(r[1] for r in bundled)
    assert sharding.assign_shards(odd_documents, 3).count() == odd_documents.count()
    assert sharding.assign_shards(no_documents, 3).collect() == []


def test_knapsack_finds_the_best_sum():
    pick = random.Random(1)
    for _ in range(60):
        counts = {pick.randint(1, 12): pick.randint(1, 3) for _ in range(4)}
        budget = pick.randint(0, 40)
        sums = {sum(length * n for length, n in zip(counts, c)) for c in itertools.product(*(range(n + 1) for n in counts.values()))}
        taken = source_mix.knapsack(counts, budget)
        assert all(taken[length] <= counts[length] for length in taken)
        assert sum(length * n for length, n in taken.items()) == max(s for s in sums if s <= budget)


def test_few_long_documents_fill_their_budget():
    def words(counts, budget):
        return sum(length * n for length, n in source_mix.fit_budget(counts, budget).items())

    books = {49_000: 1, 50_000: 1, 51_000: 1}
    assert [words(books, b) for b in (48_999, 75_000, 99_500, 150_000)] == [0, 51_000, 99_000, 150_000]
    assert words({1_000_000: 3, 40_000: 2, 7: 1}, 1_080_010) == 1_080_007
    assert words({60_000 + 7 * i: 2 for i in range(400)}, 20_000_000) > 19_999_990


def test_mix_reaches_its_targets(spark, odd_documents, no_documents):
    docs = _corpus(spark, 400).selectExpr("doc_id", "text", "CASE WHEN doc_id % 2 = 0 THEN 'big' WHEN doc_id % 5 < 3 THEN concat('s', doc_id % 5) END source")
    rows = source_mix.mix_sources(docs).collect()
    assert sorted(rows) == sorted(source_mix.mix_sources(docs.repartition(7)).collect())
    assert all(r.taken == r.copies * r["size"] and 0 <= r.copies <= 2 for r in rows)
    sources = {r.doc_id: r.source for r in docs.collect()}
    taken, target = Counter(), {}
    for r in rows:
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 2 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert source_mix.mix_sources(odd_documents).count() == odd_documents.count()
    assert source_mix.mix_sources(no_documents).collect() == []


def test_budgets_stop_at_their_limit():
    assert source_mix.budgets([10, 100, 1000], [5, 2, 1], 600, 2) == pytest.approx([20, 200, 380])
