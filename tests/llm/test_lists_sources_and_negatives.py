"""URL lists, the audit of sources and hard negatives, each against a plain version of its definition."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from adledger.llm import blocked_bloom, hard_negatives, source_audit, url_filter


def plain_verdict(url, rules, otherwise="allow"):
    after = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", after)[0]
    path = re.match(r"[^?#]*", after[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len((h + p).encode()), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, otherwise)))


def test_url_rules_decide_as_a_plain_search_does(spark):
    random_ = random.Random(3)
    names = ["a", "b", "é", "www", "com"]
    hosts = [".".join(random_.choices(names, k=random_.randint(1, 4))) for _ in range(60)]
    rules = list({(random_.choice(hosts), random_.choice(["/", "/x", "/x/é", "/long/path/"])): random_.choice(["allow", "block"]) for _ in range(40)}.items())
    rules = [(h, p, v) for (h, p), v in rules]
    urls = [f"http{random_.choice(['', 's'])}://{h.upper() if i % 3 else h}{random_.choice(['', '/', '/x', '/x/é/1', '/long/path/?q=a.b/c', '#a', '?b://c'])}" for i, h in enumerate(hosts * 3)]
    urls += [None, "", "no-scheme.com/x", "://", "x://", "x://a..com/x", "http://" + "a." * 500 + "com/" + "y" * 5000, urls[0]]
    pages = spark.createDataFrame([(i, u, "mine", 1) for i, u in enumerate(urls)] + [(0, urls[0], "mine", 1)], "page_id long, url string, rule string, host int")
    listed = spark.createDataFrame([*rules, ("", "/", "block"), ("com", "x", "block")], "host string, path string, verdict string")
    found = url_filter.judge_urls(pages, listed).collect()
    want = [(i, *plain_verdict(u, rules)) for i, u in enumerate(urls)] + [(0, *plain_verdict(urls[0], rules))]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert len({r.rule for r in found}) > 10
    assert {r.verdict for r in url_filter.judge_urls(pages, listed.limit(0), otherwise="block").collect()} == {"block"}
    assert url_filter.judge_urls(pages.limit(0), listed).collect() == []


def test_the_filter_holds_all_its_keys_and_few_others(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("key "), "id").alias("key"))
    others = spark.range(20_000).select(F.concat(F.lit("other "), "id").alias("key"))
    bloom = blocked_bloom.build_filter(keys, "key", 20_000)
    assert keys.select(bloom.may_have(F.col("key")).alias("hit")).where("hit").count() == 20_000
    assert others.select(bloom.may_have(F.col("key")).alias("hit")).where("hit").count() < 400


def plain_audit(docs, min_docs, top):
    """The definition, term by term and in whole numbers."""
    term = re.compile("[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
    found, in_docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((r.lang or "", r.source or "", r.text or "") for r in docs):
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in term.findall(text)]
        found[lang, source].update(terms)
        in_docs[lang].update(set(terms))
        groups[lang].add(source)
    rows = []
    for lang, sources in groups.items():
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole = shares(sum((found[lang, s] for s in sources), Counter()))
        p = {s: shares(found[lang, s]) for s in sources}
        for s in sources:
            apart = {o: sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept) for o in sources if o != s}
            own = {t: (p[s][t] - whole[t]) ** 2 // (p[s][t] + whole[t]) for t in kept if found[lang, s][t] and p[s][t] > whole[t]}
            for part, values, limit in (("pair", apart, None), ("term", own, top)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:limit]
                rows += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)]
    return sorted(rows)


def test_sources_differ_as_counted_by_hand(spark, odd_documents, no_documents, monkeypatch):
    random_ = random.Random(8)
    words = [f"w{chr(97 + i)}" for i in range(20)] + ["Größe", "GRÖßE", "don't", "日本", "x1y"]
    texts = [" ".join(random_.choices(words, k=random_.randint(0, 30))) for _ in range(60)]
    rows = [(random_.choice(texts), random_.choice(["en", "de", None]), random_.choice(["a", "b", "ü", None, "only"])) for _ in range(400)]
    rows += [(texts[0], "en", "a")] * 50 + [("123 --", "xx", "numbers"), ("", "xx", "nothing")]
    docs = spark.createDataFrame([(*r, 1, "mine") for r in rows], "text string, lang string, source string, count long, term string")
    for cells in (source_audit.BLOCK_CELLS, 16):
        monkeypatch.setattr(source_audit, "BLOCK_CELLS", cells)
        assert sorted(map(tuple, source_audit.audit_sources(docs, 10, 5).collect())) == plain_audit(docs.collect(), 10, 5)
    assert sorted(map(tuple, source_audit.audit_sources(odd_documents, 2).collect())) == plain_audit(odd_documents.collect(), 2, 10)
    assert source_audit.audit_sources(no_documents).collect() == []


def test_residues_give_exact_scores():
    generator = np.random.default_rng(4)
    for dims, size in ((1, 10**8), (3, 2**27), (64, 300), (1000, 10**6), (5000, 3)):
        a, b = generator.integers(-size, size + 1, (7, dims)), generator.integers(-size, size + 1, (9, dims))
        a[0], b[0], b[1] = size, size, -size
        primes = hard_negatives.choose_primes(dims, dims * size * size)
        got = hard_negatives.exact_scores(hard_negatives.residues(a, primes), hard_negatives.residues(b, primes), primes)
        assert (got == a @ b.T).all()


def plain_negatives(rows, anchors, positives, negatives):
    out = []
    for i in anchors:
        scores = {j: sum(x * y for x, y in zip(rows[i][1], v)) for j, (_, v) in rows.items() if j != i}
        ranked = sorted(scores, key=lambda j: (-scores[j], j))
        for good in [j for j in ranked if rows[j][0] == rows[i][0]][:positives]:
            fits = [j for j in ranked if rows[j][0] != rows[i][0] and 30 * scores[good] <= 100 * scores[j] <= 90 * scores[good]]
            out += [(i, good, n + 1, j, scores[good], scores[j]) for n, j in enumerate(fits[:negatives])]
    return sorted(out)


def test_hard_negatives_equal_a_full_search(spark):
    generator = random.Random(6)
    vectors = [[round(generator.gauss(0.3, 1), 1) for _ in range(4)] for _ in range(40)]
    rows = [(i, generator.choice(vectors), generator.randint(0, 3), 1.0) for i in range(300)]
    odd = [(1000, None, 1, 1.0), (1010, [1.0, None, 1.0, 1.0], 1, 1.0), (1020, [math.nan] * 4, 1, 1.0), (1030, [math.inf] * 4, 1, 1.0), (1040, [1.0] * 4, None, 1.0), (None, [1.0] * 4, 1, 1.0), (1050, [2.0], 1, 1.0), (1060, [], 2, 1.0), rows[10]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, score double")
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in [*rows, odd[6], odd[7]]}
    want = plain_negatives(usable, [i for i in usable if i % 10 == 0], 3, 4)
    for per_part in (1 << 17, 50):
        found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, 3, 4, rows_per_part=per_part)
        assert sorted(map(tuple, found.collect())) == want
    assert len(want) > 100
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []
