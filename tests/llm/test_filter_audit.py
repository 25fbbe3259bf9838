"""The filter audit against every order applied to every document."""

import re
from collections import Counter
from itertools import permutations

from tillbook.llm.filter_audit import failed_filters, filter_orders, term_matrix

DOCS = [
    (1, "a", "one two " * 30), (2, "a", "one two " * 30), (2, "a", "one two " * 30), (3, None, None), (4, "", ""),
    (5, "b", " ".join(f"w{i}" for i in range(60))), (6, "b", " ".join(f"W{i}" for i in range(60))),
    (7, "b", "cost $5 " + " ".join(f"w{i}" for i in range(60))), (None, "b", "one two " * 30), (None, "a", "\t\n "),
    (8, "b", "　é 区 A" * 50), (9, "a", "Mixed mixed MIXED\x0b" * 40), (10, "long", "word " * 200_000),
    (0, "b", "w0 " * 49 + "w0"), (11, "b", "w0 " * 49 + "w0"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (5, 0, 1), (6, 1, None), (6, None, 1), (None, 1, 1), (99, 1, 1)]
DOC_COLUMNS = "doc_id long, source string, text string"


def failures(doc):
    doc_id, _, text = doc
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    smaller = [d for d, _, t in DOCS if doc_id is not None and d is not None and d < doc_id and (t or "") == text]
    return "".join(name for name, failed in zip("ABCDE", [
        len(words) < 50, 100 * len(set(words)) < 65 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 5 * len(text), re.search("[#$%&*|]", text), smaller]) if failed)


def model():
    labels = {}
    for i, good, toxic in LABELS:
        before = labels.get(i, (False, False))
        labels[i] = (before[0] or good == 1, before[1] or toxic == 1)
    labels[None] = (False, False)
    rows = []
    for part in {d[1] or "" for d in DOCS}:
        docs = [(failures(d), *labels.get(d[0], (False, False))) for d in DOCS if (d[1] or "") == part]
        shapley, mine = Counter(), []
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                shapley[name] += len(gone)
                mine.append((name, (part, order, step, len(left), len(gone), sum(name in d[0] for d in docs) - len(gone),
                                    sum(d[0] == name for d in docs), sum(d[1] for d in gone), sum(d[2] for d in gone))))
        rows += [(*row, shapley[name]) for name, row in mine]
    return sorted(rows)


def test_same_as_model(spark):
    docs = spark.createDataFrame(DOCS, DOC_COLUMNS).selectExpr("*", "1 as mask", "'own' as part", "2 as shard")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, filter_orders(failed_filters(docs), labels).collect())) == model()


def test_no_documents(spark):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    assert filter_orders(failed_filters(spark.createDataFrame([], DOC_COLUMNS)), labels).count() == 0


def test_matrix_round_trip(spark):
    """The matrix and its dictionary give back the words of every document."""
    import numpy as np
    matrix, dictionary = term_matrix(spark.createDataFrame(DOCS, DOC_COLUMNS).repartition(3))
    word = {r.term: r.word for r in dictionary.collect()}
    assert len(set(word.values())) == len(word) == dictionary.count()
    got = []
    for shard in matrix.collect():
        starts, counts = (np.frombuffer(x, np.uint8).reshape(4, -1).T.copy().view(np.int32)[:, 0]
                          for x in (shard.starts, shard.counts))
        for doc, a, b in zip(shard.docs, starts, starts[1:]):
            got.append((doc.doc_id, doc.source, sorted((word[t], n) for t, n in zip(shard["columns"][a:b], counts[a:b].tolist()))))
    want = [(i, s, sorted(Counter(re.findall(r"[^\x20\x09-\x0D]+", t or "")).items())) for i, s, t in DOCS]
    assert sorted(got, key=str) == sorted(want, key=str)
