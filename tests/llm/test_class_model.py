"""Words that the exchange leaves out learn their classes from their neighbours."""

from __future__ import annotations

import math
import random
from collections import Counter

from parcel_audit.llm import class_model


def test_rare_words_get_classes_too(spark, monkeypatch):
    """Nouns and verbs take turns; ten words are exchanged, ten more have numbers, the other 80 are joined."""
    monkeypatch.setattr(class_model, "CLUSTERED_WORDS", 10)
    monkeypatch.setattr(class_model, "COMMON_WORDS", 20)
    monkeypatch.setattr(class_model, "MAX_PASSES", 4)
    rng = random.Random(5)
    kinds = [[f"{kind}{i}" for i in range(50)] for kind in "nv"]
    weights = [20] * 5 + [1] * 45
    rows = [(i, " ".join(rng.choices(kinds[j % 2], weights)[0] for j in range(81)), i % 5 == 0) for i in range(150)]
    rows += [(150, None, True), (151, "Unseen N1\tv1 v49", True), (152, "", False), (None, "n1", False), (150, None, True)]
    got = class_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").coalesce(2)).collect()

    counts = Counter()
    for _, text, held_out in rows:
        if not held_out:
            counts.update([*(text or "").lower().split(), None])
    texts = {i: [*(text or "").lower().split(), None] for i, text, _ in rows}
    size = math.log10(sum(counts.values()) + len(counts) + 1)
    assert len(got) == len(rows)
    for r in got:
        words = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), sum(counts.values()))
        assert math.isclose(r.base_score, sum(math.log10(counts[w] + 1) - size for w in words), rel_tol=1e-9)
    # to know the kind of the next word is worth log10(2) for each word; ten exchanged words alone tell less
    gains = [r.score - r.base_score for r in got if r.held_out and r.doc_id < 150]
    assert sum(gains) / len(gains) > 0.9 * 81 * math.log10(2)
