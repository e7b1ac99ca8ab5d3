"""A bounded sample of labelled documents, for training on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.hashed_text import words
from loglens.llm.spans import SpanHashes, mix


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, where: Column | None = None) -> tuple[list[bytes], np.ndarray, float]:
    """Up to ``most`` texts of each label, their labels, and the share of label 1 in all labelled rows.

    The choice depends on the ids alone. Rows without a label or text are left
    out; of rows that repeat an id any one is taken. ``where`` restricts the
    labelled rows by doc_id.
    """
    known = labels.select(F.col("doc_id"), F.col(label).alias("label")).where("label in (0, 1) and doc_id is not null")
    if where is not None:
        known = known.where(where)
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    order = F.xxhash64("doc_id", F.lit(17))
    picked = [known.where(F.col("label") == k).orderBy(order, "doc_id").limit(most) for k in (0, 1)]
    chosen = picked[0].union(picked[1]).dropDuplicates(["doc_id"])
    rows = (
        docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
        .dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    )
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return [r["text"].encode() for r in rows], np.array([r["label"] for r in rows], float), share


def unlike_texts(texts: list[bytes], sketches: int = 3) -> np.ndarray:
    """Numbers of the texts that aren't near copies of earlier ones.

    Copies would make the words of one text look typical of its label. Two
    texts count as near copies if one of a few minima over the hashes of their
    five-word runs is the same. Texts under five words are left out.
    """
    seen: list[set[int]] = [set() for _ in range(sketches)]
    kept = []
    for k, text in enumerate(texts):
        data = np.frombuffer(text, np.uint8)
        starts, ends = words(data, np.array([0, len(data)]))
        if len(starts) < 5:
            continue
        runs = SpanHashes(data).of(starts[:-4], ends[4:])
        least = [int(mix(runs + np.uint64(j)).min()) for j in range(sketches)]
        if not any(x in s for x, s in zip(least, seen, strict=True)):
            kept.append(k)
        for x, s in zip(least, seen, strict=True):
            s.add(x)
    return np.array(kept, np.int64)
