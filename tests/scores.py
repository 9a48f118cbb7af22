"""Evaluation metrics for held-out data, computed on collected rows."""

from __future__ import annotations

import numpy as np


def accuracy(rows: list[dict], gold_col: str, predicted_col: str) -> float:
    return float(
        np.mean(
            [
                row[gold_col] == row[predicted_col]
                for row in rows
                if row[gold_col] is not None
            ]
        )
    )


def _extract_chunk_spans(rows: list[dict], tag_col: str) -> set[tuple[int, int, int]]:
    spans: list[list[int]] = []
    previous_tag = "O"
    for row in sorted(rows, key=lambda row: (row["sentence_id"], row["tok_id"])):
        tag = row[tag_col] or "O"
        if (
            tag.startswith("I-")
            and row["tok_id"] > 0
            and previous_tag in (tag, "B" + tag[1:])
        ):
            spans[-1][2] = row["tok_id"]
        elif tag.startswith(("B-", "I-")):
            spans.append([row["sentence_id"], row["tok_id"], row["tok_id"]])
        previous_tag = tag
    return {tuple(span) for span in spans}


def chunk_f1(rows: list[dict]) -> float:
    gold = _extract_chunk_spans(rows, "gold")
    predicted = _extract_chunk_spans(rows, "predicted")
    return 2 * len(gold & predicted) / (len(gold) + len(predicted))


def balanced_accuracy(rows: list[dict]) -> float:
    recalls = [
        np.mean(
            [(row["score"] > 0) == label for row in rows if row["related"] == label]
        )
        for label in (0, 1)
    ]
    return float(np.mean(recalls))


def nearest_neighbour_purity(
    rows: list[dict], category_tokens: set[str], min_count: int
) -> float:
    """Return the fraction of a category's frequent tokens whose nearest neighbour is also in it.

    Neighbours are ranked by cosine similarity.
    """
    vectors = np.array([row["vector"] for row in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    query_indices = [
        i
        for i, row in enumerate(rows)
        if row["token"] in category_tokens and row["n"] >= min_count
    ]
    similarity = vectors[query_indices] @ vectors.T
    similarity[np.arange(len(query_indices)), query_indices] = -2
    return float(
        np.mean([rows[i]["token"] in category_tokens for i in similarity.argmax(1)])
    )
