"""Small test corpora and helpers. All words, insults and chat turns are synthetic."""

import random
import re

import numpy as np

# Names that the operators use for output or intermediate columns. Every test corpus includes them all.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "size",
    "score",
    "copies",
    "words",
    "text_hash",
    "shard",
    "_n",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two   spaces\nand a break ",
    "It's WE'LL they'RE, isn't it?! x.'s ...",
    "ΟΔΟΣ.Σ İstanbul straße ǅ J̌ é ́a",
    "no break em\u0085next​zero \x1c\x00nul\x7f",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> b.<|endoftext|>. <|endof text|>",
    "数字 12345 ½ 🙂🙂 ▁ a▁ b ▁c",
    "x" * 3000,
]

# Two words that collide under a naive hash: the difference between their bytes, read as integers,
# exactly cancels the difference in the hash's length term.
HASH_COLLISION_TEXTS = ("d耠滥", "Ol6!-Bnb")


def generate_words(n_words: int, seed: int, vocabulary: int = 5000) -> list[str]:
    """Generate random synthetic words from a vocabulary of the given size."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=n_words)
    return [
        "w" + "".join(chr(97 + int(digit)) for digit in str(word_id))
        for word_id in word_ids
    ]


def replace_random_words(words: list[str], n_edits: int, seed: int) -> list[str]:
    """Return a copy of `words` with `n_edits` randomly chosen words replaced."""
    words = list(words)
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}at{index}"
    return words


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def connected_components(
    ids: list[int], adjacency: np.ndarray
) -> dict[int, tuple[int, int]]:
    """Map each ID to its degree and smallest reachable ID, given a symmetric adjacency matrix."""
    adjacency = adjacency | np.eye(len(ids), dtype=bool)
    labels = np.array(ids)
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, max(ids)).min(axis=1), labels
    ):
        labels = new_labels
    return dict(zip(ids, zip(adjacency.sum(axis=1) - 1, labels)))
