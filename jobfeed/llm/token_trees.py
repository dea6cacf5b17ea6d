"""Token counts that follow edits without encoding a text again.

A text is cut into pre-tokens, which the tokenizer encodes one by one.  Groups
of successive pre-tokens are the leaves of a segment tree whose nodes hold
characters and tokens below them.  An edit finds its leaves by the character
sums.  The text is cut anew from one leaf before them until a cut meets an old
leaf boundary again; from there on every old pre-token still stands.  Only that
region is encoded, and only sums above its leaves change.  A region that has grown
by much gets more leaves, for which the sums are laid out anew.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the rank files' tokenizer cuts a text before it merges bytes.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
LEAF = 32  # pre-tokens
KNOWN = 1 << 20  # pre-tokens whose counts a process remembers


class Counter(dict):
    """Tokens of a pre-token, remembered."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("ranks", pat_str=PRE_TOKEN.pattern, special_tokens={},
                                          mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= KNOWN:
            self.clear()
        count = len(self.encoding.encode_ordinary(pre_token))
        if len(pre_token) < 40:
            self[pre_token] = count
        return count


@lru_cache(maxsize=2)
def counter(ranks: bytes) -> Counter:
    return Counter(ranks)


def build_tree(text: str, count: Counter) -> np.ndarray:
    """Characters and tokens (two columns) of every node; node 1 is the root, children of n are 2n and 2n+1."""
    found = PRE_TOKEN.findall(text)
    values = np.array([list(map(len, found)), [count[p] for p in found]], np.int32).T.reshape(-1, 2)
    return sum_tree(np.add.reduceat(values, range(0, len(found), LEAF)) if found else values)


def sum_tree(leaves: np.ndarray) -> np.ndarray:
    """The tree over leaves of characters and tokens."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = np.zeros((2 * width, 2), np.int32)
    tree[width:width + len(leaves)] = leaves
    for node in range(width - 1, 0, -1):
        tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree


def find_leaf(tree: np.ndarray, at: int) -> tuple[int, int]:
    """The leaf that holds character ``at`` (the last one that isn't empty, beyond the end) and where it begins."""
    node, begin, at = 1, 0, min(at, int(tree[1, 0]) - 1)
    while 2 * node < len(tree):
        node *= 2
        if at - begin >= tree[node, 0]:
            begin += int(tree[node, 0])
            node += 1
    return node, begin


def apply_edit(text: str, tree: np.ndarray, start: int, stop: int, new: str, count: Counter) -> tuple[str, np.ndarray, int]:
    """Replace text[start:stop]; return the text, its tree (the given one, updated, if it has room) and how many
    characters were encoded."""
    start = min(max(start, 0), len(text))
    stop = min(max(stop, start), len(text))
    edited = text[:start] + new + text[stop:]
    width = len(tree) // 2
    first, begin = find_leaf(tree, start) if text else (width, 0)
    # One leaf with a visible character before the edit keeps the cut at its start as it was.
    while first > width and (start == begin or not text[begin:start].strip() or start - begin < 3):
        first -= 1
        begin -= int(tree[first, 0])
    shift = len(edited) - len(text)
    last, end = first, begin
    values, at = [], begin
    for match in PRE_TOKEN.finditer(edited, begin):
        at = match.end()
        values.append((len(match[0]), count[match[0]]))
        if at - shift < stop:
            continue
        while last < len(tree) and end < at - shift:
            end += int(tree[last, 0])
            last += 1
        if end == at - shift and at > start + len(new):
            break
    else:
        last = len(tree)
    room = last - first
    size = LEAF if len(values) <= room * LEAF else -(-len(values) // room) if len(values) <= 2 * room * LEAF else LEAF
    leaves = np.add.reduceat(np.array(values, np.int32), range(0, len(values), size)) if values else tree[:0]
    if len(leaves) > room:
        leaves = np.concatenate([tree[width:first], leaves, tree[last:]])
        return edited, sum_tree(leaves[leaves[:, 0] > 0]), at - begin
    tree[first:last] = 0
    tree[first:first + len(leaves)] = leaves
    low, high = first // 2, (last - 1) // 2
    while low:
        tree[low:high + 1] = tree[2 * low:2 * high + 2:2] + tree[2 * low + 1:2 * high + 2:2]
        low, high = low // 2, high // 2
    return edited, tree, at - begin


def _trees(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    count = counter(ranks)
    for batch in batches:
        trees = [build_tree(t.as_py() or "", count).ravel() for t in batch.column("text")]
        yield batch.append_column("tree", pa.array(trees, pa.list_(pa.int32()))).append_column(
            "n_tokens", pa.array([int(t[3]) for t in trees], pa.int64()))


def _edited(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    count = counter(ranks)
    for batch in batches:
        texts, trees, encoded = [], [], []
        for text, tree, edits in zip(*(batch.column(c) for c in ("text", "tree", "edits"))):
            text, tree, total = text.as_py() or "", np.array(tree.values, np.int32).reshape(-1, 2), 0
            for edit in edits.as_py() or []:
                if edit and edit["start"] is not None and edit["stop"] is not None:
                    text, tree, size = apply_edit(text, tree, edit["start"], edit["stop"], edit["text"] or "", count)
                    total += size
            texts.append(text)
            trees.append(tree.ravel())
            encoded.append(total)
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()),
            "tree": pa.array(trees, pa.list_(pa.int32())), "n_tokens": pa.array([int(t[3]) for t in trees], pa.int64()),
            "before": batch.column("n_tokens"), "encoded_chars": pa.array(encoded, pa.int64())})


def read_ranks(ranks_file: str | None = None) -> bytes:
    """The tokenizer's rank file; by default the byte-level one in the folder TOKENIZER_DIR names."""
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def count_tokens(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """The documents (doc_id, text and, if there, edits) with tree and n_tokens, a row for each row; null texts have no tokens."""
    own = docs.select(F.col("doc_id").cast("long"), "text", *(c for c in docs.columns if c == "edits"))
    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in own.schema)
    return own.mapInArrow(partial(_trees, ranks=read_ranks(ranks_file)), f"{kind}, tree array<int>, n_tokens long")


def recount(counted: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Apply each row's edits and update its count.

    ``counted`` is what count_tokens returned, with ``edits``, an array of
    (start, stop, text): characters of the text as the edit finds it, and what
    takes their place.  Places outside the text are moved to its ends; edits
    with a null place are skipped.  Repeated rows are counted one by one.  Returns doc_id, text, tree, n_tokens,
    before (tokens before the edits) and encoded_chars.
    """
    return counted.select("doc_id", "text", "tree", "n_tokens", "edits").mapInArrow(
        partial(_edited, ranks=read_ranks(ranks_file)),
        "doc_id long, text string, tree array<int>, n_tokens long, before long, encoded_chars long")
